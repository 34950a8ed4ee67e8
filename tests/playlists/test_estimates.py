"""Test that sketches stay within their error bounds and models beat simple baselines on held-out data."""

from collections import Counter, defaultdict
from itertools import islice
from math import sqrt
from random import Random

import pytest

from tests import builders as build
from tests.comparison import assert_close_counts, assert_rows_equal, fetch_sql_rows
from tests.networks import reference_components, compute_modularity
from tests.shuffles import record_shuffles
from tilltune.operators import windows
from tilltune.plans.playlists import classification, queries, recommendations


def test_category_reach(spark, data_dir):
    exact_sql = """
        WITH carried AS (
            SELECT DISTINCT category_id, date_trunc('week', c.fetched_at)::DATE AS monday, doc_id, track_id, artist_id
            FROM document_credits c JOIN playlist_listings l ON l.crawl_id = c.crawl_id AND l.id = playlist_id
        )
        SELECT category_id, monday, count(DISTINCT doc_id), count(DISTINCT track_id), count(DISTINCT artist_id),
               (SELECT count(DISTINCT track_id) FROM carried WHERE category_id = w.category_id AND monday <= w.monday)
        FROM carried w GROUP BY category_id, monday
    """
    estimates = sorted(queries.approx_category_reach(spark, data_dir).collect())
    for actual, expected in zip(
        estimates, sorted(fetch_sql_rows(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_close_counts(actual[3:], expected[3:])


def test_frequent_artists(spark, data_dir):
    exact_sql = "SELECT artist_id, count(*) FROM document_credits WHERE artist_id IS NOT NULL GROUP BY 1"
    counts = dict(fetch_sql_rows(exact_sql, data_dir))
    total = sum(counts.values())
    rows = queries.approx_frequent_artists(spark, data_dir).collect()
    assert {row.artist_id for row in rows} >= {
        artist for artist in counts if counts[artist] >= 0.002 * total
    }
    for artist, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - counts[artist]) <= 0.001 * total <= counts[artist]


def test_communities_are_connected_and_meet_baseline_modularity(spark, data_dir):
    edges = fetch_sql_rows(
        "SELECT artist_a, artist_b, tracks FROM linked_artists", data_dir
    )
    weights = {(a, b): weight for a, b, weight in edges if a < b}
    top_neighbors = {
        a: b
        for a, b, _ in sorted(edges, key=lambda edge: (-edge[2], edge[1]), reverse=True)
    }
    rows = queries.artist_communities(spark, data_dir).collect()
    labels = {row.artist_id: row.community_id for row in rows}

    degrees = Counter(a for a, _, _ in edges)
    sizes = Counter(labels.values())
    components = reference_components(
        (a, b) for a, b in weights if labels[a] == labels[b]
    )
    assert_rows_equal(
        rows,
        [
            (artist, degrees[artist], components[artist], sizes[labels[artist]])
            for artist in degrees
        ],
    )
    assert (
        compute_modularity(weights, labels)
        >= compute_modularity(weights, reference_components(top_neighbors.items()))
        - 1e-12
    )


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, large_dir):
    ordered_tracks_sql = """
        SELECT playlist_id, list(track_id ORDER BY item_index)
        FROM newest_documents JOIN document_items USING (doc_id, playlist_id) WHERE track_id IS NOT NULL GROUP BY 1
    """
    training = {
        playlist: list(dict.fromkeys(tracks))
        for playlist, tracks in fetch_sql_rows(ordered_tracks_sql, large_dir)
    }
    holdout = {
        playlist: tracks.pop()
        for playlist, tracks in training.items()
        if len(tracks) >= 5
    }
    counts = Counter(track for tracks in training.values() for track in tracks)
    tracks_by_popularity = sorted(counts, key=lambda track: (-counts[track], track))

    recommended = defaultdict(dict)
    for row in queries.playlist_track_recommendations(spark, large_dir).collect():
        assert row.hidden_track_id == holdout[row.playlist_id]
        assert row.track_id in counts and row.track_id not in training[row.playlist_id]
        recommended[row.playlist_id][row.track_id] = row.suggestion_rank
    assert all(
        sorted(recommended[playlist].values()) == list(range(1, 11))
        for playlist in holdout
    )

    def recommend_by_popularity(playlist):
        return islice(
            (
                track
                for track in tracks_by_popularity
                if track not in training[playlist]
            ),
            10,
        )

    hits = sum(track in recommended[playlist] for playlist, track in holdout.items())
    assert hits > 2 * sum(
        track in recommend_by_popularity(playlist)
        for playlist, track in holdout.items()
    )


def test_recommendations_avoid_holdout_leakage_and_handle_few_candidates(table):
    playlists = {
        "L1": [*"abcde", None, "a"],
        "L2": ["a", "x"],
        "L3": ["y"],
        "L4": ["z"],
        "L5": ["z"],
        "L6": [],
    }
    docs = [
        build.playlist_document(
            doc_id, playlist, [build.item(track) for track in tracks]
        )
        for doc_id, (playlist, tracks) in enumerate(playlists.items())
    ]
    result_df = recommendations.playlist_track_recommendations(
        table("playlist_docs", docs)
    )
    assert_rows_equal(
        result_df, [("L1", 1, "x", "e"), ("L1", 2, "z", "e"), ("L1", 3, "y", "e")]
    )


def test_recommendations_use_all_tracks_of_long_playlists(table):
    track_ids = [f"t{i}" for i in range(3000)]
    playlists = {"whole": [*track_ids, "hidden"], "nearly": [*track_ids[10:], "hidden"]}
    playlists |= {f"other {i}": ["hit 1", "hit 2"] for i in range(5)}
    docs = [
        build.playlist_document(
            doc_id, playlist, [build.item(track) for track in tracks]
        )
        for doc_id, (playlist, tracks) in enumerate(playlists.items())
    ]
    result_df = recommendations.playlist_track_recommendations(
        table("playlist_docs", docs)
    )
    expected = [
        *(("nearly", track) for track in track_ids[:10]),
        ("whole", "hit 1"),
        ("whole", "hit 2"),
    ]
    assert_rows_equal(result_df.select("playlist_id", "track_id"), expected)


def brute_force_suggestions(playlists_df, top_k):
    """Yield reference top-k recommendations by scoring every track for every playlist."""
    playlist_tracks = {
        playlist: set(tracks) for playlist, tracks in playlists_df.collect()
    }
    entries_df = playlists_df.selectExpr(
        "playlist_id", "explode(track_ids) AS track_id"
    )
    groups = defaultdict(list)
    scores = defaultdict(Counter)
    for playlist, seed, minhash_key in (
        recommendations._assign_minhash_groups(entries_df, 12).dropna().collect()
    ):
        groups[seed, minhash_key].append(playlist)
    for members in groups.values():
        track_counts = Counter(
            track for playlist in members for track in playlist_tracks[playlist]
        )
        group_scores = {
            track: round(sqrt(count / len(members)) * 1e9)
            for track, count in track_counts.items()
        }
        for playlist in members:
            scores[playlist].update(group_scores)
    popularity = Counter(
        track for tracks in playlist_tracks.values() for track in tracks
    )
    tracks_by_popularity = sorted(
        popularity, key=lambda track: (-popularity[track], track)
    )
    for playlist, existing in playlist_tracks.items():
        ranked = sorted(
            (track for track in tracks_by_popularity if track not in existing),
            key=lambda track: -scores[playlist][track],
        )
        yield from (
            (playlist, rank, track) for rank, track in enumerate(ranked[:top_k], 1)
        )


def test_recommendations_match_brute_force_on_skewed_data(spark):
    rng = Random(3)
    tracks = [f"t{i}" for i in range(600)]
    sizes = [300] * 4 + [2, 3, 5, 8] * 15
    rows = [
        (f"L{n}", rng.sample(tracks, size) + ["hit"] * (n % 2))
        for n, size in enumerate(sizes)
    ]
    rows += [(f"fan {n}", ["hit", f"own {n}"]) for n in range(40)] + [
        ("loner", ["unshared"])
    ]
    playlists_df = spark.createDataFrame(
        rows, "playlist_id string, track_ids array<string>"
    )
    assert_rows_equal(
        recommendations.recommend_tracks(playlists_df, playlists_df, 10),
        list(brute_force_suggestions(playlists_df, 10)),
    )


@pytest.mark.parametrize("fans", [20, 100])
def test_recommendations_do_not_shuffle_every_candidate_track(spark, monkeypatch, fans):
    playlist_length = 600
    rows = [(name, [f"{name}{i}" for i in range(playlist_length)]) for name in "ab"]
    rows += [(f"fan {i}", ["a0", "b0"]) for i in range(fans)]
    playlists_df = spark.createDataFrame(
        rows, "playlist_id string, track_ids array<string>"
    )
    shuffle_row_counts = record_shuffles(monkeypatch, recommendations, windows)
    assert_rows_equal(
        recommendations.recommend_tracks(playlists_df, playlists_df, 10),
        list(brute_force_suggestions(playlists_df, 10)),
    )
    # Each of a "fan" playlist's 12 MinHash groups contains one of the long playlists.
    assert 0 < sum(shuffle_row_counts) < fans * 12 * playlist_length / 2


def test_category_prediction_beats_majority_class_baseline(spark, large_dir):
    first_listings_sql = """
        SELECT DISTINCT ON (id) id, category_id, fetched_at < '2023-05-22'
        FROM playlist_listings WHERE id IS NOT NULL ORDER BY fetched_at, entry_id
    """
    playlists = fetch_sql_rows(first_listings_sql, large_dir)
    ((majority_class, _),) = Counter(
        category for _, category, is_training in playlists if is_training
    ).most_common(1)
    rows = queries.playlist_category_prediction(spark, large_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [playlist[:2] for playlist in playlists if not playlist[2]],
    )
    num_correct = sum(row.predicted_category == row.actual_category for row in rows)
    assert num_correct > 2 * sum(row.actual_category == majority_class for row in rows)


def test_category_prediction_uses_only_content_features_and_returns_all_targets(table):
    target_fields = {"fetched_at": build.at("2023-05-22"), "name": None}
    training = [
        build.listing_row(1, "T1", "jazz", name="Blue notes"),
        build.listing_row(2, "T2", "rock", name="Loud"),
        build.listing_row(3, "T3", "rock", name=None),
    ]
    targets = [
        build.listing_row(4, "by word", "pop", **target_fields, description="BLUE!"),
        build.listing_row(5, "by artist", "pop", **target_fields),
        build.listing_row(6, "blank", "pop", **target_fields),
    ]
    items = {
        "T1": build.item("t1", "a1"),
        "T2": build.item("t2", "a2"),
        "by artist": build.item(None, "a1"),
    }
    docs_df = table(
        "playlist_docs",
        [
            build.playlist_document(n, name, [items[name]])
            for n, name in enumerate(items)
        ],
    )

    def predict(listings):
        predictions_df = classification.playlist_category_prediction(
            table("playlist_listings", listings), docs_df
        )
        return {
            row.playlist_id: row.predicted_category for row in predictions_df.collect()
        }

    assert predict(training + targets) == {
        "by word": "jazz",
        "by artist": "jazz",
        "blank": "rock",
    }
    assert predict(targets) == {"by word": None, "by artist": None, "blank": None}
