"""Track recommendations for playlists, based on the tracks in similar playlists.

Playlists are grouped by MinHash with several seeds. Two playlists fall in the same group with a
probability equal to their Jaccard similarity (Das et al., "Google News Personalization", 2007). Each
group has a chart: a ranking of all its playlists' tracks by a weight called `share`. A track's score is
the sum of its shares across a playlist's charts, and the top tracks not in the playlist are recommended.

Joining every playlist to its full charts would be quadratic in the group size, so this is only done for
small groups. Charts of large groups are scanned from the top with increasing depth until no unseen
track can reach the top k. Only the remaining candidates are then looked up in the unscanned part
(Fagin et al., 2001). The result is identical to scoring every track.

Charts are shuffled as pages: rows with parallel `tracks` and `shares` arrays. They are exploded after
the shuffle, in the task that ranks them. Shares and scores are negated so that the best sorts first.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    bool_and,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nth_value,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tilltune.functions.numbers import null_to_zero
from tilltune.operators.joins import keyed_join
from tilltune.operators.ranking import top_k_per_group
from tilltune.operators.windows import add_row_index
from tilltune.plans.playlists.documents import latest_track_sets
from tilltune.sources.scratch import materialize, releases_scratch

# These four settings only affect performance. Maximum number of playlists in a small group.
_MAX_SMALL_GROUP_SIZE = 32
# Number of tracks per page of a large group's chart.
_PAGE_SIZE = 64
# Multiplier applied to the scan depth after each pass.
_DEPTH_GROWTH_FACTOR = 8
# Target number of exploded tracks per task, so that the aggregation fits in memory.
_TRACKS_PER_TASK = 1_000_000


def playlist_track_recommendations(
    docs: DataFrame, count: int = 10, min_tracks: int = 5
) -> DataFrame:
    """Recommend `count` tracks for each playlist with at least `min_tracks`, holding out its last track.

    The held-out track is returned as `hidden_track_id` so that the hit rate can be measured.
    """
    track_count = array_size("track_ids")
    has_holdout = track_count >= min_tracks
    playlists = materialize(
        latest_track_sets(docs).select(
            "playlist_id",
            when(has_holdout, element_at("track_ids", -1)).alias("hidden_track_id"),
            F.slice("track_ids", 1, track_count - has_holdout.cast("int")).alias(
                "track_ids"
            ),
        )
    )
    targets = playlists.dropna(subset="hidden_track_id")
    recommendations = recommend_tracks(playlists, targets, count)
    return recommendations.select(
        "playlist_id", "suggestion_rank", "track_id", "hidden_track_id"
    )


@releases_scratch
def recommend_tracks(
    training: DataFrame, targets: DataFrame, count: int, groupings: int = 12
) -> DataFrame:
    """Return `count` new tracks per target playlist, each with a `suggestion_rank` and a `track_id`.

    Both inputs have a `playlist_id` and an array of distinct `track_ids`, and `targets` is a subset of
    `training`. Tracks outside a playlist's groups rank last, by popularity, so fewer rows are returned
    only if there are too few new tracks. Scores are integers, so results do not depend on summation order.
    """
    held = training.select("playlist_id", explode("track_ids").alias("track_id"))
    tracks = _index_tracks(held)
    sets = (
        keyed_join(held, tracks, ["track_id"])
        .groupBy("playlist_id")
        .agg(collect_list("track").alias("tracks"))
    )
    playlists = materialize(sets.withColumn("playlist", monotonically_increasing_id()))
    anchors = keyed_join(
        _assign_minhash_groups(held, groupings),
        tracks.toDF("anchor", "track"),
        ["anchor"],
    )
    groups = materialize(
        anchors.select(
            "playlist_id", (col("track") * groupings + col("seed")).alias("chart")
        )
    )
    groups_with_size = keyed_join(
        groups, groups.groupBy("chart").agg(F.count("*").alias("members")), ["chart"]
    )
    members = materialize(groups_with_size.join(playlists.hint("merge"), "playlist_id"))

    def keep_targets(rows: DataFrame) -> DataFrame:
        return materialize(
            rows.join(targets, "playlist_id", "left_semi").drop("playlist_id")
        )

    scores = _score_top_candidates(
        members,
        keep_targets(members.drop("tracks")),
        keep_targets(playlists),
        max(count, 1),
    )
    top_k = top_k_per_group(
        scores, ["playlist"], ["score", "track"], count, "suggestion_rank"
    )
    with_ids = keyed_join(
        top_k.join(playlists.drop("tracks"), "playlist"), tracks, ["track"]
    ).drop("playlist", "track", "score")
    return materialize(targets.drop("track_ids").join(with_ids, "playlist_id"))


def _score_top_candidates(
    members: DataFrame, targets: DataFrame, playlists: DataFrame, count: int
) -> DataFrame:
    """Compute the full `score` of each new `track` that can reach the top `count` of a target `playlist`."""
    # Skip single-playlist groups, which contribute no new tracks.
    is_small = col("members").between(2, _MAX_SMALL_GROUP_SIZE)
    is_large = col("members") > _MAX_SMALL_GROUP_SIZE
    # Use sort-merge joins: charts are far larger in memory than on disk, so broadcasting would be expensive.
    ranks = _rank_chart_tracks(members.filter(is_large)).hint("merge")
    pages = materialize(
        _collect_pages(ranks, "chart", expr(f"place DIV {_PAGE_SIZE}").alias("page"))
    ).hint("merge")
    page_counts = pages.groupBy("chart").agg(F.count("*").alias("pages"))
    # The `top_n` most popular tracks include at least `count` new ones. As fallbacks, they have a share of zero.
    # Indexes may exceed the last track's; those rank last and match no track id.
    top_n = array_size("tracks") + count
    fallback = playlists.select(
        "playlist",
        sequence(lit(0), top_n.cast("long") - 1),
        array_repeat(lit(0), top_n),
    )
    base_pages = _single_page_charts(
        members.filter(is_small), targets.filter(is_small)
    ).union(fallback)
    size = _collect_sum(
        members.filter(is_small), col("members") * array_size("tracks")
    ) + _collect_sum(playlists, top_n)

    targets = materialize(keyed_join(targets.filter(is_large), page_counts, ["chart"]))
    depth, final_dfs, cutoff_dfs = 1, [], []
    while True:
        scans = materialize(_with_scan_boundary(targets, pages, depth))
        page_keys = scans.withColumn("page", explode(sequence(lit(0), col("page") - 1)))
        top_pages = keyed_join(page_keys, pages, ["chart", "page"]).select(
            "playlist", "tracks", "shares", "next_share"
        )
        size += _collect_sum(scans, col("page") * _PAGE_SIZE) + _collect_sum(
            playlists, array_size("tracks")
        )
        combined = top_pages.unionByName(
            base_pages, allowMissingColumns=True
        ).unionByName(playlists, allowMissingColumns=True)
        cutoff_dfs.append(
            scans.dropna(subset="next_share").select(
                "playlist", "chart", lit(depth).alias("depth")
            )
        )
        candidates = materialize(
            _select_candidates(
                *_copartition([combined, scans], "playlist", size), count
            )
        )
        final_dfs.append(
            candidates.filter("is_final").withColumn(
                "depth", when(~col("is_exact"), depth)
            )
        )
        pending = candidates.filter("NOT is_final")
        if not (size := pending.count()):
            break
        base_pages = _collect_pages(
            pending.withColumnRenamed("known", "share"), "playlist"
        )
        pending_ids = materialize(pending.select("playlist").distinct())
        targets = (
            scans.dropna(subset="next_share")
            .join(pending_ids, "playlist")
            .select("playlist", "chart", "pages")
        )
        playlists = materialize(playlists.join(pending_ids, "playlist"))
        depth = depth * _DEPTH_GROWTH_FACTOR

    lookups = reduce(DataFrame.union, final_dfs).join(
        reduce(DataFrame.union, cutoff_dfs), ["playlist", "depth"], "left"
    )
    unscanned_share = when(
        col("place") >= col("depth").cast("long") * _PAGE_SIZE, col("share")
    )
    return (
        keyed_join(lookups, ranks, ["chart", "track"], "left")
        .groupBy("playlist", "track")
        .agg((first("known") + null_to_zero(F.sum(unscanned_share))).alias("score"))
    )


def _with_scan_boundary(targets: DataFrame, pages: DataFrame, depth: int) -> DataFrame:
    """Add the scan's exclusive end `page`, with its `next_track` and `next_share` (null at the end of a chart)."""
    first_entry_cols = (
        col(f"{name}s")[0].alias(f"next_{name}") for name in ("track", "share")
    )
    next_entries = pages.filter(col("page") == depth).select("chart", *first_entry_cols)
    return keyed_join(targets, next_entries, ["chart"], "left").withColumn(
        "page", least("pages", lit(depth))
    )


def _select_candidates(
    candidate_pages: DataFrame, scans: DataFrame, count: int
) -> DataFrame:
    """Aggregate each playlist's pages into partial scores (`known`) for new tracks, and prune the candidates.

    An unseen track's score is bounded by the sum of the first unscanned shares, and at that bound it
    cannot win a tie against those entries. Once `count` tracks beat the bound, the playlist `is_final`:
    only tracks that can still reach the top are kept, and `is_exact` marks those needing no further
    lookup. Other playlists keep their sums over fully scanned charts for the next pass.
    """
    bounds = scans.groupBy("playlist").agg(
        F.sum("next_share").alias("bound"), F.max("next_track").alias("tie")
    )
    # Tracks already in the playlist have null shares, which is how they are filtered out.
    partial_scores = (
        candidate_pages.select("*", posexplode("tracks").alias("index", "track"))
        .withColumn("share", get("shares", "index"))
        .groupBy("playlist", "track")
        .agg(
            F.sum("share").alias("known"),
            F.sum(when(isnull("next_share"), col("share"))).alias("finished"),
            F.sum(null_to_zero("next_share")).alias("covered"),
            bool_and(isnotnull("share")).alias("is_new"),
        )
        .filter("is_new")
    )
    rank_window = Window.partitionBy("playlist").orderBy("known", "track")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_cols = {
        f"last_{name}": nth_value(name, count).over(full_window)
        for name in ("known", "track")
    }

    def in_top_k(score: Column, track: Column) -> Column:
        return (score < col("last_known")) | (
            (score == col("last_known")) & (track <= col("last_track"))
        )

    is_final = isnull("bound") | ~in_top_k(col("bound"), col("tie"))
    max_gain = null_to_zero("bound") - col("covered")
    should_keep = when(
        is_final, in_top_k(col("known") + max_gain, col("track"))
    ).otherwise(isnotnull("finished"))
    known_score = when(is_final, col("known")).otherwise(col("finished")).alias("known")
    return (
        partial_scores.join(bounds.hint("shuffle_hash"), "playlist", "left")
        .withColumns(kth_cols)
        .filter(should_keep)
        .select(
            "playlist",
            "track",
            known_score,
            is_final.alias("is_final"),
            (max_gain == 0).alias("is_exact"),
        )
    )


@releases_scratch
def _index_tracks(held: DataFrame) -> DataFrame:
    """Map each `track_id` to an index, `track`, ordered by popularity and then id. This index breaks all ties."""
    counts = held.groupBy("track_id").agg((-F.count("*")).alias("negated_count"))
    return materialize(
        add_row_index(counts, ["negated_count", "track_id"], "track").select(
            "track_id", "track"
        )
    )


def _assign_minhash_groups(held: DataFrame, groupings: int) -> DataFrame:
    """Assign each playlist one group per `seed`, keyed by `anchor`: its shared track with the lowest hash."""
    is_shared = col("count") > 1
    hashes = (
        when(is_shared, xxhash64(lit(seed), "track_id")) for seed in range(groupings)
    )
    anchors = (min_by("track_id", track_hash) for track_hash in hashes)
    groups = [
        struct(lit(seed).alias("seed"), anchor.alias("anchor"))
        for seed, anchor in enumerate(anchors)
    ]
    return (
        keyed_join(held, held.groupBy("track_id").count(), ["track_id"])
        .groupBy("playlist_id")
        .agg(array(*groups).alias("groups"))
        .select("playlist_id", inline("groups"))
        .dropna(subset="anchor")
    )


def _compute_track_shares(members: DataFrame) -> DataFrame:
    """Compute `share` per `chart` and `track`: -sqrt(fraction of the group containing the track), scaled by 1e9."""
    entries = members.select("chart", "members", explode("tracks").alias("track"))
    weight = F.round(sqrt(F.count("*") / col("members")) * 1e9).cast("int")
    return (
        entries.groupBy("chart", "members", "track")
        .agg((-weight).alias("share"))
        .drop("members")
    )


def _single_page_charts(members: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each target playlist in a small group to that group's full chart, as a single page."""
    members, targets = _copartition(
        [members, targets], "chart", _collect_sum(members, array_size("tracks"))
    )
    charts = _collect_pages(_compute_track_shares(members), "chart")
    return charts.join(targets.hint("shuffle_hash"), "chart").select(
        "playlist", "tracks", "shares"
    )


@releases_scratch
def _rank_chart_tracks(members: DataFrame) -> DataFrame:
    """Compute track shares and their zero-based rank (`place`) in each chart, for groups of any size."""
    return materialize(
        add_row_index(
            materialize(_compute_track_shares(members)),
            ["share", "track"],
            "place",
            ["chart"],
        )
    )


def _collect_pages(shares: DataFrame, *key: Column | str) -> DataFrame:
    """Aggregate tracks and shares into one page per key, with the best track first."""
    entries = shares.groupBy(*key).agg(
        sort_array(collect_list(struct("share", "track"))).alias("entries")
    )
    return entries.withColumns(
        {"tracks": col("entries.track"), "shares": col("entries.share")}
    ).drop("entries")


def _copartition(tables: list[DataFrame], key: str, tracks: int) -> list[DataFrame]:
    """Co-partition the tables by `key`, sized for the track count, so that joining them needs no further shuffle."""
    num_partitions = max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        tracks // _TRACKS_PER_TASK,
    )
    return [df.repartition(num_partitions, key) for df in tables]


def _collect_sum(rows: DataFrame, value: Column) -> int:
    return rows.agg(null_to_zero(F.sum(value))).first()[0]
