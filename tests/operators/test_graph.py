from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.comparison import assert_rows_equal
from tests.networks import reference_components, compute_modularity
from tilltune.operators import graph

RANDOM = Random(5)
CHAIN_EDGES = list(pairwise(range(1000, 1400)))
STAR_EDGES = [(2000, leaf) for leaf in range(2001, 2200)]
RANDOM_EDGES = RANDOM.sample(list(combinations(range(80), 2)), 50)


def create_edges_df(spark, weights):
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "a INT, b INT, weight LONG",
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    edges = dict.fromkeys(CHAIN_EDGES + STAR_EDGES + RANDOM_EDGES, 1)
    component_ids = reference_components(edges)
    sizes = Counter(component_ids.values())
    actual_df = graph.add_group_summary(
        graph.connected_components(create_edges_df(spark, edges))
    )
    assert_rows_equal(
        actual_df,
        [
            (node, component_ids[node], sizes[component_ids[node]])
            for node in component_ids
        ],
    )


def test_pagerank_matches_reference_power_iteration(spark):
    weights = {edge: RANDOM.randint(1, 5) for edge in RANDOM_EDGES + STAR_EDGES}
    directed_edges = [
        (*endpoints, weight)
        for (a, b), weight in weights.items()
        for endpoints in ((a, b), (b, a))
    ]
    strength = Counter()
    for source, _, weight in directed_edges:
        strength[source] += weight
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(strength, 0.1 / len(strength))
        for source, target, weight in directed_edges:
            scores[target] += 0.9 * previous_scores[source] * weight / strength[source]
    assert sum(scores.values()) == pytest.approx(1)
    assert_rows_equal(
        graph.pagerank(create_edges_df(spark, weights), 7, 0.9), scores.items()
    )


def test_detect_communities_merges_high_weight_pairs_into_planted_communities(spark):
    communities = [range(start, start + 8) for start in (0, 10, 20, 30)]
    weights = {
        edge: 2 for community in communities for edge in combinations(community, 2)
    }
    weights |= {
        (node, node + 1): 3 for community in communities for node in community[::2]
    }
    weights |= {(7, 10): 1, (17, 20): 1, (27, 30): 1}
    actual_df = graph.add_group_summary(
        graph.detect_communities(create_edges_df(spark, weights))
    ).select("node", "first_member")
    expected_labels = {
        node: community[0] for community in communities for node in community
    }
    assert dict(actual_df.collect()) == expected_labels
    assert compute_modularity(weights, expected_labels) > 0.7


def test_follow_links_terminates_on_dangling_links_and_cycles(spark):
    chain = RANDOM.sample(range(100), 70)
    cyclic_chain = list(range(200, 233))
    links = [
        *pairwise([*chain, 999]),
        *pairwise([*cyclic_chain, 210]),
        (300, chain[5]),
        (400, 400),
        (500, None),
    ]
    start_nodes_df = spark.createDataFrame(
        [(chain[0],), (200,), (400,), (500,), (777,)], "node INT"
    )
    steps_df = graph.follow_links(
        spark.createDataFrame(links, "node INT, target INT"), start_nodes_df
    )
    assert_rows_equal(
        steps_df.select("step", "node"),
        [*enumerate(chain), *enumerate(cyclic_chain), (0, 400), (0, 500)],
    )
