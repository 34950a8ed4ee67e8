"""Iterative graph algorithms built on DataFrame joins and aggregations.

`edges` holds each undirected edge once, as `a` < `b`, with a `weight` for weighted algorithms.
Neighbours are aggregated, never collected, so a high-degree node is just another skewed join key.
Iterations checkpoint their state to the shared scratch directory, which truncates lineage and
survives executor loss. Each checkpoint is deleted once the next is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tilltune.operators.joins import keyed_join
from tilltune.sources.scratch import materialize, release

# PageRank iterations in one query plan reuse the edge shuffle, but longer plans increase planning time.
_STEPS_PER_PLAN = 5
# Label search radius. With two or more hops, a hub and all its neighbours merge in one iteration.
_CONTRACTION_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected component `label` of each `node` that has an edge.

    Each iteration labels every node with the lowest-hashing node in its neighbourhood, then contracts
    the graph by label. This shrinks even a long chain by a constant factor (Boegeholz et al.,
    "In-database Connected Component Analysis", 2020). `edges` is read repeatedly, so materialize it.
    """
    label_mappings: list[DataFrame] = []
    edges = edges.select("a", "b")
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            materialize(_label_by_min_neighbour(edges, seed=len(label_mappings)))
        )
        previous_edges = edges
        edges = materialize(
            _relabel_edges(edges, label_mappings[-1])
            .filter(col("a") != col("b"))
            .distinct()
        )
        if len(label_mappings) > 1:
            release(previous_edges)
    release(edges)
    return _compose_label_mappings(label_mappings)


def add_group_summary(labels: DataFrame) -> DataFrame:
    """Replace each node's `label` with the `first_member` and `size` of its group."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("first_member"), count("*").alias("size")
    )
    return keyed_join(labels, groups, ["label"]).drop("label")


def pagerank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Return each `node`'s weighted PageRank `score` after a fixed number of iterations. Scores sum to 1."""
    nodes = materialize(compute_degrees(edges))
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        symmetrize_edges(edges)
        .withColumnsRenamed({"a": "node", "b": "target"})
        .join(nodes, "node")
        .select("node", "target", (col("weight") / col("strength")).alias("chance"))
    )
    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    to_release = [nodes]
    for iteration in range(1, num_iterations + 1):
        incoming_score = F.sum(col("score") * col("chance"))
        scores = (
            keyed_join(transitions, scores, ["node"])
            .groupBy(col("target").alias("node"))
            .agg(((1 - damping) / node_count + damping * incoming_score).alias("score"))
        )
        if iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
            release(*to_release)
            to_release = [scores]
    return scores


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each `node` that has an edge to a connected community (`label`), optimizing modularity.

    Each node is first grouped with its highest-weight neighbour. Each iteration then merges pairs of
    communities that are each other's best match by modularity gain. These merges are disjoint, so
    their gains are additive and modularity only increases. Stops after an iteration that gains less
    than `min_gain`.
    """
    max_weight_neighbour = F.min(struct(-col("weight"), "b"))["b"].alias("b")
    to_release = [
        materialize(symmetrize_edges(edges).groupBy("a").agg(max_weight_neighbour))
    ]
    label_mappings = [connected_components(to_release[0])]
    total_weight = edges.agg(F.sum("weight")).first()[0]
    while total_weight:
        edges = materialize(
            _relabel_edges(edges, label_mappings[-1])
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )
        merges = _find_best_merges(edges, total_weight)
        communities = compute_degrees(edges).join(
            merges.withColumnRenamed("b", "node"), "node", "left"
        )
        label_mappings.append(
            materialize(
                communities.select("node", coalesce("a", "node").alias("label"), "gain")
            )
        )
        release(*to_release)
        to_release = [edges]
        gain = label_mappings[-1].agg(F.sum("gain")).first()[0]
        if gain is None or gain < min_gain:
            break
    release(*to_release)
    return _compose_label_mappings(label_mappings)


def follow_links(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` in the (`node`, `target`) links reachable from `start_nodes`, with its 0-based `step`.

    Assumes each node has at most one target and paths from different start nodes are disjoint. A path
    may end in a cycle. Uses pointer doubling, so a path of n steps takes log n iterations.
    """
    initial_steps = start_nodes.select("node", lit(0).cast("long").alias("step"))
    state = materialize(
        links.select("node", "target").join(initial_steps, "node", "left")
    )
    stride = 1
    while not state.filter(col("step") == stride - 1).isEmpty():
        reached_nodes = (
            state.dropna(subset=["target", "step"])
            .groupBy(col("target").alias("node"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        next_hops = state.select(
            col("node").alias("target"), col("target").alias("further")
        )
        previous_state = state
        state = materialize(
            state.join(reached_nodes, "node", "left")
            .join(next_hops, "target", "left")
            .select(
                "node",
                col("further").alias("target"),
                coalesce("step", "arrival").alias("step"),
            )
        )
        release(previous_state)
        stride *= 2
    return state.select("node", "step").dropna(subset="step")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(
        inline(directions), *(name for name in edges.columns if name not in ("a", "b"))
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each `node`'s edge count (`degree`) and total edge weight (`strength`)."""
    edges_by_node = symmetrize_edges(edges).groupBy(col("a").alias("node"))
    return edges_by_node.agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = symmetrize_edges(edges)
    hashed_nodes = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    min_hashes = directed_edges.groupBy("a").agg(
        F.min(least(*hashed_nodes)).alias("draw")
    )
    for _ in range(_CONTRACTION_HOPS - 1):
        min_hashes = (
            keyed_join(directed_edges, min_hashes, ["a"])
            .groupBy(col("b").alias("a"))
            .agg(F.min("draw").alias("draw"))
        )
    return min_hashes.select(col("a").alias("node"), col("draw.node").alias("label"))


def _find_best_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """Return community pairs that are each other's best match, with the modularity `gain` of merging them."""
    strengths = compute_degrees(edges).select("node", "strength")
    expected_weight = (
        col("strength_a").cast("double") * col("strength_b") / (2 * total_weight)
    )
    candidates = (
        edges.filter(col("a") != col("b"))
        .transform(keyed_join, strengths.toDF("a", "strength_a"), ["a"])
        .transform(keyed_join, strengths.toDF("b", "strength_b"), ["b"])
        .select(
            ((col("weight") - expected_weight) / total_weight).alias("gain"), "a", "b"
        )
        .filter(col("gain") > 0)
    )
    best_candidates = (
        candidates.withColumn("chooser", explode(array("a", "b")))
        .groupBy("chooser")
        .agg(F.max(struct("gain", "a", "b")).alias("best"))
    )
    return (
        best_candidates.groupBy("best")
        .count()
        .filter(col("count") == 2)
        .select("best.*")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, ordered so that `a` <= `b`. Unlabelled nodes keep their id."""
    for endpoint in ("a", "b"):
        labelled = edges.join(
            labels.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges = labelled.withColumn(endpoint, coalesce("label", endpoint)).drop("label")
    return edges.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _compose_label_mappings(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into final labels, starting from the smallest table.

    A label missing from the next mapping is final. A single materialized table replaces all the mappings.
    """
    if len(label_mappings) == 1:
        return label_mappings[0]
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = keyed_join(mapping, final_labels, ["label"], "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    release(*label_mappings)
    return labels
