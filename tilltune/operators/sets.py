"""Exact set similarity joins and itemset counts. Each set is one row with an array of distinct members."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tilltune.operators.joins import keyed_join
from tilltune.operators.nested import explode_pairs
from tilltune.sources.scratch import materialize

# Pairs are generated from two blocks of this size at a time, regardless of the total set size.
IDS_PER_BLOCK = 256


def count_combinations(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Return the `count` of keys for each sorted array of `members`. `member` must have low cardinality."""
    return (
        rows.filter(col(member).isNotNull())
        .groupBy(key)
        .agg(sort_array(collect_set(member)).alias("members"))
        .groupBy("members")
        .count()
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs `id_a` < `id_b` of non-empty (`id`, `members`) rows with Jaccard similarity >= `threshold`.

    Identical sets are deduplicated before comparison. Distinct sets are compared only if they share
    two of their rarest members, as any two similar sets must. This applies the prefix, length and
    position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    There are no false negatives, and even sets of only frequent members rarely collide by chance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    content_hash = unhex(sha2(to_json(sort_array("members")), 256))
    sets = materialize(
        sets.withColumns(
            {"content": content_hash, "size": array_size("members").cast("long")}
        )
    )
    distinct_sets = sets.select("content", "size", "members").dropDuplicates(
        ["content"]
    )

    intersection_size = array_size(array_intersect("members_a", "members_b")).cast(
        "long"
    )
    similar_pairs = (
        keyed_join(
            _generate_candidate_pairs(distinct_sets, threshold),
            _suffix_columns(distinct_sets, "a"),
            ["content_a"],
        )
        .transform(keyed_join, _suffix_columns(distinct_sets, "b"), ["content_b"])
        .withColumn("shared", intersection_size)
        .withColumn("united", col("size_a") + col("size_b") - col("shared"))
        .filter(_meets_min_share(col("shared"), threshold, col("united")))
        .select("content_a", "content_b", "shared", "united")
    )
    duplicate_sets = sets.groupBy("content", "size").count().filter(col("count") > 1)
    return (
        _expand_to_id_pairs(
            similar_pairs.union(
                duplicate_sets.select("content", "content", "size", "size")
            ),
            sets,
        )
        .filter((col("content_a") != col("content_b")) | (col("id_a") < col("id_b")))
        .select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            "shared",
            (col("shared") / col("united")).alias("similarity"),
        )
    )


def find_frequent_itemsets(
    sets: DataFrame, min_count: int, min_support: Fraction
) -> DataFrame:
    """Find all frequent itemsets of one to three members in non-empty (`id`, `members`) rows.

    Returns the sorted members as `a`, `b` and `c`, their `count`, and their support as a `share` of
    all rows. As in Apriori, larger itemsets are only built from frequent smaller ones. MLlib's
    FP-growth has no itemset size limit, so a few copies of one large set would take exponential time.
    """
    sets = materialize(sets)
    set_count = sets.count()
    min_support_count = max(min_count, ceil(set_count * min_support), 1)

    def count_frequent(occurrences: DataFrame, *member_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*member_cols).agg(F.sum("copies").alias("count"))
        return counts.filter(col("count") >= min_support_count)

    members = sets.select("id", explode("members").alias("a"), lit(1).alias("copies"))
    singletons = materialize(count_frequent(members, "a"))
    baskets = materialize(
        members.join(singletons, "a", "left_semi")
        .groupBy("id")
        .agg(sort_array(collect_list("a")).alias("members"))
        .groupBy("members")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    )
    pairs = materialize(count_frequent(_generate_member_pairs(baskets), "a", "b"))

    # A triple (a, b, c) can only be frequent if (a, b), (a, c) and (b, c) are all frequent pairs.
    conditional_baskets = materialize(
        _find_pairs(baskets, pairs)
        .groupBy(struct("id", "a").alias("id"), "copies")
        .agg(sort_array(collect_list("b")).alias("members"))
        .filter(array_size("members") > 1)
    )
    occurrences = (
        _find_pairs(conditional_baskets, pairs)
        .select("copies", "id.a", "a", "b")
        .toDF("copies", "a", "b", "c")
    )
    triples = count_frequent(occurrences, "a", "b", "c")
    itemsets = triples.unionByName(pairs, allowMissingColumns=True).unionByName(
        singletons, allowMissingColumns=True
    )
    return itemsets.withColumn("share", try_divide("count", lit(set_count)))


def _generate_candidate_pairs(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of distinct sets that pass the pruning filters. `content_b` is the smaller set."""
    signatures = materialize(_compute_signatures(distinct_sets, threshold))
    min_overlap = threshold / (1 + threshold)
    smaller_side = signatures.filter(
        _meets_min_share(col("most_shared"), min_overlap, 2 * col("size"))
    )
    join_conditions = [
        col("signature_a") == col("signature_b"),
        struct("size_b", "content_b") < struct("size_a", "content_a"),
        _meets_min_share(col("size_b"), threshold, col("size_a")),
        _meets_min_share(
            least("most_shared_a", "most_shared_b"),
            min_overlap,
            col("size_a") + col("size_b"),
        ),
    ]
    return (
        _suffix_columns(signatures, "a")
        .join(_suffix_columns(smaller_side, "b"), join_conditions)
        .select("content_a", "content_b")
        .distinct()
    )


def _compute_signatures(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash pairs of rare members of each set, such that similar sets share at least one signature.

    Members are hashed into k buckets (`colour`), so two of the k + 1 rarest members that two sets
    share fall in the same bucket. Only pairs within a bucket are emitted. k is a power of two that
    grows with the set, which keeps the number of pairs linear in the set size. Each set uses the
    bucket count of the smallest set it can match.
    """

    def num_buckets(size: Column) -> Column:
        min_overlap_size = call_function(
            "div", size * threshold.numerator, lit(threshold.denominator)
        )
        return F.pow(
            lit(2), greatest(length(F.bin(min_overlap_size)) - 5, lit(0))
        ).cast("long")

    size = col("size")
    members = distinct_sets.select(
        "content", "size", explode("members").alias("member")
    )
    rarity_rank = row_number().over(
        Window.partitionBy("content").orderBy("count", "member")
    )
    bucket = pmod(xxhash64("member"), num_buckets(floor(size * float(threshold))))
    # If one shared member can meet the threshold, list each member twice so it is also paired with itself.
    prefix_members = when(
        _meets_min_share(lit(1), threshold, size), concat("rare", "rare")
    ).otherwise(col("rare"))
    return (
        keyed_join(members, members.groupBy("member").count(), ["member"])
        # Maximum overlap if at most k rarer members are shared: those k, this member and all more frequent ones.
        .withColumn("most_shared", num_buckets(size) + size + 1 - rarity_rank)
        .filter(
            _meets_min_share(col("most_shared"), threshold, size) & (col("count") > 1)
        )
        .groupBy("content", "size", bucket.alias("colour"))
        .agg(collect_list(struct("most_shared", "member")).alias("rare"))
        .withColumn("rare", sort_array(prefix_members))
        .transform(explode_pairs, "rare", "commoner", "rarer")
        .withColumn("signature", xxhash64("commoner.member", "rarer.member"))
        .select("content", "size", "commoner.most_shared", "signature")
    )


def _expand_to_id_pairs(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each matched pair of content hashes into all corresponding (`id_a`, `id_b`) pairs.

    Heavily duplicated sets have a large fan-out, so their ids are split into blocks and the block
    pairs are repartitioned across all tasks before being exploded.
    """
    block = pmod(xxhash64("id"), F.ceil(col("count") / IDS_PER_BLOCK)).alias("block")
    blocks = (
        keyed_join(sets, sets.groupBy("content").count(), ["content"])
        .groupBy("content", block)
        .agg(collect_list("id").alias("ids"))
    )
    return (
        matches.join(_suffix_columns(blocks, "a"), "content_a")
        .join(_suffix_columns(blocks, "b"), "content_b")
        .transform(_repartition_for_explode, "ids_a", "ids_b")
        .withColumn("id_a", explode("ids_a"))
        .withColumn("id_b", explode("ids_b"))
    )


def _generate_member_pairs(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and pair `a` < `b` of its sorted members.

    Baskets are split into blocks, and the block pairs are repartitioned across all tasks before being exploded.
    """
    basket_size = array_size("members")
    block_size = lit(IDS_PER_BLOCK)
    blocks = [
        F.slice("members", col(f"start_{side}"), block_size).alias(f"block_{side}")
        for side in "ab"
    ]
    return (
        baskets.withColumn(
            "start_a", explode(sequence(lit(1), basket_size, block_size))
        )
        .withColumn("start_b", explode(sequence("start_a", basket_size, block_size)))
        .select("id", "copies", *blocks)
        .transform(_repartition_for_explode, "id", "block_a", "block_b")
        .withColumn("a", explode("block_a"))
        .select("id", "copies", "a", explode("block_b").alias("b"))
        .filter(col("a") < col("b"))
    )


def _find_pairs(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row for each basket and each of the given pairs (`a`, `b`) that it contains."""
    return _generate_member_pairs(baskets).join(pairs, ["a", "b"], "left_semi")


def _repartition_for_explode(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition before an explode, with an explicit partition count so AQE does not coalesce the small input."""
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *key)


def _meets_min_share(count: Column, share: Fraction, whole: Column) -> Column:
    """Check `count >= share * whole` using integer arithmetic to avoid rounding errors at the boundary."""
    return count * share.denominator >= whole * share.numerator


def _suffix_columns(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{suffix}" for name in rows.columns))
