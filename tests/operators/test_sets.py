from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sequence, spark_partition_id

from tests.comparison import assert_rows_equal
from tilltune.operators import sets


def generate_similar_sets(rng, sizes=(1, 2, 4, 5, 5, 8, 9, 10, 15, 20, 30)):
    """Yield near-duplicates of a random set of each size, dropping up to two members and adding at most one frequent member."""
    for size in sizes:
        original = rng.sample(range(2 * max(sizes)), size)
        for _ in range(8):
            subset = rng.sample(original, max(1, size - rng.randrange(3)))
            yield sorted({*subset, *rng.sample(range(3), rng.randrange(2))})


MEMBERS = list(generate_similar_sets(Random(3)))


def create_sets_df(spark, members):
    return spark.createDataFrame(list(enumerate(members)), "id INT, members ARRAY<INT>")


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(sets, "IDS_PER_BLOCK", 2)
    sliding_windows = [
        list(range(start, start + size))
        for size in (40, 64, 80, 100, 160, 200)
        for start in range(0, 40, 4)
    ]
    members = [
        *MEMBERS,
        *generate_similar_sets(Random(4), (41, 81, 130)),
        *sliding_windows,
    ]
    overlaps = [
        (a, b, {*x} & {*y}, {*x, *y})
        for (a, x), (b, y) in combinations(enumerate(members), 2)
    ]
    expected = [
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in overlaps
        if len(intersection) >= threshold * len(union)
    ]
    assert any(similarity == float(threshold) for *_, similarity in expected)
    assert_rows_equal(
        sets.find_similar_sets(create_sets_df(spark, members), threshold), expected
    )


@pytest.mark.parametrize(
    ("min_count", "min_share"), [(7, Fraction(0)), (1, Fraction(1, 9))]
)
def test_frequent_itemsets_match_brute_force_counts_with_large_sets(
    spark, monkeypatch, min_count, min_share
):
    monkeypatch.setattr(sets, "IDS_PER_BLOCK", 12)
    members = [*MEMBERS, list(range(60)), list(range(60)), list(range(5, 55))]
    counts = Counter(
        itemset
        for basket in members
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    expected = [
        (*(*itemset, None, None)[:3], count, count / len(members))
        for itemset, count in counts.items()
        if count >= max(min_count, min_share * len(members))
    ]
    assert_rows_equal(
        sets.find_frequent_itemsets(
            create_sets_df(spark, members), min_count, min_share
        ),
        expected,
    )


def test_pair_generation_avoids_partition_skew_for_large_sets(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    members = sequence("id", col("id") + 2999).alias("members")
    baskets_df = spark.range(8, numPartitions=1).select(
        "id", members, lit(1).alias("copies")
    )
    partition_sizes = [
        row["count"]
        for row in sets._generate_member_pairs(baskets_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8 * 3000 * 2999 // 2 and max(
        partition_sizes
    ) < 0.12 * sum(partition_sizes)


def test_candidate_pairs_are_pruned_when_all_members_are_frequent(spark):
    rng = Random(5)
    sets_df = create_sets_df(spark, [rng.sample(range(60), 5) for _ in range(4000)])
    contents_df = sets_df.select(
        col("id").alias("content"), lit(5).alias("size"), "members"
    )
    assert sets._generate_candidate_pairs(contents_df, Fraction(4, 5)).count() < 20_000
