"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, when, xxhash64

from tests.comparison import assert_matches_sql, assert_rows_equal
from tilltune.operators.joins import keyed_join
from tilltune.plain_sql import plain_sql
from tilltune.plans.crawls.etl import playlist_etl
from tilltune.plans.marketplace import sales
from tilltune.plans.playlists.documents import flatten_documents
from tilltune.plans.playlists.records import artists_records, union_record_tables
from tilltune.registry import QUERIES
from tilltune.sources.schemas import TABLES
from tilltune.sources.tables import DataFolder, scan_table, write_bucketed


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(query):
        (
            QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def large_tables(configure):
    """Simulate large tables by disabling auto-broadcast and lowering skew thresholds, without forcing skew handling."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def skewed_key(remainder):
    return when(col("id") % 3 == remainder, 0).otherwise(col("id")).cast("string")


@pytest.mark.parametrize("name", ["active_sellers_report", "gmv_growth_report"])
def test_year_and_status_filters_are_pushed_down_to_parquet(plan_of, name):
    plan = plan_of(name)
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01T00:00)" in plan
    assert "LessThan(order_purchase_timestamp,2018-01-01T00:00)" in plan
    assert "EqualTo(order_status,delivered)" in plan
    assert "loaded_at" not in plan


@pytest.mark.parametrize(
    "name",
    [
        *(
            "active_sellers_report",
            "gmv_growth_report",
            "gmv_growth_all_weeks",
            "gmv_restatement",
        ),
        *(
            "rolling_active_sellers",
            "seller_cohort_retention",
            "top_sellers_per_category",
        ),
        *("join_top_k", "cumulative_gmv"),
    ],
)
def test_reports_scan_items_once_without_forcing_broadcast(plan_of, large_tables, name):
    plan = plan_of(name)
    assert plan.count("order_items.parquet") == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name",
    ["seller_activation_times", "top_sellers_per_category", "top_tracks_per_category"],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "artist_reach",
        "playlist_profiles",
        "top_tracks_per_category",
        "track_popularity_history",
    ],
)
def test_unused_item_fields_are_pruned(plan_of, name):
    assert not re.search(r"ReadSchema: .*(uri|added_at|album_type):", plan_of(name))


def test_filters_do_not_reparse_json_bodies(plan_of):
    from_json_lines = [
        line for line in plan_of("filter_has_next").splitlines() if "from_json" in line
    ]
    assert len(from_json_lines) == 1 and "Generate" in from_json_lines[0]


def test_bucketed_tables_are_aggregated_and_joined_without_shuffle(
    spark, awkward_dir, plan_of, large_tables
):
    table_names = ("shop_orders", "order_items")
    for name in table_names:
        write_bucketed(
            DataFolder(spark, awkward_dir).table(name),
            f"bucketed_{name}",
            "order_id",
            4,
        )
    result_df = sales.seller_orders(
        *(scan_table(spark, f"bucketed_{name}", TABLES[name]) for name in table_names)
    )
    assert "Exchange" not in plan_of(result_df)
    assert_rows_equal(result_df, QUERIES["seller_orders"](spark, awkward_dir).collect())


def test_skew_join_splits_hot_order_and_product_keys(spark, plan_of, large_tables):
    ids_df = spark.range(9000, numPartitions=4)
    key = col("id").cast("string")
    orders_df = ids_df.select(
        key.alias("order_id"),
        expr("TIMESTAMP_NTZ '2017-06-01'").alias("order_purchase_timestamp"),
        lit("delivered").alias("order_status"),
    )
    items_df = ids_df.select(
        skewed_key(0).alias("order_id"),
        skewed_key(1).alias("product_id"),
        md5(key).alias("seller_id"),
    )
    products_df = ids_df.select(
        key.alias("product_id"), key.alias("product_category_name")
    )
    joined_df = sales.category_sales(orders_df, items_df, products_df)
    assert len(joined_df.collect()) == 9000
    assert plan_of(joined_df).count("skew=true") == 2


def test_skew_join_splits_hot_key_between_aggregations(spark, plan_of, large_tables):
    df = spark.range(9000, numPartitions=4).select(
        skewed_key(0).alias("key"), xxhash64("id").alias("value")
    )
    joined_df = (
        keyed_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .agg(F.max("value"))
    )
    assert len(joined_df.collect()) == 6001
    assert "skew=true" in plan_of(joined_df)


def get_shuffle_schemas(df):
    """Return the schema of each shuffle exchange in the DataFrame's physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        schemas += [node.schema().catalogString()] * (node.nodeName() == "Exchange")
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return schemas


def test_playlist_etl_shuffles_items_once_and_never_response_bodies(
    spark, awkward_dir, tmp_path, large_tables, monkeypatch
):
    data = DataFolder(spark, awkward_dir)
    shuffle_schemas = []

    def instrument_write(write):
        def record_and_write(writer, path):
            shuffle_schemas.extend(get_shuffle_schemas(writer._df))
            write(writer, path)

        return record_and_write

    for method in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, method, instrument_write(getattr(DataFrameWriter, method))
        )
    monkeypatch.setattr("tilltune.plans.crawls.etl.BROADCAST_CRAWLS", 0)
    tables = playlist_etl(data.crawl_runs, data.responses, str(tmp_path))
    assert [
        sum(f"{column}:" in schema for schema in shuffle_schemas)
        for column in ("body", "items")
    ] == [0, 1]
    assert_matches_sql(
        union_record_tables(tables), plain_sql(QUERIES["playlist_etl"]), awkward_dir
    )


def test_artist_credits_are_reduced_before_shuffle(spark, awkward_dir, large_tables):
    artists_df = artists_records(
        flatten_documents(DataFolder(spark, awkward_dir).documents), order=["doc_id"]
    )
    assert not any("array<" in schema for schema in get_shuffle_schemas(artists_df))
