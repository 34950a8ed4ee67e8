"""Data quality checks on the source tables, and a deduplicated, validated load of order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tilltune.operators.keys import latest_per_key
from tilltune.operators.reports import aggregate_checks
from tilltune.plans.marketplace.sales import PURCHASE_TIME

UNIT_KEY = ("order_id", "order_item_id")


def marketplace_source_checks(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per check with `check_name`, the checked table's `row_count`, and `failures`.

    Items are pre-aggregated by order and by product before being joined to those tables, so both
    joins are one-to-one.
    """
    return _order_checks(orders, items).union(_product_checks(items, products))


def validate_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the latest record per item key, adding its record count (`copies`) and `verdict` ('ok' if valid)."""
    order_cols = ["loaded_at", "price", "product_id", "seller_id"]
    deduped = latest_per_key(items, UNIT_KEY, order_cols, count("*").alias("copies"))
    validation_status = (
        when(col("is_known").isNull(), "no_order")
        .when(col("seller_id").isNull(), "no_seller")
        .when(col("product_id").isNull(), "no_product")
        .when(col("price").isNull() | (col("price") < 0), "no_price")
        .otherwise("ok")
    )
    known_orders = orders.select("order_id", lit(True).alias("is_known"))
    return deduped.join(known_orders, "order_id", "left").select(
        *deduped.columns, validation_status.alias("verdict")
    )


def order_items_clean_load(
    orders: DataFrame, items: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite `<out_dir>/order_items/zone=clean` and `zone=quarantine`, and return the rows of both.

    A single write produces both partitions, so items are validated once and both come from the same run.
    """
    validated = validate_order_items(orders, items)
    path = f"{out_dir}/order_items"
    output = validated.withColumn(
        "zone", when(col("verdict") == "ok", "clean").otherwise("quarantine")
    )
    output.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("zone").parquet(path)
    return orders.sparkSession.read.schema(output.schema).parquet(path).drop("zone")


def _order_checks(orders: DataFrame, items: DataFrame) -> DataFrame:
    counts_by_order = items.groupBy("order_id").agg(
        count("*").alias("items"),
        count_distinct("order_item_id").alias("units"),
        count("seller_id").alias("with_seller"),
        count_if(col("price") > 0).alias("with_price"),
    )
    order_exists = col("is_order").isNotNull()
    item_count = col("items")
    total_orders = count_if(order_exists)
    total_items = F.sum(item_count)
    return aggregate_checks(
        orders.withColumn("is_order", lit(True)).join(
            counts_by_order, "order_id", "full"
        ),
        order_without_time=(total_orders, total_orders - count(PURCHASE_TIME)),
        order_without_status=(total_orders, total_orders - count("order_status")),
        order_without_items=(total_orders, count_if(item_count.isNull())),
        item_without_order=(total_items, F.sum(when(~order_exists, item_count))),
        item_without_seller=(total_items, total_items - F.sum("with_seller")),
        item_without_price=(total_items, total_items - F.sum("with_price")),
        item_repeated_key=(total_items, total_items - F.sum("units")),
    )


def _product_checks(items: DataFrame, products: DataFrame) -> DataFrame:
    counts_by_product = items.groupBy("product_id").agg(count("*").alias("items"))
    product_exists = col("is_product").isNotNull()
    total_products = count_if(product_exists)
    num_categorized = count_if(col("product_category_name") != "")
    return aggregate_checks(
        products.withColumn("is_product", lit(True)).join(
            counts_by_product, "product_id", "full"
        ),
        item_without_product=(
            F.sum("items"),
            F.sum(when(~product_exists, col("items"))),
        ),
        product_without_category=(total_products, total_products - num_categorized),
    )
