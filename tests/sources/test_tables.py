from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.comparison import assert_rows_equal
from tilltune.plans.playlists.json_records import read_flat_listing_records
from tilltune.sources import schemas
from tilltune.sources.scratch import materialize, create_scratch_folder
from tilltune.sources.tables import scan_table


def test_catalog_table_is_cast_to_declared_schema(spark):
    spark.sql(
        "SELECT 7 AS ORDER_ID, 9.5D AS PRICE, 'x' AS NOTE"
    ).createOrReplaceTempView("warehouse_items")
    items_df = scan_table(spark, "warehouse_items", schemas.ORDER_ITEMS)
    assert items_df.dtypes == [("order_id", "string"), ("price", "decimal(18,2)")]
    assert_rows_equal(items_df, [("7", Decimal("9.50"))])


@pytest.mark.parametrize(
    "schema", [None, schemas.LISTINGS], ids=["inferred", "declared"]
)
def test_json_reader_preserves_strings_and_adds_missing_columns(
    spark, tmp_path, schema
):
    lines = [
        '{"entry_id": 1, "id": "007", "name": "", "description": " a\\r\\n\\"é\\" ", "tracks": {"total": 3}}',
        '{"entry_id": 2, "id": "007", "name": "2023-01-31", "tracks": null, "extra": [{"a": 1}]}',
    ]
    (tmp_path / "entries.jsonl").write_text("\n".join(lines), encoding="utf-8")
    assert_rows_equal(
        read_flat_listing_records(spark, str(tmp_path), schema),
        [
            (1, "007", "", ' a\r\n"é" ', None, None, 3),
            (2, "007", "2023-01-31", None, None, None, None),
        ],
    )


def test_malformed_json_record_fails_job(spark, tmp_path):
    (tmp_path / "entries.jsonl").write_text('{"entry_id": 1}\n{"entry_id": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_flat_listing_records(spark, str(tmp_path), schemas.LISTINGS).collect()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
