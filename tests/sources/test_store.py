import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.stops import fail_before_publish
from tilltune.sources.store import TableStore

INITIAL_ROWS = [(1, 10), (2, 20), (None, 30), (8, 80)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key INT, value BIGINT"
    ).coalesce(1)


@pytest.fixture
def store(spark, tmp_path, rows):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.revise() as transaction:
        transaction.append("totals", rows(*INITIAL_ROWS[:3]))
        transaction.append("totals", rows(*INITIAL_ROWS[3:]))
        transaction.progress = 1
    return store


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_upsert_replaces_or_merges_rows_and_rewrites_only_affected_files(store, rows):
    files_before = set(store.current().files["totals"])
    with store.revise() as transaction:
        transaction.upsert("totals", rows((1, 11), (5, 50)), ["key"])
        transaction.upsert("totals", rows((None, 3), (6, 60)), ["key"], add_up)
        transaction.remove("totals", rows((2, 0)).select("key"))
    assert_rows_equal(
        store.read("totals"), [(1, 11), (None, 33), (5, 50), (6, 60), (8, 80)]
    )
    assert len(files_before.intersection(store.current().files["totals"])) == 1


def test_failure_before_commit_leaves_tables_and_progress_unchanged(store, rows):
    with fail_before_publish(), store.revise() as transaction:
        transaction.upsert("totals", rows((1, 0)), ["key"])
        transaction.overwrite("other", rows())
        transaction.progress = 2
    assert_rows_equal(store.read("totals"), INITIAL_ROWS)
    assert store.current().progress == 1
    with pytest.raises(KeyError, match="other"):
        store.read("other")


def test_rejects_conflicting_concurrent_commit(store, rows):
    with pytest.raises(FileExistsError), store.revise() as slow_writer:
        slow_writer.overwrite("totals", rows((1, 1)))
        with store.revise() as fast_writer:
            fast_writer.overwrite("totals", rows((2, 2)))
    assert_rows_equal(store.read("totals"), [(2, 2)])


def test_retention_deletes_only_expired_data_from_current_run(
    spark, store, rows, tmp_path
):
    earlier_run_df = store.read("totals")
    current_run_store = TableStore(spark, store.folder, kept_revisions=2)
    for value in range(4):
        previous_revision_df = current_run_store.read("totals")
        with current_run_store.revise() as transaction:
            transaction.overwrite("totals", rows((0, value)))
    assert_rows_equal(previous_revision_df, [(0, 2)])
    assert_rows_equal(earlier_run_df, INITIAL_ROWS)
    assert len(list(tmp_path.glob("a store/totals/*"))) == 4


def test_compaction_preserves_rows_and_progress_and_is_visible_to_existing_reader(
    spark, store, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    reader = TableStore(spark, store.folder)
    store.compact("totals", "key")
    assert_rows_equal(reader.read("totals"), INITIAL_ROWS)
    assert (len(reader.current().files["totals"]), reader.current().progress) == (1, 1)
