"""Store intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tilltune.sources.files import ManagedFolder

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_MATERIALIZED_IN_CALL: ContextVar[list[DataFrame]] = ContextVar("made_in_call")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below `spark.checkpoint.dir` that lasts as long as the application."""
    return _create_managed_folder(spark, purpose).path


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if provided, otherwise create a scratch folder."""
    return output_folder or create_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it.

    Like `checkpoint()`, this avoids recomputation by truncating the lineage. It also enables column
    pruning for downstream reads and gives the planner an accurate table size for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = _create_managed_folder(spark, "step")
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _MATERIALIZED_IN_CALL.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables created by `materialize` before the application exits. No query may read them afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).discard()


def releases_scratch[**Arguments, Result](
    function: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Release the DataFrames the decorated function materialized when it exits, except its return value.

    The return value must not depend on any of the released DataFrames.
    """

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        materialized_dfs, result = [], None
        token = _MATERIALIZED_IN_CALL.set(materialized_dfs)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _MATERIALIZED_IN_CALL.reset(token)
            _MATERIALIZED_IN_CALL.get([]).extend(
                df for df in materialized_dfs if df is result
            )
            release(
                *(
                    df
                    for df in materialized_dfs
                    if df is not result and df in _MATERIALIZED_FOLDERS
                )
            )

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _shared_folder(spark), f"tilltune-{purpose}")
    folder.discard_on_exit()
    return folder


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tilltune-"))
    return sc.getCheckpointDir()
