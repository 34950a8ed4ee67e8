"""Read and write gzip CSV tables with a header and doubled quotes, compatible with RFC 4180 readers.

Text is preserved on a round trip, except that an empty string is read back as null.
"""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tilltune.sources.files import list_names

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default here is the NUL character, which the reader would then drop next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Gzip files are not splittable, so file size determines the duration of each read task.
MAX_RECORDS_PER_FILE = 2_000_000


def scan_csv_gzip(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this module, with all columns, including partition columns, in schema order."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(path)
        .select(*schema.names)
    )


def scan_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as string columns named by its header. Fail on mismatched headers or field counts."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    return spark.read.options(multiLine=True, **_CSV_OPTIONS, **strict_options).csv(
        path
    )


def sink_csv_gzip(
    tables: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Overwrite `<out_dir>/<name>` with each table and return the tables read back from storage."""
    return _write_tables_concurrently(
        tables, out_dir, lambda df, path: _build_csv_writer(df).csv(path)
    )


def sink_csv_partitions(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    partition_col: str,
    partition_values: Collection[str],
) -> dict[str, DataFrame]:
    """Overwrite each table's `<partition_col>=<value>` partitions, keep the rest, and return the full tables.

    An existing partition that is listed in `partition_values` but receives no rows is truncated.
    """

    def overwrite_partitions(df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        existing = {
            f"{partition_col}={value}" for value in partition_values
        }.intersection(list_names(spark, path))
        previous_files = {
            partition: list_names(spark, f"{path}/{partition}")
            for partition in existing
        }
        _build_csv_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_col
        ).csv(path)
        for partition, files in previous_files.items():
            if list_names(spark, f"{path}/{partition}") == files:
                _build_csv_writer(df.drop(partition_col).limit(0)).csv(
                    f"{path}/{partition}"
                )

    return _write_tables_concurrently(tables, out_dir, overwrite_partitions)


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        compression="gzip",
        emptyValue="",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        **_CSV_OPTIONS,
    )


def _write_tables_concurrently(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    write_fn: Callable[[DataFrame, str], None],
) -> dict[str, DataFrame]:
    """Write the tables concurrently, so that small writes use the cores that large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn),
                df,
                f"{out_dir}/{name}",
            )
            for name, df in tables.items()
        ]
    for future in futures:
        future.result()
    return {
        name: scan_csv_gzip(df.sparkSession, f"{out_dir}/{name}", df.schema)
        for name, df in tables.items()
    }
