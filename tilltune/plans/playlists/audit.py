"""Audit the six exported playlist tables for id uniqueness and referential integrity."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from tilltune.plans.playlists.records import RECORD_SCHEMAS
from tilltune.sources.csv_tables import scan_csv_text, sink_csv_gzip
from tilltune.sources.files import list_names
from tilltune.sources.scratch import materialize, release


class Check(NamedTuple):
    """A per-crawl column constraint: a foreign key to the `parent` table, or uniqueness if there is no parent."""

    table: str
    column: str
    parent: str | None = None

    def names(self) -> list[Column]:
        """Return the literal columns that identify this check in a report."""
        check_type = "exists" if self.parent else "unique"
        labels = {
            "table_name": self.table,
            "column_name": self.column,
            "check_name": check_type,
        }
        return [lit(value).alias(name) for name, value in labels.items()]

    def copies(self) -> Column:
        """Return a value's occurrence count in the checked column."""
        return _count_column(self.table, self.column)

    def fails(self) -> Column:
        """Return whether a value violates this check. Nulls never fail."""
        violated = (
            (self.copies() > 0) & (_count_column(self.parent, "id") == 0)
            if self.parent
            else self.copies() > 1
        )
        return isnotnull("value") & violated


CHECKS = (
    Check("category_playlist_records", "id"),
    Check("playlist_records", "id"),
    Check("tracks_records", "id"),
    Check("artists_records", "id"),
    Check("category_playlist_records", "id", "playlist_records"),
    Check("playlist_track_id_records", "playlist_id", "playlist_records"),
    Check("playlist_track_id_records", "track_id", "tracks_records"),
    Check("track_artist_id_records", "track_id", "tracks_records"),
    Check("track_artist_id_records", "artist_id", "artists_records"),
)
# A value's `source` is the index of its (table, column) pair in this list.
_SOURCES = sorted({(check.table, check.column) for check in CHECKS})
_VALUES_SCHEMA = "crawl_id BIGINT, source INT, value STRING"
_PROBLEMS_SCHEMA = "table_name STRING, problem STRING, detail STRING"
_READ_ERRORS = (PySparkException, Py4JJavaError)


@dataclass
class _UnusableTableError(Exception):
    problem: str
    detail: str


def audit_tables(
    spark: SparkSession, folder: str, out_dir: str
) -> dict[str, DataFrame]:
    """Run `CHECKS` on the tables in `folder` (read-only), write three reports to `out_dir` and return them.

    - `audit_results`: `row_count`, `null_rows`, `failures` and `failing_ids` per crawl and check.
    - `failing_ids`: each failing `value` with its crawl, check and occurrence count (`copies`).
    - `table_problems`: tables that are absent, unreadable or missing a column. Checks that need them are skipped.
    """
    tables, problems = {}, []

    @contextmanager
    def capture_table_errors(name: str) -> Iterator[None]:
        try:
            yield
        except _UnusableTableError as table_error:
            problems.append((name, table_error.problem, table_error.detail))
        except _READ_ERRORS as error:
            problems.append((name, "unreadable", " ".join(str(error).splitlines()[:2])))
            tables.pop(name, None)

    for name in RECORD_SCHEMAS:
        with capture_table_errors(name):
            tables[name] = _read_checked_values(spark, folder, name)
    try:
        counts = _value_counts(spark, tables)
    except _READ_ERRORS:
        # Scan the tables individually only after a failure, to identify the corrupt ones.
        for name, values in list(tables.items()):
            with capture_table_errors(name):
                values.write.format("noop").mode("append").save()
        counts = _value_counts(spark, tables)

    checks = _runnable_checks(tables)
    reports = {
        "audit_results": _summarize_checks(counts, checks),
        "failing_ids": _failing_values(counts, checks),
        "table_problems": spark.createDataFrame(problems, _PROBLEMS_SCHEMA).coalesce(1),
    }
    written_reports = sink_csv_gzip(reports, out_dir)
    release(counts)
    return written_reports


def _read_checked_values(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and unpivot its checked columns into (`crawl_id`, `source`, `value`) rows."""
    path = f"{folder}/{name}"
    sources = {
        column: source
        for source, (table, column) in enumerate(_SOURCES)
        if table == name
    }
    if not list_names(spark, path):
        raise _UnusableTableError("absent", path)
    table = scan_csv_text(spark, path)
    if missing := [
        column for column in ("crawl_id", *sources) if column not in table.columns
    ]:
        raise _UnusableTableError("missing_column", ", ".join(missing))
    crawl_id = coalesce(
        col("crawl_id").try_cast("long"),
        raise_error("a crawl_id is no number").cast("long"),
    )
    values = (
        struct(lit(sources[column]).alias("source"), col(column).alias("value"))
        for column in sources
    )
    return table.select(crawl_id.alias("crawl_id"), *sources).select(
        "crawl_id", inline(array(*values))
    )


def _runnable_checks(tables: Mapping[str, DataFrame]) -> list[Check]:
    return [
        check
        for check in CHECKS
        if {check.table, check.parent or check.table} <= tables.keys()
    ]


def _value_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each failing `value` per crawl, with one count column per source.

    A single scan and shuffle collects the counts needed to evaluate every check on a value. Passing values
    are then set to null and summed per crawl. Original nulls get a separate row, flagged by `is_null`.
    """
    values = reduce(
        DataFrame.union,
        tables.values(),
        spark.createDataFrame([], _VALUES_SCHEMA).limit(0),
    )
    count_cols = [_count_column_name(*source) for source in _SOURCES]
    count_exprs = (
        count_if(col("source") == source).alias(name)
        for source, name in enumerate(count_cols)
    )
    any_failed = reduce(
        lambda acc, check: acc | check.fails(), _runnable_checks(tables), lit(False)
    )
    return materialize(
        values.groupBy("crawl_id", "value")
        .agg(*count_exprs)
        .groupBy(
            "crawl_id",
            isnull("value").alias("is_null"),
            when(any_failed, col("value")).alias("value"),
        )
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _failing_values(counts: DataFrame, checks: list[Check]) -> DataFrame:
    check_cols = {
        check: [check.copies().alias("copies"), check.fails().alias("fails")]
        for check in CHECKS
    }
    rows = _explode_checks(
        counts.dropna(subset="value"), ["crawl_id", "value"], check_cols, checks
    )
    return rows.filter("fails").select(
        "crawl_id", "table_name", "column_name", "check_name", "value", "copies"
    )


def _summarize_checks(counts: DataFrame, checks: list[Check]) -> DataFrame:
    def build_metrics(check: Check) -> Column:
        return struct(
            F.sum(check.copies()).alias("row_count"),
            F.sum(when(col("is_null"), check.copies()).otherwise(0)).alias("null_rows"),
            F.sum(when(check.fails(), check.copies()).otherwise(0)).alias("failures"),
            count_if(check.fails()).alias("failing_ids"),
        )

    aliases = {check: f"check_{index}" for index, check in enumerate(CHECKS)}
    metrics = counts.groupBy("crawl_id").agg(
        *(build_metrics(check).alias(name) for check, name in aliases.items())
    )
    return _explode_checks(
        metrics,
        ["crawl_id"],
        {check: [col(f"{aliases[check]}.*")] for check in CHECKS},
        checks,
    )


def _explode_checks(
    rows: DataFrame,
    id_cols: list[str],
    exprs: Mapping[Check, list[Column]],
    checks: list[Check],
) -> DataFrame:
    """Explode each row into one row per check in `checks`, with `id_cols` and that check's labels and `exprs`."""
    structs = (
        struct(*check.names(), *cols, lit(check in checks).alias("is_run"))
        for check, cols in exprs.items()
    )
    return (
        rows.select(*id_cols, inline(array(*structs))).filter("is_run").drop("is_run")
    )


def _count_column(table: str, column: str) -> Column:
    return col(_count_column_name(table, column))


def _count_column_name(table: str, column: str) -> str:
    return f"{table}_{column}"
