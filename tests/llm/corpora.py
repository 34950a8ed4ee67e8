"""Small test corpora and helpers for building them. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilltune.llm.corpus import TABLES

SYLLABLES = {
    "aa": ("th", "er", "on", "ing", "wh", "sh", "ed", "ly"),
    "bb": ("sch", "ung", "ü", "keit", "pf", "tz", "ach", "ä"),
    "cc": ("ция", "ов", "на", "пре", "ски", "ль", "ду", "же"),
}


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 345 -- !?",
    "a\x00b \x00 a\x00 a",
    "no\u00a0break space\u0085next\x1cfile\u2028line",
    "İSTANBUL ǅ ẞ \u212a Σίσυφος",
    "🙂🙂 漢字かな \U0010ffff e\u0301",
    "  leading and trailing  \n\n",
    "x" * 70_000,
    generate_text(40_000, seed=1),
)
# (doc_id, text) rows: each edge-case text, then a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1003, "one"),
    (1003, "two"),
    (None, "one"),
    (None, None),
    (None, None),
)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "fields", "count", "a.b", *names)}
    )


def write_corpus_tables(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )
