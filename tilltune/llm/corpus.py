"""Corpus table schemas, table reader and source weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of `<name>.parquet` and cast them to their schema types."""
    columns = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(TABLES[name])
    )
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
