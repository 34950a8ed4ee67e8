"""Build a tokenised training mix from raw documents: filter, deduplicate, mix sources and tokenise.

Each stage takes the full output of the previous one, and all but the last preserve its schema.
Both filters are fitted on the labelled documents in the data folder, regardless of what earlier stages dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltune.llm.corpus import SOURCE_WEIGHTS, read_table
from tilltune.llm.jaccard import drop_near_duplicates
from tilltune.llm.mixing import assign_round_robin_weights, mix_sources
from tilltune.llm.piece_model import PieceModel
from tilltune.llm.quality import drop_low_quality, fit_quality, materialize_statistics
from tilltune.llm.sentence_pieces import tokenize_and_verify
from tilltune.llm.toxicity import drop_toxic, fit_toxicity
from tilltune.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the isolation forest."""
    statistics = materialize_statistics(read_table(spark, sf_dir, "documents"))
    return drop_low_quality(
        docs, fit_quality(statistics, read_table(spark, sf_dir, "labels"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row of the mix and verify that it decodes to the original text."""
    return tokenize_and_verify(docs, PieceModel.load())


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
