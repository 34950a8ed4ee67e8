"""Queries that apply the corpus operators to the tables in a data directory and return compact per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from tilltune.llm.capture_index import add_capture_history, capture_index
from tilltune.llm.corpus import SOURCE_WEIGHTS, read_table
from tilltune.llm.frames import text_digest, text_or_empty
from tilltune.llm.jaccard import similarity_classes
from tilltune.llm.language_id import fit_languages, identify_languages
from tilltune.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from tilltune.llm.licenses import scan_licenses
from tilltune.llm.mixing import count_copies, assign_round_robin_weights
from tilltune.llm.piece_model import PieceModel
from tilltune.llm.quality import fit_quality, score_quality, materialize_statistics
from tilltune.llm.search import exact_top_k, quantize_vectors
from tilltune.llm.sentence_pieces import tokenize_and_verify
from tilltune.llm.sharding import assign_shards, stored_size
from tilltune.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tilltune.llm.warc import read_warc, write_warc
from tilltune.sources.scratch import materialize, resolve_output_folder


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a common licence by name, and all licences matched by name or notice."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return scanned.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        _join_distinct_labels("named.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    with_copies = count_copies(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(docs, fit_languages(docs.filter(~col("held_out"))))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, read them back and return each page's capture index entry."""
    warc_dir = f"{resolve_output_folder(spark, out_dir)}/warc"
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    captures = add_capture_history(
        capture_index(read_warc(spark, warc_dir, payloads=False))
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures.select(*record_columns, "url_key", "visit", "shard", "slot")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard >= 0.8 on five-word shingles)."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth embedding, excluding itself."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=1024
    )
    return exact_top_k(
        vectors.filter(col("id") % 100 == 0), vectors, k=10
    ).withColumnRenamed("id", "vec_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return tokenize_and_verify(
        read_table(spark, data_dir, "documents"), PieceModel.load()
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the rules and the isolation forest."""
    statistics = materialize_statistics(read_table(spark, data_dir, "documents"))
    scored = score_quality(
        statistics, fit_quality(statistics, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of sixteen shards balanced by byte size, keeping identical texts together."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(
        materialize(doc_metadata), col("digest"), col("size"), shards=16
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _join_distinct_labels(labels_column: str) -> Column:
    return array_join(sort_array(array_distinct(labels_column)), ",")
