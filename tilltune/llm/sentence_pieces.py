"""SentencePiece encoding and decoding of a corpus, with every word segmented by the relational lattice.

Joining each occurrence of a word with its pieces would shuffle the corpus several times over. Instead,
the most frequent words are segmented once and their token ids are broadcast. Documents are then
packed into compressed blocks. Each block is shuffled along with its remaining words, which are segmented
by the same lattice in the task that assembles the block's token ids.
"""

import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, when
from pyspark.sql.types import StructType

from tilltune.functions.arrays import length
from tilltune.llm import ragged
from tilltune.llm.frames import repartition_for_compute, unnest_columns, nest_columns
from tilltune.llm.lattice import find_best_paths
from tilltune.llm.piece_model import MAX_WORD_LENGTH, PieceModel
from tilltune.llm.tasks import prepare_executors
from tilltune.llm.words import Characters, Words, iter_text_chunks
from tilltune.sources.scratch import materialize, releases_scratch

_BLOCK_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "block": pa.int32(),
        "word": pa.string(),
        "packed": pa.binary(),
    }
)
_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_COUNT = 16
_IDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class _Spellings:
    """Lookup table from word hash to token ids, sorted by hash."""

    hashes: np.ndarray
    ids: pa.ListArray

    @classmethod
    def of(cls, hashes: np.ndarray, ids: pa.ListArray) -> "_Spellings":
        order = np.argsort(hashes)
        return cls(hashes[order], ids.take(order))


def encode(
    docs: DataFrame, model: PieceModel, broadcast_words: int = 1_000_000
) -> DataFrame:
    """Add the token `ids` of each full text, matching the native SentencePiece encoder, without BOS or EOS tokens.

    `round_trip` indicates whether they `decode` back to the text. A null text gets null ids and an empty
    text gets an empty array; `round_trip` is true for both. Duplicate rows are each encoded.
    `broadcast_words` limits the broadcast size, at about 30 bytes per word, and does not affect the result.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    frequent_lookup = spark.sparkContext.broadcast(
        _encode_frequent_words(docs, model, broadcast_words)
    )
    nested = nest_columns(docs.withColumn("text", col("text").cast("string")))
    blocks = nested.mapInArrow(
        lambda batches: _pack_blocks(batches, model, frequent_lookup.value),
        "task int, block int, word string, packed binary",
    )
    # A retried task may produce different blocks. Send all its blocks to one reducer so attempts are never mixed.
    repartitioned = blocks.repartitionById(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "task"
    )
    schema = StructType(
        [*nested.schema, *StructType.fromDDL("ids array<int>, round_trip boolean")]
    )
    grouped_paths = find_best_paths(repartitioned, model).groupBy("task", "block")
    encoded = grouped_paths.applyInArrow(
        lambda block: _encode_block(block, model, frequent_lookup.value), schema
    )
    return unnest_columns(encoded, "ids", "round_trip")


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    The result matches the original text except for the model's normalisation. In particular, SentencePiece
    treats its whitespace marker U+2581 as a space.
    """
    prepare_executors(SparkSession.active())

    @arrow_udf("string")
    def decode_batch(sequences: pa.Array) -> pa.Array:
        chunks = ragged.chunk_by_size(
            sequences.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        texts = [
            pa.array(model.decode(sequences[row_slice]), pa.string())
            for row_slice in chunks
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return when(ids.isNotNull(), decode_batch(ids))


def tokenize_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `ids` and `round_trip` (whether the ids decode back to its text)."""
    encoded = encode(docs.select("doc_id", "text"), model)
    return encoded.select(
        "doc_id", length("ids").alias("n_tokens"), "ids", "round_trip"
    )


@releases_scratch
def _encode_frequent_words(
    docs: DataFrame, model: PieceModel, limit: int
) -> _Spellings:
    """Encode up to `limit` words that occur in the most blocks. Words in only one block are not worth broadcasting."""

    def count_blocks_per_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            texts
            for batch in batches
            for _, texts in iter_text_chunks(batch["text"], _BLOCK_BYTES)
        )
        unique_words = (model.split(texts).distinct()[0] for texts in blocks)
        short_words = (
            words.select(words.lengths <= MAX_WORD_LENGTH).strings()
            for words in unique_words
        )
        for word_arrays in itertools.batched(short_words, _BLOCKS_PER_COUNT):
            yield pa.record_batch(
                pa.chunked_array(word_arrays).value_counts().flatten(),
                ["word", "blocks"],
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lookup in (
            _encode_words(batch["word"], batch["path"], model) for batch in batches
        ):
            yield pa.record_batch(
                {"hash": lookup.hashes.view(np.int64), "ids": lookup.ids}
            )

    block_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_blocks_per_word, "word string, blocks long"
    )
    tier = floor(4 * log2(F.sum("blocks"))).alias("tier")
    word_tiers = materialize(
        block_counts.groupBy("word").agg(tier).filter(col("tier") > 0)
    )
    tier_sizes = sorted(word_tiers.groupBy("tier").count().collect(), reverse=True)
    cumulative_sizes = itertools.accumulate(size for _, size in tier_sizes)
    min_tier = min(
        (
            tier
            for (tier, _), total in zip(tier_sizes, cumulative_sizes, strict=True)
            if total <= limit
        ),
        default=math.inf,
    )
    words = repartition_for_compute(
        word_tiers.filter(col("tier") >= min_tier).select("word"), "word"
    )
    table = (
        find_best_paths(words, model)
        .mapInArrow(encode_batches, "hash long, ids array<int>")
        .toArrow()
    )
    ids = table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return _Spellings.of(table["hash"].to_numpy().view(np.uint64), ids)


def _encode_words(
    words: pa.Array, paths: pa.ListArray, model: PieceModel
) -> _Spellings:
    word_spans = Characters.of(words.to_pylist()).whole()
    return _Spellings.of(
        word_spans.hashes, ragged.to_list_array(*model.spell(word_spans, paths))
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], model: PieceModel, frequent_lookup: _Spellings
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row with its `packed` documents and one row per `word` that still needs segmenting."""
    partition_id = TaskContext.get().partitionId()
    block_ids = itertools.count()
    for batch in batches:
        for row_slice, texts in iter_text_chunks(
            batch["row"].field("text"), _BLOCK_BYTES
        ):
            words, _ = model.split(texts).distinct()
            rare_words = words.select(
                (ragged.find_indices(frequent_lookup.hashes, words.hashes) < 0)
                & (words.lengths <= MAX_WORD_LENGTH)
            ).strings()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=_compressed_ipc_options()
            ) as writer:
                writer.write(batch[row_slice])
            keys = [
                np.full(len(rare_words) + 1, key, np.int32)
                for key in (partition_id, next(block_ids))
            ]
            packed = pa.array(
                [sink.getvalue().to_pybytes()] + [None] * len(rare_words), pa.binary()
            )
            # Lattice edges are grouped by sorting, which is faster when the words are pre-sorted.
            sorted_words = pa.concat_arrays(
                [pa.nulls(1, pa.string()), rare_words.sort()]
            )
            yield pa.record_batch([*keys, sorted_words, packed], schema=_BLOCK_SCHEMA)


def _compressed_ipc_options() -> pa.ipc.IpcWriteOptions:
    return pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", compression_level=3), use_threads=False
    )


def _encode_block(
    block: pa.Table, model: PieceModel, frequent_lookup: _Spellings
) -> pa.Table:
    rows = pa.ipc.open_stream(
        block["packed"].drop_null()[0].as_buffer()
    ).read_next_batch()["row"]
    word_paths = block.filter(block["word"].is_valid())
    rare_lookup = _encode_words(
        word_paths["word"].combine_chunks(), word_paths["path"].combine_chunks(), model
    )
    encoded, round_trip = [], []
    for _, texts in iter_text_chunks(rows.field("text")):
        encoded.append(
            _look_up_token_ids(
                model.split(texts), [frequent_lookup, rare_lookup], model
            )
        )
        round_trip += map(operator.eq, model.decode(encoded[-1]), texts)
    masked_indices = pa.array(
        np.arange(len(rows)),
        mask=rows.field("text").is_null().to_numpy(zero_copy_only=False),
    )
    return pa.table(
        {
            "row": rows,
            "ids": pa.concat_arrays(encoded).take(masked_indices),
            "round_trip": round_trip,
        }
    )


def _look_up_token_ids(
    words: Words, lookups: Sequence[_Spellings], model: PieceModel
) -> pa.ListArray:
    """Build each text's token ids by looking up its words. The lookup tables must be disjoint."""
    unique_words, inverse = words.distinct()
    word_indices = [np.flatnonzero(unique_words.lengths > MAX_WORD_LENGTH)]
    encoded = [
        ragged.to_list_array(
            *model.spell_overlong(unique_words.select(word_indices[0]))
        )
    ]
    for lookup in lookups:
        lookup_indices = ragged.find_indices(lookup.hashes, unique_words.hashes)
        word_indices.append(np.flatnonzero(lookup_indices >= 0))
        encoded.append(lookup.ids.take(lookup_indices[lookup_indices >= 0]))
    ids, lengths = ragged.from_list_array(
        pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(word_indices))[inverse]
        )
    )
    return model.sentences(ids, ragged.lengths_to_offsets(lengths)[words.offsets])
