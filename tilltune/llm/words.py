"""Vectorized tokenization and hashing of Arrow text batches, without creating a Python object per word."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tilltune.llm import ragged
from tilltune.llm.frames import text_or_empty
from tilltune.llm.tasks import prepare_executors

# Process texts in chunks of this size to bound a task's array sizes regardless of the batch size.
CHUNK_BYTES = 1 << 18

# Character class bit flags. VISIBLE covers everything except ASCII whitespace.
VISIBLE = 1
LETTER = 2
UPPER = 4
MARK = 8
DIGIT = 16
_CATEGORY_BITS = {"Lu": LETTER | UPPER, "Nd": DIGIT, "Mn": MARK, "Mc": MARK}
_CATEGORY_BITS |= dict.fromkeys(("Ll", "Lt", "Lm", "Lo"), LETTER)
# Beyond this length, some strings over two letters have colliding polynomial hashes modulo 2**64 for any base.
_POLYNOMIAL_LENGTH = 256
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Characters:
    """The code points of multiple texts in one flat array, with a newline after each text."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        """Concatenate the texts into a single code point array."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return cls(
            codes,
            ragged.lengths_to_offsets(
                np.array([len(text) + 1 for text in texts], np.int64)
            ),
        )

    @cached_property
    def classes(self) -> np.ndarray:
        """The class bitmask of each character."""
        return _char_class_table().take(self.codes)

    @cached_property
    def prefix_sums(self) -> np.ndarray:
        """Exclusive prefix sums of the code points, each weighted by the hash base power for its position."""
        sums, (powers, _) = np.zeros(len(self.codes) + 1, np.uint64), _hash_base_powers(
            len(self.codes).bit_length()
        )
        np.multiply(self.codes, powers[: len(self.codes)], out=sums[1:])
        return np.cumsum(sums, out=sums)

    def lowered(self) -> "Characters":
        """Return the lowercased texts, preserving character offsets."""
        return Characters(_lowercase_table().take(self.codes), self.offsets)

    def whole(self) -> "Words":
        """Return each text as a single word."""
        return Words(self, self.offsets[:-1], np.diff(self.offsets) - 1)

    def words(self, class_mask: int) -> "Words":
        """Tokenize the texts into maximal runs of characters matching any class in `class_mask`."""
        boundaries = np.flatnonzero(
            np.diff((self.classes & class_mask) > 0, prepend=False)
        )
        return Words(self, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2])


@dataclass(frozen=True)
class Words:
    """Word spans within a `Characters` array, in text order."""

    characters: Characters
    starts: np.ndarray
    lengths: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.characters.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word, computed from prefix sums. Long words fall back to XXH3."""
        sums, (_, inverse_powers) = self.characters.prefix_sums, _hash_base_powers(
            len(self.characters.codes).bit_length()
        )
        hashes = (
            sums.take(self.starts + self.lengths) - sums.take(self.starts)
        ) * inverse_powers.take(self.starts)
        for idx in np.flatnonzero(self.lengths > _POLYNOMIAL_LENGTH):
            hashes[idx] = xxh3_64_intdigest(
                self.characters.codes[self.starts[idx] :][: self.lengths[idx]]
            )
        return splitmix64(hashes + self.lengths.astype(np.uint64))

    def codes(self) -> np.ndarray:
        """Return the code points of all words, concatenated without separators."""
        return self.characters.codes.take(
            ragged.concat_ranges(self.starts, self.lengths)
        )

    def select(self, indexer: np.ndarray) -> "Words":
        """Select words by index array or boolean mask."""
        return Words(self.characters, self.starts[indexer], self.lengths[indexer])

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Return the first occurrence of each distinct word, and every word's index into that result."""
        inverse_indices = pa.array(self.hashes).dictionary_encode().indices.to_numpy()
        return (
            self.select(
                np.flatnonzero(
                    np.diff(np.maximum.accumulate(inverse_indices), prepend=-1)
                )
            ),
            inverse_indices,
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        codes = self.codes()
        byte_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], codes, "right")
        offsets = ragged.lengths_to_offsets(byte_widths)[
            ragged.lengths_to_offsets(self.lengths)
        ].astype(np.int32)
        data = codes.tobytes().decode("utf-32-le").encode()
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position. Trailing windows are zero-padded."""
    padded = np.concatenate((hashes, np.zeros(width - 1, np.uint64)))
    factors = splitmix64(np.arange(width)) | np.uint64(1)
    return splitmix64(
        sum(
            padded[offset : offset + len(hashes)] * factor
            for offset, factor in enumerate(factors)
        )
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and texts of each chunk, never splitting a text. Invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in ragged.chunk_by_size(
        pc.binary_length(raw).to_numpy() + 1, chunk_bytes
    ):
        yield row_slice, [
            text.decode(errors="replace") for text in raw[row_slice].to_pylist()
        ]


def map_texts(
    func: Callable[[list[str]], Mapping], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Map each row's `text` to a struct. `func` takes a chunk of texts and returns one array per struct field."""
    prepare_executors(SparkSession.active())
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def to_struct_array(columns: Mapping) -> pa.StructArray:
        arrays = [pa.array(columns[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct_type)
    def analyse_texts(texts: pa.Array) -> pa.Array:
        results = [
            to_struct_array(func(chunk))
            for _, chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    return analyse_texts(text_or_empty())


@lru_cache(maxsize=4)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return base**(i + 1) and base**-i, modulo 2**64, for each index i below 2**bits."""
    powers, inverse_powers = (
        np.full(1 << bits, pow(_HASH_BASE, exponent, 2**64), np.uint64).cumprod()
        for exponent in (1, -1)
    )
    return powers, inverse_powers * np.uint64(_HASH_BASE)


@cache
def _char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = (
        np.fromiter(
            (_CATEGORY_BITS.get(category, 0) for category in categories), np.uint8
        )
        | VISIBLE
    )
    table[list(b" \t\n\v\f\r")] = 0
    return table


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() & UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
