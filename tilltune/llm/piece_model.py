"""SentencePiece model wrapper: the piece table and character-level pre- and post-processing for the lattice."""

import itertools
import os
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tilltune.llm import ragged
from tilltune.llm.words import Characters, Words

# Maximum word length for lattice segmentation, since the fold over the lattice is quadratic in that length.
MAX_WORD_LENGTH = 256
# A move is either a merge (rank * MAX_WORD_LENGTH + position) or a step (FIRST_STEP + id * MAX_WORD_LENGTH + position).
FIRST_STEP = 1 << 40
_UNKNOWN_PENALTY = 10
_SPACE = "▁"
_PIECE_TYPE = ModelProto.SentencePiece
_PAIR_SLOTS = 1 << 22


class PieceModel:
    """A BPE or unigram model, loaded on the driver and sent to executors as serialised bytes."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._proto = ModelProto.FromString(serialized)
        trainer_spec = self._proto.trainer_spec
        has_unsupported_pieces = any(
            piece.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for piece in self._proto.pieces
        )
        if trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("only BPE and unigram models are supported")
        if has_unsupported_pieces or trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "user-defined pieces, unused pieces and white space as a suffix are not supported"
            )
        self.is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        self._ids = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(self._proto.pieces)
            if piece.type == _PIECE_TYPE.NORMAL
        }
        self._lengths = np.array([len(piece.piece) for piece in self._proto.pieces])
        self.longest_piece = max(map(len, self._ids))

    def __reduce__(self) -> tuple:
        return _parse_model, (self._serialized,)

    @staticmethod
    def load(path: str | None = None) -> "PieceModel":
        """Read a local model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
        return _parse_model(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
            ).read_bytes()
        )

    @cached_property
    def piece_table(self) -> pa.Table:
        """Table of each multi-character `piece` and its lattice `moves`, encoded for the start of a word.

        A unigram piece has one step, with a `cost` relative to encoding its characters individually. A BPE piece
        also has the merges that produce it. BPE pieces unreachable by merging never occur and are omitted.
        """
        scores = {
            piece: self._proto.pieces[piece_id].score
            for piece, piece_id in self._ids.items()
        }
        steps = {
            piece: [FIRST_STEP + piece_id * MAX_WORD_LENGTH]
            for piece, piece_id in self._ids.items()
            if len(piece) > 1
        }
        if self.is_bpe:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
            }
            ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
            moves = {
                piece: merges + step
                for piece, step in steps.items()
                if (merges := _find_bpe_merges(piece, ranks))
            }
            return pa.table({"piece": list(moves), "moves": list(moves.values())})
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        costs = [
            sum(scores.get(character, unknown_score) for character in piece)
            - scores[piece]
            for piece in steps
        ]
        return pa.table(
            {"piece": list(steps), "moves": list(steps.values()), "cost": costs}
        )

    def split(self, texts: list[str]) -> Words:
        """Normalise the texts and split them into words between characters that are never adjacent in any piece."""
        characters = Characters.of(self._normalized(texts))
        is_boundary = np.append(
            True, ~self._joinable.take(_hash_char_pairs(characters.codes))
        )
        text_ends = characters.offsets[1:] - 1
        is_boundary[characters.offsets[:-1]] = is_boundary[text_ends] = True
        starts = np.flatnonzero(is_boundary)
        lengths = np.diff(starts, append=len(is_boundary))
        separators = np.searchsorted(starts, text_ends)
        return Words(
            characters, np.delete(starts, separators), np.delete(lengths, separators)
        )

    def spell(self, words: Words, paths: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets from lattice paths, encoding uncovered characters individually."""
        code_points = words.codes()
        offsets = ragged.lengths_to_offsets(words.lengths)
        steps, step_counts = ragged.from_list_array(paths)
        piece_ids, positions = np.divmod(steps - FIRST_STEP, MAX_WORD_LENGTH)
        piece_starts = positions + np.repeat(offsets[:-1], step_counts)
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        char_token_ids, lengths = ragged.from_list_array(
            pa.array(
                map(self._spelling, unique_code_points.tolist()), pa.list_(pa.int32())
            )
        )

        token_starts = ragged.lengths_to_offsets(lengths)[inverse]
        token_counts = lengths[inverse]
        token_counts[ragged.concat_ranges(piece_starts, self._lengths[piece_ids])] = 0
        token_starts[piece_starts], token_counts[piece_starts] = (
            len(char_token_ids) + np.arange(len(piece_ids)),
            1,
        )
        ids = np.append(char_token_ids, piece_ids.astype(np.int32))[
            ragged.concat_ranges(token_starts, token_counts)
        ]
        return ids, ragged.lengths_to_offsets(token_counts)[offsets]

    def spell_overlong(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for words longer than MAX_WORD_LENGTH, using the native sequential encoder."""
        encoded = [self._verbatim.encode(word) for word in words.strings().to_pylist()]
        ids, lengths = ragged.from_list_array(pa.array(encoded, pa.list_(pa.int32())))
        return ids, ragged.lengths_to_offsets(lengths)

    def sentences(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return a list column of each text's token ids, collapsing consecutive unknown tokens into one."""
        repeated_unknowns = (
            np.flatnonzero(
                (ids[1:] == self._proto.trainer_spec.unk_id) & (ids[1:] == ids[:-1])
            )
            + 1
        )
        repeated_unknowns = np.setdiff1d(repeated_unknowns, offsets)
        return ragged.to_list_array(
            np.delete(ids, repeated_unknowns),
            offsets - np.searchsorted(repeated_unknowns, offsets),
        )

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)),
            ids,
            self._proto.trainer_spec.unk_id,
        )
        offsets = ragged.lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            ragged.to_list_array(self._surfaces.take(ids), offsets), b""
        )
        prefix = " " if self._proto.normalizer_spec.add_dummy_prefix else ""
        return [
            text.decode(errors="replace").removeprefix(prefix)
            for text in joined.to_pylist()
        ]

    def _normalized(self, texts: list[str]) -> list[str]:
        spec = self._proto.normalizer_spec
        if (
            spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not spec.escape_whitespaces
        ):
            return [self._processor.normalize(text) for text in texts]
        prefix = _SPACE if spec.add_dummy_prefix else ""
        return [text and prefix + text.replace(" ", _SPACE) for text in texts]

    def _spelling(self, code_point: int) -> list[int]:
        if chr(code_point) in self._ids:
            return [self._ids[chr(code_point)]]
        if self._proto.trainer_spec.byte_fallback:
            return [
                self._processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in chr(code_point).encode()
            ]
        return [self._proto.trainer_spec.unk_id]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        """An encoder for text that is already normalised."""
        proto = ModelProto.FromString(self._serialized)
        spec = proto.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Hash-indexed mask of character pairs that are adjacent in some piece. A collision only skips a split."""
        pieces = Characters.of(list(self._ids))
        joinable = np.zeros(_PAIR_SLOTS, bool)
        joinable[
            _hash_char_pairs(pieces.codes)[
                ragged.concat_ranges(pieces.offsets[:-1], np.diff(pieces.offsets) - 2)
            ]
        ] = True
        return joinable

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(piece: ModelProto.SentencePiece) -> bytes:
            if piece.type == _PIECE_TYPE.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            special_surfaces = {
                _PIECE_TYPE.CONTROL: "",
                _PIECE_TYPE.UNKNOWN: self._proto.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.replace(_SPACE, " ")
            ).encode()

        return pa.array(
            [decode_piece(piece) for piece in self._proto.pieces], pa.binary()
        )


@cache
def _parse_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(10_007) + code_points[1:]) & np.uint32(
        _PAIR_SLOTS - 1
    )


def _find_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the BPE merges that build `piece` from its characters, or an empty list if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        spans = zip(boundaries, itertools.islice(boundaries, 2, None), strict=False)
        candidates = [
            (ranks[piece[start:end]], start)
            for start, end in spans
            if piece[start:end] in ranks
        ]
        if not candidates:
            return []
        rank, start = min(candidates)
        merges.append(rank * MAX_WORD_LENGTH + start)
        del boundaries[boundaries.index(start) + 1]
    return merges
