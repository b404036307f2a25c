"""Build piece tables from SentencePiece models and pre-tokenize texts into independent words."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starlens.llm.texts import (
    strings_from_offsets,
    lengths_to_offsets,
    iter_slices,
    utf8_bytes,
)

SPACE = "▁"

_INFINITE_RANK = 2**31 - 1
_SLICE_BYTES = 256 << 10
_PIECE_TYPE = pa.struct(
    {
        "id": pa.int32(),
        "score": pa.float64(),
        "rank": pa.int32(),
        "right": pa.int32(),
        "ready": pa.int32(),
        "grows_at": pa.list_(pa.int32()),
        "waits_for": pa.list_(pa.int32()),
    }
)
_PIECE_TABLE_SCHEMA = pa.schema({"text": pa.string(), "piece": _PIECE_TYPE})
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }`.
# Appending it to a serialized model overrides those two settings.
_KEEP_SPACES_PROTO = bytes([0x1A, 4, 0x18, 0, 0x20, 0])


class PieceModel:
    """A unigram or BPE model without user-defined symbols, loaded from its `.model` file's bytes."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized

    def __reduce__(self):
        return PieceModel, (self._serialized,)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def merges_pairs(self) -> bool:
        """Whether this is a BPE model. Only unigram models support n-best encoding."""
        try:
            return not self.processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True

    def piece_table(self) -> pa.Table:
        """Return a table of the pieces that can match input text."""
        scores = {
            piece: self.processor.get_score(id) for piece, id in self._ids.items()
        }
        return (merge_table if self.merges_pairs else unigram_table)(self._ids, scores)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, stripping the model's dummy prefix space."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.processor.unk_id(),
        )
        data, token_offsets = utf8_bytes(self._surfaces.take(flat_ids))
        text_offsets = token_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0))
        ]
        dummy_prefix = b" " if self.processor.normalize("a").startswith(SPACE) else b""
        texts = (
            data[start:end].tobytes().removeprefix(dummy_prefix)
            for start, end in pairwise(text_offsets)
        )
        return pa.array(texts, pa.binary())

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise texts and split between characters that are never adjacent within a piece.

        No piece spans such a boundary, so the resulting words can be encoded independently. Returns
        all words in order, and the offsets of each text's words.
        """
        words = pa.concat_arrays(
            [self._words(texts[batch]) for batch in iter_slices(texts, _SLICE_BYTES)]
        )
        return words.values.dictionary_encode(), words.offsets.to_numpy()

    def encode_word(self, word: str) -> list[int]:
        """Encode a word from `split` using the SentencePiece library."""
        return self._word_processor.encode(word)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        normalized = list(
            map(self.processor.normalize, texts.cast(pa.binary()).to_pylist())
        )
        joined = b"".join(normalized)
        offsets = lengths_to_offsets(list(map(len, normalized)))
        char_lookup, can_split = self._neighbours
        code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        char_ids = char_lookup.take(code_points, mode="clip")
        is_char_split = np.ones(len(code_points) + 1, bool)
        is_char_split[1:-1] = can_split.ravel().take(
            char_ids[:-1] * len(can_split) + char_ids[1:]
        )
        data = np.frombuffer(joined, np.uint8)
        is_byte_split = np.append(data & 0xC0 != 0x80, True)
        is_byte_split[is_byte_split] = is_char_split
        is_byte_split[offsets] = True
        word_offsets = np.flatnonzero(is_byte_split)
        words = strings_from_offsets(data, word_offsets).cast(pa.string())
        return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _KEEP_SPACES_PROTO)

    @cached_property
    def _ids(self) -> dict[str, int]:
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            id
            for id in range(len(model))
            if not any(check(id) for check in special_checks)
        )
        return {model.id_to_piece(id): id for id in normal_ids}

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self.processor

        def decode_piece(id: int) -> bytes:
            if model.is_byte(id):
                return bytes.fromhex(model.id_to_piece(id)[3:-1])
            if model.is_control(id) or model.is_unknown(id):
                return model.decode([id]).encode()
            return model.id_to_piece(id).replace(SPACE, " ").encode()

        return pa.array(map(decode_piece, range(len(model))), pa.large_binary())

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """A code point to character id lookup, and a mask of id pairs never adjacent in a piece."""
        pairs = {pair for piece in self._ids for pair in pairwise(map(ord, piece))}
        code_points, inverse = np.unique(
            np.array([*pairs], int).reshape(-1, 2), return_inverse=True
        )
        char_lookup = np.zeros(code_points.max(initial=0) + 2, np.int32)
        char_lookup[code_points] = np.arange(1, len(code_points) + 1)
        can_split = np.ones((len(code_points) + 1,) * 2, bool)
        can_split[tuple(inverse.T + 1)] = False
        return char_lookup, can_split


def unigram_table(ids: dict[str, int], scores: dict[str, float]) -> pa.Table:
    """Build the piece table for a unigram model, whose scores are log-probabilities."""
    rows = [
        {"text": text, "piece": {"id": id, "score": scores[text]}}
        for text, id in ids.items()
    ]
    return pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA)


def merge_table(ids: dict[str, int], scores: dict[str, float]) -> pa.Table:
    """Build the piece table for a BPE model, which merges the highest-scoring pair first."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted({*scores.values()}, reverse=True), 1)
    }
    ranks = {text: rank_by_score[score] for text, score in scores.items()}
    rows = [
        {
            "text": text,
            "piece": {"id": id, "score": 0.0, "rank": ranks[text], **history},
        }
        for text, id in ids.items()
        if (history := _merge_history(text, ranks))
    ]
    return pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA)


def _merge_history(text: str, ranks: dict[str, int]) -> dict | None:
    """Replay the BPE merges that build a piece, or return None if the piece is unreachable.

    Time is measured as the maximum rank merged so far. `right` is the length of the final merge's
    right symbol, and `ready` is the time that symbol is complete. The two lists are indexed by the
    length of the rightmost symbol: `grows_at` is the time it is next merged, and `waits_for` is the
    maximum rank merged while it had that length. Both are 0 for skipped lengths.
    """
    symbols = list(text)
    max_rank = 0
    suffix_ready_at = 0
    right_length = 0
    ready_at = 0
    grows_at, waits_for = ([0] * len(text) + [_INFINITE_RANK] for _ in range(2))
    while len(symbols) > 1:
        pair_ranks = [
            ranks.get(left + right, _INFINITE_RANK) for left, right in pairwise(symbols)
        ]
        if (rank := min(pair_ranks)) == _INFINITE_RANK:
            return None
        max_rank = max(max_rank, rank)
        pos = pair_ranks.index(rank)
        right_length = len(symbols[-1])
        ready_at = suffix_ready_at
        grows_at[right_length], waits_for[right_length] = max_rank, max(
            waits_for[right_length], rank
        )
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols[-1]) > right_length:
            suffix_ready_at = max_rank
    return {
        "right": right_length,
        "ready": ready_at,
        "grows_at": grows_at,
        "waits_for": waits_for,
    }
