"""Byte-level BPE encoding using a tokenizer file from the `tokenizers` library."""

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starlens.errors import MissingInputError
from starlens.llm.texts import (
    strings_from_offsets,
    is_ascii_space,
    concat_lists,
    lengths_to_offsets,
    utf8_bytes,
)

TOKENIZER_DIR = "TOKENIZER_DIR"

# UTF-8 lead byte ranges covering all non-ASCII whitespace, keyed by encoded length in bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = {2: (0xC2, 0xC2), 3: (0xE1, 0xE3)}
_WORDS_PER_CALL = 512
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from a local directory, defaulting to `$TOKENIZER_DIR`.

    Only the driver needs the file. Its contents are sent to the executors.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR)
    if not folder:
        raise MissingInputError(f"Name the folder of {name}, or set {TOKENIZER_DIR}")
    return Path(folder, name).read_bytes()


class BytePairEncoder:
    """BPE encoder that tokenizes each distinct word only once and adds no special tokens.

    The ids match the library's exactly because the byte-level pre-tokenizer always splits at the
    start of a whitespace run. Other tokenizer configurations fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config.get("normalizer")
            and not any(map(_consumes_whitespace, config["added_tokens"]))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark gives a task one core, so the library must not start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length per token id: one byte per character, or UTF-8 length for added tokens."""
        token_ids = range(self._tokenizer.get_vocab_size())
        lengths = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in token_ids]
        )
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        data, offsets = utf8_bytes(texts)
        is_boundary = _whitespace_start_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_offsets(data, word_offsets).dictionary_encode()
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists(token_ids, np.searchsorted(word_offsets, offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches to amortize per-call overhead.

        Words are only joined where the pre-tokenizer will split them again.
        """
        data, offsets = utf8_bytes(words)
        is_batch_boundary = ~_whitespace_start_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        token_ids = self._encode_each(
            strings_from_offsets(data, offsets[is_batch_boundary])
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[token_ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), token_ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [encode([text])[0].ids for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )


def _consumes_whitespace(added_token: dict) -> bool:
    strips_whitespace = added_token["lstrip"] or added_token["rstrip"]
    return strips_whitespace or any(map(str.isspace, added_token["content"]))


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that are guaranteed to start a whitespace run.

    The mask has one extra entry for the end offset.
    """
    is_space = is_ascii_space(data)
    is_start = np.append(is_space, False)
    is_start[1:] &= ~is_space
    for num_bytes, (low, high) in _MULTIBYTE_SPACE_LEAD_BYTES.items():
        lead_bytes = data[: max(len(is_start) - num_bytes, 0)]
        is_start[num_bytes:] &= (lead_bytes < low) | (lead_bytes > high)
    return is_start
