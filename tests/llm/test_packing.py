import json
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlens.llm import queries
from starlens.llm.byte_pairs import BytePairEncoder, read_tokenizer
from starlens.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_sequences,
    tokenize_and_chunk,
)
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import columns

FRAGMENTS = [*"ab1.é日 \n\t  　\x1c\x85", "  ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def encoder(definition):
    return BytePairEncoder(definition)


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_tokenizer_with_normalizer_encodes_full_text(definition, plain_ids):
    normalizer_config = {
        "normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}
    }
    encoder = BytePairEncoder(
        json.dumps(json.loads(definition) | normalizer_config).encode()
    )
    assert encoder.encode(pa.array([" two words "])).to_pylist() == [
        plain_ids("two words")
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_sequence_maximizes_fill_with_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for pattern, num_sequences in plan_sequences(Counter(lengths), 20):
        for _ in range(num_sequences):
            *others, longest = sorted(remaining.elements())
            subsets = (
                c for size in range(len(others) + 1) for c in combinations(others, size)
            )
            max_fill = max(total for c in subsets if (total := longest + sum(c)) <= 20)
            assert pattern <= remaining and sum(pattern.elements()) == max_fill
            remaining -= pattern
    assert not remaining


def test_packs_all_tokens_contiguously_with_near_optimal_sequence_count(
    spark, medium_dir, tmp_path, plain_ids
):
    texts = [*EDGE_CASE_TEXTS, " a" * 2047, " a" * 2048, *["the same again"] * 500]
    texts += [text for (text,) in stored_rows(medium_dir, "documents", "text")]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain_ids(text), 0], "<u4")
        boundaries = range((len(ids) - 1) % 2048 + 1, len(ids), 2048)
        for chunk_index, (start, chunk) in enumerate(
            zip([0, *boundaries], np.split(ids, boundaries))
        ):
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))

    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    rows = collect_rows(queries.packed_sequences(spark, data_dir))
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence, offset in sorted(rows, key=lambda row: row[-2:]):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_sequences_preserve_tokens_for_duplicate_and_null_doc_ids(
    spark, encoder, plain_ids
):
    rows = [
        (1, "one two three"),
        (1, "one two three"),
        (None, "four"),
        (2, None),
        (3, "five six"),
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    chunks_df = tokenize_and_chunk(docs, encoder, 7).selectExpr(
        "*", "'x' AS place", "'x' AS offset"
    )
    actual = []
    for row in assemble_sequences(pack_pieces(chunks_df, 7)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        actual += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(row.doc_ids, chunks)
        ]
        assert sum(row.lengths) == 7
    expected = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            columns(spark, doc_id=[1, 2, 3], piece=[0, 0, 0], length=[9, None, 8]), 8
        )
