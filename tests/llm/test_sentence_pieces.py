from itertools import pairwise, product
from random import Random

import pytest

from starlens.llm import queries
from starlens.llm.byte_pairs import read_tokenizer
from starlens.llm.lattice import with_piece_ids
from starlens.llm.piece_model import PieceModel, merge_table, unigram_table
from starlens.llm.sentence_pieces import decode, encode
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import columns

WORDS = [
    "".join(letters) for size in range(1, 10) for letters in product("ab", repeat=size)
]


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_tokenizer(queries.SENTENCE_PIECE_FILE))


def tokenize_words(spark, make_table, scores):
    pieces = list(scores)
    table = make_table({piece: id for id, piece in enumerate(pieces)}, scores)
    encoded_df = with_piece_ids(columns(spark, word=WORDS), len(WORDS), table)
    assert "Python" not in get_physical_plan(encoded_df)
    return {word: [pieces[id] for id in ids] for word, ids in collect_rows(encoded_df)}


def test_unigram_tokenization_finds_highest_scoring_segmentation(spark):
    rng = Random(0)
    scores = {
        piece: -rng.uniform(1, 9) for piece in ["a", "b", *rng.sample(WORDS[2:60], 25)]
    }

    def compute_best_score(word):
        prefixes = (word[:n] for n in range(1, len(word) + 1) if word[:n] in scores)
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    actual = tokenize_words(spark, unigram_table, scores)
    for word in WORDS:
        assert "".join(actual[word]) == word
        assert sum(map(scores.get, actual[word])) == pytest.approx(
            compute_best_score(word)
        )


@pytest.mark.parametrize("seed", range(4))
def test_bpe_tokenization_matches_reference_with_tied_and_unordered_ranks(spark, seed):
    rng = Random(seed)
    pieces = [*WORDS[:5], *rng.sample(WORDS[:62], 40)]
    scores = {piece: -rng.randint(1, 12) for piece in pieces}

    def find_merge_candidates(symbols):
        pairs = enumerate(map("".join, pairwise(symbols)))
        return [(-scores[pair], pos) for pos, pair in pairs if pair in scores]

    def apply_merges(word):
        symbols = list(word)
        while find_merge_candidates(symbols):
            _, pos = min(find_merge_candidates(symbols))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols

    assert tokenize_words(spark, merge_table, scores) == {
        word: apply_merges(word) for word in WORDS
    }


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, small_dir, tmp_path, model
):
    rng = Random(1)
    piece_texts = [model.processor.decode([259, id])[1:] for id in range(259, 32_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in stored_rows(small_dir, "documents", "text")),
    ]
    texts += ["".join(rng.choices(piece_texts, k=50)) for _ in range(100)]
    texts += [f"a{char * count}b" for char in " -=*" for count in range(1, 40)]
    result_df = queries.sentence_piece_ids(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    expected = model.processor.encode([text or "" for text in texts])
    assert sorted(collect_rows(result_df)) == [
        (n, ids, len(ids), True) for n, ids in enumerate(expected)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 200])
def test_words_over_broadcast_limit_fall_back_to_join(
    spark, model, nothing_is_small, broadcast_bytes
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "another"), (None, "no id")]
    docs_df = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    encoded_df = encode(docs_df, model, broadcast_bytes=broadcast_bytes)
    assert encoded_df.columns == [*docs_df.columns, "round_trip"]
    decoded = collect_rows(encoded_df.select(decode("ids", model), "text"))
    assert all(text == (original or "") for text, original in decoded)
    expected = [
        (doc_id, model.processor.encode(text or ""), "word") for doc_id, text in rows
    ]
    assert sorted(collect_rows(encoded_df, "doc_id", "ids", "word"), key=str) == sorted(
        expected, key=str
    )


def test_encode_flags_text_that_does_not_round_trip(spark, model):
    encoded_df = encode(
        make_corpus_df(spark, "documents", [(1, "a▁b"), (2, "a b")]), model
    )
    assert get_physical_plan(encoded_df).count("on_texts(") == 1
    assert collect_rows(encoded_df, "round_trip") == [(False,), (True,)]


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_ids = model.processor.encode("word")
    df = columns(
        spark,
        ids=[
            None,
            [],
            [1, *word_ids, 2],
            [*word_ids, -1, None, 10**6],
            [*word_ids, 258],
        ],
    )
    texts = [text for (text,) in collect_rows(df.select(decode("ids", model)))]
    assert texts == ["", "", "word", "word" + " ⁇ " * 3, "word�"]
