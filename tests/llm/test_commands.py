import os
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starlens.llm import queries
from starlens.llm.commands import main
from tests.llm.corpus import (
    generate_low_quality_text,
    generate_prose,
    insert_toxic_words,
    write_corpus,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a command with paths resolved against ``tmp_path`` and return the last path."""

    def run_command(command, *paths, **options):
        flags = (f"--{name}={value}" for name, value in options.items())
        main([command, *(str(tmp_path / name) for name in paths), *flags])
        return tmp_path / paths[-1]

    return run_command


def written(path, *columns):
    rows = pq.read_table(path, columns=list(columns)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def tokenizer_file(name):
    return os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_pages_are_extracted_deduplicated_masked_and_packed(run, tmp_path):
    # The email address is fictitious.
    texts = ["write to ann@example.org today"] * 2 + ["the river rose in the night"]
    pages = [
        (n, None, f"<nav>Home</nav><article><p>{text}") for n, text in enumerate(texts)
    ]
    write_corpus(tmp_path, pages=pages)
    run("extract-text", "pages.parquet", "texts")
    run("drop-near-duplicates", "texts", "distinct")
    run("mask-personal-data", "distinct", "masked")
    tokenizer_path = tokenizer_file(queries.BYTE_PAIR_FILE)
    output_path = run("pack", "masked", tokenizer_path, "packed", capacity=64)
    [(ids, doc_ids, lengths)] = written(output_path, "ids", "doc_ids", "lengths")
    chunks = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
    decoded = Tokenizer.from_file(tokenizer_path).decode_batch(
        [ids[:-1].tolist() for ids in chunks]
    )
    assert dict(zip(doc_ids, decoded)) == {0: "write to [EMAIL] today", 2: texts[2]}


@pytest.mark.parametrize("command", ["drop-poor", "drop-toxic"])
def test_filters_train_on_labelled_subset_and_apply_to_all_documents(
    run, tmp_path, command
):
    rng = Random(0)

    def generate_rejected_text():
        is_toxic = command == "drop-toxic"
        return (
            insert_toxic_words(rng, generate_prose(rng), ["idiot"])
            if is_toxic
            else generate_low_quality_text(rng)
        )

    documents = [
        (n, generate_prose(rng) if n % 3 else generate_rejected_text())
        for n in range(120)
    ]
    labels = [(n, int(n % 3 > 0), int(n % 3 == 0)) for n in range(105)]
    write_corpus(tmp_path, documents=documents, labels=labels)
    output_path = run(
        command, "documents.parquet", "labels.parquet", "kept", threshold=0.5
    )
    assert written(output_path, "doc_id", "text") == [
        row for row in documents if row[0] % 3
    ]


def test_shards_encoded_documents_and_rejects_existing_output(run, tmp_path):
    texts = ["one two", "two one"]
    model_path = tokenizer_file(queries.SENTENCE_PIECE_FILE)
    write_corpus(tmp_path, documents=enumerate(texts))
    run("encode", "documents.parquet", model_path, "encoded")
    sharded = written(run("shard", "encoded", "shards", shards=2), "shard", "document")
    assert [shard for shard, _ in sharded] == [0, 1]
    expected = dict(
        zip(texts, SentencePieceProcessor(model_file=model_path).encode(texts))
    )
    assert {document["text"]: document["ids"] for _, document in sharded} == expected
    with pytest.raises(AnalysisException, match="already exists"):
        run("shard", "encoded", "shards")


def test_search_uses_persisted_index(run, tmp_path):
    write_corpus(tmp_path, embeddings=enumerate([[1, 0], [2, 0], [-1, 3]]))
    run("build-index", "embeddings.parquet", "index")
    output_path = run("search", "index", "embeddings.parquet", "found", count=1)
    assert written(output_path, "query_id", "vec_id", "score") == [
        (0, 1, 2),
        (1, 0, 2),
        (2, 0, -1),
    ]


def test_groups_embeddings_with_custom_threshold(run, tmp_path):
    write_corpus(tmp_path, embeddings=enumerate([[1, 0], [5, 2], [0, 1]]))
    output_path = run("group-embeddings", "embeddings.parquet", "groups", threshold=0.9)
    assert written(output_path, "vec_id", "component_id") == [(0, 0), (1, 0), (2, 2)]
