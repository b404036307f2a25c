from random import Random

import pytest

import corpus_pipeline
from starlens.llm import queries
from starlens.llm.tables import read_table
from starlens.sources.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
    insert_toxic_words,
    write_corpus,
)

CLEAN = set(range(120))
POOR = set(range(200, 240))
TOXIC = set(range(300, 340))
COPY, PRIVATE = 400, 401


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = Random(0)
    texts = {n: generate_prose(rng, rng.randint(60, 200)) for n in sorted(CLEAN)}
    texts |= {n: generate_low_quality_text(rng) for n in sorted(POOR)}
    # The toxic words and the email address are fictitious.
    texts |= {
        n: insert_toxic_words(rng, generate_prose(rng), ["grubnik", "zarfel"])
        for n in sorted(TOXIC)
    }
    texts |= {
        COPY: texts[0].lower(),
        PRIVATE: f"{generate_prose(rng, 200)} To kim@example.com it is.",
    }
    documents = [
        *texts.items(),
        (1, texts[1]),
        (None, texts[2]),
        *enumerate(EDGE_CASE_TEXTS, 500),
    ]
    labels = [(n, int(n not in POOR), int(n in TOXIC)) for n in CLEAN | POOR | TOXIC]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_each_stage_is_applied_and_preserves_clean_documents(spark, corpus_dir):
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = docs = materialize(stage(spark, docs, corpus_dir)).rows

    def get_doc_ids(stage_name):
        return sorted(
            n
            for (n,) in collect_rows(
                stage_outputs[stage_name].filter("doc_id < 500"), "doc_id"
            )
        )

    assert get_doc_ids("quality") == sorted([*CLEAN, 1, *TOXIC, COPY, PRIVATE])
    assert get_doc_ids("toxicity") == sorted([*CLEAN, 1, COPY, PRIVATE])
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == sorted([*CLEAN, PRIVATE])
    )
    assert get_doc_ids("packing") == get_doc_ids("personal_data")
    text_dfs = [
        stage_outputs[name].select("doc_id", "text")
        for name in ("personal_data", "near_duplicates")
    ]
    [changed] = text_dfs[0].exceptAll(text_dfs[1]).collect()
    assert changed.doc_id == PRIVATE and changed.text.endswith("To [EMAIL] it is.")
    assert (
        stage_outputs["personal_data"].filter("NOT n_chars <=> length(text)").isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.quality_scores,
        queries.simhash_duplicates,
        queries.packed_sequences,
        queries.page_texts,
        queries.embedding_neighbours,
        queries.balanced_shards,
        queries.embedding_duplicates,
        queries.sentence_piece_ids,
        queries.personal_data_spans,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
