import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starlens.llm import queries
from starlens.llm.lexicon import Lexicon, fit_lexicon
from starlens.llm.quality import (
    QualityModel,
    document_statistics,
    fit_quality,
    quality_score,
)
from starlens.llm.toxicity import (
    fit_toxicity,
    toxicity_features,
    with_toxicity,
    remove_toxic,
)
from starlens.llm.training import bounded_sample, labelled_examples
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_low_quality_text,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
    insert_toxic_words,
    write_corpus,
)
from tests.tables import columns

# Invented toxic words, so no predefined word list can contain them.
TOXIC_WORDS = ("grubnik", "zarfel", "zarfelig", "blutzo")


def make_labelled_docs(spark, texts, labels):
    docs = make_corpus_df(spark, "documents", enumerate(texts))
    return docs, columns(spark, doc_id=range(len(labels)), label=labels)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = Random(1)
    labels = [int(n % 4 == 0) for n in range(240)]
    texts = [
        (
            insert_toxic_words(rng, generate_prose(rng), TOXIC_WORDS)
            if y
            else generate_prose(rng)
        )
        for y in labels
    ]
    return fit_toxicity(*make_labelled_docs(spark, texts, labels), trees=5)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.99),
        (queries.toxicity_scores, "toxic", 4, 2, 0.98),
    ],
)
def test_classifier_meets_held_out_accuracy_threshold(
    spark, large_dir, query, label, folds, fold, accuracy
):
    rows = query(spark, large_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        stored_rows(large_dir, "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    true_labels = dict(stored_rows(large_dir, "labels", "doc_id", label))
    test_set = [
        (row, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == y_true for row, y_true in test_set]) >= accuracy
    assert (
        np.mean([(row.score - y_true) ** 2 for row, y_true in test_set]) <= 1 - accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rng = Random(2)
    documents = [
        (n, generate_prose(rng) if n % 3 else generate_low_quality_text(rng))
        for n in range(60)
    ]

    def compute_scores(flipped):
        held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)]
        labels = [(n, int((n % 3 > 0) != (flipped and held_out[n]))) for n in range(60)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        return sorted(collect_rows(queries.quality_scores(spark, data_dir)))

    assert compute_scores(flipped=True) == compute_scores(flipped=False)


def test_quality_model_matches_gaussian_posterior():
    rng = np.random.default_rng(0)
    labels = np.arange(90) % 3 > 0
    features = (
        rng.normal(size=(90, 3)) @ rng.normal(size=(3, 3)) * (2 - labels[:, None])
    )

    def compute_weighted_density(class_features):
        centred = features - class_features.mean(axis=0)
        covariance = np.cov(class_features.T, bias=True)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            (len(class_features) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    positive = compute_weighted_density(features[labels])
    negative = compute_weighted_density(features[~labels])
    model = QualityModel.of(features, labels, shrinkage=0.0)
    assert model.probability(features) == pytest.approx(
        positive / (positive + negative)
    )


def test_features_are_independent_of_batching():
    texts = [
        "you idiot",
        "idiot idiot idiot",
        "you",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    lexicon = Lexicon(["idiot"], np.ones((1, 1)))

    def compute_toxicity_features(batch):
        return toxicity_features(batch, np.zeros(len(batch), int), lexicon)

    for featurize in (document_statistics, compute_toxicity_features):
        unbatched = np.vstack([featurize(pa.array([text])) for text in texts])
        assert featurize(pa.array(texts)) == pytest.approx(unbatched)


def test_quality_score_handles_edge_cases_without_shuffle(spark):
    rng = Random(3)
    labels = [int(n % 3 > 0) for n in range(90)]
    texts = [
        generate_prose(rng) if label else generate_low_quality_text(rng)
        for label in labels
    ]
    model = fit_quality(*make_labelled_docs(spark, texts, labels))
    docs = make_corpus_df(
        spark,
        "documents",
        enumerate(
            [*EDGE_CASE_TEXTS, generate_low_quality_text(rng), generate_prose(rng)]
        ),
    )
    scored = with_conflicting_columns(docs).select(quality_score("text", model))
    assert "Exchange" not in get_physical_plan(scored)
    scores = [score for (score,) in collect_rows(scored)]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-2] < 0.3 < scores[-1]


def test_detects_learned_obfuscated_and_seed_toxic_words(spark, toxicity_model):
    rng = Random(4)
    word_lists = [
        ["grubnik"],
        ["GRUBN1K!", "z.a.r.f.e.l"],
        ["zarfelung"],
        ["idiot"],
        ["flower"],
    ]
    texts = [
        insert_toxic_words(rng, generate_prose(rng), words) for words in word_lists
    ]
    scored = with_toxicity(
        make_corpus_df(spark, "documents", enumerate(texts)), toxicity_model
    )
    assert [score >= 0.3 for (score,) in collect_rows(scored, "score")] == [
        True
    ] * 4 + [False]


def test_lexicon_excludes_spuriously_correlated_terms(spark):
    rng = Random(6)
    labels = [int(n % 6 == 0) for n in range(180)]
    suffixes = {
        n: "grubnik" if n < 72 else "teapot, Teapot. TEAPOT!" for n in range(0, 90, 6)
    }
    texts = [f"{generate_prose(rng)} {suffixes.get(n, '')}" for n in range(180)]
    examples = columns(
        spark, text=texts, label=labels, fold=[n // 6 % 2 for n in range(180)]
    )
    terms = pa.array(["grubnik", "teapot"], pa.large_string())
    frequent_term_weight, rare_term_weight = fit_lexicon(examples, folds=2).weights(
        terms
    )[:, -1]
    assert frequent_term_weight > 0.8 and rare_term_weight == 0


def test_remove_toxic_preserves_edge_cases_duplicates_and_columns(
    spark, toxicity_model
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "no id")]
    docs = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    filtered = remove_toxic(docs, toxicity_model, 0.3)
    assert "Exchange" not in get_physical_plan(filtered)
    assert filtered.columns == docs.columns and collect_rows(filtered) == collect_rows(
        docs
    )


def test_single_class_models_predict_base_rate(spark):
    docs, labels = make_labelled_docs(spark, ["a b", "c d", None], [1, 1, None])
    assert set(
        collect_rows(docs.select(quality_score("text", fit_quality(docs, labels))))
    ) == {(0.75,)}
    assert set(
        collect_rows(with_toxicity(docs, fit_toxicity(docs, labels)), "score")
    ) == {(1.0,)}


def test_models_fit_on_two_examples(spark):
    docs, labels = make_labelled_docs(spark, ["a kind word", "you idiot"], [0, 1])
    scored = with_toxicity(docs, fit_toxicity(docs, labels, trees=2))
    scored = scored.select("score", quality_score("text", fit_quality(docs, labels)))
    assert np.round(collect_rows(scored)).tolist() == [[0, 0], [1, 1]]


def test_examples_exclude_duplicates_and_invalid_or_conflicting_labels(spark):
    rng = Random(5)
    text = generate_prose(rng, 300)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} More."),
        *((n, generate_prose(rng)) for n in range(3, 8)),
    ]
    labels = columns(
        spark, doc_id=[1, 2, 3, 4, 4, 5, 6, 9], label=[1, 1, 0, 0, 1, None, 7, 1]
    )
    examples = labelled_examples(make_corpus_df(spark, "documents", rows), labels)
    assert sorted(collect_rows(examples, "doc_id", "label")) == [(1, 1), (3, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 50) for n in (1, 7)
    )
    assert (
        collect_rows(single_partition) == collect_rows(multi_partition)
        and single_partition.count() == 50
    )
