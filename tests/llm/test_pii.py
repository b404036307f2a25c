"""Tests for PII detection and masking. All people, addresses and numbers are fictitious."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm import pii, queries
from starlens.llm.pii_examples import SyntheticExampleGenerator
from starlens.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from starlens.llm.skip_chain import Graph, SkipChainCRF
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    stored_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a@._-+ (é0",
    "1.2",
    "255.",
    "256",
    "4111 1111 1111 1111",
    "+49 30 123456",
    "x@y.z",
]


def find_reference_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card_number(candidate):
        weighted_digits = [
            n * (1 + i % 2) for i, n in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            13 <= len(weighted_digits) <= 19
            and sum(n - 9 * (n > 9) for n in weighted_digits) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return queries.fit_corpus_pii_tagger(spark, small_dir)


def found_in(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.spans(pa.array([text]))[0]
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


def test_long_non_matching_runs_are_scanned_in_linear_time():
    text = "@ " + "a" * 500_000 + " " + "1" * 500_000 + " 1.2.3." + "0" * 5000
    assert [kind for kind, _, _ in find_pattern_spans(text)] == ["ip"]


def test_corpus_spans_match_reference_without_false_positives(spark, medium_dir):
    expected = []
    for doc_id, text in stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(
        collect_rows(queries.personal_data_spans(spark, medium_dir))
    ) == sorted(expected)


def test_context_cue_propagates_to_distant_mentions(tagger):
    uncued_text = (
        "It was late. " * 300 + "Okafor said no. We thanked OKAFOR's team. " * 20
    )
    assert found_in(tagger, uncued_text) == []
    names = [("name", "Okafor"), ("name", "OKAFOR")] * 20
    assert found_in(tagger, f"We asked Dr. Okafor about it. {uncued_text}") == [
        names[0],
        *names,
    ]
    assert found_in(tagger, f"{uncued_text} We asked Dr. Okafor about it.") == [
        *names,
        names[0],
    ]


def test_context_cue_does_not_leak_across_documents(tagger):
    spans = tagger.spans(pa.array(["ask Dr. Okafor or Dr.", "Okafor said no"]))
    assert spans == [[("name", 8, 14)], []]


@pytest.mark.parametrize(
    ("text", "tagged"),
    [
        (
            "Yesterday Dr. Amelia Okafor met the board. Soon Okafor left, and we thanked Amelia.",
            ["Amelia Okafor", "Okafor", "Amelia"],
        ),
        (
            "Write to zofia.wrobel@example.org today.\nZofia Wrobel runs the lab. Wrobel is away.",
            ["Zofia Wrobel", "Wrobel"],
        ),
        (
            "Hi Tom, thanks for the note.\nBest regards,\nHelen Parker\n",
            ["Tom", "Helen Parker"],
        ),
        ("pay to IBAN DE00123456780000000000 soon", ["DE00123456780000000000"]),
        ("See Figure 4 and Table 2. Contact Us for Terms and Conditions.", []),
        (
            "The United Nations met in New York on Monday and sold 1200000 units in 2024.",
            [],
        ),
    ],
)
def test_tags_common_phrases_correctly(tagger, text, tagged):
    assert [
        entity for kind, entity in found_in(tagger, text) if kind in pii.TAGGED_KINDS
    ] == tagged


def test_name_from_email_does_not_leak_across_documents(tagger):
    texts = pa.array(["zofia.wrobel@example.org", "we saw Wrobel there"])
    assert tagger.spans(texts) == [[("email", 0, 24)], []]


def test_tagger_meets_held_out_precision_and_recall_thresholds(tagger, medium_dir):
    passages = (
        text[:400] for (text,) in stored_rows(medium_dir, "documents", "text")[-300:]
    )
    texts, expected = zip(
        *(
            SyntheticExampleGenerator(10_000 + n).plant(text)
            for n, text in enumerate(passages)
        )
    )
    predicted, expected = (
        {
            (n, *span)
            for n, doc_spans in enumerate(spans)
            for span in doc_spans
            if span[0] in pii.TAGGED_KINDS
        }
        for spans in (tagger.spans(pa.array(texts)), expected)
    )
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.85 * len(expected)


def test_masks_pii_and_leaves_edge_case_texts_unchanged(spark, tagger):
    pii_text = (
        "🙂 My name is Zoë Whitfield and I live at 221 Baker Street in town. Ask for (Whitfield), "
        "zoe@example.com or +4111111111111111 from 10.0.0.1. SSN: 123-45-6789."
    )
    docs = with_conflicting_columns(
        make_corpus_df(spark, "documents", enumerate([*EDGE_CASE_TEXTS, pii_text]))
    )
    masked = docs.select(pii.masked("text", tagger))
    assert "Exchange" not in get_physical_plan(masked)
    assert [text for (text,) in collect_rows(masked)] == [
        *EDGE_CASE_TEXTS,
        "🙂 My name is [NAME] and I live at [ADDRESS] in town. Ask for ([NAME]), "
        "[EMAIL] or +[CARD] from [IP]. SSN: [NUMBER].",
    ]


def test_untrained_tagger_detects_only_regex_patterns(spark):
    untrained = pii.fit_tagger(
        pii.generate_synthetic_examples(
            make_corpus_df(spark, "documents", []), 1
        ).limit(0)
    )
    assert found_in(untrained, "Dr. Okafor, a@example.com") == [
        ("email", "a@example.com")
    ]


def test_loopy_belief_propagation_approximates_exact_marginals():
    weights = np.random.default_rng(0).normal(size=(3, 6)).astype(np.float32)
    edges = [(np.arange(4), np.arange(1, 5)), (np.array([0, 0]), np.array([3, 4]))]
    crf = SkipChainCRF(weights, np.float32([0.7, 1.0]))
    beliefs, _ = crf.beliefs(Graph(np.arange(1, 6)[None], 6, edges))
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        agreement_counts = [np.sum(labels[src] == labels[dst]) for src, dst in edges]
        score = weights[labels, np.arange(1, 6)].sum() + crf.rewards @ agreement_counts
        exact[labels, np.arange(5)] += np.exp(score)
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=0.01)
