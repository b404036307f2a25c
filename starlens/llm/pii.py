"""Detect and mask PII using patterns and a skip-chain conditional random field (CRF).

Patterns match email and IP addresses, card numbers and international phone numbers. The CRF adds
context-dependent entities: names, street addresses, and personal numbers such as passport or local
phone numbers. Similar words share a potential across the document, so that after "Dr. Okafor" a
bare "Okafor" is detected too. Tagging runs in a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.mentions import Mentions
from starlens.llm.pii_examples import SyntheticExampleGenerator, Span
from starlens.llm.pii_patterns import find_pattern_spans
from starlens.llm.skip_chain import SkipChainCRF
from starlens.llm.texts import make_text_udf
from starlens.llm.training import bounded_sample

TAGGED_KINDS = ("name", "address", "number")
# Maximum number of training examples, and maximum characters per example.
MAX_EXAMPLES = 2000
MAX_EXAMPLE_LENGTH = 10_000
# A word is tagged if its most likely entity kind has at least this probability.
CONFIDENCE_THRESHOLD = 0.6

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_PASSAGE_LENGTH = 400
# Minimum document frequency for a word to enter the vocabulary. Rarer words risk overfitting.
_COMMON_WORD_THRESHOLD = 0.01


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and its vocabulary."""

    vocabulary: pa.Array
    field: SkipChainCRF

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern spans and then its CRF spans, both ordered by kind and start."""
        spans = [list(find_pattern_spans(text)) for text in texts.to_pylist()]
        mentions = Mentions(texts)
        beliefs, _ = self.field.beliefs(mentions.graph(self.vocabulary))
        is_unmatched = ~_overlaps_span(mentions, spans)
        for kind, belief in zip(TAGGED_KINDS, beliefs[1:]):
            is_tagged = is_unmatched & (belief >= CONFIDENCE_THRESHOLD)
            continues_span = is_tagged & np.roll(is_tagged, 1) & mentions.continues
            is_start = is_tagged & ~continues_span
            is_end = is_tagged & ~np.roll(continues_span, -1)
            starts = mentions.start[is_start].tolist()
            ends = mentions.end[is_end].tolist()
            for text_index, start, end in zip(mentions.text[is_start], starts, ends):
                spans[text_index].append((kind, start, end))
        return spans


def generate_synthetic_examples(
    docs: DataFrame, count: int = MAX_EXAMPLES
) -> DataFrame:
    """Generate training examples by inserting synthetic entities into unlabelled corpus passages.

    The passages provide corpus-specific negative examples. If there are none, filler words are used.
    """
    start = f"1 + pmod(xxhash64(text), greatest(length(text) - {_PASSAGE_LENGTH}, 1))"
    passage = F.expr(f"make_valid_utf8(substring(text, {start}, {_PASSAGE_LENGTH}))")
    ids = bounded_sample(docs.select("doc_id").distinct(), "doc_id", count)
    sample = docs.join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.max(passage))
    passages = [passage or "" for _, passage in sorted(sample.collect())] or [""]
    rows = [
        (seed, *SyntheticExampleGenerator(seed).plant(passages[seed % len(passages)]))
        for seed in range(count)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "spans": _SPANS_ARROW_TYPE}
    )
    return docs.sparkSession.createDataFrame(pa.table(list(zip(*rows)), schema=schema))


def fit_tagger(annotated: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Fit a tagger on at most `max_examples` rows of `doc_id`, `text` and `spans` (`SPANS_TYPE`).

    With empty input, the tagger returns only pattern matches.
    """
    short_docs = annotated.filter(F.length("text") <= MAX_EXAMPLE_LENGTH)
    sample = bounded_sample(
        short_docs.select("doc_id", "text", "spans"), "doc_id", max_examples
    )
    sample = sample.collect()
    mentions = Mentions(pa.array([row.text for row in sample], pa.string()))
    labels = np.zeros(len(mentions.text), np.int64)
    for label, kind in enumerate(TAGGED_KINDS, 1):
        spans = [
            [span for span in row.spans or () if span.kind == kind] for row in sample
        ]
        labels[_overlaps_span(mentions, spans)] = label
    vocabulary = mentions.common_forms(
        max(2, round(_COMMON_WORD_THRESHOLD * len(sample)))
    )
    crf = SkipChainCRF.fit(mentions.graph(vocabulary), labels, 1 + len(TAGGED_KINDS))
    return Tagger(vocabulary, crf)


def personal_data(text: Column | str, tagger: Tagger) -> Column:
    """Return the `kind`, `start` and `end` of every PII span in a text, with offsets in code points.

    The end is exclusive. Spans from different patterns may overlap; the CRF only tags words outside
    them. Null or empty text has no spans, and identical texts produce identical spans.
    """
    return make_text_udf(
        lambda texts: pa.array(tagger.spans(texts), _SPANS_ARROW_TYPE), SPANS_TYPE
    )(text)


def masked(text: Column | str, tagger: Tagger) -> Column:
    """Replace each PII span in a text with a placeholder such as `[EMAIL]`.

    Overlapping spans use the first span's placeholder. Nulls and texts without PII are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), tagger.spans(texts)), pa.string()
        )

    return F.when(F.isnotnull(text), make_text_udf(mask_batch, "string")(text))


def with_masked_text(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Mask PII in the `text` column and recompute `n_chars` if that column exists."""
    docs = docs.withColumn("text", masked("text", tagger))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _overlaps_span(mentions: Mentions, spans: list[list[Span]]) -> np.ndarray:
    """Return a boolean mask of the mentions that overlap a span in the same text."""
    packed_offsets = [
        i << 32 | offset
        for i, text_spans in enumerate(spans)
        for span in text_spans
        for offset in span[1:]
    ]
    starts, ends = np.sort(np.array(packed_offsets, np.int64).reshape(-1, 2), axis=0).T
    num_started = starts.searchsorted(mentions.text << 32 | mentions.end)
    return num_started > ends.searchsorted(
        mentions.text << 32 | mentions.start, "right"
    )
