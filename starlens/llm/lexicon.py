"""A weighted lexicon of abusive terms, learned from labelled documents in any language.

A term is either a deobfuscated word or a stem (a word prefix followed by a space). Stems let the
lexicon generalise from a few examples to unseen inflections.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.texts import Words, map_slices
from starlens.sources.scratch import materialize

# Common English insults, included even if they appear in no training example.
SEED_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "loser",
    "losers",
    "moron",
    "morons",
    "scum",
    "scumbag",
    "stupid",
)
# Characters substituted for letters in obfuscated words.
LEET_SUBSTITUTIONS = dict(zip("013457@$!", "oieastasi"))

STEM_LENGTHS = (4, 5, 6, 7)
# Maximum number of terms collected from the examples and sent to tasks.
MAX_TERMS = 50_000

_TRIM_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*._]+\pL|^[013457]\pL{3}"
_MAX_TERM_LENGTH = 64
_MIN_SUPPORT = 3
_MIN_WEIGHT = 0.25
# The prior odds that a term is abusive, and the frequency of an abusive term in clean examples
# relative to an ordinary term.
_PRIOR_ODDS = 2e-4
_CLEAN_USAGE_RATE = 0.15
_ALL_WORDS_KEY = "all words"


class Terms:
    """The term and stems of each vocabulary entry, and whether it is obfuscated (e.g. `1d1ot`)."""

    def __init__(self, vocabulary: pa.Array):
        normalised = pc.utf8_lower(pc.utf8_trim(vocabulary, _TRIM_PUNCTUATION))
        self.disguised = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
        deobfuscated = pc.replace_substring_regex(
            normalised.filter(self.disguised), "[*._]", ""
        )
        for leet_char, letter in LEET_SUBSTITUTIONS.items():
            deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
        self.words = pc.replace_with_mask(normalised, self.disguised, deobfuscated)
        self.stems = [
            pc.utf8_replace_slice(self.words, n, 1 << 31, " ") for n in STEM_LENGTHS
        ]


class Lexicon:
    """Term weights in [0, 1]: one out-of-fold column per fold, then one fitted on all examples.

    Each fold's weights are fitted without that fold, so they score its examples the way the full
    lexicon scores unseen text. This prevents target leakage into models trained on those examples.
    """

    def __init__(self, terms: Sequence[str], weights: np.ndarray):
        self._terms = pa.array(terms, pa.large_string())
        self._weights = np.vstack([weights, np.zeros(weights.shape[1])])

    def weights(self, terms: pa.Array) -> np.ndarray:
        """Return a row of out-of-fold and full-data weights per term, with 0 for unknown terms."""
        return self._weights[pc.index_in(terms, self._terms).fill_null(-1).to_numpy()]


def fit_lexicon(
    examples_df: DataFrame, folds: int, seed_words: Sequence[str] = SEED_WORDS
) -> Lexicon:
    """Fit a lexicon, weighting each term by the confidence that it occurs only in toxic examples.

    Args:
        examples_df: A bounded sample with `text`, `label` and a `fold` less than `folds`.
    """
    num_cells = 2 * folds
    count_cols = [f"n{cell}" for cell in range(num_cells)]
    toxic_count, total_count = (
        F.expr(" + ".join(names)) for names in (count_cols[folds:], count_cols)
    )
    schema = ", ".join(["term string", *(f"{name} int" for name in count_cols)])
    texts_df = examples_df.selectExpr("text", f"label * {folds} + fold AS cell")
    counts_df = materialize(
        map_slices(texts_df, lambda batch: _count_terms(batch, count_cols), schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(toxic_count >= _MIN_SUPPORT)
    ).rows
    totals = (
        counts_df.filter(F.col("term") == _ALL_WORDS_KEY).select(count_cols).first()
        or [0] * num_cells
    )
    top_terms = (
        counts_df.orderBy(F.desc(toxic_count / (total_count + 4)), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    term_counts = np.column_stack([top_terms[name].to_numpy() for name in count_cols])
    weights = _weights(
        _out_of_fold_counts(term_counts), _out_of_fold_counts(np.array([totals]))
    )
    has_weight = weights.any(axis=1)
    return Lexicon(
        [*seed_words, *top_terms["term"].filter(has_weight).to_pylist()],
        np.vstack([np.ones((len(seed_words), folds + 1)), weights[has_weight]]),
    )


def _count_terms(
    batch: pa.RecordBatch, count_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count words per term and (label, fold) cell. Variants of a word count once per text."""
    words = Words(batch["text"])
    terms = Terms(words.vocabulary)
    text_idx, vocab_idx, _ = words.distinct
    word_ids = terms.words.dictionary_encode().indices.to_numpy()[vocab_idx]
    _, first_idx = np.unique(text_idx << 32 | word_ids, return_index=True)
    cell_idx = batch["cell"].to_numpy()[text_idx[first_idx]]
    vocab_idx = vocab_idx[first_idx]
    all_words_keys = pa.repeat(_ALL_WORDS_KEY, len(words.vocabulary))
    for term_keys in (all_words_keys, terms.words, *terms.stems):
        term_keys = term_keys.cast(pa.string()).dictionary_encode()
        counts = np.zeros((len(count_cols), len(term_keys.dictionary)), np.int32)
        np.add.at(counts, (cell_idx, term_keys.indices.to_numpy()[vocab_idx]), 1)
        yield pa.record_batch([term_keys.dictionary, *counts], ["term", *count_cols])


def _out_of_fold_counts(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return clean and toxic counts with each fold held out in turn, then over all folds."""
    return tuple(
        fold_counts.sum(axis=1, keepdims=True) - np.pad(fold_counts, [(0, 0), (0, 1)])
        for fold_counts in np.hsplit(counts, 2)
    )


def _weights(
    counts: tuple[np.ndarray, ...], totals: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return P(abusive) for each term, scaled by how far its toxic rate exceeds the base rate.

    Hundreds of rare terms in a corpus occur in three or four toxic examples by chance. The low
    prior odds filter them out, so they can't overwhelm the signal of a language with few examples.
    """
    clean_counts, toxic_counts = counts
    base_rate = (totals[1] + 1) / (sum(totals) + 2)
    toxic_usage_rate = (1 - _CLEAN_USAGE_RATE * (1 - base_rate)) / base_rate
    log_odds = (
        np.log(_PRIOR_ODDS)
        + toxic_counts * np.log(toxic_usage_rate)
        + clean_counts * np.log(_CLEAN_USAGE_RATE)
    )
    posterior = np.exp(-np.logaddexp(0, -log_odds))
    weights = (
        posterior
        * ((toxic_counts + base_rate) / (clean_counts + toxic_counts + 1) - base_rate)
        / (1 - base_rate)
    )
    return np.where(
        (weights >= _MIN_WEIGHT) & (toxic_counts >= _MIN_SUPPORT), weights, 0.0
    )
