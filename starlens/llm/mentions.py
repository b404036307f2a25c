"""Candidate PII mentions in text, represented as the nodes of a skip-chain graph.

A word is a node if it starts with an uppercase letter or contains a digit. All other words are
treated as non-PII and serve as context. Chain edges connect adjacent nodes. Skip edges connect each
node to the first matching node in the same text, at any distance. Matching ignores case,
punctuation and possessive suffixes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlens.llm.skip_chain import Graph
from starlens.llm.texts import Words, utf8_bytes

# Common given names, which share one feature.
GIVEN_NAMES = """Ahmed Alice Anna Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily
    Emma Fatima George Hans James Jane Jennifer John José Juan Julia Klaus Laura Linda Luis Maria
    Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia
    Susan Thomas William""".split()

_LEADING_PUNCTUATION = "\"'([{<«‘“¿¡"
_TRAILING_PUNCTUATION = "\"')]}>»’”.,;:!?"
_POSSESSIVES = ("'s", "’s")
_EMAIL_NAME_PATTERN = r"^(?P<given>\pL{2,})[._-](?P<family>\pL{2,})0*@"
_ENDINGS = (".", ",", ":", ";", "!", "?", ")")
_NUM_ENDING_KINDS = len(_ENDINGS) + 2
# Word shapes. A number's shape is `_NUMBER` plus its digit count, capped at `_DIGIT_COUNT_CAP`.
_NO_WORD, _PLAIN, _CAPITALISED, _INITIAL, _CAPITALS, _CODE, _NUMBER = range(7)
_DIGIT_COUNT_CAP = 13
_NUM_SHAPES = _NUMBER + _DIGIT_COUNT_CAP + 1


class Mentions:
    """The candidate mentions (graph nodes) in a batch of texts.

    Attributes:
        text: The index of the text containing each node.
        start, end: The node's code point offsets in that text, excluding surrounding punctuation.
        continues: Whether the node directly follows the previous node in the same phrase.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        left_trimmed = pc.utf8_ltrim(words.vocabulary, _LEADING_PUNCTUATION)
        trimmed = pc.utf8_rtrim(left_trimmed, _TRAILING_PUNCTUATION)
        is_possessive = pc.or_(
            *(pc.ends_with(trimmed, suffix) for suffix in _POSSESSIVES)
        )
        base_words = pc.utf8_slice_codeunits(trimmed.filter(is_possessive), 0, -2)
        trimmed = pc.replace_with_mask(trimmed, is_possessive, base_words)
        self._shapes, self._forms, match_keys = _extract_word_features(trimmed)
        self._similar = words.text << 32 | words.each(
            match_keys.dictionary_encode().indices
        )
        self._plain = words.each(self._shapes == _PLAIN)
        self._nodes = nodes = np.flatnonzero(~self._plain)
        self.text = words.text[nodes]
        vocab_idx = words.index[nodes]

        data, offsets = utf8_bytes(texts)
        byte_starts = offsets[words.text] + words.start
        self._endings = _endings(
            data, byte_starts + words.each(pc.binary_length(words.vocabulary))
        )
        continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
        num_before_word, num_before_text = continuation_idx.searchsorted(
            [byte_starts[nodes], offsets[self.text]]
        )
        prefix_lengths = pc.subtract(
            pc.utf8_length(words.vocabulary), pc.utf8_length(left_trimmed)
        ).to_numpy()
        lengths = pc.utf8_length(trimmed).to_numpy()[vocab_idx]
        self.start = (
            words.start[nodes]
            - (num_before_word - num_before_text)
            + prefix_lengths[vocab_idx]
        )
        self.end = self.start + lengths
        is_adjacent = np.diff(self.text << 32 | nodes, prepend=-2) == 1
        phrase_continues = (self._endings[nodes] == 0) | (lengths == 1)
        self.continues = (
            is_adjacent
            & np.roll(phrase_continues, 1)
            & (prefix_lengths[vocab_idx] == 0)
        )

    def common_forms(self, min_doc_freq: int) -> pa.Array:
        """Return the word forms (lowercased, digits as 0) found in at least `min_doc_freq` texts."""
        forms = self._forms.dictionary_encode()
        text_form_keys = np.unique(
            self._words.text << 32 | self._words.each(forms.indices)
        )
        return forms.dictionary.filter(
            np.bincount(text_form_keys & 0xFFFFFFFF) >= min_doc_freq
        ).sort()

    def graph(self, vocabulary: pa.Array) -> Graph:
        """Build the graph's edges and node features, limiting word features to `vocabulary`.

        Features are deduplicated across matching nodes, since a repeat adds no new evidence.
        """
        nodes = np.arange(len(self.text))
        first_idx = _first_occurrence_indices(self._similar[self._nodes])
        features, num_features = [], 1
        for template in self._templates(vocabulary):
            values, cardinalities = zip(*template)
            feature_ids = num_features + np.ravel_multi_index(values, cardinalities)
            features.append(
                feature_ids
                * (_first_occurrence_indices(first_idx << 32 | feature_ids) == nodes)
            )
            num_features += int(np.prod(cardinalities))
        # Omit redundant chain edges: matching neighbours already have a skip edge, and a repeated
        # pair already has a chain edge at its first occurrence.
        chain_targets = nodes[self.continues & (first_idx != np.roll(first_idx, 1))]
        first_pair_idx = _first_occurrence_indices(
            first_idx[chain_targets - 1] << 32 | first_idx[chain_targets]
        )
        chain_targets = chain_targets[np.unique(first_pair_idx)]
        skip_targets = nodes[first_idx != nodes]
        edges = [
            (chain_targets - 1, chain_targets),
            (first_idx[skip_targets], skip_targets),
        ]
        return Graph(np.array(features), num_features, edges)

    def _templates(self, vocabulary: pa.Array) -> list[list[tuple[np.ndarray, int]]]:
        """Return the feature templates, each a list of (attribute values, cardinality) pairs."""
        words, nodes = self._words, self._nodes
        form_ids = pc.index_in(self._forms, vocabulary).fill_null(-1).to_numpy() + 2
        word, shape, ending, is_match = {}, {}, {}, {}
        for offset in range(-3, 3):
            pos = np.clip(nodes + offset, 0, len(words.index) - 1)
            in_bounds = (pos == nodes + offset) & (words.text[pos] == self.text)
            vocab_idx = words.index[pos]
            word[offset] = form_ids[vocab_idx] * in_bounds, len(vocabulary) + 2
            shape[offset] = self._shapes[vocab_idx] * in_bounds, _NUM_SHAPES
            ending[offset] = self._endings[pos] * in_bounds, _NUM_ENDING_KINDS
            is_match[offset] = (self._similar[pos] == self._similar[nodes]) & in_bounds
        has_plain_match = pc.is_in(
            self._similar[nodes], pa.array(self._similar[self._plain])
        )
        has_digit = (shape[0][0] >= _CODE, 2)
        has_ending = (ending[0][0] > 0, 2)
        return [
            *([word[pos], ending[pos]] for pos in (-3, -2, -1)),
            *([word[pos], has_ending] for pos in (1, 2)),
            *([shape[pos], ending[pos], shape[0]] for pos in (-2, -1)),
            [shape[0], ending[0], shape[1]],
            [word[-1], has_digit],
            [word[-2], shape[-1]],
            [(self._in_mailbox(), 2), (np.asarray(has_plain_match), 2)],
            [word[0]],
            [shape[0]],
            [(np.asarray(has_plain_match), 2), (is_match[-1], 2), (is_match[1], 2)],
        ]

    def _in_mailbox(self) -> np.ndarray:
        """Flag nodes used as a name in an email address in their text, e.g. jane.doe@example.com."""
        words, nodes = self._words, self._nodes
        email_idx = np.flatnonzero(words.each(pc.match_substring(self._forms, "@")))
        matches = pc.extract_regex(
            self._forms.take(words.index[email_idx]), _EMAIL_NAME_PATTERN
        )
        text_idx = np.tile(words.text[email_idx][np.asarray(matches.is_valid())], 2)
        names = pa.concat_arrays(matches.drop_null().flatten()).dictionary_encode()
        name_idx = pc.index_in(
            self._forms.take(words.index[nodes]), names.dictionary
        ).fill_null(-1)
        return np.isin(
            self.text << 32 | name_idx.to_numpy(),
            text_idx << 32 | names.indices.to_numpy(),
        )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    _, first_idx, inverse = np.unique(values, return_index=True, return_inverse=True)
    return first_idx[inverse]


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each word's shape, its normalised feature form and its key for skip edge matching."""
    is_capitalised = np.asarray(pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)))
    shapes = np.select(
        [
            ~is_capitalised,
            pc.utf8_length(words).to_numpy() == 1,
            np.asarray(pc.utf8_is_upper(words)),
        ],
        [_PLAIN, _INITIAL, _CAPITALS],
        _CAPITALISED,
    )
    lowercased = pc.utf8_lower(words)
    has_digit = pc.match_substring_regex(words, "[0-9]")
    numeric_words = lowercased.filter(has_digit)
    digit_counts = np.minimum(
        pc.count_substring_regex(numeric_words, "[0-9]"), _DIGIT_COUNT_CAP
    )
    is_code = pc.match_substring_regex(numeric_words, r"(\pL.*){3}")
    shapes[np.asarray(has_digit)] = np.where(is_code, _CODE, _NUMBER + digit_counts)
    forms = pc.replace_with_mask(
        lowercased, has_digit, pc.replace_substring_regex(numeric_words, "[0-9]", "0")
    )
    is_given_name = pc.is_in(words, pa.array(GIVEN_NAMES, words.type))
    forms = pc.if_else(is_given_name, pa.scalar("given name", words.type), forms)
    match_keys = pc.replace_with_mask(
        lowercased, has_digit, pc.replace_substring_regex(numeric_words, "[-./]", "")
    )
    return shapes, forms, match_keys


def _endings(data: np.ndarray, byte_ends: np.ndarray) -> np.ndarray:
    """Return the code of the punctuation mark or line break that ends each word, or 0 if none."""
    ending_codes = np.zeros(256, np.int8)
    ending_codes[[ord(char) for char in _ENDINGS]] = range(2, _NUM_ENDING_KINDS)
    next_bytes = data.take(byte_ends, mode="clip")
    return np.maximum(
        ending_codes[data[byte_ends - 1]], (next_bytes == 0x0A) | (next_bytes == 0x0D)
    )
