import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm.characters import count_characters
from starlens.llm.components import assign_component_ids, local_components
from starlens.llm.texts import Words, iter_slices, make_text_udf
from tests.comparison import collect_rows
from tests.llm.corpus import brute_force_connected_components
from tests.tables import columns


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n 🙂", max_size=12), min_size=1, max_size=6))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    actual = zip(
        words.text, words.start, words.vocabulary.take(words.index).to_pylist()
    )
    assert list(actual) == [
        (text_index, match.start(), match[0].decode())
        for text_index, text in enumerate(texts)
        for match in re.finditer(rb"\S+", text.encode())
    ]


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", "", "b" * 50, "cc", "dddddddd", "e"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 8)]
    assert batches == [["aaaa", "", "b" * 50], ["cc"], ["dddddddd"], ["e"]]


def test_characters_are_counted_by_class():
    counts = count_characters(pa.array(["Aé 1,\n#?.", ""]))
    assert np.array(counts).T.tolist() == [[1] * 9, [0] * 9]


def test_text_udf_replaces_nulls_and_invalid_utf8(spark):
    # The bytes are deliberately invalid UTF-8.
    df = columns(spark, raw=[None, b"a\xffb"]).selectExpr("string(raw) AS text")
    identity_udf = make_text_udf(lambda texts: texts, "string")
    assert collect_rows(df.select(identity_udf("text"))) == [("",), ("a�b",)]


def test_local_and_distributed_components_match_brute_force(spark):
    left, right = np.random.default_rng(0).integers(0, 120, (2, 90))
    adjacency = np.eye(120, dtype=bool)
    adjacency[left, right] = adjacency[right, left] = True
    expected = brute_force_connected_components(range(120), adjacency)
    assert local_components(120, left, right).tolist() == expected
    edges_df = columns(spark, a=left, b=right)
    for edges_per_task in (1000, 20):
        actual = dict(collect_rows(assign_component_ids(edges_df, edges_per_task)))
        assert actual == {node: expected[node] for node in {*left, *right}}
