"""SentencePiece encoding and decoding of a corpus.

Each distinct word is encoded once using the lattice. The most frequent words are then broadcast,
up to a byte limit, so they never become skewed join keys. The remaining words are joined to the
documents that contain them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.lattice import with_piece_ids
from starlens.llm.piece_model import PieceModel
from starlens.llm.texts import (
    concat_lists,
    map_slices,
    lengths_to_offsets,
    release_memory,
    iter_slices,
    make_text_udf,
)
from starlens.sources.scratch import materialize

# Maximum size in bytes of the broadcast word-to-ids lookup table.
BROADCAST_BYTES = 96 << 20
# The lattice fold is quadratic in word length. Longer words fall back to the SentencePiece library,
# which produces the same ids.
MAX_WORD_LENGTH = 128

# Each slice of texts requires one scan of the broadcast table.
_SLICE_BYTES = 4 << 20
# Rank single characters first to keep them out of the join. A line break would be a hot key.
_FREQUENCY_SQL = "IF(length(word) = 1, 64, int(log2(sum(uses))))"
_RARE_WORDS_TYPE = "array<struct<word: string, ids: array<int>>>"
_RESULT_TYPE = "struct<ids: array<int>, round_trip: boolean>"


def encode(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Tokenize each `text` in full, adding or replacing the `ids` and `round_trip` columns.

    `round_trip` is true if the ids decode to the original text. All rows and other columns are
    preserved. Null or empty text produces no ids. Out-of-vocabulary characters use byte fallback,
    or the unknown id if the model has no byte pieces.
    """
    encoded_words = _encode_distinct_words(docs, model)
    cutoff = _find_broadcast_cutoff(encoded_words, broadcast_bytes)
    frequent = (
        encoded_words.filter(F.col("frequency") > cutoff)
        .select("word", "ids")
        .toArrow()
    )
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)
    release_memory()
    join_key, rare_words_col, result_col = (f"_{uuid4().hex}" for _ in range(3))
    if cutoff < 0:
        docs = docs.withColumn(rare_words_col, F.lit(None).cast(_RARE_WORDS_TYPE))
    else:
        docs = docs.withColumn(join_key, F.xxhash64("doc_id", "text"))
        missing_words_udf = make_text_udf(
            partial(_lacking, model, frequent), "array<string>", _SLICE_BYTES
        )
        rare_words = (
            docs.select(
                join_key, F.explode_outer(missing_words_udf("text")).alias("word")
            )
            .filter(F.length("word").between(2, MAX_WORD_LENGTH))
            .join(encoded_words.filter(F.col("frequency") <= cutoff), "word")
            .groupBy(join_key)
            .agg(F.collect_set(F.struct("word", "ids")).alias(rare_words_col))
        )
        docs = docs.join(rare_words, join_key, "left")
    assemble_udf = make_text_udf(
        partial(_assemble_token_ids, model, frequent), _RESULT_TYPE, _SLICE_BYTES
    )
    docs = docs.withColumn(result_col, assemble_udf("text", rare_words_col))
    columns = {name: F.col(result_col)[name] for name in ("ids", "round_trip")}
    return docs.withColumns(columns).drop(join_key, rare_words_col, result_col)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    Null or empty arrays decode to empty text, and control ids are skipped. Null or out-of-range ids
    are treated as the unknown id. Byte pieces that aren't valid UTF-8 become U+FFFD. As in the
    SentencePiece library, the character "▁" decodes to a space.
    """

    @F.arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return F.make_valid_utf8(to_bytes(ids).cast("string"))


def _encode_distinct_words(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct `word` with its `ids` and `frequency` (log2 of its occurrence count)."""
    count_words = partial(_count_words, model)
    words, word_count = materialize(
        map_slices(
            docs.select("text"), count_words, "word string, uses long", _SLICE_BYTES
        )
        .filter(F.length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(F.expr(f"{_FREQUENCY_SQL} AS frequency"))
    )
    ids = F.col("ids").cast(
        "array<short>" if len(model.processor) <= 1 << 15 else "array<int>"
    )
    encoded_words = materialize(
        with_piece_ids(words, word_count, model.piece_table())
    ).rows
    return encoded_words.withColumn("ids", ids)


def _count_words(model: PieceModel, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, _ = model.split(batch["text"])
    yield pa.record_batch(
        {"word": words.dictionary, "uses": np.bincount(words.indices)}
    )


def _find_broadcast_cutoff(encoded_words: DataFrame, broadcast_bytes: int) -> int:
    """Return the highest frequency bucket that doesn't fit in the broadcast, or -1 if all fit."""
    id_bytes = 2 if dict(encoded_words.dtypes)["ids"] == "array<smallint>" else 4
    size_expr = F.expr(f"sum(octet_length(word) + {id_bytes} * size(ids) + 8)")
    buckets = sorted(
        encoded_words.groupBy("frequency").agg(size_expr).collect(), reverse=True
    )
    for (frequency, _), cumulative_bytes in zip(
        buckets, accumulate(size for _, size in buckets)
    ):
        if cumulative_bytes > broadcast_bytes:
            return frequency
    return -1


def _entries(frequent: Broadcast, words: pa.Array) -> pa.Table:
    return frequent.value.filter(pc.is_in(frequent.value["word"], words))


def _lacking(model: PieceModel, frequent: Broadcast, texts: pa.Array) -> pa.Array:
    words, offsets = model.split(texts)
    in_broadcast = pc.is_in(
        words.dictionary, _entries(frequent, words.dictionary)["word"]
    )
    is_missing = ~np.asarray(in_broadcast)[words.indices]
    missing_words = words.filter(is_missing).cast(pa.string())
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_missing)[offsets], missing_words
    )


def _assemble_token_ids(
    model: PieceModel, frequent: Broadcast, texts: pa.Array, rare: pa.Array
) -> pa.Array:
    words, offsets = model.split(texts)
    lookup_table = _entries(frequent, words.dictionary)
    rare_entries = pa.Table.from_arrays(
        rare.flatten().flatten(), schema=lookup_table.schema
    )
    lookup_table = pa.concat_tables([lookup_table, rare_entries])
    missing = words.dictionary.filter(
        pc.invert(pc.is_in(words.dictionary, lookup_table["word"]))
    )
    missing = [
        {"word": word, "ids": model.encode_word(word)} for word in missing.to_pylist()
    ]
    lookup_table = pa.concat_tables(
        [lookup_table, pa.Table.from_pylist(missing, lookup_table.schema)]
    )
    lookup_indices = pc.index_in(words.dictionary, lookup_table["word"]).take(
        words.indices
    )
    ids_by_word = lookup_table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    results = []
    for text_slice in iter_slices(texts):
        bounds = offsets[text_slice.start : text_slice.stop + 1]
        ids = concat_lists(
            ids_by_word.take(lookup_indices[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )
        round_trip = pc.equal(model.decode(ids), texts[text_slice].cast(pa.binary()))
        results.append(
            pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])
        )
    return pa.concat_arrays(results)
