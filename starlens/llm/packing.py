"""Pack documents into fixed-length sequences using the minimum bin slack heuristic.

For each sequence, a subset-sum search over the remaining lengths finds the combination with the
least slack, which is then removed. Pieces of equal length are interchangeable, so the search needs
only a length histogram, and a combination is reused as often as the counts allow. The plan is
therefore global, but its size depends on the sequence length and not on the corpus. Spark ranks the
pieces by length and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.byte_pairs import BytePairEncoder
from starlens.llm.texts import make_text_udf
from starlens.operators.keys import with_row_index
from starlens.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
END_ID = 0

_ID_BYTES = 4
# Larger text slices have a higher share of duplicate words, which are only encoded once.
_SLICE_BYTES = 8 << 20
_RUN_COLUMNS = (
    "length",
    "first_place",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: BytePairEncoder,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, 0-based `piece`, `start`, `length` and `ids` (little-endian uint32). Only a
    document's first piece can be shorter than the capacity. Null or empty text yields just the EOS
    token. Duplicate rows and rows with a null id are processed like any other.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(
            "<u4", copy=False
        )
        offsets = (offsets + np.arange(len(offsets), dtype=np.int32)) * _ID_BYTES
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids_with_eos)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    num_tokens = f"length(ids) DIV {_ID_BYTES}"
    end_offsets = (
        f"sequence(({num_tokens} - 1) % {capacity} + 1, {num_tokens}, {capacity})"
    )
    return (
        docs.select(
            "doc_id", make_text_udf(encode, "binary", _SLICE_BYTES)("text").alias("ids")
        )
        .selectExpr("*", f"posexplode({end_offsets}) AS (piece, stop)")
        .selectExpr("*", f"greatest(stop - {capacity}, 0) AS start")
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, start * {_ID_BYTES} + 1, (stop - start) * {_ID_BYTES}) AS ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset` within it, both contiguous from 0.

    Pieces of equal length are assigned in `doc_id` and `piece` order. Duplicate rows are packed
    separately, other columns are preserved, and empty input produces an empty result.

    Args:
        pieces: Rows with `doc_id`, `piece`, and a `length` between 1 and `capacity`.
    """
    sort_columns = "length", "doc_id", "piece"
    materialized = materialize(
        pieces.select(*sort_columns, F.struct("*").alias("row"))
    ).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    runs = np.array(list(_runs(counts, capacity)), np.int64).reshape(
        -1, len(_RUN_COLUMNS)
    )
    runs = pieces.sparkSession.createDataFrame(pa.table(list(runs.T), _RUN_COLUMNS))
    assigned = (
        with_row_index(materialized, "place", *sort_columns)
        .join(F.broadcast(runs), "length")
        .withColumn("rank", F.expr("place - first_place"))
        .filter("rank >= 0 AND rank < pieces")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + rank DIV per_sequence"))
        .withField("offset", F.expr("first_offset + rank % per_sequence * length"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `ids` per `sequence_id`, with their `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of piece lengths, each with the number of sequences that use it.

    Each combination includes the longest remaining piece, since long pieces get harder to pack as
    the short ones run out.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        combination = _find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        combination[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= num_sequences * count
            if not remaining[length]:
                del remaining[length]
        yield combination, num_sequences


def _find_best_fill(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the lengths with the largest sum up to `capacity`, using bitset subset-sum.

    Bit s of `sums` is set if the sum s is reachable.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    selected = Counter()
    remaining = sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _runs(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a `_RUN_COLUMNS` row per run of equal-length pieces that fill the same planned slots."""
    lengths = sorted(counts)
    next_index = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )
    first_sequence = 0
    for combination, num_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, next_index[
                length
            ], num_sequences * count, count, first_sequence, offset
            next_index[length] += num_sequences * count
            offset += length * count
        first_sequence += num_sequences
