"""Near-duplicate detection using SimHash and a self-join on deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k differs by
at most one bit in some segment. Each segment is indexed once per bit, with that bit as a wildcard.
Joining on signature yields candidate pairs, whose distance is then verified. No match is missed.

Identical fingerprints are deduplicated before the join. Oversized signature buckets are not
self-joined; their remaining bits are split and indexed in the same way instead.
"""

from collections.abc import Iterable
from itertools import batched, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.components import assign_component_ids
from starlens.llm.texts import make_text_udf
from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum number of fingerprints per signature bucket to compare pairwise.
BUCKET_LIMIT = 64

_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, including duplicates. Text with too few words
    forms a single shingle. Null text or text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return make_text_udf(compute_fingerprints, "long")(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, np.uint64).view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return np.packbits(bit_weights > 0).tobytes()


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the connected component's minimum id).

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null id adds no edges, and has no component unless another row shares
    its fingerprint. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(F.col("doc_id").cast("long"), fingerprint)
    ).rows
    distinct = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    distinct = materialize(distinct).rows
    components = distinct.join(
        assign_component_ids(find_similar_pairs(distinct, max_distance)), "id", "left"
    )
    components = components.selectExpr(
        "fingerprint", "coalesce(component_id, id) AS component_id"
    )
    doc_components = lookup(fingerprints, components, "fingerprint", "left")
    return doc_components.select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate group, preserving its columns.

    Rows are deduplicated by `doc_id`, and rows with a null id are dropped.
    """
    components = find_simhash_duplicates(docs, shingle_words, max_distance)
    canonical_ids = (
        components.filter("doc_id = component_id").select("doc_id").distinct()
    )
    unique_docs = docs.dropDuplicates(["doc_id"])
    return unique_docs.join(
        canonical_ids, unique_docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all id pairs `a` < `b` within Hamming distance `max_distance`. Pairs may repeat.

    Args:
        fingerprints: Distinct `fingerprint` values, each with an `id`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pending = fingerprints.selectExpr(
        "id",
        "fingerprint",
        "0L AS signature",
        "0L AS wildcards",
        f"{_ALL_BITS}L AS rest",
    )
    remaining_masks, pairs = {_ALL_BITS}, []
    while True:
        variants_by_mask = {
            mask: _generate_variants(mask, max_distance) for mask in remaining_masks
        }
        remaining_masks = {
            variant.left_over
            for variants in variants_by_mask.values()
            for variant in variants
        }
        signatures = _expand_signatures(pending, variants_by_mask)
        # When too few bits remain to split, their possible values already bound the bucket size.
        oversized_sql = (
            f"count(*) > {bucket_limit} AND bit_count(first(rest)) > {max_distance}"
        )
        buckets = signatures.groupBy("signature").agg(
            F.expr("count(*) > 1 AS shared"), F.expr(f"{oversized_sql} AS crowded")
        )
        shared_buckets = materialize(buckets.filter("shared").drop("shared")).rows
        candidates = materialize(lookup(signatures, shared_buckets, "signature")).rows
        pairs.append(_verify_candidates(candidates.filter("NOT crowded"), max_distance))
        if shared_buckets.filter("crowded").isEmpty():
            return union_all(pairs)
        pending = candidates.filter("crowded")


class _SignatureVariant(NamedTuple):
    """Bitmasks for the bits that must match, the bit that must differ, and the remaining bits."""

    agreeing: int
    differing: int
    left_over: int


def _generate_variants(
    remaining_mask: int, max_distance: int
) -> list[_SignatureVariant]:
    """Generate the signature variants for each segment of the remaining bits."""
    bits = [bit for bit in range(64) if remaining_mask >> bit & 1]
    segments = [part.tolist() for part in np.array_split(bits, max_distance // 2 + 1)]
    variants = []
    for segment in segments:
        segment_mask = _to_bitmask(segment)
        # For an even distance, two differences in each preceding segment force the last to match.
        is_exact = segment is segments[-1] and max_distance % 2 == 0
        first, *others = [0] if is_exact else [_to_bitmask([bit]) for bit in segment]
        # A pair with an identical segment collides in every variant but is only emitted by the first.
        variants.append(
            _SignatureVariant(segment_mask & ~first, 0, remaining_mask & ~segment_mask)
        )
        variants += [
            _SignatureVariant(
                segment_mask & ~wildcard, wildcard, remaining_mask & ~segment_mask
            )
            for wildcard in others
        ]
    return variants


def _to_bitmask(bits: Iterable[int]) -> int:
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def _expand_signatures(
    df: DataFrame, variants_by_mask: dict[int, list[_SignatureVariant]]
) -> DataFrame:
    cases = " ".join(
        f"WHEN {mask}L THEN array({', '.join('(%dL, %dL, %dL)' % variant for variant in variants)})"
        for mask, variants in variants_by_mask.items()
    )
    inline_sql = (
        f"inline(CASE rest {cases} END) AS ({', '.join(_SignatureVariant._fields)})"
    )
    return df.selectExpr("*", inline_sql).selectExpr(
        "id",
        "fingerprint",
        "xxhash64(signature, agreeing, left_over, fingerprint & agreeing) AS signature",
        "wildcards | differing AS wildcards",
        "left_over AS rest",
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    left = candidates.selectExpr(
        "signature", "id AS a", "fingerprint AS of_a", "wildcards"
    )
    right = candidates.selectExpr("signature", "id AS b", "fingerprint AS of_b")
    match_sql = (
        f"bit_count(of_a ^ of_b) <= {max_distance} AND wildcards & ~(of_a ^ of_b) = 0"
    )
    return (
        left.join(right, "signature").filter(f"a < b AND {match_sql}").select("a", "b")
    )
