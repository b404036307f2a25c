"""Checks for non-unique lookup keys that would cause join fan-out in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.plans.dimensions import role_rows
from starlens.schemas import source, star
from starlens.sources.tables import SourceTables

# Tools without null-safe joins use these to encode a role as a single string key.
LOOKUP_SEPARATOR = "|"
LOOKUP_NULL = "<<NULL>>"


def titles_with_several_originals(sources: SourceTables) -> DataFrame:
    """Find known titles with more than one original name. The title dimension uses the first."""
    originals = sources[source.AKAS].filter("is_original_title = true")
    title_ids = sources[source.TITLE_BASICS].selectExpr("tconst AS title_id")
    return (
        originals.select("title_id", "ordering", "language")
        .distinct()
        .groupBy("title_id")
        .agg(
            F.expr("count(*) AS original_rows"),
            F.expr("min(ordering) AS first_ordering"),
            F.expr("sort_array(collect_set(language)) AS languages"),
        )
        .filter("original_rows > 1")
        .join(title_ids, "title_id")
    )


def role_fingerprints(sources: SourceTables) -> DataFrame:
    """Return each role with its concatenated key (`lookup_text`) and a 64-bit `fingerprint`.

    A `roles_alike` above 1 means that distinct roles collide on the same key. Collision groups
    stay small: they are bounded by the number of ways to split the string into three fields.
    """
    key_parts = ", ".join(
        f"coalesce({name}, '{LOOKUP_NULL}')" for name in star.DIM_ROLE.key
    )
    return (
        role_rows(sources)
        .selectExpr("*", f"concat_ws('{LOOKUP_SEPARATOR}', {key_parts}) AS lookup_text")
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY lookup_text) AS roles_alike",
            "xxhash64(lookup_text) AS fingerprint",
        )
    )
