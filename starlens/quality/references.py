"""Referential integrity and cross-table reconciliation checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.schemas import source, staged, star
from starlens.schemas.table import Table
from starlens.sources.tables import SourceTables


def find_missing_ids(sources: SourceTables) -> DataFrame:
    """Return each foreign key value with no matching title or person, and its row count.

    References are aggregated before the join, and each parent table is joined only once.
    """
    orphan_dfs = []
    for parent_table, foreign_keys in source.REFERENCES.items():
        references = union_all(
            sources[table].selectExpr(
                f"'{table.name}.{column}' AS child_column", f"{column} AS id"
            )
            for table, columns in foreign_keys.items()
            for column in columns
        )
        id_counts = (
            references.filter("id IS NOT NULL").groupBy("child_column", "id").count()
        )
        orphan_dfs.append(
            id_counts.join(_ids(sources, parent_table), "id", "left_anti")
        )
    return union_all(orphan_dfs).selectExpr(
        "child_column", "id AS missing_id", "count AS child_rows"
    )


def find_missing_list_items(sources: SourceTables) -> DataFrame:
    """Return crew and known-for list items that match no person or title, with their positions."""
    orphan_dfs = []
    for parent_table, list_columns in source.LIST_REFERENCES.items():
        items = union_all(
            sources[table].selectExpr(
                f"'{staged.to_staged_column(column)}' AS list_name",
                f"{table.key[0]} AS owner_id",
                f"posexplode({column}) AS (index, id)",
            )
            for table, columns in list_columns.items()
            for column in columns
        )
        orphan_dfs.append(lookup(items, _ids(sources, parent_table), "id", "left_anti"))
    return union_all(orphan_dfs).selectExpr(
        "list_name", "owner_id", "index + 1 AS item_no", "id AS missing_id"
    )


def count_fact_row_outcomes(sources: SourceTables) -> DataFrame:
    """Count the ratings and credits loaded into the fact tables, and those dropped by reason."""
    titles = sources[source.TITLE_BASICS].selectExpr(
        "tconst", "start_year", "true AS has_title"
    )
    people = sources[source.NAME_BASICS].selectExpr("nconst", "true AS has_person")

    ratings = sources[source.RATINGS].join(titles, "tconst", "left")
    rating_outcomes = ratings.selectExpr(
        f"'{star.FACT_RATINGS.name}' AS fact",
        "count_if(has_title IS NULL) AS unknown_title",
        "count_if(has_title AND start_year IS NULL) AS no_start_year",
        "count(start_year) AS loaded",
    )

    credits = sources[source.TITLE_PRINCIPALS].select("tconst", "ordering", "nconst")
    person_counts = (
        lookup(credits, titles.drop("start_year"), "tconst", "left", sized=True)
        .groupBy(*credits.columns, "has_title")
        .agg(F.expr("count(*) - 1 AS repeats"))
        .groupBy("nconst", "has_title")
        .agg(F.expr("count(*) AS n"), F.expr("sum(repeats) AS repeats"))
    )
    conditions = {
        "unknown_title": "has_title IS NULL",
        "null_person": "has_title AND nconst IS NULL",
        "unknown_person": "has_title AND nconst IS NOT NULL AND has_person IS NULL",
        "loaded": "has_title AND has_person",
    }
    credit_outcomes = person_counts.join(people, "nconst", "left").selectExpr(
        f"'{star.FACT_CREDITS.name}' AS fact",
        "coalesce(sum(repeats), 0) AS repeat",
        *(
            f"coalesce(sum(IF({sql}, n, 0)), 0) AS {name}"
            for name, sql in conditions.items()
        ),
    )
    return union_all(
        outcomes.unpivot("fact", None, "outcome", "source_rows")
        for outcomes in (rating_outcomes, credit_outcomes)
    )


def find_crew_credit_mismatches(sources: SourceTables) -> DataFrame:
    """Find directors and writers that appear in a title's crew lists or credits, but not both."""
    categories = {"directors": "director", "writers": "writer"}
    crew_dfs = (
        sources[source.CREW]
        .selectExpr(
            "tconst", f"explode({column}) AS nconst", f"'{category}' AS category"
        )
        .filter("nconst != ''")
        .selectExpr("*", "true AS in_crew")
        for column, category in categories.items()
    )
    credits = (
        sources[source.TITLE_PRINCIPALS]
        .filter(F.col("category").isin(*categories.values()) & F.isnotnull("nconst"))
        .selectExpr("tconst", "nconst", "category", "false AS in_crew")
    )
    source_table_sql = (
        f"IF(in_crew, '{staged.CREW.name}', '{staged.TITLE_PRINCIPALS.name}')"
    )
    return (
        union_all([*crew_dfs, credits])
        .groupBy("tconst", "nconst", "category")
        .agg(
            F.expr("bool_or(in_crew) AS in_crew"),
            F.expr("bool_or(NOT in_crew) AS in_credits"),
        )
        .filter("in_crew != in_credits")
        .selectExpr("tconst", "nconst", "category", f"{source_table_sql} AS found_in")
    )


def _ids(sources: SourceTables, table: Table) -> DataFrame:
    return sources[table].selectExpr(f"{table.key[0]} AS id")
