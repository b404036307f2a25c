"""Plausibility checks for values that load successfully but are probably incorrect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.schemas import source
from starlens.sources.tables import SourceTables

# Per table, maps each rule name to the SQL predicate that matches violating rows.
_ROW_RULES = {
    source.TITLE_BASICS: {
        "ends_before_start": "end_year < start_year",
        "runtime_not_within_a_day": "runtime_minutes NOT BETWEEN 1 AND 1440",
    },
    source.NAME_BASICS: {
        "dies_before_birth": "death_year < birth_year",
        "lives_over_125_years": "bigint(death_year) - birth_year > 125",
    },
    source.RATINGS: {
        "rating_off_scale": "average_rating NOT BETWEEN 1 AND 10",
        "rating_without_voters": "num_votes < 1",
    },
}


def find_implausible_values(sources: SourceTables) -> DataFrame:
    """Count rows with non-null inputs and violations per `rule`, with the lowest violating ID."""
    results = [
        _apply_rules(sources[table], table.key[0], rules)
        for table, rules in _ROW_RULES.items()
    ]
    years = sources[source.TITLE_BASICS].select("tconst", "start_year")
    parent_years = years.toDF("parent_tconst", "parent_year")
    episodes = lookup(sources[source.EPISODE], parent_years, "parent_tconst").join(
        years, "tconst"
    )
    episode_result = _apply_rules(
        episodes, "tconst", {"starts_before_parent": "start_year < parent_year"}
    )
    return union_all([*results, episode_result])


def find_misnumbered_seasons(sources: SourceTables) -> DataFrame:
    """Find seasons with duplicate episode numbers or gaps between 1 and the highest number."""
    return (
        sources[source.EPISODE]
        .filter("season_number IS NOT NULL AND episode_number >= 1")
        .groupBy("parent_tconst", "season_number", "episode_number")
        .agg(F.expr("count(*) AS episodes"))
        .groupBy("parent_tconst", "season_number")
        .agg(
            F.expr("max(episode_number) AS last_number"),
            F.expr("max(episode_number) - count(*) AS missing_numbers"),
            F.expr("count_if(episodes > 1) AS repeated_numbers"),
        )
        .filter("missing_numbers > 0 OR repeated_numbers > 0")
    )


def _apply_rules(df: DataFrame, id_column: str, rules: Mapping[str, str]) -> DataFrame:
    rule_stats = ", ".join(
        f"""struct('{name}' AS rule, count({predicate}) AS checked_rows,
                   count_if({predicate}) AS offenders,
                   min(IF({predicate}, {id_column}, NULL)) AS example_id)"""
        for name, predicate in rules.items()
    )
    return df.selectExpr(f"inline(array({rule_stats}))")
