"""Entry points that run each data quality check on a directory of staged tables."""

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.frames import union_all
from starlens.quality import columns, deliveries, keys, plausibility, references
from starlens.schemas import staged
from starlens.sources.dumps import Delivery
from starlens.sources.tables import SourceTables, read_table


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the landed delivery that would violate a source table's primary key."""
    return deliveries.find_duplicate_delivery_keys(Delivery.from_table(spark, data_dir))


def preview_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and conflicting keys in the landed delivery."""
    delivery = Delivery.from_table(spark, data_dir)
    return deliveries.preview(delivery, SourceTables.at(spark, data_dir))


def check_original_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with more than one row marked as the original title."""
    return keys.titles_with_several_originals(SourceTables.at(spark, data_dir))


def check_role_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's concatenated lookup text, its fingerprint and how many roles share them."""
    return keys.role_fingerprints(SourceTables.at(spark, data_dir))


def check_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the seven staged tables."""
    tables = staged.DATASETS.values()
    return union_all(
        columns.count_nulls(read_table(spark, data_dir, t), t) for t in tables
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that exceed the warehouse's declared column lengths."""
    return columns.count_length_violations(SourceTables.at(spark, data_dir))


def approx_frequent_credit_values(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Find the most frequent people, titles and role values in credits, with approximate counts."""
    return columns.find_frequent_credit_values(
        SourceTables.at(spark, data_dir), **parameters
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching title or person."""
    return references.find_missing_ids(SourceTables.at(spark, data_dir))


def check_list_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in list columns with no matching title or person."""
    return references.find_missing_list_items(SourceTables.at(spark, data_dir))


def reconcile_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged ratings and credits by load outcome."""
    return references.count_fact_row_outcomes(SourceTables.at(spark, data_dir))


def reconcile_crew_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director and writer mismatches between the crew lists and the credits."""
    return references.find_crew_credit_mismatches(SourceTables.at(spark, data_dir))


def check_plausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for implausible years, runtimes, ratings and vote counts."""
    return plausibility.find_implausible_values(SourceTables.at(spark, data_dir))


def check_episode_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seasons with missing or duplicate episode numbers, which would distort season reports."""
    return plausibility.find_misnumbered_seasons(SourceTables.at(spark, data_dir))
