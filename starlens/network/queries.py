"""Entry points for running each graph analysis on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starlens.network import hierarchy
from starlens.network.collaboration import CreditGraph
from starlens.reports.catalogue import open_catalogue
from starlens.sources.tables import SourceTables


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of people linked by shared titles."""
    return CreditGraph(open_catalogue(spark, data_dir)).components()


def collaboration_distance(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return each reachable person's degrees of separation from people with the given `name`."""
    return CreditGraph(open_catalogue(spark, data_dir)).distances_from(**parameters)


def person_influence_rank(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return each person's PageRank in the graph of people and titles."""
    return CreditGraph(open_catalogue(spark, data_dir)).influence(**parameters)


def title_root_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's root title, flagging parent chains that lead to a cycle."""
    return hierarchy.title_root_parents(SourceTables.at(spark, data_dir))
