"""Readers for corpus tables, each stored as a Parquet file or directory named `<table>.parquet`.

- `documents`: `doc_id`, `text` and any additional columns.
- `labels`: `doc_id`, plus `quality` and `toxic` (0 or 1), for a subset of the documents.
- `pages`: `page_id`, `url`, `html`.
- `embeddings`: `vec_id`, `embedding`.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(read_table_without_repartition(spark, data_dir, name))


def read_table_without_repartition(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its original input splits, for operators that scan it multiple times."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame to the default parallelism if it has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
