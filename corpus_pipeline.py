"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. Models are fitted
on the tables in that directory, so they are independent of upstream filtering. Every stage except
the last preserves its input columns, and all stages return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.llm import pii, quality, queries, simhash, toxicity
from starlens.llm.tables import spread
from starlens.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents classified as low quality. Null text is scored as an empty string."""
    score = quality.quality_score(
        "text", queries.fit_corpus_quality_model(spark, data_dir)
    )
    return docs.filter(score >= queries.SCORE_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null text is scored as an empty string."""
    model = queries.fit_corpus_toxicity_model(spark, data_dir)
    return toxicity.remove_toxic(docs, model, queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's lowest id. Texts with no words form one group."""
    return simhash.remove_near_duplicates(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` if present. Null text stays null."""
    return pii.with_masked_text(docs, queries.fit_corpus_pii_tagger(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence. Null text yields only the end token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read by the
    next, so losing an executor never recomputes an earlier stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, spread(docs), sf_dir)).rows
    return docs
