"""CLI commands for the corpus operators. Each reads Parquet; its output path must not exist."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens import cli
from starlens.llm import (
    embedding_duplicates,
    extraction,
    neighbours,
    packing,
    pii,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
)
from starlens.llm.byte_pairs import BytePairEncoder
from starlens.llm.piece_model import PieceModel
from starlens.llm.queries import SCORE_THRESHOLD
from starlens.llm.tables import spread
from starlens.sources.files import write_and_count


def extract_text(spark: SparkSession, pages: str, output: str) -> str:
    """Extract the main text of web pages as documents, preserving page ids and URLs."""
    df = _read_parquet(spark, pages)
    text = extraction.extract_main_text("html", extraction.fit_extractor(df))
    return _write_and_report(
        df.select(F.col("page_id").alias("doc_id"), "url", text.alias("text")), output
    )


def drop_poor(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    *,
    threshold=SCORE_THRESHOLD,
) -> str:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    docs = _read_parquet(spark, documents)
    model = quality.fit_quality(docs, _read_labels(spark, labels, "quality"))
    return _write_and_report(
        docs.filter(quality.quality_score("text", model) >= threshold), output
    )


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    *,
    threshold=SCORE_THRESHOLD,
) -> str:
    """Train a toxicity classifier on the labelled documents and drop toxic documents."""
    docs = _read_parquet(spark, documents)
    model = toxicity.fit_toxicity(docs, _read_labels(spark, labels, "toxic"))
    return _write_and_report(toxicity.remove_toxic(docs, model, threshold), output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    max_distance=simhash.MAX_DISTANCE,
) -> str:
    """Deduplicate documents with similar SimHash fingerprints, keeping each group's lowest id."""
    docs = _read_parquet(spark, documents)
    return _write_and_report(
        simhash.remove_near_duplicates(docs, max_distance=max_distance), output
    )


def mask_personal_data(
    spark: SparkSession, documents: str, output: str, *, annotated: str | None = None
) -> str:
    """Replace PII with placeholders such as [EMAIL]."""
    docs = _read_parquet(spark, documents)
    examples = (
        spark.read.parquet(annotated)
        if annotated
        else pii.generate_synthetic_examples(docs)
    )
    return _write_and_report(
        pii.with_masked_text(docs, pii.fit_tagger(examples)), output
    )


def encode(spark: SparkSession, documents: str, model_file: Path, output: str) -> str:
    """Add SentencePiece token ids to each document."""
    model = PieceModel(model_file.read_bytes())
    return _write_and_report(
        sentence_pieces.encode(_read_parquet(spark, documents), model), output
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer_file: Path,
    output: str,
    *,
    capacity=packing.SEQUENCE_LENGTH,
    end_id=packing.END_ID,
) -> str:
    """Encode documents with a byte-level BPE tokenizer and pack them into training sequences."""
    encoder = BytePairEncoder(tokenizer_file.read_bytes())
    chunks = packing.tokenize_and_chunk(
        _read_parquet(spark, documents), encoder, capacity, end_id
    )
    return _write_and_report(
        packing.assemble_sequences(packing.pack_pieces(chunks, capacity)), output
    )


def shard(spark: SparkSession, documents: str, output: str, *, shards=8) -> None:
    """Partition documents into shards of similar byte size, co-locating identical texts."""
    sharding.write_shards(_read_parquet(spark, documents), output, shards)


def build_index(spark: SparkSession, embeddings: str, index: str) -> None:
    """Build an embedding index for inner product search."""
    neighbours.write_index(
        neighbours.build_index(spark.read.parquet(embeddings)), index
    )


def search(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    *,
    count=neighbours.NEIGHBOURS,
    recall=neighbours.RECALL,
) -> str:
    """Search an index for the nearest neighbours of each query embedding."""
    ann_index = neighbours.read_index(spark, index)
    queries_df = spark.read.parquet(queries)
    return _write_and_report(
        neighbours.nearest_neighbours(ann_index, queries_df, count, recall), output
    )


def group_embeddings(
    spark: SparkSession,
    embeddings: str,
    output: str,
    *,
    threshold=embedding_duplicates.THRESHOLD,
) -> str:
    """Assign each embedding to a near-duplicate group by cosine similarity."""
    groups = embedding_duplicates.find_embedding_duplicates(
        _read_parquet(spark, embeddings), threshold
    )
    return _write_and_report(groups, output)


COMMANDS = (
    extract_text,
    drop_poor,
    drop_toxic,
    drop_near_duplicates,
    mask_personal_data,
    encode,
    pack,
    shard,
    build_index,
    search,
    group_embeddings,
)

_ARGUMENTS = {
    **dict.fromkeys(
        ("capacity", "count", "end_id", "max_distance", "shards"), {"type": int}
    ),
    **dict.fromkeys(("recall", "threshold"), {"type": float}),
    "model_file": {"type": Path, "help": "a local SentencePiece .model file"},
    "tokenizer_file": {
        "type": Path,
        "help": "a local .json file of the tokenizers library",
    },
    "annotated": {"help": "texts with spans to learn from, in place of made-up ones"},
}


def main(argv: Sequence[str] | None = None) -> None:
    description = "Prepare training data for language models."
    cli.run(
        cli.build_command_parser("starlens.llm", description, COMMANDS, _ARGUMENTS),
        argv,
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path))


def _read_labels(spark: SparkSession, path: str, label_column: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", F.col(label_column).alias("label"))


def _write_and_report(df: DataFrame, path: str) -> str:
    return f"Wrote {write_and_count(df, path)} rows to {path}"
