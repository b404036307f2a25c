"""Entry points that run each corpus operator on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import (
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
from starlens.llm.byte_pairs import BytePairEncoder, read_tokenizer
from starlens.llm.embedding_duplicates import find_embedding_duplicates
from starlens.llm.piece_model import PieceModel
from starlens.llm.pii_patterns import PATTERN_KINDS
from starlens.llm.tables import read_table, read_table_without_repartition
from starlens.llm.training import held_out

# Minimum score for classifying a document as toxic or as high quality.
SCORE_THRESHOLD = 0.3
# (number of folds, fold held out from training)
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (5, 0)

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(docs, fit_corpus_toxicity_model(spark, data_dir))
    return _select_predictions(scored, held_out(*TOXICITY_HOLDOUT))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.withColumn(
        "score",
        quality.quality_score("text", fit_corpus_quality_model(spark, data_dir)),
    )
    return _select_predictions(scored, held_out(*QUALITY_HOLDOUT))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint (16 hex digits) and near-duplicate group."""
    groups = simhash.find_simhash_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    text = extraction.extract_main_text("html", extraction.fit_extractor(pages))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Find inner-product nearest neighbours for embeddings with ids divisible by `query_every`."""
    embeddings = read_table_without_repartition(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(embeddings), queries)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and text checksum.

    Shards are balanced by bytes and recomputed when the count changes, so `grown_shard` is null.
    """
    df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size("text").alias("size"),
        sharding.text_group_key("text").alias("group"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
    )
    return (
        sharding.assign_shards(df, shards)
        .selectExpr("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot")
        .withColumn("grown_shard", F.lit(None).cast("int"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, near-duplicate group, and whether deduplication keeps it."""
    groups = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.expr("vec_id <=> component_id"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(read_tokenizer(SENTENCE_PIECE_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode(docs, model)
    return encoded.selectExpr("doc_id", "ids", "size(ids) AS n_tokens", "round_trip")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with a summary of the regex matches."""
    spans = pii.personal_data("text", fit_corpus_pii_tagger(spark, data_dir))
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", spans.alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def fit_corpus_pii_tagger(spark: SparkSession, data_dir: str) -> pii.Tagger:
    """Fit a PII tagger on synthetic entities inserted into passages from the corpus."""
    return pii.fit_tagger(
        pii.generate_synthetic_examples(read_table(spark, data_dir, "documents"))
    )


def fit_corpus_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the corpus, excluding the holdout fold."""
    return toxicity.fit_toxicity(
        *_read_training_tables(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )


def fit_corpus_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Fit a quality classifier on the corpus, excluding the holdout fold."""
    return quality.fit_quality(
        *_read_training_tables(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks, replacing token ids with a checksum to avoid shuffling the ids."""
    encoder = BytePairEncoder(read_tokenizer(BYTE_PAIR_FILE, tokenizer_dir))
    chunks = packing.tokenize_and_chunk(docs, encoder)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _read_training_tables(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~held_out(*holdout))
    docs = read_table(spark, data_dir, "documents")
    return docs, labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
