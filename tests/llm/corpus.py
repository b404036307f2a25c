"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "  padded  with  wide\u0085 spaces \x1c here\n\n",
    "ÄÖÜ İstanbul ǅ straße 日本語のテキスト 🙂🙂 é",
    "nul \x00 and it's they'll <|endoftext|> <s> 1234567",
    "x" * 30_000,
    "many short words, again and again. " * 3000,
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]

_SYLLABLES = "an bel cor da en fi gor hu in ja ko lum me nor os pra".split()
_STOP_WORDS = "the of and to a in is it".split()


def generate_prose(rng: Random, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words and stop words."""
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        sentences.append(
            " ".join(_word(rng) for _ in range(sentence_length)).capitalize() + "."
        )
        num_words -= sentence_length
    return " ".join(sentences)


def generate_low_quality_text(rng: Random) -> str:
    """Generate text that is all caps, symbol-heavy, or a single repeated word."""
    words = generate_prose(rng).split()
    return rng.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(f"{word}###" for word in words),
            " ".join([words[1]] * rng.randint(40, 90)),
        ]
    )


def insert_toxic_words(rng: Random, text: str, toxic_words: Sequence[str]) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
    return " ".join(words)


def make_corpus_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    names = """id a b row size group rank place score label fold features prediction probability
        fingerprint component_id shard slot word ids vector digest length offset spans""".split()
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_corpus_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def brute_force_connected_components(
    ids: Sequence[int], adjacency: np.ndarray
) -> list[int]:
    """Return the minimum id reachable from each node, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while True:
        min_neighbour_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_neighbour_labels >= labels).all():
            return labels.tolist()
        labels = np.minimum(labels, min_neighbour_labels)


def _word(rng: Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(_STOP_WORDS)
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
