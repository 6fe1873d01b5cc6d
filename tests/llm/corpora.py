"""Small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Covers null and duplicate IDs; null, empty and blank text; a duplicate row; non-ASCII text; and a very long word.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "a text without an id"),
    (None, None),
    (9004, "the very same row"),
    (9004, "the very same row"),
    (9004, "another text under that id"),
    (9005, "ÄRGER ärger naïve 文字化け 🙂 ▁mark \x00 nul"),
    (9006, "x" * 5000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        partitions
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[Sequence], *label_cols: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and the given 0/1 label columns."""
    schema = pa.schema({"doc_id": pa.int64()} | dict.fromkeys(label_cols, pa.int32()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("clash") for name in ("key", "row", "a.b", *names)}
    )


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    return " ".join(make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def make_word(word_id: int) -> str:
    syllables = ("ba", "ko", "mi", "tu", "le", "sa", "ri", "no", "ve", "du")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
