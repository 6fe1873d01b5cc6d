"""Near-duplicate text detection with SimHash."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, min_by, row_number, struct, xxhash64

from gridspill.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from gridspill.llm.frames import apply_text_udf, row_key
from gridspill.llm.pigeonhole import find_spanning_links
from gridspill.llm.words import hash_spans, split_words
from gridspill.operators.graph import find_connected_components
from gridspill.session import materialize


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words is joined with
    spaces and hashed with XXH64; a shorter text is a single shingle. A bit is set if it is set in more than half of the
    hashes, so ties give 0. A text without words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long")


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, n_parts: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all of its ids are null. Texts without words get no
    special handling. Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no
    more than one document.
    """
    hashed, components = _compute_components(docs, shingle_words, max_distance, n_parts)
    return hashed.join(components.hint("merge"), "fingerprint").select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, n_parts: int = 3
) -> DataFrame:
    """Keep one full row per ``simhash_components`` component: a single copy of the row with the smallest id.

    Texts are joined only to the keys of dropped or repeated rows. Those keys are materialized first, so Spark can
    broadcast them when there are few.
    """
    hashed, components = _compute_components(docs, shingle_words, max_distance, n_parts)
    key_counts = (
        hashed.groupBy("key", "fingerprint")
        .count()
        .join(components.hint("merge"), "fingerprint")
    )
    is_canonical = (col("key") == col("keeper")).alias("stays")
    duplicate_keys = materialize(
        key_counts.filter(~is_canonical | (col("count") > 1)).select(
            "key", is_canonical
        )
    )

    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    repeated = rows.join(duplicate_keys.filter("stays"), "key", "left_semi")
    # Partitioning by the key's fields keeps the window independent of the join's partitioning, so a skewed key can be
    # split and partially deduplicated in each split.
    key_window = Window.partitionBy("key.doc_id", "key.text_hash").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = repeated.withColumn("copy", row_number().over(key_window)).filter(
        col("copy") == 1
    )
    return (
        rows.join(duplicate_keys, "key", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int, n_parts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the component of each distinct fingerprint.

    The second table holds the smallest row key of the fingerprint (``first``) and of its component (``keeper``). Tables
    with a row for nearly every document use sort-merge joins, as they are far larger in memory than on disk.
    """
    hashed = materialize(
        docs.select(
            row_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(_min_row_key("key").alias("first"))
    )
    roots = find_connected_components(
        find_spanning_links(distinct.select("fingerprint"), max_distance, n_parts)
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = joined.withColumn("root", coalesce("root", "fingerprint"))
    # Joining materialized aggregates lets adaptive query execution split a heavily skewed component or fingerprint.
    canonical_keys = materialize(
        with_roots.groupBy("root").agg(_min_row_key("first").alias("keeper"))
    )
    return hashed, materialize(
        with_roots.join(canonical_keys.hint("merge"), "root").drop("root")
    )


def _min_row_key(key: str) -> Column:
    """Return the row key with the smallest id, ordering null ids last."""
    return min_by(key, struct(col(key)["doc_id"].isNull(), key))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(texts)
    data, byte_offsets = from_binary_array(words)
    joined = np.insert(data, byte_offsets[1:], ord(" ")).tobytes()
    word_starts = byte_offsets + np.arange(len(byte_offsets))

    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(word_offsets[:-1], n_shingles)
    ends = word_starts[first_words + np.repeat(widths, n_shingles)] - 1
    return pa.array(
        _bitwise_majority(
            hash_spans(joined, word_starts[first_words], ends), n_shingles
        )
    )


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counting votes byte by byte from per-text histograms."""
    bits_of_byte = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bins = 256 * parent_indices(lengths_to_offsets(counts))
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    votes = [
        np.bincount(bins + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ bits_of_byte
        for byte in columns
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
