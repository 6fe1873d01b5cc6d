"""Latent semantic analysis (LSA) search for corpus passages similar to those of a few query texts.

A passage is a sliding window of two consecutive strides of terms, so passages overlap by half and cover the whole text.
Terms are hashed into a fixed number of buckets, which bounds the size of every table sent to the tasks. Term frequency
within a passage is binary, so that a repeated word cannot dominate the other terms.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridspill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    positions_in_list,
    concat_ranges,
    sorted_distinct,
)
from gridspill.llm.frames import apply_text_udf, sum_arrays, text_slices
from gridspill.llm.svd import randomised_svd
from gridspill.llm.words import Tokens, hash_words, tokenize
from gridspill.session import materialize

NUM_BUCKETS = 1 << 20

# Zero-weight bucket that pads a text's last passage and replaces duplicate terms.
_PADDING_BUCKET = NUM_BUCKETS

_PASSAGE_BATCH_SIZE = 128

# Every SVD task emits a matrix of partial sums, so use a small number of large tasks.
_MIN_PASSAGES_PER_TASK = 300_000
_MAX_PASSAGES_PER_TASK = 10_000_000

# Bytes of stored terms to split into passages at a time.
_PASSAGE_SLICE_BYTES = 1 << 18


class LsaConfig(NamedTuple):
    """Configuration for building the latent space.

    Document frequencies are computed over the whole corpus. The SVD is fitted on all query and corpus passages, with
    the total weight of the corpus passages set to ``corpus_weight`` times that of the query passages. The matrix
    columns are the union of the query terms and the ``common_terms`` most frequent corpus terms.
    """

    stride: int = 16
    rank: int = 256
    corpus_weight: float = 1.0
    common_terms: int = 2048


class Corpus(NamedTuple):
    """A tokenized corpus: the inverse document frequency of each bucket, and each text encoded as term ``buckets``."""

    idf: np.ndarray
    texts: DataFrame
    n_passages: int


class Passages(NamedTuple):
    """Passage ``i`` spans ``strides[first[i]]`` and the next row, starting at term ``start[i]`` of text ``text[i]``."""

    strides: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray


class LatentIndex(NamedTuple):
    """Search index of the query passages.

    ``affinities[row_of[bucket], q]`` is the dot product of a term's latent vector and the unit vector of query passage
    ``q``.
    """

    stride: int
    idf: np.ndarray
    row_of: np.ndarray
    affinities: np.ndarray
    query_text: np.ndarray


def prepare_corpus(docs: DataFrame, settings: LsaConfig) -> Corpus:
    """Tokenize every text once, then count the passages and compute inverse document frequencies."""
    texts = materialize(
        docs.select(
            apply_text_udf(
                lambda batch: _pack_buckets(tokenize(batch)), "binary"
            ).alias("buckets")
        )
    )
    counts = sum_arrays(
        texts, partial(_count_document_frequencies, settings.stride), (NUM_BUCKETS + 2,)
    )
    n_texts, n_passages = counts[NUM_BUCKETS:]
    idf = np.zeros(NUM_BUCKETS + 1, np.float32)
    idf[:NUM_BUCKETS] = 1 + np.log((n_texts + 1) / (counts[:NUM_BUCKETS] + 1))
    return Corpus(idf, texts, int(n_passages))


def build_index(corpus: Corpus, queries: Tokens, settings: LsaConfig) -> LatentIndex:
    """Run SVD on the TF-IDF matrix of query and corpus passages, and project the query passages into latent space."""
    spark = corpus.texts.sparkSession
    passages = split_passages(queries, settings.stride)
    query_buckets = _distinct_buckets(passages)
    columns = np.union1d(
        query_buckets[query_buckets != _PADDING_BUCKET],
        np.argsort(corpus.idf[:NUM_BUCKETS], kind="stable")[: settings.common_terms],
    )
    # Put frequent terms first for memory locality: the sums that most passages update end up close together.
    columns = columns[np.argsort(corpus.idf[columns], kind="stable")]
    row_of = np.full(NUM_BUCKETS + 1, len(columns), np.int32)
    row_of[columns] = np.arange(len(columns))

    scale = (
        settings.corpus_weight * len(query_buckets) / max(corpus.n_passages, 1)
    ) ** 0.5
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        corpus.n_passages // _MIN_PASSAGES_PER_TASK,
    )
    texts = corpus.texts.coalesce(
        max(parallelism, ceil(corpus.n_passages / _MAX_PASSAGES_PER_TASK), 1)
    )
    query_rows = spark.createDataFrame(
        pa.table({"buckets": _pack_buckets(queries)})
    ).coalesce(1)
    rows = texts.withColumn("scale", lit(scale)).union(
        query_rows.withColumn("scale", lit(1.0))
    )
    to_tf_idf = partial(_tf_idf_rows, corpus.idf, row_of, settings.stride)
    _, basis = randomised_svd(rows, len(columns), settings.rank, expand=to_tf_idf)

    basis *= corpus.idf[columns, None]
    term_vectors = np.pad(basis.astype(np.float32), ((0, 1), (0, 0)))
    query_vectors = sum(term_vectors[rows] for rows in row_of[query_buckets].T)
    unit_vectors = query_vectors / np.maximum(
        np.linalg.norm(query_vectors, axis=1, keepdims=True), 1e-12
    )
    return LatentIndex(
        settings.stride,
        corpus.idf,
        row_of,
        term_vectors @ unit_vectors.T,
        passages.text,
    )


def find_similar_passages(
    index: LatentIndex, tokens: Tokens, min_cosine: float
) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(text, query text, passage start, cosine)`` for each passage pair with cosine at least ``min_cosine``.

    The cosine compares the passage's TF-IDF vector with the query passage's reconstruction from the latent space, so
    out-of-vocabulary terms lower the similarity instead of being ignored. Projection is linear, so a passage's dot
    products are the sums of those of its terms, and each stride is summed once and reused for both of its passages.
    Terms that appear in both strides of a passage are then subtracted once to avoid double counting.
    """
    passages = split_passages(tokens, index.stride)
    distinct, duplicates = _split_distinct_and_duplicates(_concat_strides(passages))
    norms = _tf_idf_norms(index.idf, distinct)
    duplicates = np.sort(duplicates, axis=1)
    for offset in range(0, len(passages.first), _PASSAGE_BATCH_SIZE):
        first_strides = passages.first[offset : offset + _PASSAGE_BATCH_SIZE]
        stride_sums = np.zeros(
            (first_strides[-1] + 2 - first_strides[0], len(index.query_text)),
            np.float32,
        )
        for rows in index.row_of[
            passages.strides[first_strides[0] : first_strides[-1] + 2]
        ].T:
            stride_sums += index.affinities.take(rows, axis=0)
        dot_products = (stride_sums[:-1] + stride_sums[1:])[
            first_strides - first_strides[0]
        ]
        for duplicate_buckets in duplicates[offset : offset + len(first_strides)].T:
            if not len(rows := np.flatnonzero(duplicate_buckets != _PADDING_BUCKET)):
                break
            dot_products[rows] -= index.affinities.take(
                index.row_of[duplicate_buckets[rows]], axis=0
            )
        is_match = (
            dot_products
            >= min_cosine * norms[offset : offset + len(first_strides), None]
        )
        rows, queries = np.divmod(np.flatnonzero(is_match), len(index.query_text))
        matches = offset + rows
        cosines = dot_products[rows, queries] / norms[offset + rows]
        columns = (
            passages.text[matches],
            index.query_text[queries],
            passages.start[matches],
            cosines,
        )
        yield from zip(*(column.tolist() for column in columns), strict=True)


def count_passages(n_terms: np.ndarray, stride: int) -> np.ndarray:
    return np.where(n_terms > 0, np.maximum((n_terms - 1) // stride, 1), 0)


def split_passages(tokens: Tokens, stride: int) -> Passages:
    return _build_passages(_term_buckets(tokens), tokens.bounds, stride)


def _build_passages(
    buckets: np.ndarray, text_offsets: np.ndarray, stride: int
) -> Passages:
    n_terms = np.diff(text_offsets)
    n_passages = count_passages(n_terms, stride)
    stride_offsets = lengths_to_offsets(n_passages + (n_passages > 0))
    padded = np.full(stride_offsets[-1] * stride, _PADDING_BUCKET, np.int32)
    padded[concat_ranges(stride_offsets[:-1] * stride, n_terms)] = buckets
    passage_offsets = lengths_to_offsets(n_passages)
    first_strides = concat_ranges(stride_offsets[:-1], n_passages)
    strides, _ = _split_distinct_and_duplicates(padded.reshape(-1, stride))
    return Passages(
        strides,
        first_strides,
        parent_indices(passage_offsets),
        positions_in_list(passage_offsets) * stride,
    )


def _term_buckets(tokens: Tokens) -> np.ndarray:
    return (
        (hash_words(tokens.vocabulary) % NUM_BUCKETS)
        .astype(np.int32)
        .take(tokens.codes)
    )


def _pack_buckets(tokens: Tokens) -> pa.BinaryArray:
    """Serialize each text's term buckets to binary, which Spark transfers much faster than arrays."""
    return to_binary_array(_term_buckets(tokens).view(np.uint8), 4 * tokens.bounds)


def _unpack_buckets(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = from_binary_array(packed)
    return data.view(np.int32), byte_offsets // 4


def _split_distinct_and_duplicates(
    buckets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split each row into its distinct buckets and their duplicates, both padded to the row's width."""
    sorted_buckets = np.sort(buckets, axis=1)
    is_duplicate = np.zeros(sorted_buckets.shape, bool)
    is_duplicate[:, 1:] = sorted_buckets[:, 1:] == sorted_buckets[:, :-1]
    return np.where(is_duplicate, _PADDING_BUCKET, sorted_buckets), np.where(
        is_duplicate, sorted_buckets, _PADDING_BUCKET
    )


def _distinct_buckets(passages: Passages) -> np.ndarray:
    return _split_distinct_and_duplicates(_concat_strides(passages))[0]


def _concat_strides(passages: Passages) -> np.ndarray:
    return np.hstack(
        [passages.strides[passages.first], passages.strides[passages.first + 1]]
    )


def _tf_idf_norms(idf: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector, given its distinct buckets."""
    return np.linalg.norm(idf.take(buckets), axis=1)


def _count_document_frequencies(stride: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each bucket, followed by the text count and the passage count."""
    counts = np.zeros(NUM_BUCKETS + 2)
    for row_slice in text_slices(batch["buckets"], _PASSAGE_SLICE_BYTES):
        buckets, offsets = _unpack_buckets(batch["buckets"][row_slice])
        np.add.at(
            counts,
            sorted_distinct(parent_indices(offsets) * NUM_BUCKETS + buckets)
            & NUM_BUCKETS - 1,
            1.0,
        )
        counts[NUM_BUCKETS:] += (
            len(offsets) - 1,
            count_passages(np.diff(offsets), stride).sum(),
        )
    return counts


def _tf_idf_rows(
    idf: np.ndarray, row_of: np.ndarray, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's sparse TF-IDF vector, scaled to norm ``scale``, then filtered to the terms in ``row_of``."""
    for batch in batches:
        for row_slice in text_slices(batch["buckets"], _PASSAGE_SLICE_BYTES):
            passages = _build_passages(
                *_unpack_buckets(batch["buckets"][row_slice]), stride
            )
            buckets = _distinct_buckets(passages)
            values = idf.take(buckets)
            columns = row_of.take(buckets)
            scales = batch["scale"][row_slice].to_numpy()[
                passages.text
            ] / np.linalg.norm(values, axis=1)
            in_vocabulary = columns != row_of[_PADDING_BUCKET]
            indices, offsets = np.flatnonzero(in_vocabulary), lengths_to_offsets(
                in_vocabulary.sum(axis=1)
            )
            entries = columns.take(indices), (values * scales[:, None]).take(indices)
            yield pa.record_batch(
                [to_list_array(array, offsets) for array in entries],
                ["columns", "values"],
            )
