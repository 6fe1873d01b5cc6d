"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from gridspill.llm.frames import sanitized_text

# Default maximum number of labelled documents used to train a classifier.
MAX_LABELLED = 20_000


def id_hash_bucket(n_buckets: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_buckets``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_buckets


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: Column, max_labelled: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_labelled`` labelled ids, sampled uniformly by hash.

    Null ids and null labels are dropped, and ``labels`` is deduplicated. The sample does not depend on row order, and
    the sampled labels are broadcast to avoid shuffling the texts.
    """
    valid_labels = (
        labels.select("doc_id", label.alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "label").limit(max_labelled)
    )
    return (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
