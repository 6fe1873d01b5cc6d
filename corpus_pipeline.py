"""Pipeline that filters, deduplicates, decontaminates and encodes raw documents into token ids for training.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. The classifiers are
trained on its labelled documents. Every stage except the last filters rows without modifying them.
"""

from pyspark.sql import DataFrame, SparkSession

from gridspill.llm.decontamination import drop_contaminated
from gridspill.llm.frames import read_table
from gridspill.llm.pieces import load_piece_model
from gridspill.llm.quality import drop_low_quality
from gridspill.llm.queries import encode_and_verify, quality_model, toxicity_model
from gridspill.llm.simhash import drop_near_duplicates
from gridspill.llm.toxicity import drop_toxic
from gridspill.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, then decode it to verify a lossless round trip."""
    return encode_and_verify(docs, load_piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
