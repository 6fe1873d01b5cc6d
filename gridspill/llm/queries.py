"""Jobs that run the corpus operators on a directory of Parquet tables.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` for a subset of them;
``benchmark`` has ``item_id`` and ``text``; ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, size

from gridspill.llm.decontamination import mark_contaminated
from gridspill.llm.embedding_dedup import find_embedding_duplicates
from gridspill.llm.frames import read_table
from gridspill.llm.katz import train_and_score
from gridspill.llm.labelled import id_hash_bucket
from gridspill.llm.licenses import scan_licenses
from gridspill.llm.pieces import PieceModel, load_piece_model
from gridspill.llm.quality import RuleEnsemble, score_quality, train_quality
from gridspill.llm.segmentation import encode
from gridspill.llm.sharding import assign_shards, text_bytes, text_digest, text_size
from gridspill.llm.simhash import simhash_components
from gridspill.llm.token_counts import count_tokens
from gridspill.llm.toxicity import (
    ClassifierChain,
    score_toxicity,
    train_chain_from_flag,
)
from gridspill.session import materialize


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a Katz trigram model, with 10% ``held_out``."""
    scores = train_and_score(
        read_table(spark, data_dir, "documents"), learn=id_hash_bucket(10) != 0
    )
    held_out = (~col("learnt")).alias("held_out")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        perplexity,
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return encode_and_verify(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licence and notice positions for each document that declares a licence."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "coverage", "notices"
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, minimising the largest shard's bytes and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every boundary.
    """
    columns = (
        text_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    doc_metadata = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *columns)
    )
    sharded = assign_shards(
        doc_metadata, n_shards, col("size"), col("digest"), col("doc_id")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, with the matched item count and coverage."""
    marked = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select("doc_id", "contaminated", "n_items", "coverage")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability per toxicity category. ``held_out`` labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_label_held_out().alias("held_out"), "text"
    )
    return score_toxicity(docs, toxicity_model(spark, data_dir)).drop("text")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 4-word shingles and its near-duplicate cluster (within 4 bits)."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links (cosine similarity >= 0.93), its cluster, and whether to keep it."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )
    return token_counts.select("doc_id", "n_tokens", "n_pre_tokens", "log_probability")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality. ``held_out`` labels are excluded from training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    return train_quality(
        read_table(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ClassifierChain:
    return train_chain_from_flag(
        read_table(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each document and report in ``round_trip`` whether its pieces decode to the original text."""
    encoded = encode(docs, model, verify=True)
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", "piece_ids", n_pieces, "log_probability", "alternatives", "round_trip"
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def _is_label_held_out() -> Column:
    """Return a predicate selecting the 25% of labels held out to evaluate the classifiers."""
    return id_hash_bucket(4).eqNullSafe(2)
