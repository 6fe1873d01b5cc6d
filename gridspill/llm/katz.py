"""A Katz backoff language model over all n-grams of a corpus, with no count cutoff.

    P(word | context) = discounted count of (context, word) / count of context        if that n-gram was seen
                      = weight(context) * P(word | context without its first word)    otherwise

Each backoff weight normalizes its context's probabilities to sum to exactly 1. The mass discounted from unigrams is the
probability of the unknown word. See Katz, "Estimation of Probabilities from Sparse Data for the Language Model
Component of a Speech Recognizer" (1987).

Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended, so a null or empty text has
one token. A model is a folder with a ``vocabulary`` and the tables ``counts`` and ``weights``, partitioned by shard.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, when

from gridspill.llm import ngram_tables as tables
from gridspill.llm.arrays import to_list_array, lengths_to_offsets, list_sums
from gridspill.llm.frames import sum_arrays
from gridspill.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    discount_ratios,
    apply_discounts,
    frequency_spectrum,
    unseen_mass,
)
from gridspill.llm.ngram_tables import (
    PACKETS_SCHEMA,
    SHARDS_SCHEMA,
    NgramEntries,
    ShardRouter,
)
from gridspill.llm.packing import materialize_parquet, unpack
from gridspill.llm.vocabulary import (
    END_TOKEN,
    count_words,
    encode_blocks,
    estimate_num_partitions,
    build_word_blocks,
)
from gridspill.session import scratch_folder, create_temp_folder
from gridspill.sources.filesystem import FileSystem

# Additive smoothing constant for the baseline unigram model.
_BASE_SMOOTHING = 0.1

# A suffix is frequent if it would fill more than this fraction of a shard.
_FREQUENT_SHARE = 1 / 8

_SCORES_SCHEMA = (
    "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "token_scores array<double>"
)


class PartitionConfig(NamedTuple):
    """Block size, shard size and the maximum number of packets that either sends. These do not affect scores."""

    block_bytes: int = 6 << 20
    shard_tokens: int = 1 << 20
    fan_out: int = 512


class KatzModel(NamedTuple):
    """A model's storage path and global statistics. ``ratios[n - 1]`` holds the discount ratios for n-grams."""

    path: str
    order: int
    n_texts: int
    n_tokens: int
    n_words: int
    ratios: np.ndarray
    unknown_mass: float
    router: ShardRouter


def train_katz(
    docs: DataFrame,
    path: str,
    order: int = 3,
    layout: PartitionConfig = PartitionConfig(),
) -> KatzModel:
    """Train on ``docs`` and save the model to the new folder ``path``. If ``docs`` is empty, every word is unknown."""
    with scratch_folder(docs.sparkSession) as scratch:
        return _train(docs, lit(True), path, scratch, order, layout)[0]


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
    return KatzModel(
        **metadata
        | {
            "path": path,
            "ratios": np.array(metadata["ratios"]),
            "router": ShardRouter(*metadata["router"]),
        }
    )


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    per_token: bool = False,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a baseline unigram model
    with add-0.1 smoothing. With ``per_token``, ``token_scores`` lists each token's contribution to ``score``.
    """
    spark = docs.sparkSession
    folder = create_temp_folder(docs.sparkSession)
    n_partitions = estimate_num_partitions(docs, layout.block_bytes, model.n_words)
    with scratch_folder(spark) as scratch:
        word_blocks = materialize_parquet(
            build_word_blocks(docs, lit(False), layout.block_bytes, n_partitions),
            scratch,
        )
        vocabulary = spark.read.parquet(f"{model.path}/vocabulary")
        blocks = materialize_parquet(
            encode_blocks(word_blocks, vocabulary, n_partitions), f"{folder}/blocks"
        )
    return _score_blocks(blocks, model, folder, per_token, layout).drop("learnt")


def train_and_score(
    docs: DataFrame,
    learn: Column,
    order: int = 3,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Train on the rows where ``learn`` is true (flagged ``learnt``), then score all rows as in ``score_texts``."""
    folder = create_temp_folder(docs.sparkSession)
    model, blocks = _train(
        docs, learn, f"{folder}/model", f"{folder}/blocks", order, layout
    )
    return _score_blocks(blocks, model, folder, False, layout)


def _train(
    docs: DataFrame,
    learn: Column,
    path: str,
    blocks_path: str,
    order: int,
    layout: PartitionConfig,
) -> tuple[KatzModel, DataFrame]:
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = docs.sparkSession
    n_partitions = estimate_num_partitions(docs, layout.block_bytes)
    with scratch_folder(spark) as scratch:
        word_blocks = materialize_parquet(
            build_word_blocks(docs, learn, layout.block_bytes, n_partitions), scratch
        )
        vocabulary = materialize_parquet(count_words(word_blocks), f"{path}/vocabulary")
        blocks = materialize_parquet(
            encode_blocks(word_blocks, vocabulary, n_partitions), blocks_path
        )

    count = col("count")
    n_texts, n_tokens, n_words, *spectrum = vocabulary.agg(
        coalesce(F.sum(when(col("word") == END_TOKEN, count)), lit(0)),
        coalesce(F.sum(count), lit(0)),
        F.count("*"),
        *(
            count_if(count == frequency)
            for frequency in range(MAX_DISCOUNTED_COUNT + 2)
        ),
    ).first()
    threshold = max(_FREQUENT_SHARE * layout.shard_tokens, MAX_DISCOUNTED_COUNT + 1)
    frequent_suffixes = _find_frequent_suffixes(
        blocks, vocabulary, n_words, order, threshold
    )
    router = ShardRouter(
        max(ceil(n_tokens / layout.shard_tokens), 1), frequent_suffixes, layout.fan_out
    )

    packets = blocks.mapInArrow(
        partial(_count_block_ngrams, router, n_words, order), PACKETS_SCHEMA
    )
    counts = materialize_parquet(
        tables.sum_by_ngram(router, packets), f"{path}/counts", ["width", "shard"]
    )
    spectra = sum_arrays(
        counts,
        partial(_frequency_spectra, router),
        (order - 1, MAX_DISCOUNTED_COUNT + 2),
    )
    ratios = np.array(
        [
            discount_ratios(np.array(order_spectrum, float))
            for order_spectrum in (spectrum, *spectra)
        ]
    )
    unknown_mass = unseen_mass(ratios[0], np.array(spectrum), n_tokens)
    model = KatzModel(
        path, order, n_texts, n_tokens, n_words, ratios, unknown_mass, router
    )

    materialize_parquet(
        _backoff_weights(counts, model), f"{path}/weights", ["width", "shard"]
    )
    metadata = model._asdict() | {
        "ratios": ratios.tolist(),
        "router": [router.n_shards, frequent_suffixes, layout.fan_out],
    }
    FileSystem(spark, path).write_text(f"{path}/model.json", json.dumps(metadata))
    return model, blocks


def _extract_block_ngrams(
    block: dict, n_words: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token and a mask of training tokens. Texts are left-padded with a start id."""
    ids = unpack(block["ids"])
    offsets = lengths_to_offsets(block["lengths"])
    ngrams = np.empty((order, len(ids)), np.int64)
    ngrams[0] = ids
    for current, previous in pairwise(ngrams):
        previous[1:] = current[:-1]
        previous[offsets[:-1]] = n_words + 1
    return ngrams, np.repeat(block["learnt"], block["lengths"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because they are large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _find_frequent_suffixes(
    blocks: DataFrame, vocabulary: DataFrame, n_words: int, order: int, threshold: float
) -> list[tuple[list[int], int]]:
    """Return the lower-order n-grams that occur more than ``threshold`` times, with their counts.

    Their words must also be frequent, so only n-grams made up of the lowest word ids are counted.
    """
    frequent_words = (
        vocabulary.filter(col("count") > threshold)
        .select(array("id"), "count")
        .collect()
    )
    n_frequent = len(frequent_words)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            ngrams, is_candidate = _extract_block_ngrams(block, n_words, order - 1)
            for width in range(2, order):
                is_candidate &= (ngrams[:width] <= n_frequent).all(axis=0)
                distinct, inverse = tables.distinct_ngrams(ngrams[:width, is_candidate])
                ids = to_list_array(
                    distinct.T.ravel(), np.arange(distinct.shape[1] + 1) * width
                )
                yield pa.record_batch({"ids": ids, "count": np.bincount(inverse)})

    block_counts = blocks.mapInArrow(count_candidates, "ids array<long>, count long")
    ngram_counts = block_counts.groupBy("ids").agg(F.sum("count").alias("count"))
    return sorted(
        map(
            tuple,
            [*frequent_words, *ngram_counts.filter(col("count") > threshold).collect()],
        )
    )


def _count_block_ngrams(
    router: ShardRouter, n_words: int, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        ngrams, is_train = _extract_block_ngrams(block, n_words, order)
        occurrences = NgramEntries(
            ngrams.compress(is_train, axis=1), [np.ones(is_train.sum(), np.int64)]
        )
        yield tables.build_packets(router, occurrences, block["block"])


def _suffix_counts(router: ShardRouter, shard: NgramEntries) -> np.ndarray:
    """Return the corpus-wide count of each suffix of a shard's n-grams, indexed by ``[length - 1, n-gram]``."""
    counts = router.frequent_counts(shard.grams)
    for width_counts, offsets in zip(
        counts, tables.suffix_run_offsets(shard.grams), strict=True
    ):
        np.maximum(
            width_counts,
            np.repeat(list_sums(shard.values[0], offsets), np.diff(offsets)),
            out=width_counts,
        )
    return counts


def _shard_local_ngrams(
    router: ShardRouter, row: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width from 2, yield the n-grams found only in this shard of ``counts``, with their suffix counts."""
    shard = tables.unpack_entries(row["width"], [row["columns"]])
    counts = _suffix_counts(router, shard)
    is_rare = router.frequent_counts(shard.grams) == 0
    for width, offsets in list(enumerate(tables.suffix_run_offsets(shard.grams), 1))[
        1:
    ]:
        local_indices = offsets[:-1][is_rare[width - 1, offsets[:-1]]]
        yield shard.grams[:width].take(local_indices, axis=1), counts[:width].take(
            local_indices, axis=1
        )


def _frequency_spectra(router: ShardRouter, batch: pa.RecordBatch) -> np.ndarray:
    spectra = [
        [
            frequency_spectrum(counts[-1])
            for _, counts in _shard_local_ngrams(router, row)
        ]
        for row in _iter_rows([batch])
    ]
    return np.sum(spectra, axis=0)


def _backoff_weights(counts: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the log10 backoff weight of every context: the mass discounted from its n-grams, divided by the
    lower-order probability mass of the words that never follow it."""
    router = model.router
    ratios = model.ratios
    n_tokens = model.n_tokens

    def build_context_packets(
        ngrams: np.ndarray, suffix_counts: np.ndarray, sender: int = -1
    ) -> pa.RecordBatch:
        leftover_mass = apply_discounts(1 - ratios[len(ngrams) - 1], suffix_counts[-1])
        lower_order_mass = apply_discounts(ratios[len(ngrams) - 2], suffix_counts[-2])
        return tables.build_packets(
            router,
            NgramEntries(
                ngrams[1:], [suffix_counts[-1], leftover_mass, lower_order_mass]
            ),
            sender,
        )

    def emit_shard_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_context_packets(*entries, row["shard"])
            for row in _iter_rows(batches)
            for entries in _shard_local_ngrams(router, row)
        )

    def compute_log_weights(contexts: NgramEntries) -> list[np.ndarray]:
        total, leftover_mass, lower_order_mass = contexts.values
        lower_order_total = (
            _suffix_counts(router, contexts)[-2]
            if len(contexts.grams) > 1
            else n_tokens
        )
        return [
            np.log10(leftover_mass / total / (1 - lower_order_mass / lower_order_total))
        ]

    frequent_ngrams = [
        router.frequent_of(width)[0] for width in range(2, model.order + 1)
    ]
    frequent_packets = pa.Table.from_batches(
        [
            build_context_packets(ngrams, router.frequent_counts(ngrams))
            for ngrams in frequent_ngrams
        ]
    )
    packets = counts.mapInArrow(emit_shard_packets, PACKETS_SCHEMA).union(
        counts.sparkSession.createDataFrame(frequent_packets)
    )
    return tables.sum_by_ngram(router, packets, compute_log_weights)


def _score_blocks(
    blocks: DataFrame,
    model: KatzModel,
    folder: str,
    per_token: bool,
    layout: PartitionConfig,
) -> DataFrame:
    """Look up the counts and weights that each block needs in the sharded tables, then score its texts."""
    spark, router = blocks.sparkSession, model.router
    n_tokens = (
        blocks.select(explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 1
    )
    n_replicas = ceil(n_tokens / (2 * router.n_shards * layout.shard_tokens))

    def lookup(table: str, widths: Sequence[int], derive: tables.DeriveFn) -> DataFrame:
        requests = blocks.mapInArrow(
            partial(_build_lookup_requests, model, widths), PACKETS_SCHEMA
        )
        shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{model.path}/{table}")
        return materialize_parquet(
            tables.lookup_ngrams(router, shards, requests, derive, n_replicas),
            f"{folder}/{table}",
        )

    counts = lookup("counts", [model.order], partial(_suffix_counts, router))
    weights = lookup("weights", range(1, model.order), tables.own_values)
    cogrouped = blocks.groupBy("block").cogroup(counts.union(weights).groupBy("sender"))
    scores = cogrouped.applyInArrow(
        lambda block, responses: _evaluate_block(model, per_token, block, responses),
        _SCORES_SCHEMA,
    )
    return scores if per_token else scores.drop("token_scores")


def _required_ngrams(
    ngrams: np.ndarray, is_train: np.ndarray, width: int
) -> np.ndarray:
    """Return the lookup keys for ``width``: all n-grams at the full order, or their contexts at lower widths.

    Training texts never back off, so they need no weights and their contexts are skipped.
    """
    return (
        ngrams
        if width == len(ngrams)
        else ngrams[1 : 1 + width].compress(~is_train, axis=1)
    )


def _build_lookup_requests(
    model: KatzModel, widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        ngrams, is_train = _extract_block_ngrams(block, model.n_words, model.order)
        for width in widths:
            yield tables.build_packets(
                model.router,
                NgramEntries(_required_ngrams(ngrams, is_train, width), []),
                block["block"],
            )


def _evaluate_block(
    model: KatzModel, per_token: bool, block_table: pa.Table, responses: pa.Table
) -> pa.Table:
    (block,) = block_table.to_pylist()
    (ngrams, is_train), offsets = _extract_block_ngrams(
        block, model.n_words, model.order
    ), lengths_to_offsets(block["lengths"])

    def gather_values(width: int) -> list[np.ndarray]:
        return tables.gather_responses(
            model.router,
            _required_ngrams(ngrams, is_train, width),
            responses.filter(pc.field("width") == width),
        )

    counts = np.array(gather_values(model.order))
    # A token's context is the n-gram ending at the previous token. The first token's context occurs once per text.
    context_counts = np.vstack(
        [np.full(len(is_train), model.n_tokens), np.roll(counts[:-1], 1, axis=1)]
    )
    context_counts[1:, offsets[:-1]] = model.n_texts
    log_weights = np.zeros(counts.shape)
    log_weights[0] = np.log10(model.unknown_mass)
    for width in range(1, model.order) if not is_train.all() else ():
        log_weights[width, ~is_train] = gather_values(width)[0]

    def log_probability(context_length: int, token_indices: np.ndarray) -> np.ndarray:
        count = counts[context_length, token_indices]
        seen = token_indices[count > 0]
        unseen = token_indices[count == 0]
        discounted_counts = apply_discounts(
            model.ratios[context_length], count[count > 0]
        )
        backoff_scores = (
            log_probability(context_length - 1, unseen) if context_length else 0.0
        )
        result = np.empty(len(token_indices))
        result[count > 0] = np.log10(
            discounted_counts / context_counts[context_length, seen]
        )
        result[count == 0] = log_weights[context_length, unseen] + backoff_scores
        return result

    scores = log_probability(model.order - 1, np.arange(len(is_train)))
    base_scores = np.log10(
        (counts[0] + _BASE_SMOOTHING)
        / (model.n_tokens + _BASE_SMOOTHING * (model.n_words + 1))
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "learnt": block["learnt"],
            "n_tokens": np.diff(offsets),
            "n_known": list_sums(counts[0] > 0, offsets),
            "train_tokens": np.full(len(offsets) - 1, model.n_tokens),
            "base_score": list_sums(base_scores, offsets),
            "score": list_sums(scores, offsets),
            "token_scores": (
                to_list_array(scores, offsets)
                if per_token
                else to_list_array(scores[:0], 0 * offsets)
            ),
        }
    )
