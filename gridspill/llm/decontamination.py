"""Benchmark decontamination: detect documents that quote or closely paraphrase benchmark items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    inline_outer,
    lit,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from gridspill.llm.frames import (
    apply_text_udf,
    row_key,
    temp_column_name,
    sanitized_text,
)
from gridspill.llm.latent import (
    LatentIndex,
    LsaConfig,
    build_index,
    count_passages,
    prepare_corpus,
    find_similar_passages,
)
from gridspill.llm.words import tokenize
from gridspill.session import materialize, create_temp_folder

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "cosine": pa.float64(),
            "coverage": pa.float64(),
            "answer_found": pa.bool_(),
        }
    )
)

# Maximum number of block indexes a task holds at once. Each takes tens of megabytes.
_BLOCKS_PER_PASS = 4

# Base of the polynomial hash over n-grams of term ids. A collision only costs an extra verification.
_ROLLING_HASH_BASE = 1_000_003


class LeakCriteria(NamedTuple):
    """Thresholds for classifying a match as a benchmark leak.

    Candidates are passages with a cosine similarity of at least ``min_cosine``, plus every verbatim copy of an item or
    of a passage-length span of it, regardless of context. Coverage is the fraction of an item's terms in its longest
    common subsequence with the text around a candidate. It must reach ``min_coverage``, or ``min_coverage_with_answer``
    if that text also contains the item's answer verbatim. If an item has no answer, its last ``closing_terms`` terms
    are used instead. Items with fewer than ``min_terms`` terms are skipped because they can match by chance.

    Regardless of coverage, quoting any passage-length span of an item also counts as a leak: all of the span's terms
    must appear in order, interleaved with at most the same number of other terms.
    """

    min_cosine: float = 0.2
    min_coverage: float = 0.75
    min_coverage_with_answer: float = 0.55
    closing_terms: int = 4
    min_terms: int = 6


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items, encoded as term ids in a block-local vocabulary."""

    ids: list[int]
    vocabulary: pa.Array
    texts: list[list[int]]
    answers: list[list[int]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: LeakCriteria = LeakCriteria(),
    semantics: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``item_id``, ``cosine``, ``coverage`` and ``answer_found``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. Every document passage is scored by
    cosine similarity in a latent semantic (LSA) space, and each candidate is then verified lexically, ignoring case,
    punctuation and layout. Null or empty texts and items never match; duplicate rows produce duplicate matches.
    ``cosine`` is 0 for a verbatim copy with no passage that reaches ``evidence.min_cosine``.

    The benchmark is processed in blocks of about ``2 * semantics.rank`` passages, which a space of that rank represents
    well. This bounds the data sent to each task. Each block's space is fitted on the materialized terms of the whole
    corpus, and searching it takes one scan of the texts with no shuffle.
    """
    leaks_df = _materialize_leaks(
        docs, _build_search_columns(docs, benchmark, evidence, semantics)
    )
    return leaks_df.select("key.doc_id", *_LEAKS_TYPE.value_type.names)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: LeakCriteria = LeakCriteria(),
    semantics: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the maximum ``coverage`` (0 if there is no leak); see ``find_leaks``."""
    leaks_by_doc = _materialize_leaks(
        docs, _build_search_columns(docs, benchmark, evidence, semantics)
    ).groupBy("key")
    leak_stats_df = leaks_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
    )
    joined_df = _join_on_row_key(
        docs.drop("n_items", "coverage"), leak_stats_df, "left"
    )
    metric_columns = {name: coalesce(name, lit(0)) for name in ("n_items", "coverage")}
    return joined_df.withColumns(
        metric_columns | {"contaminated": col("n_items").isNotNull()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: LeakCriteria = LeakCriteria(),
    semantics: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Drop documents matched by ``find_leaks``, leaving the remaining rows unchanged.

    The first ``_BLOCKS_PER_PASS`` benchmark blocks are applied as filters, so only additional blocks require a join.
    """
    search_columns = _build_search_columns(docs, benchmark, evidence, semantics)
    filters = [
        size(leaks_column) == 0
        for leaks_column in islice(search_columns, _BLOCKS_PER_PASS)
    ]
    return reduce(
        DataFrame.where,
        filters,
        _join_on_row_key(
            docs, _materialize_leaks(docs, search_columns).select("key"), "left_anti"
        ),
    )


def common_subsequence_length(
    item_terms: Sequence[int], doc_terms: Sequence[int]
) -> int:
    """Return the length of the longest common subsequence (LCS), using a bit vector with one bit per item term.

    See Crochemore et al., "A Fast and Practical Bit-Vector Algorithm for the Longest Common Subsequence Problem".
    """
    term_masks = defaultdict(int)
    for position, term in enumerate(item_terms):
        term_masks[term] |= 1 << position
    unmatched = full_mask = (1 << len(item_terms)) - 1
    for mask in filter(None, map(term_masks.get, doc_terms)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(item_terms) - unmatched.bit_count()


def _join_on_row_key(docs: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join on ``key``. Materializes ``right_df`` first so Spark knows whether it is small enough to broadcast."""
    join_key = temp_column_name()
    return (
        docs.withColumn(join_key, row_key())
        .join(materialize(right_df).withColumnRenamed("key", join_key), join_key, how)
        .drop(join_key)
    )


def _build_search_columns(
    docs: DataFrame, benchmark: DataFrame, evidence: LeakCriteria, semantics: LsaConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that finds leaks of the block's items in ``text``."""
    corpus = prepare_corpus(docs, semantics)
    leaks_type = from_arrow_type(_LEAKS_TYPE).simpleString()
    for block in _blocks(benchmark, evidence, semantics):
        index = build_index(
            corpus, tokenize(pa.array([item.text for item in block])), semantics
        )
        yield apply_text_udf(
            partial(_search_leaks, index, _encode_block(block, evidence), evidence),
            leaks_type,
        )


def _materialize_leaks(docs: DataFrame, search_columns: Iterator[Column]) -> DataFrame:
    spark = docs.sparkSession
    temp_dir = create_temp_folder(docs.sparkSession)
    for leaks_column in search_columns:
        # Use inline_outer so Spark does not evaluate the UDF a second time just to filter out empty results.
        leaks_df = docs.select(
            row_key().alias("key"), inline_outer(leaks_column)
        ).where(col("cosine").isNotNull())
        leaks_df.write.mode("append").parquet(temp_dir)
    schema = docs.select(
        row_key().alias("key"), inline(lit(None).cast(from_arrow_type(_LEAKS_TYPE)))
    ).schema
    return spark.read.schema(schema).parquet(temp_dir)


def _blocks(
    benchmark: DataFrame, evidence: LeakCriteria, semantics: LsaConfig
) -> Iterator[list[Row]]:
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items_df = benchmark.select(
        "item_id",
        sanitized_text().alias("text"),
        coalesce(answer, lit("")).alias("answer"),
    )
    block, n_passages = [], 0
    for item in items_df.distinct().orderBy(*items_df.columns).toLocalIterator():
        n_terms = len(tokenize(pa.array([item.text])).codes)
        if n_terms >= max(evidence.min_terms, 1):
            block.append(item)
            n_passages += count_passages(np.array(n_terms), semantics.stride)
        if n_passages >= 2 * semantics.rank or len(block) >= semantics.rank:
            yield block
            block, n_passages = [], 0
    if block:
        yield block


def _encode_block(block: list[Row], evidence: LeakCriteria) -> _BenchmarkBlock:
    tokens = tokenize(
        pa.array([text for item in block for text in (item.text, item.answer)])
    )
    term_ids = [
        tokens.codes[start:end].tolist() for start, end in pairwise(tokens.bounds)
    ]
    answers = [
        answer or text[-evidence.closing_terms :]
        for text, answer in zip(term_ids[::2], term_ids[1::2], strict=True)
    ]
    return _BenchmarkBlock(
        [item.item_id for item in block], tokens.vocabulary, term_ids[::2], answers
    )


def _search_leaks(
    index: LatentIndex, items: _BenchmarkBlock, evidence: LeakCriteria, texts: pa.Array
) -> pa.Array:
    tokens = tokenize(texts)
    term_ids = (
        pc.index_in(tokens.vocabulary, items.vocabulary)
        .fill_null(-1)
        .to_numpy()[tokens.codes]
    )
    candidates = defaultdict(dict)
    for doc_idx, item_idx, start, cosine in find_similar_passages(
        index, tokens, evidence.min_cosine
    ):
        candidates[doc_idx, item_idx][start] = max(
            cosine, candidates[doc_idx, item_idx].get(start, 0.0)
        )
    for position, item_idx in _find_verbatim_matches(
        items, term_ids, index.stride, max(min(evidence.min_terms, index.stride), 1)
    ):
        doc_idx = int(np.searchsorted(tokens.bounds, position, "right")) - 1
        candidates[doc_idx, item_idx].setdefault(
            int(position - tokens.bounds[doc_idx]) // index.stride * index.stride, 0.0
        )

    leaks = [[] for _ in texts]
    for (doc_idx, item_idx), cosines in sorted(candidates.items()):
        doc_terms = term_ids[tokens.bounds[doc_idx] : tokens.bounds[doc_idx + 1]]
        # A copy that overlaps the passage extends at most the item's length beyond either end.
        margin = len(items.texts[item_idx]) + len(items.answers[item_idx])
        windows = (
            doc_terms[
                max(start - margin, 0) : start + 2 * index.stride + margin
            ].tolist()
            for start in cosines
        )
        results = (
            _verify_candidate(items, item_idx, window, evidence, 2 * index.stride)
            for window in windows
        )
        if matches := list(filter(None, results)):
            leaks[doc_idx].append(
                (items.ids[item_idx], max(cosines.values()), *max(matches))
            )
    return pa.array(leaks, _LEAKS_TYPE)


def _find_verbatim_matches(
    items: _BenchmarkBlock, term_ids: np.ndarray, stride: int, ngram_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (position, item index) for each n-gram in ``term_ids`` whose hash matches one starting an item's stride."""

    def hash_ngrams(terms: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(terms) + 1 - ngram_size, 0), np.int64)
        for offset in range(ngram_size):
            hashes *= _ROLLING_HASH_BASE
            hashes += terms[offset : offset + len(hashes)]
        return hashes

    items_by_hash = defaultdict(set)
    for item_idx, item_terms in enumerate(items.texts):
        for ngram_hash in hash_ngrams(np.array(item_terms))[::stride].tolist():
            items_by_hash[ngram_hash].add(item_idx)
    hashes = hash_ngrams(term_ids)
    positions = pc.indices_nonzero(
        pc.is_in(hashes, pa.array(list(items_by_hash), pa.int64()))
    ).to_pylist()
    return (
        (position, item_idx)
        for position in positions
        for item_idx in items_by_hash[int(hashes[position])]
    )


def _verify_candidate(
    items: _BenchmarkBlock,
    item_idx: int,
    window: list[int],
    evidence: LeakCriteria,
    passage_length: int,
) -> tuple[float, bool] | None:
    """Return ``(coverage, answer_found)`` if they meet the leak criteria or a full passage is quoted, else None."""
    item_terms = items.texts[item_idx]
    answer_terms = items.answers[item_idx]
    coverage_threshold = min(evidence.min_coverage, evidence.min_coverage_with_answer)
    # Prefilter on unordered term overlap, which rejects most candidates and is much cheaper than LCS.
    overlap_mask = bytes(map(set(window).__contains__, item_terms))
    is_quoted = b"\1" * passage_length in overlap_mask and _quotes_passage(
        item_terms, window, passage_length
    )
    if overlap_mask.count(1) / len(item_terms) < coverage_threshold and not is_quoted:
        return None
    if (
        coverage := common_subsequence_length(item_terms, window) / len(item_terms)
    ) < coverage_threshold and not is_quoted:
        return None
    answer_found = any(
        window[position : position + len(answer_terms)] == answer_terms
        for position in range(len(window))
    )
    return (
        (coverage, answer_found)
        if is_quoted or answer_found or coverage >= evidence.min_coverage
        else None
    )


def _quotes_passage(item_terms: list[int], window: list[int], length: int) -> bool:
    """Return whether any ``length`` consecutive item terms occur in order within a ``2 * length`` span of the window."""
    term_positions = defaultdict(list)
    for position, term in enumerate(window):
        term_positions[term].append(position)
    for start in range(len(item_terms) - length + 1):
        for position in term_positions[item_terms[start]]:
            end = position + 2 * length
            try:
                for term in item_terms[start + 1 : start + length]:
                    position = window.index(term, position + 1, end)
            except ValueError:
                continue
            return True
    return False
