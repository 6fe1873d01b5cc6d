import math
import random
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridspill.llm.good_turing import RESERVED_MASS, discount_ratios
from gridspill.llm.katz import (
    PartitionConfig,
    load_katz,
    score_texts,
    train_and_score,
    train_katz,
)
from gridspill.llm.ngram_tables import distinct_ngrams
from gridspill.llm.packing import pack, unpack
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Small enough that a few thousand tokens produce many blocks, shards, relays and frequent suffixes.
TINY_LAYOUT = PartitionConfig(block_bytes=4000, shard_tokens=400, fan_out=3)

RNG = random.Random(1)
TEXTS = [
    f"{generate_text(RNG, RNG.randint(1, 40), 600)} one hot phrase {generate_text(RNG, 3)}"
    for _ in range(150)
]
ROWS = [
    *enumerate(TEXTS),
    *((200 + copy, TEXTS[1]) for copy in range(60)),
    (300, generate_text(RNG, 3000)),
    *EDGE_CASE_ROWS,
]


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "</s>",
    ]


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(context), n)
            for context, word_counts in self.after.items()
            for n in word_counts.values()
        )
        self.ratios = [
            discount_ratios(
                np.array([count_of_counts[size, n] for n in range(7)], float)
            )
            for size in range(order)
        ]
        self.weight = cache(self.weight)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        padded = ["<s>"] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def probability(self, context: tuple, word: str) -> float:
        if count := self.after[context][word]:
            return (
                self.ratios[len(context)][min(count, 6)]
                * count
                / self.after[context].total()
            )
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context: tuple) -> float:
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in self.after[context]
        )
        return leftover_mass / (
            1
            - math.fsum(
                self.probability(context[1:], word)
                for word in self.after[context]
                if context
            )
        )

    def row(self, text: str | None) -> tuple:
        unigram_counts = self.after[()]
        total = unigram_counts.total()
        counts = [unigram_counts[word] for word in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(unigram_counts) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(*event)) for event in self.events(text))
        return len(counts), sum(count > 0 for count in counts), total, base_score, score


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("katz") / "model")
    train_katz(
        make_documents_df(spark, enumerate(TEXTS[:60])), path, layout=TINY_LAYOUT
    )
    return load_katz(spark, path)


@pytest.mark.parametrize(
    ("order", "layout"),
    [(2, PartitionConfig()), (3, TINY_LAYOUT), (4, TINY_LAYOUT._replace(fan_out=99))],
)
def test_scores_match_reference_regardless_of_partitioning(spark, order, layout):
    train_mask = [doc_id is not None and doc_id % 4 != 0 for doc_id, _ in ROWS]
    reference = ReferenceKatz(
        [
            text
            for (_, text), is_train in zip(ROWS, train_mask, strict=True)
            if is_train
        ],
        order,
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, ROWS), "score", "block", "learnt"
    )
    expected = [
        (doc_id, is_train, *reference.row(text))
        for (doc_id, text), is_train in zip(ROWS, train_mask, strict=True)
    ]
    assert_rows_equal(
        train_and_score(docs, col("doc_id") % 4 != 0, order, layout), expected
    )


def test_saved_model_scores_much_larger_corpus(spark, saved):
    reference = ReferenceKatz(TEXTS[:60], 3)
    assert (
        len(list(Path(saved.path).glob("counts/width=3/shard=*")))
        == saved.router.n_shards
        > 1
    )
    assert {len(ids) for ids, _ in saved.router.frequent} == {1, 2}
    assert_rows_equal(
        score_texts(make_documents_df(spark, ROWS), saved, layout=TINY_LAYOUT),
        [(i, *reference.row(text)) for i, text in ROWS],
    )


def test_conditional_probabilities_sum_to_one(spark, saved):
    words = [
        word
        for (word,) in collect_rows(
            spark.read.parquet(f"{saved.path}/vocabulary").select("word")
        )
    ]
    contexts = ["", "ko", "one hot", "hot phrase", "phrase one", "never seen"]
    rows = [
        (context_id, f"{context} {word}")
        for context_id, context in enumerate(contexts)
        for word in [*words, "unknown"]
    ]
    totals = Counter()
    for row in score_texts(
        make_documents_df(spark, rows), saved, per_token=True
    ).collect():
        totals[row.doc_id] += 10 ** row.token_scores[len(contexts[row.doc_id].split())]
    assert list(totals.values()) == pytest.approx([1.0] * len(contexts), abs=1e-12)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores = train_and_score(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert_rows_equal(
        scores, [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(train_and_score(make_documents_df(spark, []), lit(True))) == []


def test_discounted_mass_equals_singleton_mass():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35.0])
    ratios = discount_ratios(count_of_counts)
    assert ratios[1] == pytest.approx((2 * 300 / 1000 - 0.21) / (1 - 0.21))
    assert sum(
        count_of_counts[n] * n * (1 - ratios[n]) for n in range(1, 6)
    ) == pytest.approx(1000)


def test_degenerate_counts_fall_back_to_absolute_discounting():
    assert discount_ratios(np.zeros(7)).tolist() == pytest.approx(
        [1, 0.5, 0.75, 2.5 / 3, 0.875, 0.9, 1 - RESERVED_MASS]
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.floats(allow_nan=False)))
def test_pack_unpack_round_trip(integers, doubles):
    assert unpack(pack(np.array(integers, np.int64))).tolist() == integers
    assert unpack(pack(np.array(doubles, float))).tolist() == doubles


def test_distinct_ngrams_handles_ids_too_large_for_single_integer_key():
    ngrams = np.tile(np.random.default_rng(0).integers(0, 2**40, (8, 3000)), 2)
    distinct, inverse_indices = distinct_ngrams(ngrams)
    assert distinct.T.tolist() == sorted(ngrams[:, :3000].T.tolist())
    assert np.array_equal(distinct[:, inverse_indices], ngrams)
