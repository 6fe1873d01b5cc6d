import math
import random

import pytest

from gridspill.llm.quality import (
    STATISTICS,
    Condition,
    RuleEnsemble,
    drop_low_quality,
    rule_indicators,
    score_quality,
    text_statistics,
    train_quality,
)
from gridspill.session import create_small_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(7)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " ### "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
)

HANDCRAFTED_MODEL = RuleEnsemble(
    2.0,
    {
        (Condition("words", False, 0.0),): -3.0,
        (
            Condition("words", True, 4.0),
            Condition("capitals_per_word", True, 0.5),
        ): -2.0,
    },
)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [generate_text(RNG, RNG.randint(20, 200)) for _ in range(400)]
    rows = [
        (i, text if i % 4 else TEXT_CORRUPTIONS[i % 3](text))
        for i, text in enumerate(texts)
    ]
    label_rows = [
        *((i, int(i % 4 > 0)) for i in range(250)),
        (1, 1),
        (300, None),
        (None, 0),
        (10**6, 0),
    ]
    return [*rows, *EDGE_CASE_ROWS], make_labels_df(spark, label_rows, "quality")


def test_sparse_model_classifies_held_out_texts_regardless_of_partitioning(
    spark, corpus
):
    rows, labels = corpus
    model = train_quality(make_documents_df(spark, rows), labels)
    assert 0 < len(model.weights) <= 40 and max(map(len, model.weights)) > 1
    held_out = score_quality(make_documents_df(spark, rows[250:400]), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(held_out, [(i, int(i % 4 > 0)) for i in range(250, 400)])
    assert (
        train_quality(make_documents_df(spark, rows[::-1], partitions=1), labels)
        == model
    )


def test_candidate_rules_preserve_threshold_precision(spark):
    threshold = 1e-7 / 3
    rules = [
        (Condition("words", True, threshold),),
        (Condition("words", False, threshold), Condition("words", True, -1.0)),
    ]
    stats_df = create_small_df(
        spark, [(threshold,), (math.nextafter(threshold, 1),), (-1.0,)], "words double"
    )
    assert [
        indicators
        for (indicators,) in stats_df.select(rule_indicators(rules)).collect()
    ] == [[0, 1], [1, 0], [0, 0]]


def test_computes_statistics_for_short_text(spark):
    stats = (
        make_documents_df(spark, [(1, "Go go go!\n\n1 1 #, b.\nGo go go!")])
        .select(text_statistics())
        .first()[0]
    )
    assert stats.asDict() == dict(
        zip(STATISTICS, [10, 3, 10 / 3, 0.6, 2 / 3, 0.1, 0.2, 0.2, 0.1, 0.2, 0.2])
    )


def test_compiled_rules_score_edge_cases_and_long_texts_without_udf_or_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (1, "A B C D"), (2, "Word " * 200_000)]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "score", "words")
    log_odds = [-1, -1, -1, 2, -1, 2, 2, 2, 0, 2, 2, 0]
    scored_df = score_quality(docs, HANDCRAFTED_MODEL)
    expected = [
        (i, 1 / (1 + math.exp(-x)), int(x == 2), "clash")
        for (i, _), x in zip(rows, log_odds, strict=True)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "score", "predicted", "words"), expected
    )
    expected_retained = [
        (*row, *["clash"] * 5) for row, x in zip(rows, log_odds, strict=True) if x >= 0
    ]
    assert_rows_equal(
        drop_low_quality(docs, HANDCRAFTED_MODEL, threshold=0.5), expected_retained
    )
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)


def test_single_class_or_empty_input_falls_back_to_smoothed_base_rate(spark):
    labels = make_labels_df(
        spark, [(9001, 1), (9002, 1), (9003, 1), (9005, 1)], "quality"
    )
    model = train_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), labels, max_labelled=3
    )
    assert_rows_equal(
        score_quality(make_documents_df(spark, EDGE_CASE_ROWS[:1]), model).select(
            "score"
        ),
        [(0.8,)],
    )
    assert train_quality(make_documents_df(spark, []), labels) == RuleEnsemble(0.0, {})
    assert (
        collect_rows(score_quality(make_documents_df(spark, []), HANDCRAFTED_MODEL))
        == []
    )
