import random

import numpy as np
import pytest

from gridspill.llm.lasso import fit_lasso, sigmoid, build_sparse_columns
from gridspill.llm.toxicity import (
    ClassifierChain,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_chain,
    train_chain_from_flag,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(8)

HANDCRAFTED_MODEL = ClassifierChain(
    ("rude", "toxic"),
    ["grumph", "zorb-"],
    intercepts=np.array([-3.0, -2.0]),
    weights=np.array([[6.0, 0.0], [0.0, 4.0]]),
    links=np.array([[0.0, 0.0], [5.0, 0.0]]),
)


def generate_text_with_terms(*terms: str) -> str:
    """Generate synthetic text containing the given placeholder toxic terms."""
    words = [*generate_text(RNG, RNG.randint(20, 120)).split(), *terms]
    return " ".join(RNG.sample(words, len(words)))


def test_chain_predicts_each_category_on_held_out_texts(spark):
    rude = [i % 5 == 0 for i in range(600)]
    threat = [i % 7 == 0 for i in range(600)]
    rows = [
        (
            i,
            generate_text_with_terms(
                *RNG.sample(["grumph", "Snarg!", "plonx"], 2 * rude[i]),
                *[f"zorb{i}"] * threat[i],
            ),
        )
        for i in range(600)
    ]
    label_rows = [
        (
            i,
            None if i % 11 == 0 else int(rude[i]),
            int(threat[i]),
            int(rude[i] or threat[i]),
        )
        for i in range(450)
    ]
    labels = make_labels_df(
        spark,
        [*label_rows, label_rows[0], (9001, None, None, None)],
        "rude",
        "threat",
        "toxic",
    )
    chain = train_chain(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]),
        labels,
        ["rude", "threat", "toxic"],
    )
    scored_df = score_toxicity(make_documents_df(spark, rows[450:]), chain)
    expected = [(i, rude[i], threat[i], rude[i] or threat[i]) for i in range(450, 600)]
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "p_rude > 0.5", "p_threat > 0.5", "flagged"),
        expected,
    )
    assert chain.links[2, 0] > 3


def test_overfitted_category_gets_low_chain_weight(spark):
    """If trained on in-sample predictions, the second classifier would rely solely on the first."""
    random_labels = RNG.choices([0, 1], k=300)
    docs = make_documents_df(
        spark, [(i, generate_text(RNG, 1500, 20_000)) for i in range(300)]
    )
    labels = make_labels_df(
        spark,
        zip(range(300), random_labels, random_labels, strict=True),
        "first",
        "again",
    )
    chain = train_chain(docs, labels, ["first", "again"])
    train_predictions = [
        predicted
        for _, predicted in sorted(
            collect_rows(
                score_toxicity(docs, chain).selectExpr("doc_id", "p_first > 0.5")
            )
        )
    ]
    assert (
        np.mean(np.equal(train_predictions, random_labels)) > 0.7
        and chain.links[1, 0] < 1
    )


def test_seed_words_split_binary_label_into_categories(spark):
    toxic_terms = [("grumph",), ("snarg",), (), (), ()]
    docs = make_documents_df(
        spark, [(i, generate_text_with_terms(*toxic_terms[i % 5])) for i in range(300)]
    )
    labels = make_labels_df(spark, [(i, int(i % 5 < 2)) for i in range(250)], "toxic")
    chain = train_chain_from_flag(
        docs, labels, {"rude": ["grumph"]}, TrainingConfig(max_labelled=200)
    )
    scored_df = score_toxicity(docs, chain).selectExpr(
        "doc_id", "p_rude > 0.5", "p_other_abuse > 0.5", "flagged"
    )
    assert_rows_equal(
        scored_df, [(i, i % 5 == 0, i % 5 == 1, i % 5 < 2) for i in range(300)]
    )


def test_chain_propagates_probabilities_on_edge_cases_and_long_texts(spark):
    toxic_rows = [
        (1, f"{generate_text(RNG, 200_000)} GRUMPH, grumph."),
        (None, "zorbing"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *toxic_rows]), "flagged", "p_rude"
    )
    p_rude_low = sigmoid(-3.0)
    p_rude_high = sigmoid(3.0)
    expected = [
        (doc_id, p_rude_low, sigmoid(5 * p_rude_low - 2), False)
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    expected += [
        (1, p_rude_high, sigmoid(5 * p_rude_high - 2), True),
        (None, p_rude_low, sigmoid(5 * p_rude_low + 2), True),
    ]
    assert_rows_equal(
        score_toxicity(docs, HANDCRAFTED_MODEL).select(
            "doc_id", "p_rude", "p_toxic", "flagged"
        ),
        expected,
    )
    assert_rows_equal(
        drop_toxic(docs, HANDCRAFTED_MODEL),
        [(*row, *["clash"] * 5) for row in EDGE_CASE_ROWS],
    )


def test_flags_nothing_without_training_data(spark):
    chain = train_chain_from_flag(
        make_documents_df(spark, []), make_labels_df(spark, [], "toxic")
    )
    assert_rows_equal(
        drop_toxic(make_documents_df(spark, EDGE_CASE_ROWS), chain), EDGE_CASE_ROWS
    )
    assert collect_rows(score_toxicity(make_documents_df(spark, []), chain)) == []


def test_lasso_satisfies_optimality_conditions_on_training_rows():
    rng = np.random.default_rng(0)
    matrix = (rng.random((400, 30)) < 0.2) * 1.0
    targets = (rng.random(400) < sigmoid(matrix[:, :3] @ [3, -2, 2] - 1)) * 1.0
    train_mask = np.arange(400) < 300
    design_matrix = build_sparse_columns(
        [(np.flatnonzero(column), column[column != 0]) for column in matrix.T]
    )
    intercept, weights, probabilities = fit_lasso(
        design_matrix, targets, train_mask, penalty=4.0
    )
    gradient = matrix[train_mask].T @ (probabilities - targets)[train_mask]
    assert probabilities == pytest.approx(sigmoid(intercept + matrix @ weights))
    assert gradient[weights != 0] == pytest.approx(
        -4.0 * np.sign(weights[weights != 0]), abs=0.05
    )
    assert (np.abs(gradient[weights == 0]) < 4.05).all() and 3 <= np.count_nonzero(
        weights
    ) < 15
