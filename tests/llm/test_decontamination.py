import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from gridspill.llm import svd
from gridspill.llm.decontamination import (
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from gridspill.llm.latent import (
    LsaConfig,
    build_index,
    prepare_corpus,
    find_similar_passages,
)
from gridspill.llm.svd import randomised_svd
from gridspill.llm.words import tokenize
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(6)
BENCHMARK_ITEMS = [
    generate_text(RNG, length, 10**5)
    for length in [20, 40, 300, *RNG.choices(range(12, 70), k=57)]
]

# Use a rank low enough that the benchmark items are split into multiple blocks.
LOW_RANK = LsaConfig(rank=40, common_terms=128)


def make_benchmark_df(spark, texts, answers=None) -> DataFrame:
    columns = {
        "item_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(columns | ({"answer": answers} if answers else {}))
    )


def pad_with_random_text(passage: str, n_words: int = 150) -> str:
    return f"{generate_text(RNG, n_words, 10**5)} {passage} {generate_text(RNG, 50, 10**5)}"


def paraphrase(item: str, positions: set[int]) -> str:
    """Simulate a paraphrase by replacing the words at ``positions`` within each group of ten."""
    return " ".join(
        f"other{i}" if i % 10 in positions else word
        for i, word in enumerate(item.split())
    )


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    table = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        table[i + 1, j + 1] = (
            table[i, j] + 1
            if item[i] == text[j]
            else max(table[i, j + 1], table[i + 1, j])
        )
    assert common_subsequence_length(item, text) == table[-1, -1]


def test_randomised_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal((400, 60))
        * (rng.random((400, 60)) < 0.2)
        * 0.7 ** np.arange(60)
    )
    rows = pa.table(
        {
            "columns": list(map(np.flatnonzero, matrix)),
            "values": [row[row != 0] for row in matrix],
        }
    )
    values, vectors = randomised_svd(spark.createDataFrame(rows), 60, rank=5)
    exact = np.linalg.svd(matrix)
    assert values == pytest.approx(exact.S[:5])
    assert np.abs(exact.Vh[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-6)


def test_randomised_svd_with_multiple_bands_matches_exact_svd(spark, monkeypatch):
    monkeypatch.setattr(svd, "_BAND_CELLS", 1000)
    rng = np.random.default_rng(1)
    matrix = np.zeros((200, 100))
    columns = rng.integers(0, 100, (200, 12))
    values = rng.standard_normal((200, 12))
    np.add.at(matrix, (np.arange(200)[:, None], columns), values)
    rows = spark.createDataFrame(
        pa.table({"columns": list(columns), "values": list(values)})
    )
    assert randomised_svd(rows, 100, rank=100)[0] == pytest.approx(
        np.linalg.svd(matrix).S
    )


def test_latent_space_is_fitted_on_all_corpus_passages(spark):
    rng = np.random.default_rng(3)
    term_matrix = (rng.random((6002, 18)) < np.linspace(0.3, 0.7, 18)) | np.eye(
        1, 18, dtype=bool
    )
    texts = [
        " ".join(f"w{term}" for term in np.flatnonzero(row)) for row in term_matrix
    ]
    config = LsaConfig(rank=4, common_terms=18)
    corpus = prepare_corpus(make_documents_df(spark, enumerate(texts[2:])), config)
    index = build_index(corpus, tokenize(pa.array(texts[:2])), config)
    similarities = [
        cosine
        for *_, cosine in find_similar_passages(
            index, tokenize(pa.array(texts[:20])), -1.0
        )
    ]

    tfidf = term_matrix * (1 + np.log(6001 / (term_matrix[2:].sum(axis=0) + 1)))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    basis = (
        np.linalg.svd(
            np.vstack([tfidf[:2], tfidf[2:] * (2 / 6000) ** 0.5]), full_matrices=False
        )
        .Vh[:4]
        .T
    )
    queries = tfidf[:2] @ basis
    assert similarities == pytest.approx(
        (tfidf[:20] @ basis @ queries.T / np.linalg.norm(queries, axis=1)).ravel(),
        abs=1e-4,
    )


def test_finds_all_copies_and_paraphrases_without_false_positives(spark):
    copies = [
        pad_with_random_text(item.upper().replace(" ", " —\n"))
        for item in BENCHMARK_ITEMS
    ]
    paraphrases = [
        pad_with_random_text(paraphrase(item, {4, 9})) for item in BENCHMARK_ITEMS
    ]
    shuffled = [
        pad_with_random_text(" ".join(RNG.sample(item.split(), len(item.split()))))
        for item in BENCHMARK_ITEMS
    ]
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *copies,
                *paraphrases,
                *shuffled,
                *(pad_with_random_text("") for _ in range(200)),
            ]
        ),
    )
    leaks = find_leaks(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS), semantics=LOW_RANK
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id"),
        [(i, i % len(BENCHMARK_ITEMS)) for i in range(2 * len(BENCHMARK_ITEMS))],
    )
    assert set(
        collect_rows(
            leaks.filter(f"doc_id < {len(BENCHMARK_ITEMS)}").select(
                "coverage", "answer_found"
            )
        )
    ) == {(1.0, True)}


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    loose_paraphrase = paraphrase(BENCHMARK_ITEMS[1], {2, 5, 9})
    texts = [
        f"{loose_paraphrase} The answer: Forty-Two!",
        f"{loose_paraphrase} forty three",
        "forty two",
        *(pad_with_random_text("") for _ in range(50)),
    ]
    items = make_benchmark_df(spark, BENCHMARK_ITEMS[:2], answers=[None, "forty two"])
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)), items, semantics=LOW_RANK
    )
    assert_rows_equal(leaks.drop("cosine"), [(0, 1, 0.7, True)])


def test_flags_quote_from_any_part_of_long_item(spark):
    words = BENCHMARK_ITEMS[2].split()
    quotes = [
        words[:150],
        words[:220],
        words[101:133],
        [*words[40:56], "page", "two", *words[56:72]],
    ]
    below_threshold = [words[101:132], words[:150][::-1]]
    texts = [f"it says {' '.join(part)} and so on" for part in quotes + below_threshold]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, BENCHMARK_ITEMS[:3]),
        semantics=LOW_RANK,
    )
    assert_rows_equal(
        leaks.drop("cosine"),
        [(i, 2, n_terms / 300, False) for i, n_terms in enumerate([150, 220, 32, 32])],
    )


def test_finds_short_item_surrounded_by_repeated_or_rare_words(spark):
    # Add synthetic noise around an item whose words occur in nearly every document.
    item = "which of these is the one to keep"
    background_texts = [" ".join(reversed(item.split()))] * 300
    rare_words = " ".join(f"junk{i}" for i in range(40))
    texts = [
        f"{'spam ' * 36} {item} {'spam ' * 36}",
        f"{rare_words} {item} {rare_words}",
        *background_texts,
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [item]),
        semantics=LOW_RANK,
    )
    assert_rows_equal(
        leaks.selectExpr("doc_id", "coverage", "cosine >= 0.2"),
        [(0, 1.0, True), (1, 1.0, False)],
    )


def test_mark_and_drop_agree_on_edge_case_rows_and_items(spark):
    leaked = [
        (1, pad_with_random_text(BENCHMARK_ITEMS[0], 100_000)),
        (None, BENCHMARK_ITEMS[0]),
        (9004, f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]} " * 30),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *leaked, leaked[1]]), "coverage"
    )
    items = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS[:2], None, "", "the very same row"]
    )
    marked = mark_contaminated(docs, items.union(items), semantics=LOW_RANK)
    flagged = [
        (1, True, 1, 1.0),
        (None, True, 1, 1.0),
        (None, True, 1, 1.0),
        (9004, True, 2, 1.0),
    ]
    clean = [(doc_id, False, 0, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        marked.select("doc_id", "contaminated", "n_items", "coverage"), flagged + clean
    )
    assert_rows_equal(
        drop_contaminated(docs, items, semantics=LOW_RANK),
        [(*row, *["clash"] * 4) for row in EDGE_CASE_ROWS],
    )


def test_drops_contaminated_documents_across_all_item_blocks(spark):
    rows = [
        (i, pad_with_random_text(item)) for i, item in enumerate(BENCHMARK_ITEMS[3:20])
    ]
    clean_docs = drop_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS[3:18]),
        semantics=LOW_RANK._replace(rank=3),
    )
    assert_rows_equal(clean_docs, rows[15:])


def test_empty_inputs_return_no_leaks(spark):
    assert (
        collect_rows(
            find_leaks(
                make_documents_df(spark, []),
                make_benchmark_df(spark, BENCHMARK_ITEMS[:1]),
                semantics=LOW_RANK,
            )
        )
        == []
    )
    assert (
        collect_rows(
            find_leaks(
                make_documents_df(spark, EDGE_CASE_ROWS[:3]),
                make_benchmark_df(spark, []),
                semantics=LOW_RANK,
            )
        )
        == []
    )
