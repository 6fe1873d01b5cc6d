import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from gridspill.llm import embedding_dedup
from gridspill.llm.embedding_dedup import find_embedding_duplicates
from gridspill.llm.nn_descent import NNDescentConfig, RecallError, neighbour_graph
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import find_connected_components, with_conflicting_columns

# Leaves are much smaller than the clusters, so most edges can only be found through neighbours of neighbours.
SMALL_CONFIG = NNDescentConfig(
    neighbours=4, trees=3, leaf_size=16, block_size=64, min_recall=1.0
)


def make_embeddings_df(spark, rows) -> DataFrame:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def deduplicate_brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), roots[i], roots[i] == i)
        for i in range(len(unit_vectors))
    ]


def as_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )


def test_neighbour_lists_grow_until_cluster_chain_and_pairs_match_brute_force(spark):
    rng = np.random.default_rng(0)
    background = rng.standard_normal((200, 16))
    cluster = background[0] + 0.05 * rng.standard_normal((130, 16))
    near_duplicates = background[1:30] + 0.3 * rng.standard_normal((29, 16))
    chain = np.pad(
        [(np.cos(angle), np.sin(angle)) for angle in 0.3 * np.arange(8)],
        ((0, 0), (0, 14)),
    )
    vectors = np.vstack(
        [background, cluster, near_duplicates, chain, np.tile(cluster[0], (40, 1))]
    )
    labels = (np.arange(len(vectors)) % 17 == 5).astype(int)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, as_rows(vectors, labels)), settings=SMALL_CONFIG
    )
    assert_rows_equal(
        result_df, [(*row, 1.0) for row in deduplicate_brute_force(vectors, labels)]
    )


def test_dense_cluster_counts_are_exact_without_enumerating_pairs(spark, monkeypatch):
    rng, edge_counts = np.random.default_rng(3), []
    centres = 4 * np.pad([(1, 0), (np.cos(0.4), np.sin(0.4))], ((0, 0), (0, 14)))
    clusters = np.repeat(centres, [1400, 600], axis=0) + 0.08 * rng.standard_normal(
        (2000, 16)
    )
    border_points = centres[0] + 0.35 * rng.standard_normal((40, 16))
    vectors = np.vstack(
        [
            rng.standard_normal((100, 16)),
            border_points,
            clusters,
            clusters[:50],
            border_points[:5],
        ]
    )

    def neighbour_graph_spy(*args):
        graph, recall = neighbour_graph(*args)
        edge_counts.append(graph.selectExpr("sum(size(neighbours))").first()[0])
        return graph, recall

    monkeypatch.setattr(embedding_dedup, "neighbour_graph", neighbour_graph_spy)
    labels = np.zeros(len(vectors), int)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, as_rows(vectors, labels))
    )
    assert_rows_equal(
        result_df.drop("recall"), deduplicate_brute_force(vectors, labels)
    )
    assert max(edge_counts) <= 128 * len(vectors)


def test_default_config_finds_isolated_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    background = rng.standard_normal((3000, 64))
    vectors = np.vstack(
        [background, background[:400] + 0.37 * rng.standard_normal((400, 64))]
    )
    labels = np.zeros(len(vectors), int)
    actual = np.array(
        sorted(
            collect_rows(
                find_embedding_duplicates(
                    make_embeddings_df(spark, as_rows(vectors, labels))
                )
            )
        )
    )[:, 1]
    expected = np.array(deduplicate_brute_force(vectors, labels))[:, 1]
    assert (
        300 < expected.sum() < 800
        and (actual <= expected).all()
        and actual.sum() >= 0.98 * expected.sum()
    )


def test_finds_rare_pairs_missed_by_search_and_first_audit_block(spark):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.standard_normal((64, 64))).Q
    vectors = np.vstack(
        [
            rng.standard_normal((1400, 64)),
            basis[:5],
            0.935 * basis[:5] + 0.355 * basis[5:10],
        ]
    )
    labels = np.zeros(len(vectors), int)
    low_recall_config = NNDescentConfig(trees=1, leaf_size=4, audit_size=32)
    expected = [(*row, 1.0) for row in deduplicate_brute_force(vectors, labels)]
    assert sum(row[1] for row in expected) == 10
    assert_rows_equal(
        find_embedding_duplicates(
            make_embeddings_df(spark, as_rows(vectors, labels)),
            settings=low_recall_config,
        ),
        expected,
    )


def test_raises_when_recall_stays_below_target(spark):
    background = np.random.default_rng(2).standard_normal((200, 32))
    rows = as_rows(
        np.vstack([background, background + 0.3 * background[::-1]]), np.zeros(400, int)
    )
    with pytest.raises(RecallError):
        find_embedding_duplicates(
            make_embeddings_df(spark, rows),
            settings=NNDescentConfig(trees=1, leaf_size=2, attempts=1),
        )


def test_edge_case_vectors_stay_unmatched_and_duplicates_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    unmatched += [
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
        (24, [-1.0, -2.0], 1),
        (None, [5.0, -1.0], 1),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (32, [1e200, 2e200], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            make_embeddings_df(spark, unmatched + duplicates), "node", "value"
        )
    ).drop("recall")
    assert_rows_equal(
        result_df,
        [
            *((i, 0, i, True) for i, _, _ in unmatched),
            *((i, 3, 30, i == 30) for i, _, _ in duplicates),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_embedding_duplicates(make_embeddings_df(spark, []))) == []
