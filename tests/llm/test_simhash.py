import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gridspill.llm.pigeonhole import (
    allocate_thresholds,
    bit_correlations,
    build_bit_partitions,
    estimate_costs,
    group_correlated_bits,
    find_spanning_links,
    sums_by_distance,
)
from gridspill.llm.simhash import drop_near_duplicates, simhash_components
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(4)
ORIGINALS = [generate_text(RNG, 300) for _ in range(8)]
ROWS = [
    *((i, f"{ORIGINALS[i % 8]} {generate_text(RNG, i // 8)}") for i in range(96)),
    *((100 + i, ORIGINALS[0].upper().replace(" ", " \n")) for i in range(60)),
    (200, "five words give a tie"),
    (201, generate_text(RNG, 20_000)),
    *EDGE_CASE_ROWS,
]


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_close_pairs(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in ROWS
    ]
    values = {value for _, value in fingerprints}
    roots = find_connected_components(values, find_close_pairs(values, 4))
    min_id_by_root = {
        r: min(
            (i for i, v in fingerprints if roots[v] == r and i is not None),
            default=None,
        )
        for r in roots.values()
    }
    return [
        (doc_id, value, min_id_by_root[roots[value]]) for doc_id, value in fingerprints
    ]


def test_fingerprints_and_components_match_brute_force(spark, expected):
    assert (
        10
        < len({component for _, _, component in expected})
        < len({value for _, value, _ in expected}) - 20
    )
    assert_rows_equal(
        simhash_components(
            with_conflicting_columns(
                make_documents_df(spark, ROWS), "fingerprint", "root"
            )
        ),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_component(spark, expected):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS), "copy")
    canonical_rows = {
        row
        for row, (doc_id, _, component) in zip(ROWS, expected, strict=True)
        if doc_id == component
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, [(*row, *["clash"] * 4) for row in canonical_rows]
    )


@pytest.mark.parametrize(("distance", "n_parts"), [(4, 2), (4, 3), (6, 5), (1, 4)])
def test_spanning_links_yield_same_components_as_brute_force(spark, distance, n_parts):
    rng, values = random.Random(distance), set()
    for _ in range(150):
        # Many fingerprints share their low bits, and each has a neighbour at or just beyond the Hamming distance threshold.
        value = rng.getrandbits(64) << rng.choice([0, 0, 40])
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        values |= {to_signed_int64(value), to_signed_int64(value ^ flip_mask)}
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": sorted(values)}))
    links = collect_rows(
        find_spanning_links(fingerprints, distance, n_parts, tile_size=4)
    )
    assert find_connected_components(values, links) == find_connected_components(
        values, find_close_pairs(values, distance)
    )


def test_near_duplicate_cluster_yields_far_fewer_links_than_pairs(spark):
    values = [to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    links = collect_rows(
        find_spanning_links(spark.createDataFrame(pa.table({"fingerprint": values})), 4)
    )
    assert len(set(find_connected_components(values, links).values())) == 1
    assert len(links) < 30 * len(values)


def test_groups_correlated_bits_and_skips_skewed_partition(spark):
    rng = np.random.default_rng(0)
    correlated_bits = list(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    values = (
        rng.integers(-(2**63), 2**63, 5000) & ~mask | rng.integers(0, 2, 5000) * mask
    )
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": values}))
    groups = group_correlated_bits(bit_correlations(fingerprints, len(values)), 4)
    assert sorted(groups[0]) == correlated_bits and sorted(sum(groups, [])) == list(
        range(64)
    )

    bit_partitions = build_bit_partitions(fingerprints, len(values), groups, 4)
    thresholds = allocate_thresholds(
        [estimate_costs(partition, len(values), values) for partition in bit_partitions]
    )
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 4 - 4 + 1).all()


def test_histogram_sums_by_distance_match_brute_force():
    histograms = np.random.default_rng(2).integers(0, 100, (3, 64))
    hamming_distances = np.bitwise_count(np.arange(64)[:, None] ^ np.arange(64))
    expected = np.stack(
        [histograms @ (hamming_distances == distance) for distance in range(8)], axis=-1
    )
    assert np.array_equal(sums_by_distance(histograms, 7), expected)
    assert np.array_equal(sums_by_distance(histograms, 0), expected[:, :, :1])


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumsum(np.random.default_rng(1).random((3, 50, 6)) ** 3, axis=2)
    feasible = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    optimal = [
        min(feasible, key=lambda allocation: query_costs[range(3), allocation].sum())
        for query_costs in costs.swapaxes(0, 1)
    ]
    assert np.array_equal(allocate_thresholds(list(costs)).T + 1, optimal)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_probes_and_tiles_are_never_broadcast(spark, capsys):
    find_spanning_links(
        spark.range(50).selectExpr("xxhash64(id) AS fingerprint"), 4
    ).explain()
    assert re.findall(r"(\w+Join) .*Inner", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


def test_component_assignments_are_never_broadcast(spark, capsys):
    simhash_components(make_documents_df(spark, ROWS[:3])).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]
