import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridspill.llm.sharding import (
    assign_shards,
    minimax_cuts,
    text_digest,
    text_size,
    write_shards,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def shard_texts(docs: DataFrame, n_shards: int) -> DataFrame:
    return assign_shards(
        docs, n_shards, text_size(), text_digest(), col("doc_id"), page_size=2000
    )


def compute_cuts_and_read_count(
    sizes: list[int], n_shards: int, page_size: int
) -> tuple[list[int], int]:
    groups = list(pairwise(accumulate(sizes, initial=0)))
    groups_read = []

    def fetch_groups(pages):
        overlapping = [
            (a, b)
            for a, b in groups
            if any(a // page_size <= page <= (b - 1) // page_size for page in pages)
        ]
        groups_read.extend(overlapping)
        return overlapping

    return minimax_cuts(sum(sizes), n_shards, page_size, fetch_groups), len(groups_read)


def max_shard_size(cuts) -> int:
    return max(end - start for start, end in pairwise([0, *cuts]))


@given(st.lists(st.integers(1, 60), max_size=9), st.integers(1, 4), st.integers(1, 30))
def test_cuts_minimize_max_shard_size_over_contiguous_partitions(
    sizes, n_shards, page_size
):
    boundaries, (cuts, _) = list(
        accumulate(sizes, initial=0)
    ), compute_cuts_and_read_count(sizes, n_shards, page_size)
    candidates = combinations_with_replacement(boundaries, n_shards - 1)
    assert set(cuts) <= set(boundaries) and cuts[-1] == sum(sizes)
    assert max_shard_size(cuts) == min(
        max_shard_size([*inner_cuts, sum(sizes)]) for inner_cuts in candidates
    )


def test_cut_search_reads_few_groups_despite_skew():
    sizes = random.Random(0).choices(range(1, 100), k=50_000)
    sizes[20_000] = sum(sizes) // 2
    cuts, read_count = compute_cuts_and_read_count(sizes, 8, 1000)
    assert max_shard_size(cuts) == sizes[20_000] and read_count < 1000


def test_shards_colocate_duplicates_and_have_contiguous_slots(spark):
    rng = random.Random(3)
    rows = [
        *(
            (i, "a hot text" if i % 3 == 0 else generate_text(rng, rng.randint(5, 90)))
            for i in range(300)
        ),
        *EDGE_CASE_ROWS,
    ]
    sharded_rows = shard_texts(
        with_conflicting_columns(
            make_documents_df(spark, rows), "shard", "size", "group", "start"
        ),
        5,
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row["a.b"], row.size) for row in sharded_rows
    ) == Counter((*row, "clash", "clash") for row in rows)

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot)):
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
        group_sizes[row.text or ""] += len((row.text or "").encode()) + 1
    assert sorted(slots_by_shard) == [0, 1, 2, 3, 4] and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert (
        list(accumulate(shard_sizes.values()))
        == compute_cuts_and_read_count(list(group_sizes.values()), 5, 10**9)[0]
    )


def test_shard_boundaries_match_greedy_packing(spark):
    df = spark.createDataFrame(
        list(enumerate([7, 2, 5, 10, 8, None])), "id int, size int"
    )
    sharded_df = assign_shards(df, 2, col("size"), col("id"), col("id")).select(
        "id", "shard", "slot"
    )
    assert_rows_equal(
        sharded_df, [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0), (4, 1, 1), (5, 1, 2)]
    )


def test_write_shards_round_trip(spark, tmp_path):
    write_shards(make_documents_df(spark, EDGE_CASE_ROWS), 2, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(shard_texts(make_documents_df(spark, []), 8)) == []


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        shard_texts(make_documents_df(spark, []), 0)
