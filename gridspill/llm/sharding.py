"""Partition a corpus into contiguous shards, minimising the largest shard without splitting any group."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from gridspill.operators.selection import with_global_row_number, with_key_totals
from gridspill.session import materialize, ensure_checkpoint_dir, create_small_df


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return octet_length(text_bytes()).cast("long") + 1


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, treating null as empty."""
    return unhex(sha2(text_bytes(), 256))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    page_size: int = 1 << 18,
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its ``slot``, a consecutive 0-based position within the shard.

    Rows with the same ``group_key`` stay together. Groups are ordered by their minimum ``sort_key`` (nulls first, ties
    broken by group key). Binary search finds the smallest capacity at which greedy packing needs at most ``n_shards``,
    and that packing defines the shard boundaries. A group larger than the average shard size sets the capacity by
    itself, which may leave trailing shards empty. A ``size`` that is null or below 1 counts as 1.

    Group offsets stay distributed. The search collects only the pages (ranges of ``page_size`` size units) containing
    its boundaries, so the data sent to the driver scales with the number of shards rather than the number of rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = df.select(
        struct("*").alias("row"),
        struct(group_key.alias("key")).alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        sort_key.alias("order"),
    )
    group_offsets, total_size = _compute_group_offsets(
        keyed.groupBy("group").agg(
            F.sum("size").alias("size"), F.min("order").alias("order")
        )
    )

    def fetch_group_spans(pages: Collection[int]) -> list[tuple[int, int]]:
        page_starts = sorted(page * page_size for page in pages)
        overlaps_page = _bisect_right_column(
            page_starts, col("end") - 1
        ) > _bisect_right_column(page_starts, col("start") - page_size)
        return [
            tuple(span)
            for span in group_offsets.filter(overlaps_page)
            .select("start", "end")
            .collect()
        ]

    cuts = minimax_cuts(total_size, n_shards, page_size, fetch_group_spans)
    group_shards = materialize(
        group_offsets.select(
            "group", "start", _bisect_right_column(cuts, col("start")).alias("shard")
        )
    )
    numbered = with_global_row_number(
        keyed.join(group_shards, "group"), ["start", "order"]
    )
    with_shard_start = with_key_totals(
        numbered, ["shard"], "position", F.min, first="position"
    )
    output_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first"))
    )
    return with_shard_start.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write documents as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Identical texts stay together. ``path`` must not already exist.
    """
    sharded = assign_shards(docs, n_shards, text_size(), text_digest(), col("doc_id"))
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def minimax_cuts(
    total_size: int,
    n_shards: int,
    page_size: int,
    fetch_group_spans: Callable[[Collection[int]], list[tuple[int, int]]],
) -> list[int]:
    """Return the shard end offsets that minimise the largest shard.

    ``fetch_group_spans`` returns the ``(start, end)`` of each group overlapping the given pages. Unfetched ranges are
    assumed to be splittable anywhere, giving a lower bound on the capacity. Once all cuts fall on fetched pages, they
    are therefore actual group boundaries and the capacity is optimal.
    """
    fetched_pages, group_spans = set(), [(0, 0)]
    while True:
        capacity = bisect_left(
            range(total_size),
            total_size,
            key=lambda candidate: _greedy_cuts(
                group_spans, total_size, n_shards, candidate
            )[-1],
        )
        cuts = _greedy_cuts(group_spans, total_size, n_shards, capacity)
        missing_pages = {
            cut // page_size for cut in cuts if cut < total_size
        } - fetched_pages
        if not missing_pages:
            return cuts
        fetched_pages |= missing_pages
        group_spans = sorted({*group_spans, *fetch_group_spans(missing_pages)})


def _greedy_cuts(
    group_spans: list[tuple[int, int]], total_size: int, n_shards: int, capacity: int
) -> list[int]:
    """Fill each shard to ``capacity``, moving any cut that would split a group back to that group's start."""
    cuts, cut = [], 0
    for _ in range(n_shards):
        max_end = min(cut + capacity, total_size)
        start, end = group_spans[bisect_right(group_spans, (max_end, total_size)) - 1]
        cut = start if max_end < end else max_end
        cuts.append(cut)
    return cuts


def _compute_group_offsets(groups: DataFrame) -> tuple[DataFrame, int]:
    """Return each group's ``start`` and ``end`` offsets and the total size, using a range-partitioned prefix sum.

    Checkpointing pins the range boundaries, which are sampled and could change if lost partitions were recomputed.
    """
    spark = groups.sparkSession
    ensure_checkpoint_dir(spark)
    partitioned = (
        groups.repartitionByRange("order", "group")
        .withColumn("part", spark_partition_id())
        .checkpoint()
    )
    partition_sizes = dict(partitioned.groupBy("part").sum("size").collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(part, 0)
                for part in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offsets_df = broadcast(
        create_small_df(spark, list(enumerate(offsets)), "part int, before long")
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("order", "group")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = partitioned.join(offsets_df, "part").withColumn(
        "end", col("before") + F.sum("size").over(running_window)
    )
    return (
        materialize(
            with_end.select("group", (col("end") - col("size")).alias("start"), "end")
        ),
        offsets[-1],
    )


def _bisect_right_column(sorted_values: list[int], offset: Column) -> Column:
    """Build a binary search expression that counts the ``sorted_values`` less than or equal to ``offset``."""
    values_array = from_json(lit(str(sorted_values)), "array<bigint>")
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(sorted_values).bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(values_array, index + stride - 1) <= offset, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
