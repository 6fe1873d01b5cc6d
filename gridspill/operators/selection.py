"""Skew-resistant top-N selection, ranking and per-key aggregation."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from gridspill.session import ensure_checkpoint_dir

# monotonically_increasing_id stores the partition id in its upper bits and the row offset in this many lower bits.
_ROW_BITS = 33

# Maximum number of salt buckets per key.
_NUM_SALT_BUCKETS = 4096


def latest_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Each task shuffles one candidate per key."""
    return top_per_key(
        rows, keys, [desc(column) for column in order_by], 1, "recency"
    ).drop("recency")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``rank_col``. Spark applies the limit before the shuffle."""
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort ``rows`` and number them from 1 in parallel; a global ``row_number`` would run in a single task.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions. The
    checkpoint freezes the partition boundaries, which are sampled and could change if recomputed after executor loss.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sorted_df = (
        rows.orderBy(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    row_number = offset_array[partition_id] + col(output_col).bitwiseAND(
        2**_ROW_BITS - 1
    )
    return sorted_df.select(row_number.alias(output_col), *rows.columns)


def rank_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Number the rows of each non-null key from 1 in ``rank_col``. Skewed keys are sorted across multiple tasks."""
    numbered_df = with_key_totals(
        with_global_row_number(rows, [*keys, *order_by], rank_col),
        keys,
        rank_col,
        F.min,
        first_of_key=rank_col,
    )
    return numbered_df.select(
        *rows.columns,
        (col(rank_col) - col("first_of_key") + 1).cast("int").alias(rank_col)
    )


def with_key_totals(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    agg_func: Callable[[Column | str], Column],
    **values: Column | str
) -> DataFrame:
    """Aggregate ``values`` per non-null key with ``agg_func`` (sum, min or max) and add the results to every row.

    A window or join on the key alone would send a skewed key to one task. Instead, keys are salted by ``id_col``,
    aggregated within and then across salt buckets, and joined back on key and salt. ``rows`` is read twice.
    """
    salted_df = rows.withColumn("salt", pmod(xxhash64(id_col), lit(_NUM_SALT_BUCKETS)))
    partial_totals = salted_df.groupBy(*keys, "salt").agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    key_totals = partial_totals.withColumns(
        {name: agg_func(name).over(Window.partitionBy(*keys)) for name in values}
    )
    return salted_df.join(key_totals, [*keys, "salt"]).select(*rows.columns, *values)
