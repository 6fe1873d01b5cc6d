"""Helpers for applying vectorised functions to DataFrame text, with memory use independent of partition size."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from gridspill.llm.arrays import lengths_to_offsets, run_offsets
from gridspill.sources.feeds import feed_path

# Bytes of text that a task processes at a time. Processing needs tens of times the input size in memory.
SLICE_BYTES = 2 << 20

# Dense arrays are summed in parallel, with each task handling a stripe of this many values.
_STRIPE_SIZE = 1 << 17

# A stripe is a contiguous chunk of an array of doubles, serialized as raw bytes.
STRIPES_SCHEMA = "start long, values binary"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice may exceed ``max_bytes``, but by less than one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, end in pairwise(run_offsets(byte_offsets // max_bytes).tolist()):
        yield slice(start, end)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives slices of whole texts, with nulls as empty strings."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return apply_to_slices(sanitized_text())


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def row_key() -> Column:
    """Return a null-safe join key that identifies a document even if its id is null or shared with a different text."""
    return struct(col("doc_id"), xxhash64(sanitized_text()).alias("text_hash"))


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is passed through ``explode`` to stop Spark from inlining it into every downstream filter and expression.
    """
    temp_col = temp_column_name()
    exploded = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded.withColumns(
        {
            name: exploded[temp_col][name]
            for name in exploded.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``batch_fn`` returns for each batch. Only the total is collected."""
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += batch_fn(batch).ravel()
        for start in range(0, size, _STRIPE_SIZE):
            if (stripe := total[start : start + _STRIPE_SIZE]).any():
                yield pa.record_batch({"start": [start], "values": [stripe.tobytes()]})

    result = np.zeros(size)
    for start, values in sum_stripes(
        df.mapInArrow(sum_partition, STRIPES_SCHEMA)
    ).collect():
        result[start : start + _STRIPE_SIZE] = np.frombuffer(values)
    return result.reshape(shape)


def sum_stripes(stripes: DataFrame) -> DataFrame:
    """Sum stripes element-wise, grouped by ``start``. Input and output follow ``STRIPES_SCHEMA``."""

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = sum(
            np.frombuffer(values.as_buffer())
            for batch in batches
            for values in batch["values"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "values": [stripe.tobytes()]})

    return stripes.groupBy("start").applyInArrow(sum_stripe, STRIPES_SCHEMA)
