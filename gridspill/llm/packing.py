"""Compressed numeric columns for tables that would be many times larger than their source text if stored as plain rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows are megabytes each, so the Parquet writer must check its buffered size after every row to keep row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def pack(values: np.ndarray) -> bytes:
    """Losslessly compress doubles or 64-bit integers.

    Integers are split into byte planes because their high bytes are mostly 0.
    """
    if values.dtype.kind == "f":
        width, planes = 0, [values.astype("<f8")]
    else:
        unsigned = values.astype("<u8")
        width = max((int(unsigned.max(initial=0)).bit_length() + 7) // 8, 1)
        planes = [(unsigned >> 8 * byte).astype(np.uint8) for byte in range(width)]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(plane.nbytes for plane in planes)
    )
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    raw = zstandard.decompress(packed[1:])
    if width == 0:
        return np.frombuffer(raw, "<f8")
    planes = np.frombuffer(raw, np.uint8).reshape(width, -1)
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def materialize_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame with large rows to a new Parquet directory and read it back.

    Shuffle files are cleaned up as soon as the write finishes.
    """
    spark = df.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_LARGE_ROW_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
