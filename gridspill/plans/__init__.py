"""End-to-end jobs. Each takes a SparkSession and the raw feed directory, and returns its result as a DataFrame.

Jobs that accept a ``Source`` can read stored hourly tables instead, skipping the raw feeds. Jobs that write tables also
take ``out_dir``, the root of a ``Warehouse``. It defaults to a new directory under ``spark.checkpoint.dir``.
"""
