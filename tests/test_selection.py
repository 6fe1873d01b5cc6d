from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridspill.operators.selection import latest_by, rank_per_key, with_key_totals
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan


def test_key_spanning_partitions_is_ranked_without_gaps(spark):
    rows = [("hot", value) for value in range(500)] + [
        (key, value) for key in ("a", "z") for value in range(3)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = rank_per_key(
            make_df(spark, "key string, value int", rows[::-1]),
            ["key"],
            ["value"],
            "rank",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(ranked_df, [(key, value, value + 1) for key, value in rows])


def test_each_row_of_salted_key_gets_total_across_all_salts(spark):
    rows = [("hot", row_id) for row_id in range(9000)] + [("cold", 7)]
    totals_df = with_key_totals(
        make_df(spark, "key string, id int", rows),
        ["key"],
        "id",
        F.sum,
        rows_of_key=lit(1),
    )
    assert_rows_equal(
        totals_df, [(key, row_id, 9000 if key == "hot" else 1) for key, row_id in rows]
    )


def test_latest_by_applies_partial_window_limit_before_shuffle(spark):
    latest_df = latest_by(
        spark.range(100).withColumn("key", col("id") < 90), ["key"], ["id"]
    )
    assert_rows_equal(latest_df, [(89, True), (99, False)])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
