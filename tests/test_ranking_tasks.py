"""Tests for how ranking distributes groups across partitions. The values are synthetic."""

from pyspark.sql.functions import count, spark_partition_id

from sunloom.operators import skew
from sunloom.operators.ranking import rank_with_tolerance
from tests.support import tuples


def test_ranking_many_groups_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    ranked_df = rank_with_tolerance(
        spark.range(12_000).selectExpr("id DIV 3 AS k", "double(id % 3) AS v"),
        ["k"],
        "v",
        0.5,
    )
    assert tuples(ranked_df) == [(k, v, 3 - v) for k in range(4_000) for v in range(3)]
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(spark_partition_id())
            .agg(count("rank"))
            .collect()
        )
        <= 500
    )
