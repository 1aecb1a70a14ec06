import pytest

from tests.samples import collect_sorted_rows
from wayline.operators import skew
from wayline.operators.frames import null_safe_join
from wayline.operators.runs import CHUNK_ROWS_CONF


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_safe_join_below_and_above_broadcast_threshold(
    spark, monkeypatch, how
):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_CONF, "20")
    df = session.range(0, 600, 1, 6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.sql(
        "SELECT * FROM VALUES (7L, 'a'), (7L, 'b'), (NULL, 'c'), (10L, 'd'), (11L, 'e') t(key, value)"
    )
    expected = collect_sorted_rows(null_safe_join(df, lookup_df, ["key"], how))
    assert (
        collect_sorted_rows(skew.lookup_join(df, lookup_df, ["key"], how)) == expected
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(skew.lookup_join(df, lookup_df, ["key"], how)) == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_CONF, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 9600, 1, 32).selectExpr("if(id % 3 = 0, id, 0) AS key")
    joined_df = skew.salted_join(skewed_df, session.range(9600).toDF("key"), ["key"])
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    ]
    assert sum(partition_sizes) == 9600 and max(partition_sizes) < 9600 / 3
