from contextlib import ExitStack

from pyspark.sql.functions import spark_partition_id

from gridspark.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    checkpoint_df,
    releasing_shuffles,
    salted_left_join,
)
from gridspark.session import with_settings
from tests.support import collect_rows


def test_shuffle_cleanup_conf_is_restored_after_last_context_exits(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with ExitStack() as stack:
        with releasing_shuffles(spark):
            stack.enter_context(releasing_shuffles(spark))
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value == "false"


def test_salted_join_matches_left_join_and_distributes_skewed_and_null_keys(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = with_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 40}
    )
    skewed_df = session.range(9000, numPartitions=3).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(checkpoint_df(skewed_df), lookup_df, "key")
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )
