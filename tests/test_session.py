"""Tests for Spark session configuration and concurrent actions."""

from tests.helpers import override_spark_conf
from tillhouse.session import get_session, map_concurrently, clone_session

PARTITIONS = "spark.sql.shuffle.partitions"
SKEW_LIMIT = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


def test_user_conf_overrides_default_tuning(spark):
    with override_spark_conf(spark, {SKEW_LIMIT: "1g"}):
        assert get_session().conf.get(SKEW_LIMIT) == "1g"


def test_cloned_session_inherits_runtime_conf(spark):
    get_session({"spark.executor.memory": "3g"})
    inherited_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "fs.made-up.option": "on",
    }
    with override_spark_conf(spark, inherited_conf | {PARTITIONS: "500"}):
        cloned_session = clone_session(spark, {PARTITIONS: "3"})
        assert (spark.conf.get(PARTITIONS), cloned_session.conf.get(PARTITIONS)) == (
            "500",
            "3",
        )
    assert inherited_conf.items() <= cloned_session.conf.getAll.items()


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("made-up.owner", "caller")
    try:
        results = map_concurrently(
            spark,
            lambda number: (number, context.getLocalProperty("made-up.owner")),
            range(20),
        )
    finally:
        context.setLocalProperty("made-up.owner", None)
    assert results == [(number, "caller") for number in range(20)]
