from itertools import pairwise

from pyspark.sql import functions as F

from cohortmill.llm.components import connected_components
from cohortmill.llm.frames import with_group_aggregates
from tests.support import (
    fail_first_task_attempt,
    largest_partition_share,
    collect_sorted_rows,
    session_settings,
)


def test_labels_chains_stars_and_cycles_with_minimum_node_id(table, rng):
    chain = rng.sample(range(40), 40)
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *pairwise(chain),
        *star,
        *star,
        (901, 902),
        (902, 903),
        (903, 901),
        (7, 7),
        (None, 3),
    ]
    expected = [(n, 0) for n in range(40)] + [(n, 100) for n in [*range(100, 400), 500]]
    components_df = connected_components(
        fail_first_task_attempt(table(edges, "a bigint, b bigint"))
    )
    assert collect_sorted_rows(components_df) == [
        *expected,
        (901, 901),
        (902, 901),
        (903, 901),
    ]


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("key", F.expr("if(id % 2 = 0, -1, id)"))
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_or_broadcast_conf):
        aggregated_df = with_group_aggregates(skewed_df, ["key"], "id", n=F.count("*"))
        assert collect_sorted_rows(aggregated_df.groupBy("n").count()) == [
            (1, 10_000),
            (10_000, 10_000),
        ]
        assert largest_partition_share(aggregated_df) < 0.25
