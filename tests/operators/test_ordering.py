from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from cohortmill.operators.ordering import with_row_id, with_running_totals
from tests.support import (
    assert_same_rows,
    fail_first_task_attempt,
    largest_partition_share,
    collect_sorted_rows,
    to_spark_df,
)


def test_row_ids_are_ordered_and_consecutive_despite_task_retries(spark):
    df = spark.range(0, 5000, numPartitions=5).selectExpr("id * 7919 % 5000 * 3 AS key")
    numbered_df = fail_first_task_attempt(
        with_row_id(fail_first_task_attempt(df), ["key"])
    )
    assert collect_sorted_rows(numbered_df) == [
        (3 * row_id, row_id) for row_id in range(5000)
    ]


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "group": rng.choice(list("aabbbbbbbcd"), 4000),
            "key": range(4000),
            "n": rng.integers(0, 9, 4000),
        }
    )
    totals_df = with_running_totals(
        to_spark_df(spark, pdf), ["key"], {"through": "n"}, ["group"]
    )
    assert_same_rows(totals_df, pdf.assign(through=pdf.groupby("group").n.cumsum()))
    assert largest_partition_share(totals_df) < 0.2


@pytest.mark.parametrize(
    "kind, ascending",
    [
        ("string", [None, "", '"', "Z", "\\", "a", "é", "￮", "😀"]),
        ("double", [None, -np.inf, -1e300, 0.1, np.nextafter(0.1, 1), 1e300, np.inf]),
        (
            "timestamp_ntz",
            [datetime(2020, 1, 1) + timedelta(microseconds=i) for i in range(9)],
        ),
    ],
)
def test_range_partition_boundaries_preserve_exact_key_values(table, kind, ascending):
    df = table([(key,) for key in reversed(ascending)], f"key {kind}")
    assert collect_sorted_rows(
        with_row_id(df, ["key"], first=1).select("row_no", "key")
    ) == list(enumerate(ascending, 1))


def test_with_row_id_handles_empty_input(table):
    assert with_row_id(table([], "key int"), ["key"]).count() == 0
