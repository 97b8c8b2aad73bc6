import pytest
from pyspark.sql import functions as F

from cohortmill.operators import latest
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = "id int, time int, serial int, gift double"
ORDER = ["time", "serial"]


def test_latest_per_key_keeps_entire_row_and_treats_null_time_as_oldest(table):
    changes = table(
        [(1, 5, 1, 10.0), (1, 5, 2, None), (1, None, 9, 30.0), (2, None, 3, 7.0)],
        SCHEMA,
    )
    latest_df = latest.latest_per_key(changes, "id", ORDER, n_changes=F.count("*"))
    assert collect_sorted_rows(latest_df) == [(1, 5, 2, None, 3), (2, None, 3, 7.0, 1)]


@pytest.mark.parametrize("few_changes", [True, False])
def test_apply_changes_is_order_independent_and_idempotent(
    table, monkeypatch, few_changes
):
    monkeypatch.setattr(latest, "fits_broadcast", lambda keys: few_changes)
    current = table([(1, None, None, 1.0), (2, None, None, 2.0)], SCHEMA)
    older = table([(1, 5, 1, 10.0), (3, 5, 2, 30.0)], SCHEMA)
    newer = table([(1, 6, 3, 11.0)] * 2, SCHEMA)
    for changes in (newer, older, older):
        current = table(
            collect_sorted_rows(latest.apply_changes(current, changes, "id", ORDER)),
            SCHEMA,
        )
    assert collect_sorted_rows(current) == [
        (1, 6, 3, 11.0),
        (2, None, None, 2.0),
        (3, 5, 2, 30.0),
    ]


def test_large_upsert_repartitions_by_row_count_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(latest, "fits_broadcast", lambda keys: False)
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 200)
    current = spark.range(3000).selectExpr(
        "id", "bigint(NULL) AS time", "true AS is_known"
    )
    changes = spark.range(2000).selectExpr(
        "if(id < 1900, 7, id + 1050) AS id", "id AS time", "false AS is_known"
    )
    merged_df = latest.apply_changes(
        current, changes, "id", ["time"], is_known=F.max("is_known")
    )
    expected_times = {7: 1899} | {key: key - 1050 for key in range(2950, 3050)}
    assert collect_sorted_rows(merged_df) == [
        (key, expected_times.get(key), key < 3000) for key in range(3050)
    ]
    assert max(merged_df.rdd.glom().map(len).collect()) <= 200
    assert "Exchange" in get_executed_plan(merged_df).split("Union")[0].splitlines()[-2]
