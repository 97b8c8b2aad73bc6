from bisect import bisect_left
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortmill.llm.sharding import (
    Ring,
    assign_shards,
    compute_capacities,
    ring_position,
    write_shards,
)
from tests.llm.made_up import DOCS, ODD_TEXTS
from tests.support import fail_first_task_attempt, to_pandas_df, collect_sorted_rows


def assign_shards_sequentially(
    docs, shards: list[int], virtual_nodes: int, slack: float
) -> list[tuple]:
    """Assign each key to the first shard with spare capacity, moving clockwise around the hash ring."""
    ring = Ring.of(shards, virtual_nodes, 0)
    keys = collect_sorted_rows(docs.select(ring_position("doc_id", 0), "doc_id"))
    capacities = compute_capacities(shards, len(keys), slack)
    loads = Counter()
    assignments = []
    ring_shards = ring.shards.tolist() * 2
    for position, doc_id in keys:
        candidates = ring_shards[bisect_left(ring.positions, position) :]
        shard = next(shard for shard in candidates if loads[shard] < capacities[shard])
        assignments.append((doc_id, shard, loads[shard], candidates[0]))
        loads[shard] += 1
    return sorted(assignments)


def assert_contiguous_slots(assigned: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned.groupby("shard").slot
    )


@pytest.mark.parametrize(
    ("shards", "virtual_nodes", "slack"), [([*range(7)], 16, 0.0), ([1, 4, 9], 1, 0.1)]
)
def test_shards_and_slots_match_sequential_assignment(
    spark, shards, virtual_nodes, slack
):
    docs = spark.range(-500, 2503, numPartitions=2).toDF("doc_id")
    assigned = collect_sorted_rows(
        assign_shards(
            fail_first_task_attempt(docs), shards, slack, virtual_nodes=virtual_nodes
        )
    )
    assert assigned == assign_shards_sequentially(docs, shards, virtual_nodes, slack)
    assert any(shard != home_shard for _, shard, _, home_shard in assigned)


def test_adding_shard_reassigns_near_minimal_fraction_of_rows(spark):
    docs = spark.range(100_000).toDF("doc_id")
    before, after = (
        to_pandas_df(assign_shards(docs, n)).set_index("doc_id").sort_index()
        for n in (24, 25)
    )
    assert set(before.shard.value_counts()) == {4166, 4167} and set(
        after.shard.value_counts()
    ) == {4000}
    assert set(after.home_shard[after.home_shard != before.home_shard]) == {24}
    assert (before.shard != after.shard).mean() < 1.5 / 25


def test_weighted_shard_load_exceeds_mean_by_less_than_max_row_weight(spark):
    size_expr = "CASE WHEN id < 5 THEN NULL WHEN id < 9 THEN -3 WHEN id % 97 = 0 THEN 900 ELSE 1 + id % 50 END AS size"
    assigned = to_pandas_df(
        assign_shards(
            spark.range(5000).selectExpr("id AS doc_id", size_expr),
            6,
            weight_col="size",
        )
    )
    loads = assigned["size"].fillna(1).clip(lower=1).groupby(assigned.shard).sum()
    assert len(assigned) == 5000 and loads.max() < loads.mean() + 900
    assert_contiguous_slots(assigned)


def test_hot_key_overflows_to_other_shards_without_partition_skew(spark):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    assigned = to_pandas_df(
        assign_shards(docs, 24).withColumn("task", F.spark_partition_id())
    )
    assert set(assigned.shard.value_counts()) == {1250}
    assert assigned.task.value_counts(normalize=True).max() < 0.2
    assert_contiguous_slots(assigned)


def test_edge_case_rows_keep_columns_and_are_written_in_slot_order(table, tmp_path):
    rows = [
        (i % 5 or None, text, "old", "kept")
        for i, text in enumerate([*ODD_TEXTS, "long " * 500_000])
    ] * 2
    docs = table(rows, f"{DOCS}, shard string, position string")
    assigned = assign_shards(docs, 4)
    assert assigned.columns == [
        "doc_id",
        "text",
        "position",
        "shard",
        "slot",
        "home_shard",
    ]
    assert collect_sorted_rows(assigned) == collect_sorted_rows(
        assign_shards(table(rows[::-1], docs.schema).repartition(3), 4)
    )
    write_shards(assigned, tmp_path / "shards")
    shards = [
        pd.concat(
            map(pd.read_parquet, sorted(tmp_path.glob(f"shards/shard={i}/*.parquet")))
        )
        for i in range(4)
    ]
    assert [shard.slot.tolist() for shard in shards] == [
        list(range(n)) for n in (8, 8, 7, 7)
    ]
    assert Counter(pd.concat(shards).text.dropna()) == Counter(
        row[1] for row in rows if row[1] is not None
    )


def test_handles_empty_table_and_rejects_zero_shards(documents):
    assert assign_shards(documents([]), 24).collect() == []
    with pytest.raises(ValueError, match="A ring takes"):
        assign_shards(documents([]), 0)
