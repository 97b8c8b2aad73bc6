import pytest

from cohortmill.operators import joins
from tests.support import (
    largest_partition_share,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    values,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 6000 rows (half on one hot key, some with null keys) and a lookup table covering most keys."""
    df = spark.range(0, 6000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 301, 7)) AS key"
    )
    return df, spark.range(300).selectExpr("nullif(id, 7) AS key", "id * 10 AS found")


@pytest.mark.parametrize(
    "max_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_lookup_matches_rows_without_duplicating_them(skewed, max_bytes):
    keys = [0 if i % 2 == 0 else i % 301 for i in range(6000)]
    expected = [(i, None if key == 300 else key * 10) for i, key in enumerate(keys)]
    assert (
        collect_sorted_rows(
            joins.lookup(*skewed, ["key"], max_bytes=max_bytes).drop("key")
        )
        == expected
    )
    assert joins.lookup(
        *skewed, ["key"], "inner", max_bytes
    ).count() == 6000 - keys.count(300)


def test_small_lookup_table_avoids_shuffle(spark, skewed):
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert "hashpartitioning" not in get_executed_plan(
            joins.lookup(*skewed, ["key"])
        )


def test_large_lookup_table_uses_sort_merge_join_and_splits_hot_key(spark, skewed):
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = joins.lookup(*skewed, ["key"], max_bytes=0)
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.35


def test_fits_broadcast_accounts_for_string_length(table):
    assert joins.fits_broadcast(table([("x",)], "remark string"), 1000)
    assert not joins.fits_broadcast(table([("x" * 1000,)], "remark string"), 1000)


def test_blocks_join_on_key_and_reject_duplicate_columns(table):
    gifts = table([(1, 5.0), (2, 6.0)], "id int, gift double")
    labels = table([(2, 0), (3, None)], "id int, cell int")
    assert collect_sorted_rows(joins.attach_labels(gifts, labels, "id")) == [
        (2, 6.0, 0)
    ]
    assert collect_sorted_rows(joins.align_blocks([gifts, labels], "id", "outer")) == [
        (1, 5.0, None),
        (2, 6.0, 0),
        (3, None, None),
    ]
    with pytest.raises(ValueError, match="more than one block: gift"):
        joins.align_blocks([gifts, labels, gifts], "id")


def test_clusters_map_to_their_segments(table):
    df = table([(2**40,), (-1,), (5,), (None,)], "centre bigint")
    assert values(
        joins.map_to_segments(df, {2**40: 1, -1: 0}, "centre"), "segment"
    ) == [1, 0, None, None]
    assert values(joins.map_to_segments(df, {}, "centre"), "segment") == [None] * 4
