from cohortmill.operators import counts
from tests.support import collect_sorted_rows


def test_null_labels_form_separate_group(table):
    df = table(
        [(1, "a"), (2, None), (3, "a"), (4, "b"), (5, None)], "id int, label string"
    )
    assert collect_sorted_rows(counts.with_group_size(df, "label").drop("label")) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 2),
    ]


def test_value_counts_ranks_by_frequency_then_code_point(table):
    df = table([("b",), ("a",), ("B",), ("b",), (None,)], "code string")
    expected = [
        ("code", "B", 1, 0.25, 2),
        ("code", "a", 1, 0.25, 3),
        ("code", "b", 2, 0.5, 1),
    ]
    assert collect_sorted_rows(counts.value_counts(df, ["code"])) == expected


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 = 1 THEN 'below' WHEN id % 75 = 2 THEN 'above' END"
    df = spark.range(0, 150_000, numPartitions=6).selectExpr(
        f"coalesce({code_expr}, string(id)) AS code"
    )
    rows_by_value = {
        row.value: row for row in counts.frequent_values(df, "code", 0.01).collect()
    }
    assert set(rows_by_value) == {"hot", "above"}
    assert 2000 <= rows_by_value["above"].n_rows <= 2300
    assert rows_by_value["hot"].n_values == 150_000
    assert abs(rows_by_value["hot"].n_distinct / 97_003 - 1) < 0.03
