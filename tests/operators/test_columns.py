import pytest
from pyspark.sql import functions as F

from cohortmill.operators import columns
from tests.support import collect_sorted_rows


@pytest.fixture
def people(table):
    return table(
        [(1, 2.0, 3.0, "H")], "id bigint, income double, rating double, owner string"
    )


def test_select_features_preserves_order_and_deduplicates_names(people):
    assert columns.select_features(people, ["owner", "id", "owner"]).columns == [
        "owner",
        "id",
    ]


def test_error_lists_all_missing_columns(people):
    with pytest.raises(ValueError, match="lacks these columns: age, gift"):
        columns.select_features(people, ["age", "id", "gift"])


def test_drop_columns_rejects_unknown_column(people):
    assert columns.drop_columns(people, ["rating"]).columns == ["id", "income", "owner"]
    with pytest.raises(ValueError, match="ratin"):
        columns.drop_columns(people, ["ratin"])


def test_split_by_type_treats_ratings_as_categorical(people):
    numeric, categorical = columns.split_by_type(people, "id", ["rating"])
    assert (numeric.columns, categorical.columns) == (
        ["id", "income"],
        ["id", "rating", "owner"],
    )


def test_feature_views_include_key_columns(people):
    views = columns.feature_views(
        people, ["id"], {"means": ["income", "rating"], "home": ["owner"]}
    )
    assert {name: view.columns for name, view in views.items()} == {
        "means": ["id", "income", "rating"],
        "home": ["id", "owner"],
    }


def test_cast_columns(people):
    assert collect_sorted_rows(
        columns.cast_columns(people, {"id": "string", "rating": "int"})
    ) == [("1", 2.0, 3, "H")]


def test_melt_handles_dots_spaces_and_backticks_in_column_names(table):
    names = ["last gift", "a.b", "c`d"]
    melted = columns.melt(
        table([(1, 2, None)], "x int, y int, z int").toDF(*names), names
    )
    assert dict(
        collect_sorted_rows(melted.select(columns.column_name_at(names), "value"))
    ) == {"last gift": 1, "a.b": 2, "c`d": None}


def test_apply_preserving_columns_restores_overwritten_values(people):
    def transform(df):
        return df.withColumn("income", F.col("income") * 10).withColumn(
            "is_rich", F.col("income") > 15
        )

    assert collect_sorted_rows(
        columns.apply_preserving_columns(people, ["income"], transform)
    ) == [(1, 2.0, 3.0, "H", True)]


def test_finds_duplicate_columns_by_value_across_numeric_types(table):
    df = table(
        [
            (1, 0, -0.0, 2, "0", 0.0),
            (2, 2, 2.0, 0, "2", 2.0),
            (3, None, None, None, None, None),
        ],
        "id int, a int, same double, swapped int, spelt string, again double",
    )
    cols = df.columns[1:]
    assert columns.find_duplicate_columns(df, cols, "id") == {"same": "a", "again": "a"}
    assert columns.drop_duplicate_columns(df, cols, "id").columns == [
        "id",
        "a",
        "swapped",
        "spelt",
    ]


def test_fingerprint_collision_is_not_reported_as_duplicate(table):
    # Duplicate rows cancel out in the fingerprints, so only the exact comparison distinguishes these columns.
    df = table([(1, 5, 6), (1, 5, 6)], "id int, a int, b int")
    assert columns.find_duplicate_columns(df, ["a", "b"], "id") == {}
