import pytest

from cohortmill.operators import impute
from tests.support import collect_sorted_rows, values


@pytest.fixture
def gifts(table):
    return table(
        [(1, "b"), (2, "a"), (4, "b"), (10, "a"), (None, None)], "gift int, code string"
    )


def test_fractional_fill_value_is_not_truncated_to_column_type(gifts):
    assert values(impute.impute_mean(gifts, ["gift"]), "gift") == [1, 2, 4, 10, 4.25]


def test_exact_median_averages_two_middle_values(gifts):
    assert values(impute.impute_median(gifts, ["gift"]), "gift")[-1] == 3
    assert values(impute.impute_median(gifts, ["gift"], exact=False), "gift")[-1] in (
        2,
        4,
    )


def test_mode_breaks_ties_by_smallest_value(gifts):
    assert tuple(impute.impute_mode(gifts, ["gift", "code"]).collect()[-1]) == (1, "a")


def test_constant_fill_value_is_cast_to_column_type(gifts):
    assert tuple(
        impute.impute_constant(gifts, {"gift": 0, "code": 0}).collect()[-1]
    ) == (0, "0")


def test_mean_imputation_keeps_constant_column_constant(table):
    # In floating point, 3 * 0.1 / 3 != 0.1, so imputing that value would make the column non-constant.
    df = table([(0.1,), (0.1,), (0.1,), (None,)], "gift double")
    assert set(values(impute.impute_mean(df, ["gift"]), "gift")) == {0.1}


@pytest.mark.parametrize("strategy", ["mean", "median", "approx_median", "mode"])
def test_all_null_column_stays_null(table, strategy):
    df = table([(None,)], "gift double")
    assert values(impute.fit_imputer(df, {"gift": strategy}).transform(df), "gift") == [
        None
    ]


def test_rejects_unknown_strategy(gifts):
    with pytest.raises(ValueError, match="average"):
        impute.fit_imputer(gifts, {"gift": "average"})


def test_imputer_round_trips_through_table(spark, gifts):
    imputer = impute.fit_imputer(gifts, {"gift": "mean", "code": "mode"}, {"flag": "0"})
    assert impute.Imputer.from_table(imputer.to_table(spark)) == imputer


def test_imputes_by_group_with_global_fallback(table):
    rows = [
        (1, 1, 2.0),
        (2, 1, 4.0),
        (3, 1, None),
        (4, 2, None),
        (5, None, 30.0),
        (6, None, None),
    ]
    imputed = impute.impute_by_group(
        table(rows, "id int, list int, gift double"), "list", {"gift": "median"}
    )
    expected = [
        (1, 2.0, 0),
        (2, 4.0, 0),
        (3, 3.0, 1),
        (4, 4.0, 1),
        (5, 30.0, 0),
        (6, 4.0, 1),
    ]
    assert collect_sorted_rows(imputed.drop("list")) == expected
