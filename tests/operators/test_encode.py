from datetime import date

import pytest
from pyspark.errors import PySparkException

from cohortmill.operators import encode
from tests.support import values


@pytest.fixture
def codes(table):
    return lambda *texts: table([(text,) for text in texts], "code string")


def added(df) -> list[tuple]:
    return [tuple(row)[1:] for row in df.collect()]


def test_parses_only_exact_iso_dates(codes):
    df = codes(
        "2000-02-29",
        "1900-02-29",
        "1964-7-1",
        " 2019-05-01",
        "2019-05-01\n",
        "0000-01-01",
        "2019",
        None,
    )
    assert (
        values(encode.parse_dates(df, ["code"], strict=False), "code")
        == [date(2000, 2, 29)] + [None] * 7
    )


def test_strict_parsing_reports_invalid_date_and_allows_null(codes):
    assert values(encode.parse_dates(codes("2020-01-31", None), ["code"]), "code") == [
        date(2020, 1, 31),
        None,
    ]
    with pytest.raises(PySparkException, match="Unreadable date in code: soon"):
        encode.parse_dates(codes("soon"), ["code"]).collect()


def test_parses_dates_with_custom_pattern(codes):
    parsed = encode.parse_dates(
        codes("31.01.2020", "2020-01-31"), ["code"], "dd.MM.yyyy", strict=False
    )
    assert values(parsed, "code") == [date(2020, 1, 31), None]


def test_age_uses_birth_year_only(codes):
    birth_dates = encode.parse_dates(
        codes("1957-01-01", "1957-12-31", "2049-06-01", None), ["code"]
    )
    ages = encode.age_from_date(birth_dates, "code", 2020)
    assert (ages.columns, values(ages, "age")) == (["age"], [63, 63, -29, None])


def test_recode_binary_returns_null_for_unmapped_code(codes):
    recoded = encode.recode_binary(
        codes("X", None, "x", "it's"), {"code": {"X": 1, None: 0}}
    )
    assert values(recoded, "code") == [1, 0, None, None]


def test_codes_with_sql_metacharacters_are_treated_as_literals(codes):
    levels = ["it's", "\\", "${a}", "') OR ('"]
    collapsed = encode.collapse_categories(
        codes(*levels, "F", None), "code", levels, "o'ther"
    )
    assert values(collapsed, "code") == ["o'ther"] * 4 + ["F", None]


def test_weighted_indicators(codes):
    encoded = encode.weighted_indicators(
        codes("C", "L", "X", None), "code", {"C": 3, "L": 2}
    )
    assert encoded.columns == ["code", "code_c", "code_l"]
    assert added(encoded) == [(3, 0), (0, 2), (0, 0), (0, 0)]


def test_dummy_encode_maps_baseline_category_to_zeros(codes):
    encoded = encode.dummy_encode(
        codes("F", "M", "O"), "code", {"male": "M", "other": "O"}
    )
    assert added(encoded) == [(0, 0), (1, 0), (0, 1)]


def test_prefix_one_hot_with_and_without_allowlist(codes):
    df = codes("U4", "S1", "S4", None)
    prefixes = {"urban": "U", "suburb": "S"}
    assert added(encode.prefix_one_hot(df, "code", prefixes)) == [
        (1, 0),
        (0, 1),
        (0, 1),
        (0, 0),
    ]
    assert added(encode.prefix_one_hot(df, "code", prefixes, ["S1"])) == [
        (0, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]
