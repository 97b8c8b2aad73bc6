import math
import sys

import pytest

from cohortmill.functions.missing import WHITE_SPACE, text_or_empty
from cohortmill.operators import missing
from tests.support import collect_sorted_rows, values


@pytest.fixture
def gaps(table):
    rows = [
        (1, 1.0, "a"),
        (2, math.nan, " "),
        (3, -math.inf, " b "),
        (4, 0.0, "0"),
        (5, 2.0, "c"),
    ]
    return table(rows, "id int, gift double, code string")


def test_white_space_matches_unicode_definition():
    # Python treats the four ASCII separators as whitespace, but Unicode does not.
    expected = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(WHITE_SPACE) == expected


def test_only_blank_strings_become_null(table):
    strings = ["", " ", "\t", "\xa0", "　  ", None, " a ", "​", "\0", "é"]
    df = table([(text,) for text in strings], "code string")
    assert values(missing.blank_to_null(df), "code") == [None] * 6 + strings[6:]
    assert (
        values(df.select(text_or_empty("code").alias("code")), "code")
        == [""] * 6 + strings[6:]
    )


def test_blank_to_null_ignores_numeric_columns(gaps):
    assert values(missing.blank_to_null(gaps), "gift")[2] == -math.inf


def test_missing_to_null_replaces_nan_infinity_and_blanks(gaps):
    expected = [
        (1, 1.0, "a"),
        (2, None, None),
        (3, None, " b "),
        (4, 0.0, "0"),
        (5, 2.0, "c"),
    ]
    assert collect_sorted_rows(missing.missing_to_null(gaps)) == expected
    assert values(missing.drop_null_rows(missing.missing_to_null(gaps)), "id") == [
        1,
        4,
        5,
    ]


def test_counts_missing_values_per_column_per_row_and_in_total(gaps):
    assert collect_sorted_rows(missing.null_profile(gaps)) == [
        ("code", 5, 1, 20.0),
        ("gift", 5, 2, 40.0),
        ("id", 5, 0, 0.0),
    ]
    assert missing.null_total(gaps) == 3
    null_counts_df = missing.row_null_count(gaps)
    assert values(null_counts_df, "n_missing") == [0, 2, 1, 0, 0]
    assert values(null_counts_df, "missing_columns") == [
        "",
        "gift,code",
        "gift",
        "",
        "",
    ]


def test_empty_table_has_null_percentages_and_no_sparse_columns(gaps):
    assert collect_sorted_rows(missing.null_profile(gaps.limit(0), ["gift"])) == [
        ("gift", 0, 0, None)
    ]
    assert missing.drop_sparse_columns(gaps.limit(0)).columns == gaps.columns


def test_sparse_column_threshold_is_inclusive(gaps):
    assert missing.drop_sparse_columns(gaps).columns == ["id", "code"]
    assert missing.drop_sparse_columns(gaps, min_pct=41).columns == gaps.columns
    assert missing.drop_sparse_columns(gaps, keep=["gift"]).columns == gaps.columns
