from datetime import date
from random import Random

import pytest

from cohortmill.functions.dates import compile_pattern

BIRTH_DATE = date(1957, 3, 9)
COMMON_DATE_CASES = {
    **dict.fromkeys(
        [
            "19570309",
            "1957-3-9",
            " 1957-03-09  ",
            "1957-3-09 00:00:00",
            "1957-03-09T23:59:59",
        ],
        BIRTH_DATE,
    ),
    **dict.fromkeys(
        [
            "9 March 1957",
            "09 mAr 1957",
            "MARCH 9, 1957",
            "09-MAR-1957",
            "9-march-1957",
            "03/9/1957",
        ],
        BIRTH_DATE,
    ),
    "13/3/1957": date(1957, 3, 13),
    "12/3/1957": date(1957, 12, 3),
    "29 Feb 2000": date(2000, 2, 29),
    "00010101": date.min,
    "Dec 31, 9999": date.max,
    "1582-10-10": date(1582, 10, 10),
    # This date does not exist in Samoa's time zone.
    "2011-12-30 12:00:00": date(2011, 12, 30),
}
# Synthetic, deliberately malformed dates.
UNPARSEABLE_DATES = [
    *[
        "1957039",
        "195703091",
        "00000101",
        "29 Feb 1900",
        "2/30/1957",
        "13/13/1957",
        "0/9/1957",
        "3/9/57",
    ],
    *[
        "1957-03-09 24:00:00",
        "1957-03-09 23:59:60",
        "1957-03-09 9:00:00",
        "1957-03-09t23:30:00",
        "1957-03-09T10",
    ],
    *[
        "9 Marc 1957",
        "9 Sept 1957",
        "9 Auguſt 1957",
        "Mar 9 1957",
        "9  March 1957",
        "１９５７0309",
        "soon",
    ],
    *["\t1957-03-09", "1957-03-09\n", "1957-03-09 ", "+1957-03-09"],
]


@pytest.mark.parametrize(
    "pattern", ["dd.MM", "yyyy-DD", "yyyy-MM-MM", "yyyy[-MM]", "yyyy[ HH", "yyyy'T", ""]
)
def test_rejects_invalid_date_pattern(pattern):
    with pytest.raises(ValueError, match="The date pattern"):
        compile_pattern(pattern)
