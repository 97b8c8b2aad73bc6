"""Pattern-based date parsing and age calculation.

Patterns use Spark's letters but are compiled to regular expressions. Spark's own parser goes through a timestamp, so
the session time zone can shift the date; it also accepts year 0, and raises an exception for every unparseable string.

    yyyy yy     year                            H HH h hh a     hour (24- or 12-hour clock) and AM/PM
    M MM MMM    month, numeric or by name       m mm s ss S...  minute, second and fractional second
    d dd        day                             E... X... Z     weekday and UTC offset

A single letter matches one or two digits. Names are English, full or three-letter, and case-insensitive. Text in single
quotes is literal, and a time or other text in square brackets is optional. A missing month or day defaults to 1.
A time must be valid but is discarded, like the weekday and offset, so the result is the date as written.
"""

import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmill.functions.sql import quoted, text

# A cast alone would also accept padding, one-digit months, times of day and the year 0.
ISO_DATE_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

STRICT_ISO_FORMAT = "yyyy-MM-dd"
# Formats that are recognised automatically. Ambiguous slash-separated dates are parsed month first.
COMMON_PATTERNS = (
    "yyyy-M-d[ HH:mm:ss]",
    "yyyy-M-d'T'HH:mm:ss",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
)
MIXED = "mixed"
# Aliases accepted in place of a pattern.
NAMED_FORMATS = {
    "y-m-d": ("yyyy-M-d",),
    "y/m/d": ("yyyy/M/d",),
    "m/d/y": ("M/d/yyyy",),
    "d/m/y": ("d/M/yyyy",),
    MIXED: COMMON_PATTERNS,
}
# By default, two-digit years map to the range from 1969 to this value, as in POSIX.
MAX_TWO_DIGIT_YEAR = 2068

MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def _names_to_regex(names: Sequence[str]) -> str:
    return f"(?i:{'|'.join(f'{name}|{name[:3]}' for name in names)})"


# Pattern letters -> (date part, or None if the field is discarded; regex that matches the field).
_PATTERN_FIELDS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "yy": ("year", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "MM": ("month", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "H": (None, "[01]?[0-9]|2[0-3]"),
    "HH": (None, "[01][0-9]|2[0-3]"),
    "h": (None, "0?[1-9]|1[0-2]"),
    "hh": (None, "0[1-9]|1[0-2]"),
    "a": (None, "(?i:am|pm)"),
    **dict.fromkeys(["MMM", "MMMM"], ("month", _names_to_regex(MONTHS))),
    **dict.fromkeys(["m", "s"], (None, "[0-5]?[0-9]")),
    **dict.fromkeys(["mm", "ss"], (None, "[0-5][0-9]")),
    **{"S" * n: (None, f"[0-9]{{1,{n}}}") for n in range(1, 10)},
    **dict.fromkeys(["E", "EEE", "EEEE"], (None, _names_to_regex(WEEKDAYS))),
    **dict.fromkeys(
        ["X", "XX", "XXX", "Z"], (None, "Z|[+-](?:0[0-9]|1[0-8])(?::?[0-5][0-9])?")
    ),
}
_PATTERN_TOKEN = re.compile(r"(?P<letters>([A-Za-z])\2*)|'(?P<quoted>[^']*)'|[^']")


class DatePattern(NamedTuple):
    """A compiled date pattern: its regex, and the pattern letters of each date part in capture group order."""

    regex: str
    parts: dict[str, str]

    def sql(self, expr: str, max_year: int) -> str:
        """Build SQL that parses `expr` as a date, or yields null unless it fully matches and is a valid date."""
        regex = text(self.regex)
        groups = {part: group for group, part in enumerate(self.parts, 1)}

        def extract_part_sql(part: str) -> str:
            if part not in groups:
                return "'1'"
            extracted = f"regexp_extract({expr}, {regex}, {groups[part]})"
            if self.parts[part] == "yy":
                return (
                    f"string({max_year:d} - pmod({max_year:d} - int({extracted}), 100))"
                )
            if self.parts[part].startswith("MMM"):
                return f"string(find_in_set(lower(left({extracted}, 3)), '{','.join(name[:3] for name in MONTHS)}'))"
            return extracted

        if {"yy", "MMM", "MMMM"}.isdisjoint(self.parts.values()):
            replacement = "-".join(
                f"${groups[part]}" if part in groups else "1"
                for part in ("year", "month", "day")
            )
            ymd_sql = f"regexp_replace({expr}, {regex}, '{replacement}')"
        else:
            ymd_sql = f"concat_ws('-', {extract_part_sql('year')}, {extract_part_sql('month')}, {extract_part_sql('day')})"
        return f"if({expr} RLIKE {regex}, try_cast({ymd_sql} AS date), NULL)"


@cache
def compile_pattern(pattern: str) -> DatePattern:
    """Compile a date pattern to a regular expression.

    Raises ValueError for unknown letters, unclosed quotes or brackets, no year, or a repeated or optional date part.
    """
    regex, parts, depth = "", {}, 0
    for token in _PATTERN_TOKEN.finditer(pattern):
        if letters := token["letters"]:
            if letters not in _PATTERN_FIELDS:
                raise ValueError(
                    f"The date pattern {pattern} has the unknown letters {letters}."
                )
            part, field_regex = _PATTERN_FIELDS[letters]
            if part and (depth or part in parts):
                raise ValueError(
                    f"The date pattern {pattern} must give its {part} once, and outside brackets."
                )
            parts |= {part: letters} if part else {}
            regex += f"({field_regex})" if part else f"(?:{field_regex})"
        elif token[0] == "[" or (token[0] == "]" and depth):
            regex, depth = (
                (f"{regex}(?:", depth + 1)
                if token[0] == "["
                else (f"{regex})?", depth - 1)
            )
        else:
            regex += re.escape(
                token[0] if token["quoted"] is None else token["quoted"] or "'"
            )
    if depth or pattern.count("'") % 2 or "year" not in parts:
        raise ValueError(
            f"The date pattern {pattern} needs a year, and its quotes and brackets closed."
        )
    return DatePattern(rf"^{regex}\z", parts)


def compile_date_patterns(formats: Sequence[str]) -> list[DatePattern]:
    """Compile `formats`, each of which is a pattern or a key of NAMED_FORMATS."""
    return [
        compile_pattern(pattern)
        for fmt in formats
        for pattern in NAMED_FORMATS.get(fmt, (fmt,))
    ]


def parse_date_sql(
    expr: str, formats: Sequence[str], max_year: int = MAX_TWO_DIGIT_YEAR
) -> str:
    """Build SQL that parses `expr` with the first format that fully matches a valid date, or yields null."""
    return f"coalesce({', '.join(pattern.sql(expr, max_year) for pattern in compile_date_patterns(formats))})"


def parse_iso_date(col_name: str) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null for anything else."""
    column = quoted(col_name)
    return F.expr(
        f"if({column} RLIKE r'{ISO_DATE_REGEX}', try_cast({column} AS date), NULL)"
    )


def age_in_year(birth_date_col: str, year: int) -> Column:
    """Return the age reached during `year`, ignoring month and day."""
    return F.expr(f"double({year:d} - year({quoted(birth_date_col)}))")
