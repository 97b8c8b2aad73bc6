"""Column expressions for categorical codes. Matching is exact: case and padding matter."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmill.functions.sql import quoted, text, string_list_sql


def indicator(col_name: str, levels: Iterable[str], weight: int = 1) -> Column:
    """Return `weight` if the code is in `levels`, and 0 for any other code or null."""
    levels = string_list_sql(levels)
    return F.expr(
        f"if({quoted(col_name)} IN ({levels}), {weight:d}, 0)" if levels else "0"
    )


def recode(col_name: str, mapping: Mapping[str | None, int]) -> Column:
    """Map codes to integers, returning null for unmapped codes. The key `None` matches null."""
    cases = " ".join(
        f"WHEN {quoted(col_name)} <=> {'NULL' if code is None else text(code)} THEN {value:d}"
        for code, value in mapping.items()
    )
    return F.expr(f"CASE {cases} END")


def collapse_levels(col_name: str, levels: Iterable[str], replacement: str) -> Column:
    """Replace codes in `levels` with `replacement`, leaving other codes unchanged."""
    return F.expr(
        f"if({quoted(col_name)} IN ({string_list_sql(levels)}), {text(replacement)}, {quoted(col_name)})"
    )
