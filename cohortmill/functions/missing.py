"""Missing value handling. Null, NaN, infinities and blank strings all count as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from cohortmill.functions.sql import quoted, text

# The characters with Unicode's White_Space property.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0            " "    　"


def has_text_sql(expr: str) -> str:
    """Build a SQL predicate that is true if `expr` has a non-whitespace character, and null if `expr` is null."""
    return f"(trim(LEADING {text(WHITE_SPACE)} FROM {expr}) != '')"


def is_missing_sql(col_name: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true if the column's value is missing, and false (never null) otherwise."""
    return f"({_is_usable_sql(col_name, data_type)} IS NOT TRUE)"


def value_or_null(col_name: str, data_type: DataType) -> Column:
    """Replace missing values with null."""
    return F.expr(
        f"if({_is_usable_sql(col_name, data_type)}, {quoted(col_name)}, NULL)"
    )


def text_or_empty(col_name: str) -> Column:
    """Replace null and blank strings with the empty string, so they form a single category."""
    return F.expr(f"if({has_text_sql(quoted(col_name))}, {quoted(col_name)}, '')")


def _is_usable_sql(col_name: str, data_type: DataType) -> str:
    column = quoted(col_name)
    if isinstance(data_type, StringType):
        return has_text_sql(column)
    if isinstance(data_type, (DoubleType, FloatType)):
        # Spark orders NaN above infinity, so one comparison excludes both.
        return f"(abs({column}) < double('inf'))"
    return f"({column} IS NOT NULL)"
