"""Document quality rules with adaptive thresholds for each language and source."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.frames import column, unused_column_name, with_lookup
from cohortmill.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    quantile_buckets,
    sketch_quantiles,
)
from cohortmill.llm.statistics import with_statistics
from cohortmill.operators.joins import lookup
from cohortmill.runtime import materialise


class RatioRule(NamedTuple):
    """An upper or two-sided limit on the ratio of two document statistics.

    `min_spread` is a floor on the interquartile range. Without it, a group in which
    most documents have no symbols would reject every document that has one.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Tukey fences: a ratio fails if it is more than `reach` interquartile ranges outside its group's quartiles.

    Unlike a fixed percentile cutoff, this removes nothing from a group without outliers.
    Each group's sketch is smoothed with `n_borrowed` evenly spaced quantiles of its parent group: `group_by`
    without its last column, and so on up to the whole table. A group of n documents therefore has weight
    n / (n + n_borrowed) in its own limits, with no hard cutoff on group size.
    """

    ratios: Sequence[RatioRule] = (
        RatioRule("word_length", "word_chars", "n_words", 0.75, two_sided=True),
        RatioRule("symbols", "n_symbols", "n_words", 0.04),
        RatioRule("capitals", "n_capitals", "word_chars", 0.05),
        RatioRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
        RatioRule("repeated_words", "n_repeat_words", "n_words", 0.08),
    )
    group_by: Sequence[str] = ("lang", "source")
    reach: float = 3.0
    n_borrowed: int = 32
    min_words: int = 20
    max_repeat_percent: int = 30

    @property
    def keys(self) -> dict[str, Column]:
        """The grouping columns under generic aliases, preceded by a constant key for the whole table."""
        return {
            f"key{i}": value
            for i, value in enumerate([F.lit("all"), *map(column, self.group_by)])
        }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add document statistics and the `apply_limits` results, and drop the text column. Texts are read once.

    To keep the text or evaluate new data, use `apply_limits(with_statistics(docs), limits)`. Long texts are
    not chunked and need tens of bytes of memory per input byte. Empty input yields empty output.
    """
    stats_df = materialise(with_statistics(docs, text_col).drop(text_col))
    return apply_limits(
        stats_df, fit_limits(sketch_ratios(stats_df, rules), rules), rules
    )


def sketch_ratios(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per group and ratio over all documents. Sketches from separate crawls can be unioned."""
    ratios = F.create_map(
        *(part for ratio in rules.ratios for part in (F.lit(ratio.name), ratio.value))
    )
    keys = [value.alias(key) for key, value in rules.keys.items()]
    values = stats_df.select(*keys, F.explode(ratios).alias("ratio", "value"))
    return build_sketches(values, [*rules.keys, "ratio"], "value")


def fit_limits(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per group with a `(low, high)` struct per ratio, or null if the group has no values for it."""
    keys = list(rules.keys)
    quantiles = [(i + 0.5) / rules.n_borrowed for i in range(rules.n_borrowed)]
    sketches = materialise(merge_sketches(sketches, [*keys, "ratio"]))
    smoothed = merge_sketches(sketches, [keys[0], "ratio"])
    for depth in range(1, len(keys)):
        parent_keys = [*keys[:depth], "ratio"]
        group_keys = [*keys[: depth + 1], "ratio"]
        priors = lookup(
            sketches.select(*group_keys).distinct(),
            materialise(quantile_buckets(smoothed, parent_keys, quantiles)),
            parent_keys,
        )
        pseudo_counts = priors.select(*group_keys, F.explode("buckets"), F.lit(1))
        smoothed = merge_sketches(
            sketches.select(*group_keys, "bucket", "n").union(pseudo_counts), group_keys
        )
    quartiles = sketch_quantiles(smoothed, [*keys, "ratio"], {"q1": 0.25, "q3": 0.75})

    def compute_limits(ratio: RatioRule) -> Column:
        q1, q3 = F.col("q1"), F.col("q3")
        margin = rules.reach * F.greatest(q3 - q1, F.lit(ratio.min_spread))
        limits = F.struct(
            F.when(F.lit(ratio.two_sided), q1 - margin).alias("low"),
            (q3 + margin).alias("high"),
        )
        return F.max(F.when(F.col("ratio") == ratio.name, limits)).alias(ratio.name)

    return materialise(quartiles.groupBy(*keys).agg(*map(compute_limits, rules.ratios)))


def apply_limits(
    stats_df: DataFrame, limits: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed` (too short or too repetitive, regardless of group), `failed_rules` and `kept`.

    Null or empty text counts as too short. A null language or source is a regular group key.
    Groups without limits pass every ratio rule, and duplicate rows are counted separately.
    """
    limits_col = unused_column_name(stats_df)

    def check_ratio(ratio: RatioRule) -> Column:
        ratio_limits = F.col(limits_col)[ratio.name]
        return F.when(
            (ratio.value < ratio_limits["low"]) | (ratio.value > ratio_limits["high"]),
            ratio.name,
        )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = F.array_compact(F.array(*map(check_ratio, rules.ratios)))
    result_cols = {
        "base_failed": base_failed,
        "failed_rules": failed,
        "kept": ~base_failed & (F.size(failed) == 0),
    }
    return (
        with_lookup(stats_df, limits_col, limits, rules.keys)
        .withColumns(result_cols)
        .drop(limits_col)
    )
