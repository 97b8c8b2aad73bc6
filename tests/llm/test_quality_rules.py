import numpy as np
import pandas as pd
import pytest

from cohortmill.llm.quality_rules import (
    QualityRules,
    RatioRule,
    apply_limits,
    fit_limits,
    evaluate_documents,
    sketch_ratios,
)
from cohortmill.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.llm.made_up import junk, prose
from tests.support import to_pandas_df, collect_sorted_rows, to_spark_df

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_merged_sketches_match_single_sketch_and_meet_error_bound(table):
    samples = [0.0] * 300 + np.random.default_rng(3).lognormal(0, 3, 2701).tolist()
    df = table(
        [("a", i % 7, x) for i, x in enumerate([*samples, None])],
        "key string, part int, x double",
    )
    merged_df = merge_sketches(build_sketches(df, ["key", "part"], "x"), ["key"])
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        build_sketches(df, ["key"], "x")
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    _, n, *estimates = sketch_quantiles(merged_df, ["key"], probabilities).first()
    exact = np.quantile(samples, list(probabilities.values()), method="inverted_cdf")
    assert n == len(samples) and estimates == pytest.approx(
        exact, rel=1.001 * RELATIVE_ERROR
    )


def test_filter_results_match_exact_quantile_reference_across_group_sizes(spark):
    rng = np.random.default_rng(5)
    rules = QualityRules([RatioRule("length", "word_chars", "n_words", 0.1, True)])
    groups = [
        (f"lang{n % 3}", f"source{n}", n) for n in (1, 2, 5, 20, 49, 50, 51, 400, 900)
    ]
    rows = [
        (*keys, 100, 0, int(x))
        for *keys, n in groups
        for x in 500 + n / 3 + 40 * rng.standard_t(2, n).clip(-9)
    ]
    metrics_pdf = pd.DataFrame(
        rows, columns=["lang", "source", "n_words", "n_repeat_words", "word_chars"]
    )
    df = to_spark_df(spark, metrics_pdf)
    result_pdf = to_pandas_df(
        apply_limits(df, fit_limits(sketch_ratios(df, rules), rules), rules)
    )
    result_pdf["ratio"] = result_pdf.word_chars / result_pdf.n_words

    def blend_with_prior(group_ratios: pd.Series, prior_ratios) -> list[float]:
        probabilities = (np.arange(rules.n_borrowed) + 0.5) / rules.n_borrowed
        return [
            *group_ratios,
            *np.quantile(prior_ratios, probabilities, method="inverted_cdf"),
        ]

    for (lang, _), group in result_pdf.groupby(["lang", "source"]):
        language_ratios = blend_with_prior(
            result_pdf.ratio[result_pdf.lang == lang], result_pdf.ratio
        )
        q1, q3 = np.quantile(
            blend_with_prior(group.ratio, language_ratios),
            [0.25, 0.75],
            method="inverted_cdf",
        )
        limit_excess = np.maximum(q1 - group.ratio, group.ratio - q3) - rules.reach * (
            q3 - q1
        )
        is_unambiguous = (
            limit_excess.abs() > (2 * rules.reach + 1) * RELATIVE_ERROR * q3
        )
        assert (
            group.kept[is_unambiguous].tolist()
            == (limit_excess[is_unambiguous] < 0).tolist()
        )
    assert 10 < (~result_pdf.kept).sum() < 100


def test_evaluates_documents_against_group_limits_with_parent_group_fallback(
    table, rng
):
    def make_symbol_heavy_text() -> str:
        return prose(rng, 100).replace(" ", " $")

    cases = [
        *[(prose(rng, 100), "en", "news", True) for _ in range(400)],
        *[(junk(rng, 100), "en", "news", False) for _ in range(30)],
        *[(make_symbol_heavy_text(), None, None, True) for _ in range(60)],
        (make_symbol_heavy_text(), "en", "news", False),
        (make_symbol_heavy_text(), None, "few", True),
        (make_symbol_heavy_text(), "rare", "few", False),
        (prose(rng, 100), "rare", "few", True),
        (prose(rng, 100) + " $5", "en", "news", True),
        (prose(rng, 100_000), "en", "news", True),
        (prose(rng, 20), "en", "news", True),
        (prose(rng, 19), "en", "news", False),
        (None, "en", "news", False),
    ]
    results = (
        evaluate_documents(
            table([(i, *case[:3]) for i, case in enumerate(cases)], SCHEMA)
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [case[3] for case in cases]
    assert (results[490].base_failed, results[490].failed_rules) == (False, ["symbols"])


def test_base_rules_apply_to_small_input_with_column_name_collisions(table, rng):
    unique_words = [f"w{i}" for i in range(70)]
    at_limit, over_limit = (
        " ".join([*"abcdefghijklmno", *middle, *"abcdefghijklmno"])
        for middle in (unique_words, unique_words[1:])
    )
    rows = [
        (None, text, None, None, "k", "n", "r")
        for text in (at_limit, at_limit, over_limit, "")
    ]
    docs = table(rows, f"{SCHEMA}, key0 string, n_words string, ratio string")
    actual = collect_sorted_rows(
        evaluate_documents(docs).select("n_words", "kept", "key0", "ratio")
    )
    assert actual == [
        (0, False, "k", "r"),
        (99, False, "k", "r"),
        *[(100, True, "k", "r")] * 2,
    ]
    assert evaluate_documents(docs.limit(0)).collect() == []
