"""Allow or block pages by URL, and propagate blocks to their aliases. No Python code runs on the executors."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm import urls
from cohortmill.llm.components import connected_components
from cohortmill.llm.frames import (
    column,
    unused_column_name,
    with_group_aggregates,
    with_lookup,
)
from cohortmill.operators.joins import lookup
from cohortmill.runtime import materialise

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


Rules = Sequence[UrlRule] | DataFrame


def filter_urls(
    pages: DataFrame,
    rules: Rules,
    redirects: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` to every page.

    A matching rule takes precedence, so an explicit allow is never overridden. Other pages are
    blocked if they are an alias of a blocked URL, crawled or not, meaning that they are connected to it
    by a chain of canonical links, refresh redirects and `redirects` (two columns of URLs),
    followed in either direction. `blocked_alias` then identifies that URL.

    Everything else is allowed, including null or malformed URLs, which get an empty host and
    path. Null HTML has no aliases, and duplicate rows get the same verdict. Very long
    pages are scanned in full, without a shuffle for the scan. Empty input gives empty output.
    """
    edges = extract_alias_edges(pages, url_col, html_col)
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                *(urls.extract_address(column(name)) for name in redirects.columns)
            )
        )
    nodes = match_rules(connected_components(edges), rules, "node").select(
        "node", "component", "verdict"
    )
    min_blocked_node = F.min(F.when(F.col("verdict") == BLOCK, F.col("node")))
    flagged_nodes = with_group_aggregates(
        nodes,
        ["component"],
        "node",
        having=min_blocked_node.isNotNull(),
        culprit=min_blocked_node,
    )

    with_rules = match_rules(pages, rules, url_col)
    alias_col = unused_column_name(with_rules)
    blocked_aliases = materialise(flagged_nodes.select("node", "culprit"))
    with_aliases = with_lookup(
        with_rules,
        alias_col,
        blocked_aliases,
        {"node": urls.extract_address(column(url_col))},
    )
    blocked_alias = F.when(
        F.col("rule").isNull(),
        F.substr(F.col(alias_col)["culprit"], F.lit(len("://") + 1)),
    )
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return with_aliases.withColumns(
        {"verdict": verdict, "blocked_alias": blocked_alias}
    ).drop(alias_col)


def extract_alias_edges(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return `(page, alias)` address pairs from canonical links and refresh redirects."""
    links = pages.select(
        column(url_col).alias("url"),
        F.explode(urls.extract_aliases(column(html_col))).alias("target"),
    )
    # Use separate projections because each expression references the previous one several times.
    target = F.col("target")
    resolved = links.withColumn("target", urls.resolve_url(target, F.col("url")))
    resolved = resolved.withColumn("target", urls.remove_dot_segments(target))
    return resolved.select(
        urls.extract_address(F.col("url")).alias("page"),
        urls.extract_address(target).alias("alias"),
    )


def match_rules(df: DataFrame, rules: Rules, url_col: str = "url") -> DataFrame:
    """Add `host`, `path`, and the `rule` and `verdict` of the longest matching rule (null if none). Allow wins ties.

    A short list of rules compiles to a single expression and needs no shuffle. For a
    blocklist of any size, pass a DataFrame with the columns of `UrlRule`.
    """
    url = column(url_col)
    parsed = df.withColumns(
        {"host": urls.extract_host(url), "path": urls.extract_path(url)}
    )
    best_rule_col = unused_column_name(parsed)
    if isinstance(rules, DataFrame):
        best_rules = _best_rule_by_join(parsed.select("host", "path").distinct(), rules)
        matched = with_lookup(
            parsed,
            best_rule_col,
            best_rules,
            {"host": F.col("host"), "path": F.col("path")},
        )
    else:
        matched = parsed.withColumn(best_rule_col, _best_rule_from_list(rules))
    return matched.withColumns(
        {name: F.col(best_rule_col)[name] for name in ("rule", "verdict")}
    ).drop(best_rule_col)


def _rule_sort_key(verdict: Column, host: Column, path: Column) -> Column:
    """Encode a rule as a struct that sorts higher-priority rules first."""
    rule = F.concat(host, path)
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error("A rule must allow or block.")
    )
    return F.struct(
        (-F.length(rule)).alias("rank"),
        validated_verdict.alias("verdict"),
        rule.alias("rule"),
    )


def _best_rule_from_list(rules: Sequence[UrlRule]) -> Column:
    matches = [F.lit(None).cast("struct<rank: int, verdict: string, rule: string>")]
    for verdict, host, path in rules:
        rule_host = urls.lower_ascii(F.lit(host))
        host_matches = (F.col("host") == rule_host) | F.col("host").endswith(
            F.concat(F.lit("."), rule_host)
        )
        matches.append(
            F.when(
                host_matches & F.col("path").startswith(path),
                _rule_sort_key(F.lit(verdict), rule_host, F.lit(path)),
            )
        )
    return F.array_min(F.array(*matches))


def _best_rule_by_join(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's best rule by joining on every host suffix, then on path prefixes of the lengths its rules use."""
    rule_host = urls.lower_ascii(F.col("host"))
    best_rule = F.min(_rule_sort_key(F.col("verdict"), rule_host, F.col("path"))).alias(
        "best"
    )
    non_null_rules = rules.dropna(subset=list(UrlRule._fields))
    rules_by_prefix = materialise(
        non_null_rules.groupBy(
            rule_host.alias("site"), F.col("path").alias("prefix")
        ).agg(best_rule)
    )
    lengths_by_host = materialise(
        rules_by_prefix.groupBy("site").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )
    )

    host_suffixes = F.expr(
        "explode(transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n)))"
    )
    host_matches = lookup(
        host_paths.withColumn("site", host_suffixes), lengths_by_host, ["site"], "inner"
    )
    prefixes = host_matches.withColumn(
        "prefix", F.expr("explode(transform(lengths, n -> left(path, n)))")
    ).drop("lengths")
    matches = lookup(prefixes, rules_by_prefix, ["site", "prefix"], "inner")
    best_matches = matches.groupBy("host", "path").agg(F.min("best").alias("best"))
    return materialise(best_matches.select("host", "path", "best.*"))
