import re
from itertools import pairwise
from urllib.parse import urldefrag, urljoin

import pytest

from cohortmill.llm import components
from cohortmill.llm.queries import URL_RULES
from cohortmill.llm.url_filter import (
    UrlRule,
    extract_alias_edges,
    filter_urls,
    match_rules,
)
from tests.support import get_executed_plan, collect_sorted_rows, spy_on_calls

# All URLs and pages in this module are synthetic.
PAGES = "url string, html string"
CASES = {
    "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
    "https://A.B.Example.ORG/en/19?x=/es/#y": (
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?a=/es/": ("example.org", "", None, None),
    "http://x.com:80/de/": ("x.com:80", "/de/", None, None),
    "x://É.com/de/\n://y": ("É.com", "/de/\n://y", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://tie.net/": ("tie.net", "/", "tie.net/", "allow"),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def canonical_link_html(target: str) -> str:
    return f'<head><link href="{target}" REL=canonical></head>'


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(table, as_table):
    rules = [
        *URL_RULES,
        UrlRule("block", "tie.net", "/"),
        UrlRule("allow", "TIE.net", "/"),
    ]
    if as_table:
        rules = table(
            [*rules, *rules, ("block", None, "/")],
            "verdict string, host string, path string",
        )
    matched = match_rules(
        table([(url,) for url in CASES] * 2, "url string"), rules
    ).collect()
    assert len(matched) == 2 * len(CASES)
    assert {row.url: row[1:] for row in matched} == CASES


def test_url_references_resolve_as_in_a_browser(table):
    base = "http://a.net/b/c/d?q"
    references = (
        "g ./g g/ /g //h.net/g ?y g?y#s #s .. ../ ../g ../../g ../../../g".split()
    )
    expected = {
        reference: urldefrag(urljoin(base, reference)).url for reference in references
    }
    expected["https://z.net/x/../y"] = "https://z.net/y"
    edges = extract_alias_edges(
        table([(base, canonical_link_html(reference)) for reference in expected], PAGES)
    )
    assert [row.alias for row in edges.collect()] == [
        url[url.index("://") :] for url in expected.values()
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(table):
    blocked = "http://never-crawled.com/de/1"
    pages = [
        ("http://a.net/1", canonical_link_html(blocked)),
        ("https://A.net/1#same-page", None),
        (
            "http://a.net/2",
            "<META content='0; URL=/1' http-equiv='Refresh'>" + "<p>long</p>" * 50_000,
        ),
        ("http://allowed.org/", canonical_link_html("http://a.net/2")),
        ("http://a.net/3?x=1&y=2", canonical_link_html("//allowed.org")),
        ("http://a.net/4", canonical_link_html("3?x=1&amp;y=2")),
        ("http://a.net/5", ""),
        (
            "http://b.net/1",
            f"<!-- {canonical_link_html(blocked)} --><script>'{canonical_link_html(blocked)}'</script>",
        ),
        (
            "http://b.net/2",
            f'<link rel="stylesheet" href="{blocked}"><meta http-equiv="refresh" content="30">',
        ),
        ("http://b.net/3", canonical_link_html("/1")),
        (None, canonical_link_html(blocked)),
        (None, canonical_link_html("http://b.net/1")),
    ]
    redirects = table(
        [("http://a.net/4", "http://a.net/5"), (None, blocked)],
        "source string, target string",
    )
    verdicts = filter_urls(table(pages, PAGES), URL_RULES, redirects)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts))
    rows = verdicts.collect()
    assert len(rows) == len(pages)
    for row in rows:
        is_alias = "a.net" in (row.url or "").lower()
        assert (row.verdict, row.blocked_alias) == (
            ("block", blocked[7:]) if is_alias else ("allow", None)
        ), row.url


def test_long_alias_chains_match_union_find_with_bounded_plan_size_estimates(
    table, rng, monkeypatch
):
    urls = [
        f"http://site{i}.{rng.choice(['net'] * 20 + ['org'])}/" for i in range(5600)
    ]
    urls[2500], urls[5300] = "http://a.com/de/", "http://b.com/de/"
    targets = dict(pairwise(urls[:5001])) | {
        url: rng.choice(urls[5001:]) for url in urls[5001:5500]
    }
    parents = {url: url for url in urls}

    def find_root(url: str) -> str:
        while parents[url] != url:
            parents[url] = url = parents[parents[url]]
        return url

    for url, target in targets.items():
        parents[find_root(url)] = find_root(target)
    blocked_roots = {find_root(url) for url in urls if "/de/" in url}
    pages = table(
        [
            (url, canonical_link_html(targets[url]) if url in targets else None)
            for url in urls
        ],
        PAGES,
    )
    convergence_checks = spy_on_calls(monkeypatch, components, "_are_stars")
    blocked = collect_sorted_rows(
        filter_urls(pages.coalesce(2), URL_RULES)
        .where("verdict = 'block'")
        .select("url")
    )
    assert blocked == sorted(
        (url,) for url in urls if find_root(url) in blocked_roots and ".org" not in url
    )
    estimates = [
        edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for (edges,) in convergence_checks
    ]
    assert len(convergence_checks) <= 16 and max(estimates) < 10**7


def test_handles_column_name_collisions_duplicate_rows_and_empty_table(table):
    pages = table(
        [("http://x.com/de/", None, 1, 2, 3)] * 2,
        f"{PAGES}, host int, node int, row int",
    )
    expected = (
        "http://x.com/de/",
        None,
        "x.com",
        2,
        3,
        "/de/",
        "com/de/",
        "block",
        None,
    )
    assert collect_sorted_rows(filter_urls(pages, URL_RULES)) == [expected] * 2
    assert filter_urls(pages.limit(0), []).collect() == []
