"""Column expressions for parsing URLs and extracting the aliases declared in a page's HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_HEAD_TAGS_REGEX = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^>]*)"
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`. Empty if missing."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Return the key that identifies a page: its URL from `://` on, without the fragment. Null if it has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(
        _extract_url_part(url, 1) != "",
        F.concat(F.lit("://"), extract_host(url), path, _extract_url_part(url, 3)),
    )


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^<link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^<meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        redirect_url = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            1,
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, redirect_url
        )
        return F.replace(
            F.btrim(raw_target, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&")
        )

    targets = F.transform(
        F.regexp_extract_all(html, F.lit(_HEAD_TAGS_REGEX), 1), extract_target
    )
    return F.filter(targets, lambda target: target != "")


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve `reference` against the `base` URL. Apply `remove_dot_segments` afterwards to normalise the path."""
    site_root = F.concat(F.lit("://"), _extract_url_part(base, 1))
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("/"), F.concat(site_root, reference))
        .when(
            reference.startswith("?"),
            F.concat(site_root, extract_path(base), reference),
        )
        .when(reference.startswith("#"), base)
        .otherwise(F.concat(site_root, base_dir, F.lit("/"), reference))
    )


def remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.concat(
        F.lit("://"), _extract_url_part(url, 1), path, _extract_url_part(url, 3)
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_REGEX, group_index)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s"']*)""", 1
    )
    return F.regexp_replace(value, "^[\"']", "")
