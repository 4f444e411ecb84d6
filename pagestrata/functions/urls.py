"""SQL expressions that convert links found on pages into paths, cache keys and URLs."""

from __future__ import annotations

from urllib.parse import urlsplit

from pagestrata.functions.text import first_non_empty, strip
from pagestrata.sqltext import let, quote

SITE_ROOT = "https://annals.example"
INDEX_PATH = "/country"

# The site's links can contain spaces, which Spark's parse_url rejects, so parse them with regexes instead.
_PATH_PATTERN = quote(r"^(?:https?://[^/?#]*)?/?([^?#]*)")
_COUNTRY_PREFIX_PATTERN = quote(f"^{INDEX_PATH}/")
# Captures the scheme, authority, path and remainder of a URL (RFC 3986, appendix B).
_URL_PARTS_PATTERN = quote(r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)")


def link_path(link: str) -> str:
    """Extract the link's path without host, query, fragment or trailing slash. Returns ``''`` if blank."""
    raw_path = f"regexp_extract({strip(link)}, {_PATH_PATTERN}, 1)"
    return (
        f"IF({strip(link)} = '', '', concat('/', TRIM(TRAILING '/' FROM {raw_path})))"
    )


def link_slug(link: str) -> str:
    """The name a country page is cached under: ``/country/New Land/`` gives ``new_land``."""
    name = f"lower(regexp_replace({link_path(link)}, {_COUNTRY_PREFIX_PATTERN}, ''))"
    return first_non_empty(
        f"btrim(regexp_replace({name}, '[^a-z0-9_-]+', '_'), '_')", "'unknown'"
    )


def item_url(link: str, site_root: str = SITE_ROOT) -> str:
    """Build the URL of a person or weapon page. The query string is kept because it identifies the item."""
    return f"IF(startswith({link}, 'http'), {link}, concat({quote(site_root)}, {link}))"


def country_url(link: str, site_root: str = SITE_ROOT) -> str:
    """Build the URL of a country page."""
    resolved_url = f"concat({quote(site_root)}, {link_path(link)})"
    return f"IF(startswith({strip(link)}, 'http'), {link}, {resolved_url})"


def resolve_url(link: str, site_root: str = SITE_ROOT) -> str:
    """Resolve ``link`` against the site root per RFC 3986. Links starting with ``http`` are unchanged."""
    root = urlsplit(site_root)
    scheme, authority, path, suffix = (
        f"regexp_extract(target, {_URL_PARTS_PATTERN}, {n})" for n in range(1, 5)
    )
    absolute_url = f"""CASE
        WHEN startswith(given, '//') THEN concat({quote(f"{root.scheme}:")}, given)
        WHEN regexp_extract(given, {_URL_PARTS_PATTERN}, 1) != '' THEN given
        ELSE concat({quote(f"{root.scheme}://{root.netloc}")},
                    IF(left(given, 1) IN ('/', '?', '#'), '', '/'), given) END"""
    normalized_url = (
        f"concat({scheme}, {authority}, {_remove_dot_segments(path)}, {suffix})"
    )
    resolved_url = let(
        "target", absolute_url, f"IF(contains(target, '/.'), {normalized_url}, target)"
    )
    return let("given", link, f"IF(startswith(given, 'http'), given, {resolved_url})")


def _remove_dot_segments(path: str) -> str:
    terminated_path = f"concat({path}, IF(endswith({path}, '/.') OR endswith({path}, '/..'), '/', ''))"
    return f"""aggregate(
        split({terminated_path}, '/'),
        CAST(array() AS ARRAY<STRING>),
        (kept, segment) -> CASE segment
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
            ELSE array_append(kept, segment) END,
        kept -> array_join(kept, '/'))"""
