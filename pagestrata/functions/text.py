"""SQL expressions for cleaning text extracted from pages."""

from __future__ import annotations

from pagestrata.sqltext import quote

# All Unicode whitespace characters; the highest is U+3000. By default, SQL's trim only removes spaces.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

_WHITESPACE_PATTERN = quote(f"[{WHITESPACE_CHARS}]+")
_LEADING_DIGITS_PATTERN = quote(r"^\p{Nd}+")


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {quote(WHITESPACE_CHARS)})"


def strip_to_null(text: str) -> str:
    """Strip ``text``, returning null if the result is empty."""
    return f"nullif({strip(text)}, '')"


def strip_to_empty(text: str) -> str:
    """Strip ``text``, returning ``''`` if it is null."""
    return f"coalesce({strip(text)}, '')"


def first_non_empty(text: str, fallback: str) -> str:
    """Return ``text``, or ``fallback`` if ``text`` is null or ``''``."""
    return f"coalesce(nullif({text}, ''), {fallback})"


def normalize_label(text: str) -> str:
    """Normalise a table label for comparison: ``' Given   Name: '`` becomes ``'given name'``."""
    collapsed = f"regexp_replace(coalesce({text}, ''), {_WHITESPACE_PATTERN}, ' ')"
    return f"rtrim(lower(TRIM(TRAILING ':' FROM trim({collapsed}))))"


def strip_leading_digits(text: str) -> str:
    """Remove a leading footnote number from ``text``, returning null if the result is blank."""
    return strip_to_null(f"regexp_replace({text}, {_LEADING_DIGITS_PATTERN}, '')")
