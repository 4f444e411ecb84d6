"""SQL expressions for parsing and deriving the counts on country pages."""

from __future__ import annotations


def digits_to_long(text: str) -> str:
    """Parse the ASCII digits in ``text`` as a BIGINT. Returns null if there are none or on overflow."""
    return f"try_cast(regexp_replace({text}, '[^0-9]+', '') AS BIGINT)"


def derive_total(total: str, military: str, civilian: str) -> str:
    """Return ``total``, falling back to ``military + civilian`` (null if either is null or on overflow)."""
    return f"coalesce({total}, try_add({military}, {civilian}))"
