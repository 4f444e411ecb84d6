"""SQL expression builders for detecting personal identifiers (PII) in text."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pagestrata.llm.spans import EMPTY_SPANS, sort_spans_by_start, find_match_spans
from pagestrata.sqltext import let, quote, struct


@dataclass(frozen=True)
class Identifier:
    """A protected entity type, detected as the leftmost matches of a Java regex ``pattern`` that pass ``valid``.

    ``canonical`` normalises different spellings of an entity. Both take a match's SQL expression and return SQL.
    """

    kind: str
    pattern: str
    valid: Callable[[str], str] = lambda match: "true"
    canonical: Callable[[str], str] = lambda match: f"lower({match})"
    required_text: str = ""

    def occurs_in(self, text: str) -> str:
        """Return a SQL predicate that checks whether ``text`` contains a valid match."""
        matches = f"regexp_extract_all({text}, {quote(self.pattern)}, 0)"
        any_valid = f"exists({matches}, hit -> {self.valid('hit')})"
        return f"(contains({text}, {quote(self.required_text)}) AND {any_valid})"

    def spans_in(self, text: str) -> str:
        """Return a SQL expression for the spans of valid matches, with their canonical values."""
        matches = find_match_spans(text, quote(self.pattern), quote(self.kind))
        fields = {name: f"span.{name}" for name in ("start", "end", "kind")}
        span = struct(fields | {"value": self.canonical("span.value")})
        valid_spans = f"transform(filter({matches}, span -> {self.valid('span.value')}), span -> {span})"
        return f"IF({self.occurs_in(text)}, {valid_spans}, {EMPTY_SPANS})"


def _extract_digits(match: str) -> str:
    return f"regexp_replace({match}, '[^0-9]', '')"


def _has_valid_octets(match: str) -> str:
    return f"forall(split({match}, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"


def _passes_luhn(match: str) -> str:
    digit_value = (
        "IF(place % 2 = 0, int(digit), 2 * int(digit) - IF(digit > '4', 9, 0))"
    )
    digit_values = (
        f"transform(split(reverse(digits), ''), (digit, place) -> {digit_value})"
    )
    checksum = f"aggregate({digit_values}, 0, (total, value) -> total + value)"
    return let(
        "digits",
        _extract_digits(match),
        f"IF(length(digits) >= 14 AND length(digits) <= 19, {checksum} % 10 = 0, false)",
    )


def _has_phone_length(match: str) -> str:
    return let(
        "digits", f"length({_extract_digits(match)})", "digits >= 10 AND digits <= 15"
    )


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        required_text="@",
    ),
    Identifier(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    Identifier("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, _extract_digits),
    Identifier(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        _extract_digits,
        required_text="+",
    ),
)


def build_named_entity_identifier(kind: str, names: Sequence[str]) -> Identifier:
    """Build an identifier that matches the given names or phrases as whole words, ignoring case."""
    alternation = (
        "|".join(
            re.escape(name) for name in sorted(names, key=len, reverse=True) if name
        )
        or "(?!)"
    )
    return Identifier(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def has_identifier(text: str, identifiers: Sequence[Identifier]) -> str:
    """Return a SQL predicate that checks whether ``text`` contains any of the identifiers."""
    return f"({' OR '.join(identifier.occurs_in(text) for identifier in identifiers)})"


def find_identifier_spans(text: str, identifiers: Sequence[Identifier]) -> str:
    """Return SQL for all identifier spans, sorted by start, then ``identifiers`` order. Kinds may overlap."""
    return sort_spans_by_start(
        f"concat({', '.join(identifier.spans_in(text) for identifier in identifiers)})"
    )
