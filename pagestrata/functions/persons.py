"""SQL expressions for normalising person names and gender."""

from __future__ import annotations

from pagestrata.functions.text import strip, strip_to_null


def given_name_of(name: str) -> str:
    """Extract the text after the first comma in ``Surname, Given``, or the whole name if it has no comma."""
    return strip_to_null(f"substring({name}, instr({name}, ',') + 1)")


def surname_of(name: str) -> str:
    """Extract the text before the first comma in ``Surname, Given``, or null if it has no comma."""
    return strip_to_null(f"left({name}, instr({name}, ',') - 1)")


def full_name(given_name: str, surname: str, listed_name: str) -> str:
    """Build ``Given Surname``, falling back to ``listed_name`` when either or both parts are missing."""
    given_name_expr = (
        f"coalesce({strip_to_null(given_name)}, {given_name_of(listed_name)})"
    )
    surname_expr = f"coalesce({strip_to_null(surname)}, {surname_of(listed_name)})"
    return f"coalesce(nullif(concat_ws(' ', {given_name_expr}, {surname_expr}), ''), {strip_to_null(listed_name)})"


def canonical_gender(gender: str) -> str:
    """Normalise the casing of ``Male`` and ``Female``. Other values are stripped, and blanks become null."""
    return (
        f"CASE lower({strip(gender)}) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' "
        f"ELSE {strip_to_null(gender)} END"
    )
