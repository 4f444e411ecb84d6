"""SQL expression builders that find and replace text spans in near-linear time, regardless of span count.

A span is a struct of ``start`` and ``end`` offsets in code points (end exclusive), a ``kind`` and a ``value``.
"""

from __future__ import annotations

from collections.abc import Callable

from pagestrata.sqltext import let, struct

EMPTY_SPANS = (
    "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, kind: STRING, value: STRING>>)"
)


def running(values: str, combine: str) -> str:
    """Compute a prefix scan of non-negative integers. ``combine`` is an expression of ``earlier`` and ``later``.

    The stride doubles at each step (a Hillis-Steele scan), because appending to an array would copy it each time.
    """
    shifted = "concat(array_repeat(0, shiftleft(1, step)), slice(done, 1, size(done) - shiftleft(1, step)))"
    steps = "filter(sequence(0, 30), step -> shiftleft(1, step) < size(scanned))"
    scan_step = f"zip_with({shifted}, done, (earlier, later) -> {combine})"
    return let(
        "scanned", values, f"aggregate({steps}, scanned, (done, step) -> {scan_step})"
    )


def find_match_spans(text: str, pattern: str, kind: str) -> str:
    """Return a span for each leftmost non-overlapping match of ``pattern``, with the matched text as its value."""
    gaps = f"slice(split({text}, {pattern}), 1, size(found))"
    ends = running(
        f"zip_with({gaps}, found, (gap, hit) -> length(gap) + length(hit))",
        "earlier + later",
    )
    span = struct(
        {"start": "stop - length(hit)", "end": "stop", "kind": kind, "value": "hit"}
    )
    return let(
        "found",
        f"regexp_extract_all({text}, {pattern}, 0)",
        f"zip_with(found, {ends}, (hit, stop) -> {span})",
    )


def sort_spans_by_start(spans: str) -> str:
    """Sort spans by start offset. The sort is stable."""
    return f"array_sort({spans}, (a, b) -> a.start - b.start)"


def encode_utf32(text: str) -> str:
    """Encode text at four bytes per code point, so :func:`between` can slice it without scanning from the start."""
    return f"encode({text}, 'UTF-32')"


def between(encoded_text: str, start: str, end: str) -> str:
    """Return the substring from ``start`` to ``end`` of :func:`encode_utf32` output; empty if ``end <= start``."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    byte_slice = f"substring({encoded_text}, 4 * ({start}) + 1, 4 * greatest(({end}) - ({start}), 0))"
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def replace_spans(text: str, spans: str, replacement: Callable[[str, str], str]) -> str:
    """Replace the sorted ``spans`` in the text, skipping any span that earlier ones fully cover.

    ``replacement`` receives the span and the number of its code points that no earlier span covers.
    """
    running_max_end = running(
        f"concat(array(0), transform({spans}, span -> span.end))",
        "greatest(earlier, later)",
    )
    preceding_text = between("points", "reach[n]", "span.start")
    replacement_text = replacement("span", "span.end - greatest(span.start, reach[n])")
    segments = f"transform({spans}, (span, n) -> concat({preceding_text}, IF(span.end > reach[n], {replacement_text}, '')))"
    trailing_text = between("points", "element_at(reach, -1)", "length(points) DIV 4")
    return let(
        "points",
        encode_utf32(text),
        let(
            "reach",
            running_max_end,
            f"concat(array_join({segments}, ''), {trailing_text})",
        ),
    )
