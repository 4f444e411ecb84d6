"""Executor-side HTML parser that finds where each element starts and ends.

Matching tags in malformed markup requires a stack, which SQL lacks, so this is the only extraction
step that runs in Python. It is site-independent, and its output is linear in the page size because
elements store only indices into the page's other arrays.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from html import entities, unescape
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# HTML void elements, which never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_BULK_PASSES = 6
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_RAW_TEXT = "|".join(
    rf"(?i:{name}(?=[\s/>]){_TAG_REST}(?<!/)>.*?(?=</{name}[\s/>]|\Z))"
    for name in ("script", "style")
)
_KINDS_OF_MARKUP = (
    r"/[a-z]++>|[a-z][a-z]?+>",  # fast path for the most common tags
    _RAW_TEXT,  # a script or style element, including its content
    rf"/?[A-Za-z]{_TAG_REST}>?",  # any tag, possibly truncated
    r"!--(?:-?>|.*?(?:--!?>|\Z))",  # a comment
    r"[!?/][^>]*+>?",  # a declaration or processing instruction
)
_MARKUP = re.compile(f"(<(?:{'|'.join(_KINDS_OF_MARKUP)}))", re.ASCII | re.DOTALL)
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_NAMED_CHARACTER = re.compile(r"&([A-Za-z][A-Za-z0-9]*[;=]?)")


class ElementSelector(NamedTuple):
    """Specifies which elements to select from each page and which fields to extract for them."""

    tags: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    holds: tuple[str, ...] = ()
    within: tuple[str, ...] = ()
    depth: bool = False


def flatten(
    pages: list[str | None], selectors: Mapping[str, ElementSelector]
) -> list[pa.Array]:
    """Return a list column of text nodes, then one list column per selector, each with a row per page."""
    chunk = _PageChunk(pages, selectors)
    return [
        chunk.pieces(),
        *(chunk.elements(key, selector) for key, selector in selectors.items()),
    ]


class _PageChunk:
    """A batch of tokenized pages. A *position* is an index into their concatenated tags."""

    def __init__(
        self, pages: list[str | None], selectors: Mapping[str, ElementSelector]
    ):
        tags, self._texts, self._bounds = _tokenize_pages(pages)
        # Tags are highly repetitive, so each distinct tag string is parsed only once.
        self._spellings = tags.dictionary.to_pylist()
        self._spelling_at = tags.indices.to_numpy()
        name_ids: dict[str, int] = {}
        self._names, tag_codes = zip(
            *(_parse_tag(tag, name_ids) for tag in self._spellings), strict=True
        )
        self._ends = _match_closing_tags(
            np.array(tag_codes)[self._spelling_at], self._bounds, len(name_ids)
        )
        self._starts = {
            "pieces": np.flatnonzero(pc.binary_length(self._texts).to_numpy())
        }
        for key, selector in selectors.items():
            is_selected = np.array([name in selector.tags for name in self._names])
            self._starts[key] = np.flatnonzero(is_selected[self._spelling_at])

    def pieces(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self._offsets("pieces"), self._texts.take(self._starts["pieces"])
        )

    def elements(self, key: str, selector: ElementSelector) -> pa.ListArray:
        fields = self._own_fields(self._starts[key], selector) | self._relations(
            self._starts[key], selector
        )
        elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(self._offsets(key), elements)

    def _offsets(self, key: str) -> np.ndarray:
        return np.searchsorted(self._starts[key], self._bounds).astype(np.int32)

    def _own_fields(
        self, positions: np.ndarray, selector: ElementSelector
    ) -> dict[str, pa.Array]:
        fields = {}
        if len(selector.tags) > 1:
            fields["tag"] = pa.array(self._names, pa.string()).take(
                self._spelling_at[positions]
            )
        if selector.depth:
            fields["depth"] = pa.array(
                _nesting_depth(positions, positions, self._ends) + 1, pa.int32()
            )
        if selector.attributes:
            tag_ids, inverse = np.unique(
                self._spelling_at[positions], return_inverse=True
            )
            parsed = [_parse_attributes(self._spellings[tag_id]) for tag_id in tag_ids]
            for name in selector.attributes:
                fields[name] = pa.array(
                    [attrs.get(name) for attrs in parsed], pa.string()
                ).take(inverse)
        return fields

    def _relations(
        self, positions: np.ndarray, selector: ElementSelector
    ) -> dict[str, pa.Array]:
        page_idx = np.searchsorted(self._bounds, positions, side="right") - 1
        fields = {}
        for descendant in ("pieces", *selector.holds):
            # Text at an element's own position follows its start tag, so it is inside the element.
            first = np.searchsorted(
                self._starts[descendant],
                positions,
                side="left" if descendant == "pieces" else "right",
            )
            count = np.maximum(
                np.searchsorted(self._starts[descendant], self._ends[positions])
                - first,
                0,
            )
            fields[f"{descendant}_from"] = pa.array(
                first - self._offsets(descendant)[page_idx], pa.int32()
            )
            fields[f"{descendant}_count"] = pa.array(count, pa.int32())
        for ancestor in selector.within:
            nearest = _find_innermost_ancestor(
                positions, self._starts[ancestor], self._ends
            )
            index = nearest - self._offsets(ancestor)[page_idx]
            fields[f"in_{ancestor}"] = pa.array(index, pa.int32(), mask=nearest < 0)
        return fields


def _tokenize_pages(
    pages: list[str | None],
) -> tuple[pa.DictionaryArray, pa.Array, np.ndarray]:
    """Return all tags, the text after each, and page offsets. Each page starts with a sentinel tag."""
    tokens, page_offsets = [], [0]
    for page in pages:
        tokens.append("<!>")
        tokens += _MARKUP.split(page or "")
        page_offsets.append(len(tokens) // 2)
    tags = pa.array(tokens[::2], pa.string())
    texts = pa.array(tokens[1::2], pa.string())
    is_escaped = pc.match_substring(texts, "&")
    escaped = texts.filter(is_escaped).dictionary_encode()
    decoded = pa.array(map(_decode, escaped.dictionary.to_pylist()), pa.string()).take(
        escaped.indices
    )
    texts = pc.utf8_trim_whitespace(pc.replace_with_mask(texts, is_escaped, decoded))
    return tags.dictionary_encode(), texts, np.array(page_offsets)


def _parse_tag(tag: str, name_ids: dict[str, int]) -> tuple[str, int]:
    """Return the element a tag starts, if any, and a code: +n opens name id n, -n closes it, 0 neither."""
    match = _TAG_NAME.match(tag)
    if not match or not tag.endswith(">"):
        return "", 0
    name = match[2].lower()
    name_id = name_ids.setdefault(name, len(name_ids) + 1)
    if match[1]:
        return "", -name_id
    is_self_closing = name in VOID_TAGS or (
        tag.endswith("/>") and _ATTRIBUTE.sub("=", tag).endswith("/>")
    )
    return name, 0 if is_self_closing else name_id


def _match_closing_tags(
    codes: np.ndarray, page_offsets: np.ndarray, name_count: int
) -> np.ndarray:
    """Return, for each start tag, the position of the tag or page end that closes its element."""
    ends = np.arange(len(codes))
    page_start = np.repeat(page_offsets[:-1], np.diff(page_offsets))
    unmatched = np.flatnonzero(codes)
    # Most elements are well-formed, so match adjacent pairs in vectorized passes; only the rest need a stack.
    for _ in range(_BULK_PASSES):
        first, second = unmatched[:-1], unmatched[1:]
        is_pair = (
            (codes[first] > 0)
            & (codes[second] == -codes[first])
            & (page_start[first] == page_start[second])
        )
        ends[first[is_pair]] = second[is_pair]
        unmatched = np.delete(unmatched, np.add.outer(np.flatnonzero(is_pair), [0, 1]))

    open_counts = [0] * (name_count + 1)
    pending = zip(unmatched.tolist(), codes[unmatched].tolist(), strict=True)
    for page_end, count in zip(
        page_offsets[1:], np.diff(np.searchsorted(unmatched, page_offsets)), strict=True
    ):
        stack = []
        for position, code in islice(pending, count):
            if code > 0:
                stack.append((position, code))
                open_counts[code] += 1
            elif open_counts[-code]:
                closed_id = 0
                while closed_id != -code:
                    start, closed_id = stack.pop()
                    ends[start] = position
                    open_counts[closed_id] -= 1
        for start, closed_id in stack:
            ends[start] = page_end
            open_counts[closed_id] = 0
    return ends


def _nesting_depth(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count how many of the elements beginning at ``starts`` enclose each position."""
    return np.searchsorted(starts, positions) - np.searchsorted(
        np.sort(ends[starts]), positions
    )


def _find_innermost_ancestor(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index in ``starts`` of the innermost element enclosing each position, or -1 if none.

    For a position enclosed by ``d`` elements, this is the last element opened before it at depth ``d``.
    """
    sort_keys = (_nesting_depth(starts, starts, ends) + 1) * len(ends) + starts
    order = np.argsort(sort_keys)
    insertion_idx = np.searchsorted(
        sort_keys[order],
        _nesting_depth(positions, starts, ends) * len(ends) + positions,
    )
    return np.concatenate([[-1], order])[insertion_idx]


def _parse_attributes(tag: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(tag, _TAG_NAME.match(tag).end())
    return {name.lower(): _decode_attribute("".join(value)) for name, *value in matches}


def _decode_attribute(value: str) -> str:
    """Unescape an attribute value as browsers do: ``&copy=1`` is a query parameter, not an HTML entity."""
    if "&" not in value:
        return value
    return _decode(
        _NAMED_CHARACTER.sub(
            lambda m: m[0] if m[1] in entities.html5 else "&amp;" + m[1], value
        )
    )


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncated to eight, they are still out of range.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
