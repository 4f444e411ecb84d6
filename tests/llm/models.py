"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def remove_repeated_substrings(rows, length):
    """Yield the id, removed ranges and remaining bytes for each (id, bytes) row."""
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        ranges = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, list(map(tuple, ranges.tolist())), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def shingle_weights(texts, shingle_size=5):
    """Return the TF-IDF shingle vector of each text, keyed by id."""
    tf_by_doc = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        tf_by_doc[doc_id] = Counter(
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        )
    doc_freqs = Counter(
        shingle for term_freqs in tf_by_doc.values() for shingle in term_freqs
    )
    idf = {
        shingle: 1 + math.log(len(texts) / doc_freq, len(texts))
        for shingle, doc_freq in doc_freqs.items()
    }
    return {
        doc_id: {shingle: tf * idf[shingle] for shingle, tf in term_freqs.items()}
        for doc_id, term_freqs in tf_by_doc.items()
    }


def weighted_jaccard(a, b):
    intersection = sum(min(a[feature], b[feature]) for feature in a.keys() & b.keys())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicate_clusters(texts, threshold=0.8):
    vectors = shingle_weights(texts)
    edges = (
        pair
        for pair in combinations(texts, 2)
        if weighted_jaccard(*map(vectors.get, pair)) >= threshold
    )
    return components(texts, edges)


def _extract_digits(match):
    return re.sub("[^0-9]", "", match)


def _is_valid_card_number(match):
    digits = [int(digit) for digit in reversed(_extract_digits(match))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def identifier_spans(text):
    """Return the (kind, start, end) of each PII match, sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def overlap_words(texts, items, window=13, substitutions=2, min_words=8):
    """Count, per document id, the words in windows that approximately match a benchmark item's window."""
    word_ids = defaultdict(lambda: len(word_ids))

    def encode(text):
        return np.array(
            [word_ids[word] for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    def sliding_windows(words, width):
        return np.lib.stride_tricks.sliding_window_view(words, width)

    item_windows = [
        sliding_windows(words, min(len(words), window))
        for words in map(encode, items)
        if len(words)
    ]
    overlap_counts = {}
    for doc_id, words in zip(texts, map(encode, texts.values()), strict=True):
        covered_positions = set()
        for windows in (
            windows for windows in item_windows if windows.shape[1] <= len(words)
        ):
            width = windows.shape[1]
            hamming_distances = (
                (sliding_windows(words, width)[:, None] != windows)
                .sum(axis=2)
                .min(axis=1)
            )
            max_distance = substitutions * width // window if width >= min_words else 0
            for start in np.flatnonzero(hamming_distances <= max_distance):
                covered_positions.update(range(start, start + width))
        overlap_counts[doc_id] = len(covered_positions)
    return overlap_counts


def nearest(vectors, query_ids, k):
    """Yield (query id, rank, id, cosine similarity) for each query's ``k`` nearest neighbors, excluding itself."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = (matrix * query).sum(axis=1) / (
            np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        )
        top_k = [
            index
            for index in np.argsort(-scores, kind="stable")
            if ids[index] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_k, 1)
        )


def assert_contiguous(rows, key_col, start_col, length_col):
    """Assert that each key's ranges are contiguous from offset 0, and return the total length per key."""
    totals = {}
    for key, group in groupby(
        sorted(rows, key=lambda row: (row[key_col], row[start_col])),
        lambda row: row[key_col],
    ):
        totals[key] = 0
        for row in group:
            assert row[start_col] == totals[key]
            totals[key] += row[length_col]
    return totals
