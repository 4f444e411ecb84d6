"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Documents that share an LSH band are candidates. Candidates are linked if their exact weighted Jaccard
similarity reaches the threshold, and each connected component of the links is a duplicate cluster.

Candidate pairs are never materialized. Each bucket has a representative document, its *hub*. Documents are
grouped by hub and compared in size-bounded *tiles*, which skip already connected pairs and return a spanning
forest. The first pass assigns each document to its best hub, which connects most of a cluster in linear time.
The second covers every remaining candidate pair in buckets that are not yet fully connected. Skewed hubs with
many unconnected members, such as pages built from one template, are first split with an exact prefix filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagestrata.llm.arrays import (
    from_binary_column,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pagestrata.llm.components import connected_components
from pagestrata.llm.corpus import exclude_doc_ids
from pagestrata.llm.shingles import (
    HOT_SHINGLE_COUNT,
    ShingleVector,
    map_shingle_vectors,
)
from pagestrata.llm.weighted_minhash import compute_band_keys, compute_weighted_minhash
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.sqltext import sql, union_all

_SKETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "mean_idf": pa.float64(),
        "slack": pa.float64(),
        "size": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "private": pa.float64(),
    }
)
# Tolerance for similarities right at the threshold, needed because weights are single-precision.
_ROUNDING = 1e-6
# Fixed per-document overhead added to the shingle count, which bounds the number of documents per tile.
_ROW_SIZE = 200
_MEMBER = ("doc_id", "size", "mean_idf")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    A pair with similarity ``s`` is a candidate with probability ``1 - (1 - s ** rows) ** bands``; with the
    defaults, that is at least 0.9999 at the threshold. ``tile_shingles``, ``hot_shingle_count`` and ``crowd``
    (the number of unconnected members above which a hub is split) affect only performance, never results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 5
    tile_shingles: int = 500_000
    hot_shingle_count: int = HOT_SHINGLE_COUNT
    crowd: int = 256


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``is_duplicate``.

    Matching ignores case and whitespace. Null, empty and blank texts are duplicates of one another. Rows that
    share an id are treated as one document, and rows with a null id have no cluster. Extra columns are ignored.
    Texts are compared in full regardless of length, and empty input returns no rows.
    """
    clusters = lookup_join(
        documents.select("doc_id"), _find_duplicates(documents, similarity), ["doc_id"]
    )
    return clusters.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "class_id IS NOT NULL AS is_duplicate",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    retained = exclude_doc_ids(
        documents, materialize(_find_duplicates(documents, similarity).select("doc_id"))
    )
    repeated_ids = (
        documents.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    )
    repeated_ids, repeated_count = materialize_with_count(repeated_ids.select("doc_id"))
    if not repeated_count:
        return retained
    deduplicated = sql(
        """SELECT row.* FROM (SELECT min_by(struct(kept.*), coalesce(kept.text, '')) AS row
                              FROM $kept kept SEMI JOIN $repeated ids ON kept.doc_id = ids.doc_id
                              GROUP BY kept.doc_id)""",
        kept=retained,
        repeated=repeated_ids,
    )
    return exclude_doc_ids(retained, repeated_ids).union(deduplicated)


def _find_duplicates(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the one with the smallest id in its cluster."""
    # A document's similarity to any other is bounded by the fraction of its weight that is not private to it.
    sketches = map_shingle_vectors(
        documents,
        lambda vectors: _compute_sketches(vectors, similarity),
        from_arrow_schema(_SKETCHES),
        similarity.shingle_words,
        similarity.threshold - _ROUNDING,
        similarity.hot_shingle_count,
    )
    sketches = materialize(sketches)
    originals = sql(
        "SELECT digest, min(doc_id) AS original FROM $sketches GROUP BY digest",
        sketches=sketches,
    )
    exact_dupes = lookup_join(
        sketches.select("doc_id", "digest"), originals, ["digest"]
    ).where("doc_id != original")
    exact_dupes = materialize(exact_dupes.selectExpr("doc_id", "original AS label"))
    band_members = exclude_doc_ids(sketches, exact_dupes).selectExpr(
        "explode(bands) AS bucket", *_MEMBER, "slack"
    )
    buckets = materialize(_find_candidate_buckets(band_members))

    hub_members = materialize(_assign_to_best_hubs(buckets))
    hub_links = materialize(_link(hub_members, sketches, similarity, exhaustive=False))
    unconnected = materialize(_find_unconnected_bucket_members(buckets, hub_links))
    unconnected = _split_skewed_hubs(unconnected, hub_links, sketches, similarity)
    remaining_links = _link(unconnected, sketches, similarity, exhaustive=True)
    edges = (
        union_all([exact_dupes, hub_links, remaining_links])
        .selectExpr("doc_id AS a", "label AS b")
        .distinct()
    )
    components = connected_components(materialize(edges))
    cluster_ids = sql(
        "SELECT label, min(node) AS class_id FROM $components GROUP BY label",
        components=components,
    )
    clusters = lookup_join(components, cluster_ids, ["label"]).selectExpr(
        "node AS doc_id", "class_id"
    )
    return clusters.where("doc_id != class_id")


def _compute_sketches(
    vectors: Iterator[ShingleVector], similarity: SimilarityConfig
) -> pa.Table:
    """Compute each vector's digest and band keys. Repeats of an earlier vector get only an id and a digest."""
    rows, seen_digests = [], set()
    for doc_id, shingles, weights, private, mean_idf in vectors:
        features, feature_weights = shingles, weights
        if private:
            features = np.append(shingles, mix64(np.array([doc_id])))
            feature_weights = np.append(weights, private)
        digest = hashlib.blake2b(
            features.tobytes() + feature_weights.tobytes(), digest_size=16
        ).digest()
        rows.append({"doc_id": doc_id, "digest": digest})
        if digest not in seen_digests:
            seen_digests.add(digest)
            signature = compute_weighted_minhash(
                features, feature_weights, similarity.bands * similarity.rows
            )
            rows[-1] |= {
                "mean_idf": mean_idf,
                "slack": _compute_slack(
                    weights.sum(dtype=np.float64),
                    private,
                    similarity.threshold - _ROUNDING,
                ),
                "size": len(shingles) + _ROW_SIZE,
                "bands": compute_band_keys(signature, similarity.rows),
                "shingles": shingles.tobytes(),
                "weights": weights.tobytes(),
                "private": private,
            }
    return pa.Table.from_pylist(rows, _SKETCHES)


def _compute_slack[Weight: (float, np.ndarray)](
    shared: Weight, private: Weight, threshold: float
) -> Weight:
    """Compute a document's surplus shared weight, used to prune pairs that cannot reach the threshold.

    The slacks of two similar documents sum to at least 0, because the weight of their intersection is at most
    the mean of their shared weights.
    """
    return (1 - threshold) * shared - 2 * threshold * private


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of each multi-member ``bucket`` with its ``hub``, the member with the lowest mean IDF.

    Members whose negative slack no other member can offset are pruned, such as pages that only share a template.
    """
    hubs = sql(
        """SELECT bucket, min(struct(mean_idf, doc_id, size)) AS hub, max(slack) AS most_slack FROM $members
           GROUP BY bucket HAVING count(*) > 1 AND most_slack >= 0""",
        members=members,
    )
    members = lookup_join(members.drop("mean_idf"), hubs, ["bucket"], "inner")
    return members.where("slack + most_slack >= 0 OR doc_id = hub.doc_id").drop(
        "slack", "most_slack"
    )


def _assign_to_best_hubs(buckets: DataFrame) -> DataFrame:
    """Assign each document to its hub with the lowest mean IDF, and add each hub to its own group."""
    return sql(
        """SELECT DISTINCT hub.doc_id AS hub, member.doc_id, member.doc_id AS label, member.size
           FROM (SELECT doc_id, size, min(hub) AS hub FROM $buckets GROUP BY doc_id, size) best
           LATERAL VIEW stack(2, best.doc_id, best.size, hub.doc_id, hub.size) member AS doc_id, size
           WHERE best.doc_id != best.hub.doc_id""",
        buckets=buckets,
    )


def _find_unconnected_bucket_members(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of buckets that ``links`` do not fully connect, keyed by their hub's label."""
    labels = sql(
        "SELECT doc_id, min(label) AS label FROM $links GROUP BY doc_id", links=links
    )
    labelled = lookup_join(buckets, labels, ["doc_id"]).selectExpr(
        "bucket",
        "doc_id",
        "size",
        "coalesce(label, doc_id) AS label",
        "doc_id = hub.doc_id AS is_hub",
    )
    labelled = materialize(labelled)
    unconnected = sql(
        """SELECT bucket, max_by(label, is_hub) AS hub FROM $labelled
           GROUP BY bucket HAVING min(label) != max(label)""",
        labelled=labelled,
    )
    return (
        lookup_join(labelled, unconnected, ["bucket"], "inner")
        .select("hub", "doc_id", "label", "size")
        .distinct()
    )


def _split_skewed_hubs(
    members: DataFrame,
    links: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Regroup the members of skewed hubs by their rarest shingles, if that reduces the number of comparisons.

    Two similar documents both land in the bucket of their rarest shared shingle, so no link is lost.
    """
    skewed_hubs = (
        members.where("label != hub")
        .groupBy("hub")
        .count()
        .where(f"count > {similarity.crowd}")
    )
    skewed_hubs, skewed_count = materialize_with_count(skewed_hubs.select("hub"))
    if not skewed_count:
        return members
    skewed_members = lookup_join(members, skewed_hubs, ["hub"], "semi")
    vectors = lookup_join(
        sketches,
        materialize(skewed_members.select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    )
    threshold = similarity.threshold - 2 * _ROUNDING
    postings = vectors.select(*_MEMBER, "shingles", "weights", "private").mapInArrow(
        lambda batches: (_build_prefix_postings(batch, threshold) for batch in batches),
        "doc_id BIGINT, size BIGINT, mean_idf DOUBLE, bucket BIGINT, slack DOUBLE",
    )
    regrouped = materialize(
        _find_unconnected_bucket_members(
            _find_candidate_buckets(materialize(postings)), links
        )
    )
    if _estimate_comparisons(regrouped) >= _estimate_comparisons(skewed_members):
        return members
    return materialize(
        lookup_join(members, skewed_hubs, ["hub"], "anti")
        .unionByName(regrouped)
        .distinct()
    )


def _build_prefix_postings(vectors: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Emit a posting for each shingle that could be the rarest one a document shares with a similar document.

    The document's ``slack`` in that shingle's ``bucket`` is computed by treating all rarer shingles as private.
    """
    shingles, sizes = from_binary_column(vectors["shingles"], np.int64)
    cum_weights = np.append(
        0,
        np.cumsum(
            from_binary_column(vectors["weights"], np.float32)[0], dtype=np.float64
        ),
    )
    bounds = cum_weights[lengths_to_offsets(sizes)]
    row_ids = lengths_to_segment_ids(sizes)
    totals = (np.diff(bounds) + vectors["private"].to_numpy())[row_ids]
    suffix_weights = bounds[row_ids + 1] - cum_weights[:-1]
    prefix_idx = np.flatnonzero(suffix_weights >= threshold * totals)
    slack = _compute_slack(
        suffix_weights[prefix_idx],
        totals[prefix_idx] - suffix_weights[prefix_idx],
        threshold,
    )
    members = vectors.select(_MEMBER).take(row_ids[prefix_idx])
    return members.append_column(
        "bucket", pa.array(shingles[prefix_idx])
    ).append_column("slack", pa.array(slack))


def _estimate_comparisons(members: DataFrame) -> float:
    """Estimate the worst-case number of pairwise comparisons across all hubs."""
    return sql(
        """SELECT coalesce(sum(pairs), 0D)
           FROM (SELECT double(count_if(label != hub)) * count(*) AS pairs FROM $members GROUP BY hub)""",
        members=members,
    ).first()[0]


def _link(
    members: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    *,
    exhaustive: bool,
) -> DataFrame:
    """Compare the members of each ``hub`` and return links from a ``doc_id`` to a ``label``.

    Members labelled with the hub are already connected and are hashed into *inside* partitions, numbered from -1
    down. The rest go into *outside* partitions, numbered from 0 up. A tile is a pair of partitions. Each outside
    partition is paired with every inside one and, if ``exhaustive``, with every other outside one. Inside
    partitions are never paired with each other, and pairs within an outside partition are compared only in its
    tile with partition -1, so each pair is compared at most once per hub.
    """
    partition_counts = sql(
        f"""SELECT hub, ceil(sum(IF(label = hub, size, 0)) / {similarity.tile_shingles}) AS inside,
                        ceil(sum(IF(label = hub, 0, size)) / {similarity.tile_shingles}) AS outside
            FROM $members GROUP BY hub""",
        members=members,
    )
    partitioned = lookup_join(members, partition_counts, ["hub"]).selectExpr(
        "hub",
        "doc_id",
        "label",
        "IF(label = hub, -1 - pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside)) AS part",
        "IF(label = hub, 0, -inside) AS first_partner",
        f"IF(label = hub OR {exhaustive}, outside - 1, -1) AS last_partner",
    )
    tiles = sql(
        """SELECT hub, least(part, partner) AS low, greatest(part, partner) AS high,
                  part, doc_id, label, mean_idf, bands, shingles, weights, private
           FROM $vectors LATERAL VIEW explode(sequence(first_partner, last_partner)) AS partner
           WHERE partner != part""",
        vectors=lookup_join(partitioned, sketches, ["doc_id"], "inner"),
    )
    threshold = similarity.threshold - _ROUNDING
    return tiles.groupBy("hub", "low", "high").applyInArrow(
        lambda tile: _build_spanning_forest(tile, threshold),
        "doc_id BIGINT, label BIGINT",
    )


def _build_spanning_forest(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each document in a tile to the label of the document with the lowest mean IDF in its component."""
    tile = tile.sort_by([("mean_idf", "ascending"), ("doc_id", "ascending")])
    doc_ids = tile["doc_id"].to_numpy()
    labels = tile["label"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    vectors = _TileVectors(tile)
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    root = first_indices[inverse]
    sides = doc_ids if tile["low"][0].as_py() == -1 else tile["part"].to_numpy()
    for row in range(len(tile) - 1):
        candidates = (
            row
            + 1
            + np.flatnonzero(
                (root[row + 1 :] != root[row]) & (sides[row + 1 :] != sides[row])
            )
        )
        candidates = candidates[vectors.upper_bounds(row, candidates) >= threshold]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        # One link per component is enough, so check candidates in batches of increasing size.
        batch_size = 8
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            linked_roots = np.append(
                root[batch[vectors.similarities(row, batch) >= threshold]], root[row]
            )
            root[np.isin(root, linked_roots)] = linked_roots.min()
            candidates = candidates[root[candidates] != root[row]]
    is_relabelled = labels[root] != labels
    return pa.table(
        {"doc_id": doc_ids[is_relabelled], "label": labels[root][is_relabelled]}
    )


class _TileVectors:
    """Computes exact weighted Jaccard similarities between the rows of a tile."""

    def __init__(self, tile: pa.Table):
        shingles, self._sizes = from_binary_column(tile["shingles"], np.uint64)
        self._weights = from_binary_column(tile["weights"], np.float32)[0]
        self._columns = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._offsets = lengths_to_offsets(self._sizes)
        self._shared = np.bincount(
            lengths_to_segment_ids(self._sizes), self._weights, len(tile)
        )
        self._totals = self._shared + tile["private"].to_numpy()
        self._dense = np.zeros(len(shingles), np.float32)

    def upper_bounds(self, row: int, others: np.ndarray) -> np.ndarray:
        return self._jaccard(
            row, others, np.minimum(self._shared[others], self._shared[row])
        )

    def similarities(self, row: int, others: np.ndarray) -> np.ndarray:
        row_slice = slice(self._offsets[row], self._offsets[row + 1])
        other_indices = concat_ranges(self._offsets[others], self._sizes[others])
        self._dense[self._columns[row_slice]] = self._weights[row_slice]
        minima = np.minimum(
            self._dense[self._columns[other_indices]], self._weights[other_indices]
        )
        self._dense[self._columns[row_slice]] = 0
        return self._jaccard(
            row,
            others,
            np.bincount(
                lengths_to_segment_ids(self._sizes[others]), minima, len(others)
            ),
        )

    def _jaccard(
        self, row: int, others: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return intersection / (self._totals[others] + self._totals[row] - intersection)
