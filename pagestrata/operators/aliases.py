"""Entity resolution for countries: group spellings of the same country using connected components."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.functions.text import strip_to_empty
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.sqltext import sql, with_columns

# Maximum number of edges that a single task may process in memory.
LOCAL_EDGE_LIMIT = 200_000


def group_country_aliases(entries: DataFrame) -> DataFrame:
    """Return each distinct country spelling with its alias group, based on shared names and links."""
    spellings = materialize(
        sql(
            f"""
            SELECT {strip_to_empty("section")} AS alliance, {strip_to_empty("country_name")} AS name,
                   {strip_to_empty("country_link")} AS link, min(seq) AS first_seq
            FROM (SELECT section, country_name, country_link, min(seq) AS seq
                  FROM $entries GROUP BY ALL)
            GROUP BY ALL
            """,
            entries=entries,
        ).filter("name != '' OR link != ''")
    )
    labelled_df = with_group_label(spellings, "first_seq")
    groups_df = sql(
        "SELECT label, min(first_seq) AS group_seq, count(*) AS group_size FROM $rows GROUP BY label",
        rows=labelled_df,
    )
    return lookup_join(labelled_df, groups_df, ["label"]).selectExpr(
        *spellings.columns, "group_seq", "group_size"
    )


def with_group_label(spellings: DataFrame, id_column: str) -> DataFrame:
    """Add a component ``label`` shared by spellings that are connected by name or link within an alliance.

    Each spelling is connected only to the earliest spelling with the same name and the earliest with the same
    link, which avoids generating all pairs for a frequent name.
    """
    linked_df = spellings
    for column in ("name", "link"):
        earliest_df = sql(
            f"""SELECT alliance, {column}, min({id_column}) AS by_{column}
                FROM $spellings WHERE {column} != '' GROUP BY ALL""",
            spellings=spellings,
        )
        linked_df = lookup_join(linked_df, earliest_df, [column, "alliance"])
    linked_df = materialize(with_columns(linked_df, node="coalesce(by_name, by_link)"))
    labels_df = label_connected_components(
        linked_df.selectExpr("alliance", "by_name AS a", "by_link AS b")
    )
    return lookup_join(linked_df, labels_df, ["node"]).selectExpr(
        *spellings.columns, "coalesce(label, node) AS label"
    )


def label_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each ``node`` of the ``(a, b)`` edges with a ``label``, a representative node of its component.

    Uses randomised contraction, for at least one round and until the graph fits in memory: each node merges
    into whichever of itself and its neighbours has the lowest hash. This shrinks any graph, including a long
    chain, by a constant factor in expectation (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The remaining graph is labelled in memory with union-find.
    """
    undirected_df = edges.filter("a != b").selectExpr(
        "alliance", "least(a, b) a", "greatest(a, b) b"
    )
    edges, num_edges = materialize_with_count(undirected_df.distinct())
    if depth and num_edges <= LOCAL_EDGE_LIMIT:
        return _label_components_in_memory(edges)
    merges_df = materialize(
        sql(
            f"""SELECT node, min_by(other, xxhash64(other, {depth})) AS merged
                FROM $edges LATERAL VIEW stack(4, a, a, a, b, b, a, b, b) AS node, other
                GROUP BY node""",
            edges=edges,
        )
    )
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            edges, merges_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = with_columns(joined_df, **{endpoint: "merged"}).drop("merged")
    contracted_labels_df = label_connected_components(
        edges, depth + 1
    ).withColumnRenamed("node", "merged")
    labels_df = lookup_join(merges_df, contracted_labels_df, ["merged"])
    return materialize(labels_df.selectExpr("node", "coalesce(label, merged) AS label"))


def _label_components_in_memory(edges: DataFrame) -> DataFrame:
    def run_union_find(alliance_edges: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(
            alliance_edges["a"].to_pylist(),
            alliance_edges["b"].to_pylist(),
            strict=True,
        ):
            parent[find_root(b)] = find_root(a)
        nodes = list(parent)
        return pa.table({"node": nodes, "label": [find_root(node) for node in nodes]})

    return edges.groupBy("alliance").applyInArrow(
        run_union_find, "node BIGINT, label BIGINT"
    )
