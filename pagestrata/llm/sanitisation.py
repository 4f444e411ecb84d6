"""Redact personal data (PII) and the terms that could re-identify it.

Masking an identifier is not enough if other words in its documents occur nowhere else. Following Sánchez
and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), a term ``t``
discloses the fraction ``PMI(c; t) / IC(c)`` of the information content of a protected entity ``c``, where

    IC(c) = -log p(c)        PMI(c; t) = log(p(c, t) / (p(c) p(t)))

and the probabilities are relative document frequencies. Most entities occur in only one or two documents, so
the estimate is smoothed: each term gets ``s`` pseudo-documents in which the entity occurs at its base rate.

    PMI(c; t) = IC(c) + log p(c | t)        p(c | t) = (n(c, t) + s p(c)) / (n(t) + s)

Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pagestrata.llm.identifiers import (
    IDENTIFIERS,
    Identifier,
    has_identifier,
    find_identifier_spans,
)
from pagestrata.llm.spans import (
    EMPTY_SPANS,
    sort_spans_by_start,
    find_match_spans,
    replace_spans,
)
from pagestrata.llm.words import WORD_SEPARATOR_PATTERN, WORD_PATTERN
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.partitions import repartition_small_input
from pagestrata.scratch import materialize
from pagestrata.sqltext import let, sql, struct, union_all, with_columns

GENERALISED, REMOVED = "generalised", "removed"
_PREFIX_LENGTHS = (4, 3, 2)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifier types to protect and the disclosure threshold for co-occurring terms.

    A term co-occurs with an entity if it appears anywhere in the same document. It is risky if it discloses
    at least ``max_disclosure`` of the entity's information content, however rare either is. ``smoothing`` is
    the number of pseudo-documents that shrink the estimate towards independence; 0 uses the raw counts.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    max_disclosure: float = 0.9
    smoothing: float = 0.5


def find_personal_data(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``identifiers``, ``spans`` and ``sanitised`` text.

    ``spans`` contains the identifiers and, in documents that mention an entity, every occurrence of the
    terms that are risky for it; a span's ``value`` is its replacement. A risky term is ``generalised`` to
    the most specific hypernym that is too common to disclose the entity, or else ``removed``. Hypernyms
    come from ``taxonomy``, with columns ``term`` and ``broader``, or are prefixes such as ``har*``.

    Documents without identifiers, including null and empty texts, are unchanged. Rows are not deduplicated:
    each counts as a separate document regardless of its id. Texts are never truncated and are processed in
    near-linear time. Empty input returns no rows.
    """
    rows = repartition_small_input(documents, documents).selectExpr(
        "struct(*) AS document",
        "make_valid_utf8(coalesce(CAST(text AS STRING), '')) AS text",
    )
    has_pii = has_identifier("text", policy.identifiers)
    pii_rows = rows.filter(has_pii).selectExpr(
        "monotonically_increasing_id() AS row",
        "document",
        f"{find_identifier_spans('text', policy.identifiers)} AS identifiers",
    )
    pii_rows = with_columns(
        materialize(pii_rows), text="make_valid_utf8(CAST(document.text AS STRING))"
    )
    masked_text = replace_spans(
        "text", "identifiers", lambda span, width: f"repeat(' ', {width})"
    )

    corpus_size = documents.count()
    terms = materialize(_compute_document_frequencies(rows))
    risky_terms = _find_risky_terms(pii_rows, terms, corpus_size, policy)
    replacements = _select_replacements(
        risky_terms, _find_hypernyms(terms, taxonomy), corpus_size, policy
    )

    pii_spans = _relabel_spans(
        "identifiers", "span.kind", "concat('[', upper(span.kind), ']')"
    )
    spans = f"IF(replacements IS NULL, {pii_spans}, {sort_spans_by_start(f'concat({pii_spans}, {_find_term_spans(masked_text)})')})"
    annotated = with_columns(
        lookup_join(pii_rows, materialize(replacements), ["row"]), spans=spans
    )
    sanitised = replace_spans("text", "spans", lambda span, width: f"{span}.value")
    clean_rows = rows.filter(f"NOT {has_pii}").selectExpr(
        "document", EMPTY_SPANS, EMPTY_SPANS, "document.text"
    )
    return annotated.selectExpr(
        "document", "identifiers", "spans", f"{sanitised} AS sanitised"
    ).union(clean_rows)


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return the documents with ``text`` sanitised and all other columns unchanged."""
    annotated = find_personal_data(documents, policy, taxonomy)
    return annotated.select(
        annotated["document"].withField("text", annotated["sanitised"]).alias("row")
    ).select("row.*")


def _compute_document_frequencies(rows: DataFrame) -> DataFrame:
    """Return each ``term`` in the corpus with the number of ``documents`` that contain it."""
    return sql(
        "SELECT term, count(*) AS documents FROM $held GROUP BY term",
        held=_explode_distinct_terms(rows),
    )


def _explode_distinct_terms(rows: DataFrame, *columns: str) -> DataFrame:
    """Explode each row's full text into one row per distinct ``term``, keeping ``columns``."""
    terms = f"array_distinct(transform(split(text, {WORD_SEPARATOR_PATTERN}), word -> lower(word)))"
    return rows.selectExpr(*columns, f"explode({terms}) AS term").filter("term != ''")


def _build_entity_cohorts(pii_rows: DataFrame, corpus_size: int) -> DataFrame:
    """Return each entity ``cohort`` of each ``row``, with its ``mentions`` count and ``information`` content.

    Entities that occur in exactly the same rows have the same scores and form one cohort. So a list of
    thousands of addresses is joined to each of its terms once, not once per address. ``busiest`` is the
    cohort's row with the most identifiers.
    """
    distinct_entities = "array_distinct(transform(identifiers, span -> concat(span.kind, ':', span.value)))"
    mentions = pii_rows.selectExpr(
        "row", "size(identifiers) AS crowd", f"{distinct_entities} AS entities"
    ).selectExpr("row", "crowd", "explode(entities) AS entity")
    entities = sql(
        f"""SELECT entity, bit_xor(xxhash64(row)) AS cohort, count(*) AS mentions,
                   ln({corpus_size} / count(*)) AS information, max(struct(crowd, row)).row AS busiest
            FROM $mentions GROUP BY entity""",
        mentions=mentions,
    )
    return (
        lookup_join(mentions.drop("crowd"), entities, ["entity"], "inner")
        .drop("entity")
        .distinct()
    )


def _find_risky_terms(
    pii_rows: DataFrame, terms: DataFrame, corpus_size: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return the risky terms of each ``row``, with the ``information`` content of the entity they disclose.

    Document frequencies alone decide most pairs, for all of a row's equally frequent entities at once: a term
    is safe if the maximum possible co-occurrence count stays under the limit, and risky if a count of 1 reaches it.
    """
    cohorts = materialize(_build_entity_cohorts(pii_rows, corpus_size))
    candidates = sql(
        f"""SELECT row, term, mentions, information, documents, {_exceeds_disclosure_limit("1", policy)} AS is_certain
            FROM $held JOIN (SELECT DISTINCT row, mentions, information FROM $cohorts) USING (row)
            WHERE {_exceeds_disclosure_limit("least(mentions, documents)", policy)}""",
        held=lookup_join(
            _explode_distinct_terms(pii_rows, "row"), terms, ["term"], "inner"
        ),
        cohorts=cohorts,
    )
    candidates = materialize(candidates)
    cooccurrences = materialize(_meetings(candidates.filter("NOT is_certain"), cohorts))
    risky_pairs = sql(
        f"""SELECT cohort, term FROM $meetings
            GROUP BY cohort, term, information, documents HAVING {_exceeds_disclosure_limit("count(*)", policy)}""",
        meetings=cooccurrences,
    )
    risky_dfs = (
        candidates.filter("is_certain"),
        lookup_join(cooccurrences, risky_pairs, ["cohort", "term"], "semi"),
    )
    return union_all(df.select("row", "term", "information") for df in risky_dfs)


def _meetings(suspects: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return each ``row`` where a candidate ``term`` and a ``cohort`` co-occur, if they may do so more than once.

    Such a pair must also co-occur outside the cohort's ``busiest`` row, so pairs are generated from the other
    rows and only looked up in that one. This avoids a cross join of all addresses and names in a directory of
    people who each also have their own page.
    """
    other_row_matches = suspects.join(
        cohorts.filter("row != busiest").drop("information"), ["row", "mentions"]
    )
    pair_columns = ("cohort", "term", "information", "documents")
    busiest_row_matches = lookup_join(
        other_row_matches.selectExpr("busiest AS row", *pair_columns).distinct(),
        suspects,
        ["row", "term"],
        "semi",
    )
    return other_row_matches.select("row", *pair_columns).union(busiest_row_matches)


def _exceeds_disclosure_limit(together: str, policy: SanitisationPolicy) -> str:
    """Build a SQL predicate for whether a term is risky for an entity, given the co-occurrence count ``together``."""
    probability = f"({together} + {policy.smoothing} * exp(-information)) / (documents + {policy.smoothing}D)"
    return f"information > 0 AND information + ln({probability}) >= {policy.max_disclosure} * information"


def _find_hypernyms(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Return one row per ``term`` and ``broader`` term. ``source`` is 0 for the taxonomy and 1 for prefixes."""
    prefixes = ", ".join(
        f"IF(length(term) > {n}, concat(left(term, {n}), '*'), NULL)"
        for n in _PREFIX_LENGTHS
    )
    links = terms.selectExpr(
        "term",
        "documents",
        "1 AS source",
        f"explode(array_compact(array({prefixes}))) AS broader",
    )
    if taxonomy is not None:
        taxonomy_links = taxonomy.selectExpr(
            "lower(term) AS term", "0 AS source", "broader"
        ).dropna()
        links = links.unionByName(lookup_join(taxonomy_links, terms, ["term"], "inner"))
    return links


def _select_replacements(
    risky: DataFrame, links: DataFrame, corpus_size: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return the sorted risky terms of each ``row``, each with a safe hypernym, or null if there is none.

    A term cannot disclose more than its own information content, so it is safe if that is below the limit.
    A hypernym's document frequency is at least that of its most frequent hyponym. Using this lower bound is
    conservative, as it can only overestimate disclosure.
    """
    risky = materialize(
        sql(
            "SELECT row, term, min(information) AS information FROM $risky GROUP BY ALL",
            risky=risky,
        )
    )
    frequency_bounds = sql(
        "SELECT broader, max(documents) AS reach FROM $links GROUP BY broader",
        links=links,
    )
    options = sql(
        """SELECT term, sort_array(collect_set(struct(source, reach, -length(broader), broader))) AS options
           FROM $links GROUP BY term""",
        links=lookup_join(
            lookup_join(links, risky.select("term").distinct(), ["term"], "semi"),
            frequency_bounds,
            ["broader"],
        ),
    )
    disclosure_limit = f"{policy.max_disclosure} * information"
    safe_options = f"filter(options, option -> ln({corpus_size} / option.reach) < {disclosure_limit})"
    return sql(
        f"""SELECT row, sort_array(collect_list(struct(term, get({safe_options}, 0).broader))) AS replacements
            FROM $risky GROUP BY row""",
        risky=lookup_join(risky, options, ["term"]),
    )


def _find_term_spans(text: str) -> str:
    """Build a SQL expression for the spans of the words that match a term in ``replacements``.

    Uses binary search, because Spark map lookups are linear scans and would cost O(words * terms).
    """
    strides = "transform(sequence(int(log2(size(replacements))), 0), bit -> shiftleft(1, bit))"
    search_step = "(at, stride) -> IF(get(replacements, at + stride).term <= word, at + stride, at)"
    match_or_null = "at -> IF(replacements[at].term = word, replacements[at], NULL)"
    entry = let(
        "word",
        "lower(span.value)",
        f"aggregate(strides, 0, {search_step}, {match_or_null})",
    )
    word_spans = let(
        "strides",
        strides,
        _relabel_spans(find_match_spans(text, WORD_PATTERN, "NULL"), "NULL", entry),
    )
    kind = f"IF(span.value.broader IS NULL, '{REMOVED}', '{GENERALISED}')"
    replacement = f"coalesce(span.value.broader, '[{REMOVED.upper()}]')"
    return _relabel_spans(
        f"filter({word_spans}, span -> span.value IS NOT NULL)", kind, replacement
    )


def _relabel_spans(spans: str, kind: str, value: str) -> str:
    """Set each span's ``kind`` and ``value`` from SQL expressions, which may reference ``span``."""
    span = struct(
        {"start": "span.start", "end": "span.end", "kind": kind, "value": value}
    )
    return f"transform({spans}, span -> {span})"
