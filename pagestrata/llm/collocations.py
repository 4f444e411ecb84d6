"""Collocation mining: find frequent phrases whose parts co-occur far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.llm.phrase_counts import PhraseCountConfig, PhraseCounts, count_phrases
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number
from pagestrata.sqltext import sql, with_columns


def mine_collocations(
    documents: DataFrame,
    top_k: int = 2000,
    counting: PhraseCountConfig = PhraseCountConfig(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return the ``top_k`` phrases per language from :func:`score_phrases`, with a 1-based ``rank``.

    Phrases are ranked by descending score, then descending count, with ties broken by their UTF-8 bytes.

    Texts are never truncated. Null and empty texts contribute no words, a null or missing ``lang`` defaults
    to 'und', and duplicate rows are counted regardless of id. Extra columns are ignored. The result is
    empty if the input is empty or has no frequent phrases.
    """
    scored = score_phrases(count_phrases(documents, counting), subsumption_percent)
    # Rank all languages with one range sort. A window partitioned by language would put the largest in one task.
    ordered = with_row_number(
        with_columns(scored, weakness="struct(-score, -a)"),
        ["lang", "weakness", "phrase"],
    )
    lang_offsets = sql(
        "SELECT lang, min(position) AS first FROM $ordered GROUP BY lang",
        ordered=ordered,
    )
    ranked = with_columns(
        lookup_join(ordered, lang_offsets, ["lang"]), rank="position - first + 1"
    )
    return ranked.filter(f"rank <= {top_k}").selectExpr(
        "lang", "rank", *scored.columns[1:]
    )


def score_phrases(counts: PhraseCounts, subsumption_percent: int = 100) -> DataFrame:
    """Score frequent phrases, returning ``lang``, ``phrase``, count ``a``, ``l``, ``r``, ``n`` and ``score``.

    Each two-way split of a phrase is scored exactly as ``floor(1000 a n / (l r))``, where ``l`` and ``r`` are the
    counts of its parts and ``n`` is the language's word count. The lowest-scoring split is used, the first on a tie.

    A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` of its count.
    """
    phrases = counts.phrases.filter("words > 1").withColumnRenamed("count", "a")
    # Checking one-word extensions is enough, because longer extensions cannot be more frequent.
    extension_counts = sql(
        """SELECT lang, part AS phrase, max(a) AS longer FROM $phrases
           LATERAL VIEW explode(array(substring_index(phrase, ' ', words - 1),
                                      substring_index(phrase, ' ', 1 - words))) AS part
           WHERE words > 2 GROUP BY lang, part""",
        phrases=phrases,
    )
    splits = sql(
        f"""SELECT lang, phrase, a, k, substring_index(phrase, ' ', k) AS head,
                   substring_index(phrase, ' ', k - words) AS tail
            FROM $phrases LATERAL VIEW explode(sequence(1, words - 1)) AS k
            WHERE (100 * longer >= {subsumption_percent} * a) IS NOT TRUE""",
        phrases=lookup_join(phrases, extension_counts, ["phrase", "lang"]),
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = lookup_join(splits, part_counts, [part_col, "lang"])
    return sql(
        """SELECT lang, phrase, a, cut.l, cut.r, n, cut.score
           FROM (SELECT lang, phrase, a, n,
                        min(struct(CAST(1000 AS DECIMAL(38)) * a * n
                                       DIV (CAST(l AS DECIMAL(38)) * r) AS score,
                                   k, l, r)) AS cut
                 FROM $cuts GROUP BY phrase, lang, a, n)""",
        cuts=lookup_join(splits, counts.totals, ["lang"]),
    )
