"""Synthetic seed data for bootstrapping the URL model until real labels are available."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagestrata.sqltext import quote_all

# Per blocked category: unambiguous keywords, ambiguous keywords that need a context word, and those context
# words. The categories are gambling, pharmacies, adult content, advertising, fraud and piracy.
_BLOCKED_TOPIC_WORDS = (
    (
        "casino poker jackpot roulette betting blackjack",
        "slots bets lottery spins",
        "lucky bonus vegas win",
    ),
    (
        "viagra cialis steroids tramadol",
        "pills meds pharmacy",
        "cheap buy discount norx",
    ),
    ("porn xxx nudes camgirls hentai", "adult escort sex", "hot naughty erotic horny"),
    (
        "adserver popunder clickbait linkfarm backlinks",
        "ads tracker spam",
        "click popup banner affiliate",
    ),
    ("phishing payday ponzi", "replica loans prize", "fake instant claim cash"),
    ("warez keygen nulled", "torrent crack serials", "pirate ripped unlocked"),
)
_BLOCKED_WHOLE_NAMES = "slots bets pills adult escort".split()
# Words found in the URLs of benign sites.
_BENIGN_WORDS = """
    news journal herald weather wiki library archive museum history science physics biology university
    school courses docs manual developer software forum answers recipes garden travel maps music theatre
    books poetry health clinic council government court statistics research nature energy transport
    photos design language dictionary football chess family community foundation institute engineering
    farming market review magazine radio heritage education nation weekly mathematics hiking issues parcel
""".split()
# Benign words that contain a blocked keyword, or a near match, as a substring.
_HARD_NEGATIVE_WORDS = """
    downloads threads salads nomads spreadsheet soundtrack racetrack backtrack diabetes sherbets tibetan
    spillway caterpillar pillow timeslots essex middlesex sextant specialist socialist asteroids torrential
    firecracker popcorn cassino spokesman jackson setting adulthood replication comedies hotel window
""".split()
# Most site names are not real words, so synthetic names are generated from these syllable onsets and vowels.
_ONSETS = ("", *"b ch d f g h k l m n nd p r s sh st t th tr v w z".split())
_VOWELS = tuple("a e i o u er on ea ing".split())
_SYNTHETIC_NAME_COUNT = 900
# The remaining URL components, shared by blocked and benign examples.
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.", "en.")
_NAME_PREFIXES = (
    "",
    "",
    "",
    "",
    "",
    "my-",
    "the-",
    "best-",
    "daily-",
    "free-",
    "top-",
    "online-",
)
_NAME_SUFFIXES = ("", "", "", "", "", "24", "hub", "-world", "-net", "-club", "-now")
_DOMAINS = ("com", "org", "net", "info", "de", "fr", "co.uk", "example.com")
_PATH_PREFIXES = ("", "en/", "de/", "es/", "fr/", "page/", "2020/05/")
_PATH_SUFFIXES = ("", "/", ".html", ".php")
_URLS_PER_WORD, _URLS_PER_PAIR = 24, 3


def generate_seed_examples(spark: SparkSession) -> DataFrame:
    """Generate rows of ``url``, its ``blocked`` label, and the ``topic`` that appears in the URL.

    The URLs are synthetic and imply nothing about any real site. Ambiguous keywords are also paired with
    benign words and labeled as allowed, so that the model has to learn context instead of memorizing a
    keyword list.
    """
    unambiguous_words, ambiguous_words, blocked_pairs = [], [], []
    for strong_words, weak_words, context_words in (
        (words.split() for words in category) for category in _BLOCKED_TOPIC_WORDS
    ):
        unambiguous_words, ambiguous_words = (
            unambiguous_words + strong_words,
            ambiguous_words + weak_words + context_words,
        )
        blocked_pairs += [
            f"{first} {second}"
            for first in context_words
            for second in strong_words + weak_words
        ]
    benign_pairs = [
        f"{_BENIGN_WORDS[i % len(_BENIGN_WORDS)]} {word}"
        for i, word in enumerate(ambiguous_words * 4)
    ]
    benign_pairs += [" ".join(reversed(pair.split())) for pair in benign_pairs]
    syllable_exprs = ", ".join(
        f"{_choose_by_hash(_ONSETS, f'id, {i}')}, {_choose_by_hash(_VOWELS, f'id, {i}')}"
        for i in range(3)
    )
    groups = (
        (unambiguous_words, True, _URLS_PER_WORD),
        (_BLOCKED_WHOLE_NAMES, True, _URLS_PER_WORD),
        (blocked_pairs, True, 2 * _URLS_PER_PAIR),
        (_BENIGN_WORDS + _HARD_NEGATIVE_WORDS, False, _URLS_PER_WORD // 2),
        (benign_pairs, False, _URLS_PER_PAIR),
    )
    topic_queries = [
        f"SELECT explode(array({quote_all(topics)})), {blocked}, {url_count}"
        for topics, blocked, url_count in groups
    ]
    # Half of the synthetic names are hard negatives: a single letter followed by an ambiguous keyword.
    suffixes = [
        word for _, weak_words, _ in _BLOCKED_TOPIC_WORDS for word in weak_words.split()
    ]
    letter_expr = _choose_by_hash(string.ascii_lowercase, "id")
    synthetic_name_expr = f"IF(id % 2 = 0, concat({syllable_exprs}), concat({letter_expr}, {_choose_by_hash(suffixes, 'id')}))"
    topic_queries.append(
        f"SELECT {synthetic_name_expr}, false, 2 FROM range(0, {_SYNTHETIC_NAME_COUNT}, 1, 1)"
    )
    # A quarter of the URLs have a neutral host with the topic in the path, and another quarter have no path.
    name_expr = f"replace(topic, ' ', {_choose_by_hash(('', '-'))})"
    site_expr = f"IF(form = 0, {_choose_by_hash(('pages', 'sites', 'host', 'web'))}, {name_expr})"
    page_expr = f"concat(IF(form = 0, concat({name_expr}, {_choose_by_hash('-/')}), ''), pmod(hash(topic, n), 10000))"
    path_expr = f"IF(form = 1, '', concat({_choose_by_hash(_PATH_PREFIXES)}, {page_expr}, {_choose_by_hash(_PATH_SUFFIXES)}))"
    return spark.sql(
        f"""SELECT concat('https://', {_choose_by_hash(_SUBDOMAINS)}, {_choose_by_hash(_NAME_PREFIXES)}, {site_expr},
                          {_choose_by_hash(_NAME_SUFFIXES)}, '.', {_choose_by_hash(_DOMAINS)}, '/', {path_expr}) AS url, blocked, topic
            FROM (SELECT *, pmod(hash(n, topic), 4) AS form
                  FROM ({" UNION ALL ".join(topic_queries)}) AS topics(topic, blocked, urls)
                  LATERAL VIEW explode(sequence(1, urls)) AS n)"""
    )


def _choose_by_hash(choices: Sequence[str], seed_expr: str = "topic, n") -> str:
    array_expr = f"array({quote_all(choices)})"
    return f"{array_expr}[pmod(hash({seed_expr}, {array_expr}), {len(choices)})]"
