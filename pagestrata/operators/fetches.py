"""Derive fetch outcomes and retry delays from the crawler's log of HTTP attempts.

The package makes no requests itself. A *fetch* is one request with its retries: the attempts that
share ``fetch_id`` and ``url``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pagestrata.functions.text import strip
from pagestrata.functions.times import (
    parse_http_date,
    seconds_between,
    truncate_to_utc_hour,
)
from pagestrata.operators.ordering import hash_prefixed_keys
from pagestrata.operators.repeats import deduplicate_stream_by_id
from pagestrata.sqltext import quote, sql

IS_SUCCESS = "status < 400"

_SECONDS_PATTERN = quote(r"^[0-9]+\z")
_FINAL_ATTEMPT_COLUMNS = "attempt, attempt_id, status, ts"
_ERROR_MESSAGE_EXPR = f"""IF(final.{IS_SUCCESS}, NULL,
                concat(coalesce(string(final.status), 'connection'), ' error for url: ', url))"""


@dataclass(frozen=True)
class RetryPolicy:
    """The crawler's retry conditions and backoff settings."""

    #: Retryable HTTP status codes. Connection errors are retried as well.
    statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    max_retries: int = 10
    backoff_seconds: float = 2.0
    max_backoff_seconds: float = 120.0

    @property
    def retried(self) -> str:
        """SQL predicate that is true if an attempt will be retried, and false if it is final."""
        statuses = ", ".join(map(str, self.statuses))
        return f"((status IS NULL OR status IN ({statuses})) AND attempt < {self.max_retries})"

    def requested_delay(self, attempt: str) -> str:
        """Return SQL for a throttled attempt's ``Retry-After`` delay in seconds, null if missing or invalid."""
        header = strip(f"{attempt}.retry_after")
        seconds_until = seconds_between(f"{attempt}.ts", parse_http_date(header))
        return f"""CASE WHEN {attempt}.status = 429 THEN
            CASE WHEN {header} RLIKE {_SECONDS_PATTERN} THEN CAST({header} AS DOUBLE)
                 WHEN {seconds_until} < 0 THEN 0 ELSE {seconds_until} END END"""

    def delay(self, attempt: str) -> str:
        """Return SQL for the retry delay in seconds: ``Retry-After``, or else capped exponential backoff."""
        uncapped_backoff = f"{self.backoff_seconds}D * pow(2, {attempt}.attempt)"
        backoff = f"least({self.max_backoff_seconds}D, {uncapped_backoff})"
        return f"coalesce({self.requested_delay(attempt)}, {backoff})"


DEFAULT_RETRY_POLICY = RetryPolicy()


def resolve_fetch_outcomes(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return one row per fetch: 'ok' or 'failed' based on its first final attempt, otherwise 'pending'.

    Response bodies are not read: ``attempt_id`` identifies that final attempt, so callers can look up its page.
    ``last_attempt`` is the fetch's latest attempt. Also supports streaming DataFrames.
    """
    count_expr = "count(DISTINCT attempt_id)"
    if attempts.isStreaming:
        attempts = deduplicate_stream_by_id(attempts.drop("html"), "attempt_id")
        count_expr = "count(*)"
    return sql(
        f"""
        SELECT fetch_id, url,
               CASE WHEN final IS NULL THEN 'pending' WHEN final.{IS_SUCCESS} THEN 'ok'
                    ELSE 'failed' END AS outcome,
               final.status, final.ts AS decided_at, attempts,
               IF(final IS NULL, NULL, {_ERROR_MESSAGE_EXPR}) AS error, final.attempt_id, started_at, last_attempt
        FROM (SELECT fetch_id, url, {count_expr} AS attempts, min(ts) AS started_at,
                     min(IF({policy.retried}, NULL, struct({_FINAL_ATTEMPT_COLUMNS}))) AS final,
                     max(struct({_FINAL_ATTEMPT_COLUMNS}, retry_after)) AS last_attempt
              FROM $attempts GROUP BY fetch_id, url)
        """,
        attempts=attempts,
    )


def get_completed_fetch_per_url(
    attempts: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    *,
    newest: bool = False,
) -> DataFrame:
    """Return the earliest completed fetch for each URL, or the latest if ``newest`` is set.

    The fetch and its first final attempt are selected in a single aggregation over the final attempts.
    """
    return sql(
        f"""
        SELECT url, final.attempt_id, final.ts AS decided_at, {_ERROR_MESSAGE_EXPR} AS error
        FROM (SELECT url, min(struct({"~" if newest else ""}fetch_id, {_FINAL_ATTEMPT_COLUMNS})) AS final
              FROM $attempts WHERE NOT {policy.retried} GROUP BY {hash_prefixed_keys(["url"])})
        """,
        attempts=attempts,
    )


def get_successful_bodies(attempts: DataFrame) -> DataFrame:
    """Return ``attempt_id`` and ``html`` for each success, including duplicates. Null bodies become ``''``."""
    return attempts.filter(IS_SUCCESS).selectExpr(
        "attempt_id", "coalesce(html, '') AS html"
    )


def outcomes_with_pages(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return each fetch's outcome with its page or error. Response bodies are shuffled only once."""
    return sql(
        """
        SELECT fetch_id, url, outcome, status, decided_at, attempts,
               IF(outcome = 'ok', html, NULL) AS html, error
        FROM $fetches
        LEFT JOIN (SELECT fetch_id, url, coalesce(min_by(html, (attempt, attempt_id)), '') AS html
                   FROM $successes GROUP BY fetch_id, url) USING (fetch_id, url)
        """,
        fetches=resolve_fetch_outcomes(attempts, policy),
        successes=attempts.filter(IS_SUCCESS),
    )


def compute_retry_delays(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return the delay after each attempt that will be retried, and its source: 'header' or 'backoff'."""
    return sql(
        f"""
        SELECT DISTINCT attempt_id, url, attempt, {policy.delay("a")} AS delay_seconds,
               IF({policy.requested_delay("a")} IS NULL, 'backoff', 'header') AS source
        FROM $attempts a WHERE {policy.retried}
        """,
        attempts=attempts,
    )


def duration_percentiles(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return percentiles of fetch duration, from first attempt to completion, for each outcome.

    Percentiles are approximated with mergeable sketches, with a relative rank error of at most 1/10,000.
    """
    return sql(
        f"""
        SELECT outcome, fetches, at[0] AS p50_seconds, at[1] AS p90_seconds, at[2] AS p99_seconds
        FROM (SELECT outcome, count(*) AS fetches,
                     approx_percentile({seconds_between("started_at", "decided_at")},
                                       array(0.5, 0.9, 0.99), 10000) AS at
              FROM $fetches WHERE outcome != 'pending' GROUP BY outcome)
        """,
        fetches=resolve_fetch_outcomes(attempts, policy),
    )


def throttling_by_hour(attempts: DataFrame) -> DataFrame:
    """Count successful, throttled and failed attempts per UTC hour. Also supports streaming DataFrames."""
    projected = attempts.selectExpr(
        "attempt_id", f"{truncate_to_utc_hour('ts')} AS hour_start", "status"
    )
    return sql(
        f"""
        SELECT hour_start, count(*) AS attempts, count_if({IS_SUCCESS}) AS succeeded,
               count_if(status = 429) AS throttled, count_if(status >= 500) AS server_errors,
               count_if(status IS NULL) AS connection_errors,
               count_if(status = 429) / count(*) AS throttled_share
        FROM $attempts GROUP BY hour_start
        """,
        attempts=deduplicate_stream_by_id(projected, "attempt_id"),
    )
