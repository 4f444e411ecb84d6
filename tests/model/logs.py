"""Reference model for the crawler log and run event queries, processing records sequentially."""

from collections import defaultdict

from tests.model.basics import PLURALS, STAGES, clean

_TRACKED = {
    "alliances",
    *(f"{stage}_{plural}" for stage in STAGES for plural in PLURALS.values()),
}


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def fetch_outcomes(data):
    sorted_attempts = sorted(data["fetch_attempts"], key=lambda row: row["attempt"])
    for (fetch_id, url), attempts in _group_by(
        sorted_attempts, lambda row: (row["fetch_id"], row["url"])
    ).items():
        outcome = defaultdict(
            lambda: None, fetch_id=fetch_id, url=url, attempts=len(attempts)
        )
        for row in attempts:
            status = row["status"]
            if row["attempt"] >= 10 or status not in (None, 429, 500, 502, 503, 504):
                outcome |= {"status": status, "decided_at": row["ts"]}
                if status is not None and status < 400:
                    yield outcome | {"outcome": "ok", "html": row["html"] or ""}
                else:
                    error = f"{status or 'connection'} error for url: {url}"
                    yield outcome | {"outcome": "failed", "error": error}
                break
        else:
            yield outcome | {"outcome": "pending"}


stream_fetch_outcomes = fetch_outcomes


def stream_throttle_hours(data):
    by_hour = _group_by(
        data["fetch_attempts"],
        lambda row: row["ts"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, attempts in by_hour.items():
        status_codes = [row["status"] for row in attempts if row["status"] is not None]
        yield {
            "hour_start": hour,
            "attempts": len(attempts),
            "succeeded": sum(status < 400 for status in status_codes),
            "throttled": status_codes.count(429),
            "server_errors": sum(status >= 500 for status in status_codes),
            "connection_errors": len(attempts) - len(status_codes),
            "throttled_share": status_codes.count(429) / len(attempts),
        }


def stream_run_log(data):
    sorted_events = sorted(data["run_events"], key=lambda row: row["ts"])
    events = _group_by(sorted_events, lambda row: (row["run_id"], row["event_type"]))
    starts = [
        group[0] for (_, event_type), group in events.items() if event_type == "start"
    ]
    starts.sort(key=lambda row: (row["ts"], row["run_id"]))
    for start, next_start in zip(starts, [*starts[1:], {}], strict=False):
        end_fields = {
            "status": "aborted" if next_start else "running",
            "finished_at": next_start.get("ts"),
        }
        for finish in events[start["run_id"], "finish"]:
            status = clean(finish["status"]).lower()
            end_fields["status"] = (
                status if status in ("failed", "aborted") else "completed"
            )
            end_fields["finished_at"] = finish["ts"]
        ops = [
            row["op"]
            for row in events[start["run_id"], "change"]
            if row["table_name"] in _TRACKED
        ]
        counts = {
            f"{op.rstrip('e')}ed_rows": ops.count(op)
            for op in ("insert", "update", "delete")
        }
        start_fields = {
            "run_type": clean(start["run_type"]) or "unknown",
            "started_at": start["ts"],
        }
        yield start | start_fields | end_fields | counts | {
            "affected_rows": sum(counts.values())
        }
