"""Plain-Python statements of the landing-file rules, record by record, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json

REQUIRED = ("source_id", "measurement", "timestamp", "values")


def records_of(content: bytes) -> list | None:
    """Records of a body, or None when it is not one JSON array or object."""
    try:
        doc = json.loads(content.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        return [doc]
    return None


def is_valid(rec) -> bool:
    return isinstance(rec, dict) and all(rec.get(k) is not None for k in REQUIRED)


def verdict(content: bytes) -> tuple[str, int, int]:
    recs = records_of(content)
    if recs is None:
        return "unreadable", 0, 0
    n = len(recs)
    valid = sum(1 for r in recs if is_valid(r))
    keys_seen = all(any(isinstance(r, dict) and k in r for r in recs) for k in REQUIRED)
    if n == 0 or not keys_seen:
        status = "schema_mismatch"
    elif valid == 0:
        status = "no_valid_records"
    elif not any(isinstance(r, dict) and isinstance(r.get("values"), dict) and "lat" in r["values"] for r in recs):
        status = "failed"
    else:
        status = "ok"
    return status, n, valid


def parse_ts(text: str):
    try:
        t = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def written_date(text: str):
    try:
        return dt.date.fromisoformat(text[:10]) if parse_ts(text) is not None or len(text) >= 10 else None
    except (TypeError, ValueError):
        return None


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def readings(file_key: str, content: bytes, recorded_at: dt.datetime) -> list[tuple]:
    """Rows an ok file contributes, as nine-tuples; none for any other status."""
    if verdict(content)[0] != "ok":
        return []
    out = []
    for r in records_of(content):
        if not is_valid(r):
            continue
        values = r["values"] if isinstance(r["values"], dict) else {}
        ts = r["timestamp"] if isinstance(r["timestamp"], str) else text(r["timestamp"])
        out.append(
            (
                file_key,
                text(r["measurement"]),
                text(r["source_id"]),
                parse_ts(ts),
                written_date(ts),
                number(values.get("lat")),
                number(values.get("lon")),
                number(values.get("speed_knots")),
                recorded_at,
            )
        )
    return out
