"""A plain-Python, one-record-at-a-time model of decoding and routing.

Used only by the tests: it reads rows in arrival order and applies the
rules directly, so the distributed operators can be compared with it.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

_FAIL = object()


class _Obj(dict):
    """A decoded JSON object that remembers whether a name was repeated."""

    repeated = False


def _pairs(pairs):
    obj = _Obj(pairs)
    obj.repeated = len(obj) != len(pairs)
    return obj


def _no_constant(name):
    raise ValueError(name)


def _has_repeats(value) -> bool:
    if isinstance(value, _Obj):
        return value.repeated or any(_has_repeats(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_repeats(v) for v in value)
    return False


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    if isinstance(value, str):
        return value
    return _FAIL


def _epoch(value):
    if value is None:
        return 0
    if isinstance(value, bool):
        return _FAIL
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if math.isfinite(value) else _FAIL
    if isinstance(value, str):
        try:
            d = Decimal(value.strip())
        except InvalidOperation:
            return _FAIL
        if not d.is_finite():
            return _FAIL
        return int(d)
    return _FAIL


FIELDS = ["event_id", "vehicle_id", "event_time", "ingest_time", "schema_version",
          "event_type", "payload"]


def decode(value: bytes | None) -> dict | None:
    """The decoded envelope, or None when the value does not decode."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=_pairs,
                                  parse_constant=_no_constant).raw_decode(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in ("event_id", "vehicle_id", "schema_version", "event_type"):
        v = _text(obj.get(name))
        if v is _FAIL:
            return None
        out[name] = v
    for name in ("event_time", "ingest_time"):
        v = _epoch(obj.get(name))
        if v is _FAIL:
            return None
        out[name] = v
    payload = obj.get("payload")
    if payload is not None and not isinstance(payload, dict):
        return None
    if _has_repeats(payload):
        return None
    out["payload"] = payload
    return out


def reason(env: dict | None) -> str | None:
    if env is None:
        return "malformed"
    if env["event_id"] is None:
        return "missing_event_id"
    if env["vehicle_id"] is None:
        return "missing_vehicle_id"
    if env["event_type"] is None:
        return "missing_event_type"
    if env["event_type"] == "PARSE_ERROR":
        return "parse_error_type"
    return None


def distinct_positions(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic_partition"], r["log_offset"]), r)
    return sorted(seen.values(),
                  key=lambda r: (r["arrival_ms"], r["topic_partition"], r["log_offset"]))


def route(rows: list[dict], ttl_ms=300_000, lag_ms=30_001, late_ms=45_000) -> list[dict]:
    """Route raw rows (dicts of the raw log's columns) one at a time."""
    out = []
    seen_max = None
    admitted: dict[tuple, int] = {}
    for r in distinct_positions(rows):
        env = decode(r["record_value"])
        why = reason(env)
        wm = None if seen_max is None else seen_max - lag_ms
        rec = dict(r, decoded=env is not None, reason=why, watermark=wm,
                   **{f: (env or {}).get(f) for f in FIELDS})
        if why is not None:
            rec["route"] = "DLQ"
            rec["is_duplicate"] = None
            rec["admitted_ms"] = None
        else:
            key = (env["vehicle_id"], env["event_id"])
            a = admitted.get(key)
            rec["admitted_ms"] = a
            dup = a is not None and r["arrival_ms"] < a + ttl_ms
            rec["is_duplicate"] = dup
            if not dup:
                admitted[key] = r["arrival_ms"]
            late = wm is not None and wm > 0 and env["event_time"] < wm - late_ms
            rec["route"] = "DUP" if dup else ("LATE" if late else "OK")
            et = env["event_time"]
            seen_max = et if seen_max is None else max(seen_max, et)
        out.append(rec)
    return out


def payload_equal(a: str | None, b: str | None) -> bool:
    """Compare two JSON texts as values (numbers by value)."""
    if a is None or b is None:
        return a is b
    return _norm(json.loads(a)) == _norm(json.loads(b))


def _norm(v):
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    return float(v)


def route_with(rows: list[dict], watermark_of, ttl_ms=300_000, late_ms=45_000) -> list[dict]:
    """Route with a caller-supplied watermark per record (dedup as in ``route``)."""
    base = route(rows, ttl_ms=ttl_ms)
    for rec in base:
        if rec["route"] in ("DLQ", "DUP"):
            rec["watermark"] = watermark_of(rec)
            continue
        wm = watermark_of(rec)
        rec["watermark"] = wm
        late = wm is not None and wm > 0 and rec["event_time"] < wm - late_ms
        rec["route"] = "LATE" if late else "OK"
    return base


def epoch_watermarks(rows: list[dict], epoch_ms=3000, lag_ms=30_001):
    """Per epoch: greatest non-DLQ event time of earlier epochs minus the lag."""
    routed = route(rows)
    best: dict[int, int] = {}
    for r in routed:
        if r["reason"] is None:
            e = r["arrival_ms"] // epoch_ms
            best[e] = max(best.get(e, r["event_time"]), r["event_time"])
    marks, running = {}, None
    for e in sorted({r["arrival_ms"] // epoch_ms for r in routed}):
        marks[e] = None if running is None else running - lag_ms
        if e in best:
            running = best[e] if running is None else max(running, best[e])
    return marks


def partition_watermarks(rows: list[dict], tick_ms=200, idle_ms=10_000, lag_ms=30_001):
    """Per tick: the watermark a record of that tick sees, tick by tick."""
    routed = route(rows)
    by_tick: dict[int, list[dict]] = {}
    for r in routed:
        by_tick.setdefault(r["arrival_ms"] // tick_ms, []).append(r)
    ticks = sorted(by_tick)
    mark: dict[int, int] = {}
    last: dict[int, int] = {}
    seen: dict[int, int | None] = {}
    w = None
    t = ticks[0]
    while t <= ticks[-1]:
        seen[t] = w
        for r in by_tick.get(t, []):
            p = r["topic_partition"]
            last[p] = max(last.get(p, r["arrival_ms"]), r["arrival_ms"])
            if r["reason"] is None:
                mark[p] = max(mark.get(p, r["event_time"]), r["event_time"])
        start = 200 * t + 200 - idle_ms
        active = [mark[p] for p in mark if last[p] >= start]
        if active:
            cand = min(active) - lag_ms
            w = cand if w is None else max(w, cand)
        t += 1
    return seen
