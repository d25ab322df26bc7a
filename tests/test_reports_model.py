"""Route-derived reports compared with brute-force versions over the model's routes."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from pyspark.sql import functions as F

from fleetstream.operators.watermark import with_event_time
from fleetstream.plans import reports
from fleetstream.plans.routed import routed_log

FOLDERS = {"odd": lambda: f"{data_root()}/odd", "sf0.001": lambda: data_dir("sf0.001")}




@pytest.fixture(scope="module", params=sorted(FOLDERS))
def case(request):
    d = FOLDERS[request.param]()
    raw = pq.read_table(f"{d}/telemetry_log.parquet").to_pylist()
    return d, raw, model.route(raw), request.param


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _same(got_df, expected_rows):
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=repr)
    assert got == exp


def _order(r):
    return (r["arrival_ms"], r["topic_partition"], r["log_offset"])


def test_route_metrics(spark, case):
    d, _, routed, _ = case
    c = Counter(r["route"] for r in routed)
    _same(reports.route_metrics(spark, d),
          [(len(routed), c["OK"], c["DUP"], c["LATE"], c["DLQ"])])
    per = defaultdict(Counter)
    for r in routed:
        per[r["topic_partition"]][r["route"]] += 1
    _same(reports.route_metrics_by_partition(spark, d),
          [(p, sum(v.values()), v["OK"], v["DUP"], v["LATE"], v["DLQ"]) for p, v in per.items()])


def test_vehicle_counts(spark, case):
    d, _, routed, _ = case
    per = defaultdict(Counter)
    for r in routed:
        if r["route"] != "DLQ":
            per[r["vehicle_id"]][r["route"]] += 1
    _same(reports.vehicle_counters(spark, d),
          [(v, c["OK"], c["DUP"], c["LATE"]) for v, c in per.items()])
    pairs = Counter(("unknown" if not r["decoded"] else r["vehicle_id"], r["route"]) for r in routed)
    _same(reports.vehicle_route_counts(spark, d), [(v, rt, n) for (v, rt), n in pairs.items()])
    reasons = Counter(r["reason"] for r in routed if r["route"] == "DLQ")
    _same(reports.dead_letter_reasons(spark, d), list(reasons.items()))


def test_stats_lines(spark, case):
    d, _, routed, _ = case
    counts = defaultdict(Counter)
    exp = []
    for r in routed:
        if r["route"] == "DLQ":
            continue
        c = counts[r["vehicle_id"]]
        c[r["route"]] += 1
        total = c["OK"] + c["DUP"] + c["LATE"]
        if r["route"] == "OK" and total % 100 == 0:
            exp.append((r["topic_partition"], r["log_offset"], r["vehicle_id"], c["OK"], c["DUP"],
                        c["LATE"], f"[STATS] vehicle={r['vehicle_id']} processed={c['OK']} "
                                   f"duplicates={c['DUP']} late={c['LATE']}"))
    _same(reports.vehicle_stats_lines(spark, d), exp)


def test_metric_series_and_watermark_lag(spark, case):
    d, _, routed, _ = case
    ks = [r["arrival_ms"] // 5000 for r in routed]
    exp, run = [], Counter()
    by_k = defaultdict(Counter)
    for r, k in zip(routed, ks):
        by_k[k][r["route"]] += 1
    for k in range(min(ks), max(ks) + 1):
        run.update(by_k.get(k, Counter()))
        exp.append((5000 * k + 5000, run["OK"], run["DUP"], run["LATE"], run["DLQ"]))
    _same(reports.metric_series(spark, d), exp)
    lag = defaultdict(list)
    for r in routed:
        if r["watermark"] is not None:
            lag[r["arrival_ms"] // 60000 * 60000].append(r["arrival_ms"] - r["watermark"])
    _same(reports.watermark_lag(spark, d),
          [(w, len(v), min(v), max(v), v[-1]) for w, v in lag.items()])


def _rank(values, num, den):
    values = sorted(values)
    return values[-(-len(values) * num // den) - 1]


def test_percentiles(spark, case):
    d, _, routed, _ = case
    groups = defaultdict(list)
    for r in routed:
        if r["route"] != "DLQ":
            groups[r["event_type"]].append(r)
    exp = []
    for t, rows in groups.items():
        ing = [r["ingest_time"] - r["event_time"] for r in rows]
        arr = [r["arrival_ms"] - r["event_time"] for r in rows]
        exp.append((t, len(rows), _rank(ing, 1, 2), _rank(ing, 95, 100), _rank(ing, 99, 100),
                    _rank(arr, 1, 2), _rank(arr, 95, 100), _rank(arr, 99, 100)))
    _same(reports.latency_summary(spark, d), exp)
    approx = {r.event_type: r for r in reports.latency_summary_approx(spark, d).collect()}
    for t, rows in groups.items():
        arr = sorted(r["arrival_ms"] - r["event_time"] for r in rows)
        n = len(arr)
        for q, col in ((0.5, "arrival_p50_ms"), (0.95, "arrival_p95_ms"), (0.99, "arrival_p99_ms")):
            target = math.ceil(q * n)
            v = getattr(approx[t], col)
            lo = arr.index(v) + 1
            hi = n - arr[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_quality_report(spark, case):
    d, _, routed, _ = case
    per = defaultdict(list)
    for r in routed:
        if r["route"] != "DLQ":
            per[r["vehicle_id"]].append(r)
    exp = []
    for v, rows in per.items():
        c = Counter(r["route"] for r in rows)
        delays = [r["arrival_ms"] - r["event_time"] for r in rows if r["route"] == "OK"]
        exp.append((v, len(rows), c["OK"], c["DUP"], c["LATE"], c["DUP"] / len(rows),
                    c["LATE"] / len(rows), _rank(delays, 1, 2) if delays else None))
    _same(reports.vehicle_quality_report(spark, d), exp)


def test_hourly_and_distinct(spark, case):
    d, _, routed, _ = case
    groups = defaultdict(list)
    for r in routed:
        if r["route"] == "OK":
            groups[(r["event_time"] // 3_600_000 * 3_600_000, r["event_type"])].append(r)
    _same(reports.hourly_event_counts(spark, d),
          [(h, t, len(v), len({r["vehicle_id"] for r in v})) for (h, t), v in groups.items()])
    hours = defaultdict(list)
    for r in routed:
        if r["route"] != "DLQ":
            hours[r["arrival_ms"] // 3_600_000 * 3_600_000].append((r["vehicle_id"], r["event_id"]))
    got = {r.hour_start_ms: r for r in reports.approx_distinct_events(spark, d).collect()}
    assert set(got) == set(hours)
    for h, v in hours.items():
        assert got[h].records == len(v)
        assert abs(got[h].approx_events - len(set(v))) <= 0.05 * len(set(v))


def test_sweeps(spark, case):
    d, raw, routed, _ = case
    exp = []
    for ttl in (60_000, 120_000, 300_000, 600_000, 1_800_000):
        rs = [r for r in model.route(raw, ttl_ms=ttl) if r["route"] != "DLQ"]
        dups = sum(1 for r in rs if r["is_duplicate"])
        exp.append((ttl, dups, len(rs) - dups))
    _same(reports.dedup_ttl_sweep(spark, d), exp)
    keep = [r for r in routed if r["route"] not in ("DLQ", "DUP")]
    exp = []
    for a in (0, 15_000, 30_000, 45_000, 60_000, 90_000, 120_000, 300_000):
        late = sum(1 for r in keep if r["watermark"] is not None and r["watermark"] > 0
                   and r["event_time"] < r["watermark"] - a)
        exp.append((a, late, len(keep) - late))
    _same(reports.lateness_threshold_sweep(spark, d), exp)


def test_dedup_state(spark, case):
    d, raw, routed, _ = case
    as_of = max(r["arrival_ms"] for r in raw)
    last = {}
    for r in routed:
        if r["route"] in ("OK", "LATE"):
            last[(r["vehicle_id"], r["event_id"])] = r["arrival_ms"]
    _same(reports.live_ids(spark, d),
          [(v, e, a, a + 300_000) for (v, e), a in last.items() if a + 300_000 > as_of])
    adm = defaultdict(list)
    for r in routed:
        if r["route"] in ("OK", "LATE"):
            adm[r["vehicle_id"]].append(r["arrival_ms"])
    exp = []
    for v, ts in adm.items():
        best = None
        for t in ts:
            live = sum(1 for a in ts if t - 300_000 < a <= t)
            if best is None or live > best[0] or (live == best[0] and t < best[1]):
                best = (live, t)
        exp.append((v, best[0], best[1]))
    _same(reports.dedup_state_size(spark, d), exp)


def test_row_level_reports(spark, case):
    d, _, routed, _ = case
    ok = [r for r in routed if r["route"] == "OK"]
    first = {}
    for r in ok:
        first.setdefault(r["event_id"], r)
    multi = defaultdict(set)
    for r in ok:
        multi[r["event_id"]].add(r["vehicle_id"])
    _same(reports.shared_event_ids(spark, d),
          [(e, len(v), sum(1 for r in ok if r["event_id"] == e), first[e]["vehicle_id"])
           for e, v in multi.items() if len(v) > 1])
    _same(reports.future_dated_events(spark, d),
          [(r["topic_partition"], r["log_offset"], r["vehicle_id"], r["event_id"], r["event_time"],
            r["arrival_ms"], r["event_time"] - r["arrival_ms"], r["route"])
           for r in routed if r["route"] != "DLQ" and r["event_time"] > r["arrival_ms"]])
    lines = [(r["topic_partition"], r["log_offset"], r["route"],
              f"[{r['route']}] {r['event_id'][:8]} vehicle={r['vehicle_id']} time={r['event_time']}")
             for r in routed if r["route"] != "DLQ"]
    _same(reports.audit_log_export(spark, d), lines)
    keys = defaultdict(Counter)
    for r in routed:
        k = None if r["record_key"] is None else r["record_key"].decode("utf-8", "replace")
        keys[k][r["route"] == "DLQ"] += 1
    exp = [(k, c[True] + c[False], c[True], c[True] / (c[True] + c[False]))
           for k, c in keys.items() if c[True]]
    got = reports.dead_letters_by_key(spark, d)
    _same(got.filter("key_text is null or key_text not like '%�%'"),
          [e for e in exp if e[0] is None or "�" not in e[0]])
    late = [(r["topic_partition"], r["log_offset"], r["watermark"] - r["event_time"])
            for r in routed if r["route"] == "LATE"]
    _same(reports.late_event_export(spark, d).select("topic_partition", "log_offset", "behind_ms"),
          late)
    assert all(x[2] > 45_000 for x in late)


def test_latest_state_and_store_rows(spark, case):
    d, _, routed, _ = case
    best = {}
    for r in routed:
        if r["route"] == "OK":
            k = (r["vehicle_id"], r["event_type"])
            if k not in best or (r["event_time"], _order(r)) > (best[k]["event_time"], _order(best[k])):
                best[k] = r
    got = {(r.vehicle_id, r.event_type): r for r in reports.vehicle_latest_state(spark, d).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        assert (got[k].event_id, got[k].event_time, got[k].arrival_ms) == (
            r["event_id"], r["event_time"], r["arrival_ms"])
        assert model.payload_equal(got[k].payload_json, json.dumps(r["payload"]))
    stored = {r["event_id"] for r in pq.read_table(f"{d}/stored_events.parquet").to_pylist()}
    first = {}
    for r in routed:
        if r["route"] == "OK" and r["event_id"] not in stored:
            first.setdefault(r["event_id"], r)
    got = {r.event_id: r for r in reports.insert_if_absent(spark, d).collect()}
    assert set(got) == set(first)
    for e, r in first.items():
        assert (got[e].vehicle_id, got[e].event_time) == (r["vehicle_id"], r["event_time"])


def test_other_watermarks(spark, case):
    d, raw, _, _ = case
    marks = model.epoch_watermarks(raw)
    exp = model.route_with(raw, lambda r: marks[r["arrival_ms"] // 3000])
    _same(reports.route_events_by_epoch(spark, d),
          [(r["topic_partition"], r["log_offset"], r["arrival_ms"] // 3000, r["watermark"],
            r["route"]) for r in exp])
    seen = model.partition_watermarks(raw)
    exp = model.route_with(raw, lambda r: seen[r["arrival_ms"] // 200])
    _same(reports.partition_watermarks(spark, d),
          [(r["topic_partition"], r["log_offset"], r["arrival_ms"], r["watermark"], r["route"])
           for r in exp])


UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def test_decoded_views(spark, case):
    d, _, routed, _ = case
    dec = [r for r in routed if r["decoded"]]
    _same(reports.non_uuid_event_ids(spark, d),
          [(r["topic_partition"], r["log_offset"], r["event_id"], r["vehicle_id"]) for r in dec
           if r["event_id"] is not None and not UUID.match(r["event_id"])])
    _same(reports.key_vehicle_mismatch(spark, d),
          [(r["topic_partition"], r["log_offset"],
            None if r["record_key"] is None else r["record_key"].decode("utf-8"), r["vehicle_id"])
           for r in dec if r["record_key"] is None or r["vehicle_id"] is None
           or r["record_key"] != r["vehicle_id"].encode()])
    got = {(r.topic_partition, r.log_offset): json.loads(r.event_json)
           for r in reports.event_json(spark, d).collect()}
    assert len(got) == len(dec)
    for r in dec:
        g = got[(r["topic_partition"], r["log_offset"])]
        assert set(g) == set(model.FIELDS)
        for f in model.FIELDS:
            if f == "payload":
                assert model._norm(g[f]) == model._norm(r[f])
            else:
                assert g[f] == r[f]
    profile = Counter((r["event_type"], r["schema_version"],
                       None if r["payload"] is None else tuple(sorted(set(r["payload"]))))
                      for r in dec)
    _same(reports.schema_version_profile(spark, d), [(*k, n) for k, n in profile.items()])


def test_copy_delay_profile(spark, case):
    d, _, routed, _ = case
    bounds = [0, 1_000, 10_000, 60_000, 120_000, 300_000, 600_000, 1_800_000, 3_600_000]
    groups = defaultdict(Counter)
    for r in routed:
        if r["route"] != "DLQ" and r["admitted_ms"] is not None:
            delay = r["arrival_ms"] - r["admitted_ms"]
            b = max(x for x in bounds if delay >= x)
            groups[b]["copies"] += 1
            groups[b]["dup" if r["is_duplicate"] else "re"] += 1
    _same(reports.copy_delay_profile(spark, d),
          [(b, c["copies"], c["dup"], c["re"]) for b, c in groups.items()])


def test_silence_gaps_and_late_share(spark, case):
    d, _, routed, _ = case
    ok = defaultdict(list)
    for r in routed:
        if r["route"] == "OK":
            ok[r["vehicle_id"]].append((r["event_time"], r["topic_partition"], r["log_offset"]))
    exp = []
    for v, rows in ok.items():
        rows.sort()
        for (a, _, _), (b, _, _) in zip(rows, rows[1:]):
            if b - a > 300_000:
                exp.append((v, a, b, b - a))
    _same(reports.vehicle_silence_gaps(spark, d), exp)
    per = defaultdict(Counter)
    for r in routed:
        k = (r["topic_partition"], r["arrival_ms"] // 3_600_000 * 3_600_000)
        per[k]["n"] += 1
        per[k]["late"] += r["route"] == "LATE"
    _same(reports.late_share_by_partition_hour(spark, d),
          [(p, h, c["n"], c["late"], c["late"] / c["n"]) for (p, h), c in per.items()])


def test_end_to_end_latency(spark, case):
    d, _, routed, _ = case
    writes = {w["write_id"]: w for w in pq.read_table(f"{d}/sink_writes.parquet").to_pylist()}
    done = [(w["started_ms"], w["finished_ms"]) for w in writes.values()
            if w["sink"] == "event_store" and w["status"] == "ok" and w["finished_ms"] is not None]
    groups = defaultdict(list)
    for r in routed:
        if r["route"] == "OK":
            later = [f for s, f in done if s >= r["arrival_ms"]]
            lat = (min(later) - r["event_time"]) if later else None
            groups[r["event_type"]].append((lat, r["topic_partition"], r["log_offset"]))
    exp = []
    for t, rows in groups.items():
        vis = sorted(x for x in rows if x[0] is not None)
        vals = [x[0] for x in vis]
        pick = (lambda num, den: vals[-(-len(vals) * num // den) - 1]) if vals else (lambda *_: None)
        exp.append((t, len(rows), len(vals), pick(1, 2), pick(95, 100), pick(99, 100),
                    max(vals) if vals else None))
    _same(reports.end_to_end_latency(spark, d), exp)


def _faults(d):
    return {(r["topic_partition"], r["log_offset"]): r["fault"] for r in pq.read_table(f"{d}/fault_log.parquet").to_pylist()}


def test_faults_against_routes(spark, case):
    d, _, routed, _ = case
    faults = _faults(d)
    routes = {(r["topic_partition"], r["log_offset"]): r["route"] for r in routed}
    pairs = Counter((faults.get(at), routes.get(at)) for at in faults.keys() | routes.keys())
    _same(reports.reconcile_faults(spark, d), [(*pair, n) for pair, n in pairs.items()])
    expected = []
    for fault, route in (("MALFORMED", "DLQ"), ("DUP", "DUP"), ("LATE", "LATE")):
        injected = [routes[at] for at, name in faults.items() if name == fault and at in routes]
        caught, all_routed = injected.count(route), sum(r == route for r in routes.values())
        expected.append((fault, route, len(injected), caught, caught / len(injected) if injected else None, all_routed, all_routed - caught))
    _same(reports.fault_recall(spark, d), expected)


def test_descriptions_and_schema_timeline(spark, case):
    d, _, routed, _ = case
    decoded = [r for r in routed if r["decoded"]]
    found = {(r.topic_partition, r.log_offset): r for r in reports.describe_events(spark, d).collect()}
    assert len(found) == len(decoded)
    groups = defaultdict(list)
    for r in decoded:
        row = found[r["topic_partition"], r["log_offset"]]
        shown = {name: "null" if r[name] is None else r[name] for name in ("event_id", "vehicle_id", "event_type", "schema_version")}
        assert row.head == (f"[{shown['event_id'][:8]}] vehicle={shown['vehicle_id']} type={shown['event_type']} "
                            f"version={shown['schema_version']} time={r['event_time']}")
        assert model.payload_equal(row.payload_json, json.dumps(r["payload"]))
        groups[r["event_type"], r["schema_version"]].append(r)
    _same(reports.schema_version_timeline(spark, d),
          [(*key, len(rows), len({r["vehicle_id"] for r in rows} - {None}), min(r["arrival_ms"] for r in rows), max(r["arrival_ms"] for r in rows))
           for key, rows in groups.items()])


def test_event_times_fit_sparks_own_windows(spark, case):
    d, _, routed, _ = case
    ok = with_event_time(routed_log(spark, d).filter("route = 'OK'"))
    hours = ok.groupBy(F.window("event_ts", "1 hour"), "event_type").count()
    _same(hours.select(F.unix_millis("window.start"), "event_type", "count"),
          [(*key, n) for key, n in Counter((r["event_time"] // 3_600_000 * 3_600_000, r["event_type"]) for r in routed if r["route"] == "OK").items()])
