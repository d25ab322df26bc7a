"""The distributed ordered scan against a sequential running aggregate."""

from __future__ import annotations

import random

import pytest

from fleetstream.operators.scan import Scan, ordered_scan


def _expected(rows):
    state, out = {}, {}
    for seg, t, v in sorted(rows, key=lambda r: r[1]):
        before, total = state.get(seg, (None, 0))
        upto = before if v is None else (v if before is None else max(before, v))
        total += v or 0
        out[(seg, t)] = (before, total, upto)
        state[seg] = (upto, total)
    return out


@pytest.mark.parametrize("ranges", [None, 3, 16])
def test_segmented_scan(spark, ranges):
    rng = random.Random(11)
    # One hot segment with most rows, a few small ones and a null segment.
    rows = [(rng.choice(["hot"] * 30 + ["a", "b", None]), i, rng.choice([None] + list(range(50))))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "seg string, t long, v long")
    got = ordered_scan(df, ["t"], [Scan("before", "v", "max_before"), Scan("total", "v", "sum_upto"),
                                   Scan("upto", "v", "max_upto")],
                       segment_cols=["seg"], num_ranges=ranges).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    assert {(r.seg, r.t): (r.before, r.total, r.upto) for r in got} == expected


def test_global_scan(spark):
    rng = random.Random(5)
    rows = [(None, i, rng.choice([None, rng.randrange(10_000)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "seg string, t long, v long").drop("seg")
    got = {r.t: r.before for r in ordered_scan(df, ["t"], [Scan("before", "v", "max_before")],
                                               num_ranges=7).collect()}
    exp = {t: b for (_, t), (b, _, _) in _expected(rows).items()}
    assert got == exp
