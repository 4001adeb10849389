"""Reply routing with one very busy key spread over many time buckets, against a sequential simulation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from staylens.operators import routing as RT

T0 = dt.datetime(2017, 4, 3)


def _simulate(events):
    """Sequential routing: newest request pending per key, first reply consumes it."""
    pending, matched = {}, []
    for key, ts, kind, part, off, value in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3], e[4])):
        if kind == RT.REQUEST:
            pending[key] = (part, off, ts)
        elif key in pending:
            p, o, _ = pending.pop(key)
            matched.append((key, p, o, part, off, value))
    return sorted(matched), {k: v for k, v in pending.items()}


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_busy_key_routes_like_sequential_simulation(spark, bucket_seconds):
    rnd = random.Random(5)
    events = []
    offsets = {0: 0, 1: 0}
    for _ in range(1500):
        # Made-up traffic: a third of all events come from one client key.
        key = "busy@probe.example" if rnd.random() < 0.34 else f"user{rnd.randint(0, 40)}@mail.example"
        kind = rnd.choice([RT.REQUEST, RT.REQUEST, RT.REPLY])
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        offsets[kind] += 1
        events.append((key, ts, kind, rnd.randint(0, 3), offsets[kind], f"v{offsets[kind]}"))
    events += events[:50]  # re-delivered copies
    df = spark.createDataFrame(events, "key string, ts timestamp, kind int, partition int, offset bigint, value string")
    expected_matches, expected_pending = _simulate(set(events))
    got = sorted(tuple(r) for r in RT.route_replies(df, bucket_seconds=bucket_seconds).collect())
    assert got == expected_matches
    pending = {r["key"]: (r["partition"], r["offset"], r["ts"]) for r in RT.pending_requests(df).collect()}
    assert pending == expected_pending
