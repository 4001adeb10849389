"""Streams equal their batch form, survive restarts without duplicates, and route like the batch job."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from staylens.operators import messages as MSG
from staylens.operators import routing as RT
from staylens.sources.tables import SCHEMAS
from staylens.streaming import requests as STREAM
from staylens.streaming.routing import start_event_routing, start_routing
from tests.conftest import data_dir

T0 = dt.datetime(2017, 4, 3)


def _write_parts(spark, rows, folder, n_files):
    """Write message rows as several files, in arrival order, into ``folder``."""
    schema = SCHEMAS["preference_messages"]
    size = max(1, len(rows) // n_files + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(folder)


def _messages():
    # Made-up request messages: re-deliveries, a late copy and bad values.
    rows = []
    for off in range(40):
        value = ["357", "35", None, "999", "3a7"][off % 5]
        key = None if off % 11 == 0 else f"u{off % 6}@mail.example"
        rows.append(("preferences", off % 2, off, T0 + dt.timedelta(minutes=off), key, value))
    rows.append(rows[3])
    rows.append(rows[10])
    late = ("preferences", 1, 99, T0 + dt.timedelta(minutes=5), "u1@mail.example", "123")
    rows.append(late)
    rows.append(late)
    return rows


def test_dedup_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = _messages()
    _write_parts(spark, rows[:30], src, 2)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    STREAM.start_dedup(STREAM.read_message_stream(spark, src), out, ckpt)
    _write_parts(spark, rows[30:], src, 2)
    STREAM.start_dedup(STREAM.read_message_stream(spark, src), out, ckpt)  # restart on the same checkpoint
    STREAM.start_dedup(STREAM.read_message_stream(spark, src), out, ckpt)
    got = spark.read.parquet(out)
    expected = MSG.distinct_messages(spark.createDataFrame(rows, SCHEMAS["preference_messages"]))
    assert got.count() == expected.count() == 41
    assert got.select("partition", "offset").distinct().count() == 41
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_quarantine_stream_marks_every_message_once(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = _messages()
    _write_parts(spark, rows, src, 3)
    out, bad, ckpt = (os.path.join(scratch, x) for x in ("out", "bad", "ckpt"))
    STREAM.start_quarantine(STREAM.read_message_stream(spark, src, max_per_trigger=1), out, bad, ckpt)
    STREAM.start_quarantine(STREAM.read_message_stream(spark, src, max_per_trigger=1), out, bad, ckpt)
    assert len([n for n in os.listdir(out) if n.startswith("batch_id=")]) >= 3
    got = spark.read.parquet(out)
    assert got.count() == 41
    reasons = {r["reason"] for r in got.select("reason").distinct().collect()}
    assert reasons == {None, "null_key", "null_value", "bad_value"}
    assert spark.read.parquet(bad).count() == got.where(F.col("reason").isNotNull()).count()


def test_routing_stream_equals_batch_for_ordered_input(spark, scratch):
    preference = spark.read.parquet(os.path.join(data_dir("sf0.001"), "preference_messages.parquet"))
    replies = spark.read.parquet(os.path.join(data_dir("sf0.001"), "reply_messages.parquet"))
    events = RT.routing_events(MSG.distinct_messages(preference), MSG.distinct_messages(replies))
    batch = RT.route_replies(events)
    src = os.path.join(scratch, "events")
    days = sorted(r[0] for r in events.select(F.to_date("ts")).distinct().collect())
    for day in days:  # one file per day, written in time order
        events.where(F.to_date("ts") == F.lit(day)).coalesce(1).write.mode("append").parquet(src)
    schema = "key string, ts timestamp, kind int, partition int, offset bigint, value string"
    out, ckpt = os.path.join(scratch, "routed"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    start_event_routing(stream, out, ckpt, timeout_ms=30 * 24 * 3600 * 1000)
    got = spark.read.parquet(out)
    assert got.select("batch_id").distinct().count() > 1
    got = got.drop("batch_id")
    assert got.count() == batch.count() > 0
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_two_topic_routing_stream_equals_batch(spark, scratch):
    d = data_dir("sf0.001")
    requests = spark.read.parquet(os.path.join(d, "preference_messages.parquet"))
    replies = spark.read.parquet(os.path.join(d, "reply_messages.parquet"))
    batch = RT.route_replies(RT.routing_events(requests, replies))
    days = sorted(r[0] for r in requests.union(replies).select(F.to_date("ts")).distinct().collect())
    folders = {}
    for name, df in (("req", requests), ("rep", replies)):
        folders[name] = os.path.join(scratch, name)
        for day in days:  # one file per day and topic, written in time order
            df.where(F.to_date("ts") == F.lit(day)).coalesce(1).write.mode("append").parquet(folders[name])
    streams = [
        STREAM.read_message_stream(spark, folders[n], max_per_trigger=1).withColumn("ts", F.col("ts"))
        for n in ("req", "rep")
    ]
    out = os.path.join(scratch, "routed")
    start_routing(streams[0], streams[1], out, os.path.join(scratch, "ckpt"),
                  timeout_ms=30 * 24 * 3600 * 1000)
    got = spark.read.parquet(out).drop("batch_id")
    assert got.count() == batch.count() > 0
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_requests_wait_across_batches_until_answered_or_given_up(spark, scratch):
    # Made-up events: (key, minute, kind, offset), one list per file and micro-batch.
    batches = [
        [("a", 0, RT.REQUEST, 1), ("b", 0, RT.REQUEST, 2)],
        [("c", 1, RT.REPLY, 3)],
        [("a", 2, RT.REPLY, 4), ("a", 3, RT.REPLY, 5)],
        [("c", 500, RT.REQUEST, 6)],
        [("b", 501, RT.REPLY, 7), ("c", 502, RT.REPLY, 8)],
    ]
    schema = "key string, ts timestamp, kind int, partition int, offset bigint, value string"
    src, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    for batch in batches:
        rows = [(k, T0 + dt.timedelta(minutes=m), kind, 0, offset, "v") for k, m, kind, offset in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        # Each start continues from the checkpoint of the one before.
        stream = spark.readStream.schema(schema).parquet(src)
        start_event_routing(stream, out, os.path.join(scratch, "ckpt"))
    found = {(r.key, r.request_offset, r.reply_offset) for r in spark.read.parquet(out).collect()}
    assert found == {("a", 1, 4), ("c", 6, 8)}


def test_a_reply_hours_behind_the_newest_message_finds_its_request(spark, scratch):
    # Made-up messages: (topic, offset, minute, key). In the second run u1's reply and both of u3's messages come five hours late.
    runs = [
        [("req", 1, 0, "u1"), ("req", 2, 600, "u2"), ("rep", 1, 601, "u2")],
        [("rep", 2, 300, "u1"), ("req", 3, 299, "u3"), ("rep", 3, 301, "u3"), ("rep", 1, 601, "u2")],
    ]
    out = os.path.join(scratch, "routed")
    for run in runs:
        for name in ("req", "rep"):
            rows = [(t, 0, offset, T0 + dt.timedelta(minutes=m), key, "v") for t, offset, m, key in run if t == name]
            _write_parts(spark, rows, os.path.join(scratch, name), 1)
        streams = [STREAM.read_message_stream(spark, os.path.join(scratch, name)) for name in ("req", "rep")]
        start_routing(*streams, out, os.path.join(scratch, "ckpt"),
                      timeout_ms=30 * 24 * 3600 * 1000)
    found = sorted((r.key, r.request_offset, r.reply_offset) for r in spark.read.parquet(out).collect())
    assert found == [("u1", 1, 2), ("u2", 2, 1), ("u3", 3, 3)]


def test_a_message_dated_far_ahead_harms_no_other_key(spark, scratch):
    # Made-up events: u2's clock is wrong; u1's reply comes one minute after its request, in the next run.
    schema = "key string, ts timestamp, kind int, partition int, offset bigint, value string"
    src, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    runs = [
        [("u1", T0, RT.REQUEST, 0, 1, "v"), ("u2", dt.datetime(2290, 1, 1), RT.REQUEST, 0, 2, "v")],
        [("u1", T0 + dt.timedelta(minutes=1), RT.REPLY, 0, 3, "w"), ("u1", T0, RT.REQUEST, 0, 1, "v"), (None, T0, RT.REPLY, 0, 4, "w")],
        [("u1", T0 + dt.timedelta(minutes=2), RT.REPLY, 0, 5, "w")],
    ]
    for run in runs:
        spark.createDataFrame(run, schema).coalesce(1).write.mode("append").parquet(src)
        start_event_routing(spark.readStream.schema(schema).parquet(src), out, os.path.join(scratch, "ckpt"))
    assert [tuple(r)[:6] for r in spark.read.parquet(out).collect()] == [("u1", 0, 1, 0, 3, "w")]


def test_ranges_of_offsets_equal_a_set():
    rng = np.random.default_rng(1)
    for _ in range(300):
        bounds, seen = np.array([], dtype=np.int64), set()
        for _ in range(6):
            new = np.array(sorted(set(rng.integers(0, 40, rng.integers(1, 12)).tolist()) - seen), dtype=np.int64)
            rng.shuffle(new)
            bounds = STREAM.with_offsets(bounds, new)
            seen |= set(new.tolist())
            assert [i for s, e in zip(bounds[::2], bounds[1::2]) for i in range(s, e)] == sorted(seen)
            assert (bounds[1:] > bounds[:-1]).all()


def test_messages_without_ids_pass_and_days_late_ones_come_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    far = STREAM.OFFSETS_PER_BLOCK * 3
    # Made-up messages, the second run holds copies and one that is nine days late.
    runs = [
        [("t", 0, far, T0, "k", "1"), ("t", 0, 5, T0, None, None), ("t", 1, 5, T0, "k", "2"), ("t", 0, None, T0, "k", "3")],
        [("t", 0, far, T0, "k", "1"), ("t", 0, 4, T0 - dt.timedelta(days=9), "k", "4"), ("t", 0, 5, T0, None, None), ("t", 0, None, T0, "k", "3")],
    ]
    for run in runs:
        _write_parts(spark, run, src, 1)
        STREAM.start_dedup(STREAM.read_message_stream(spark, src), out, ckpt)
    found = sorted((r.partition, -1 if r.offset is None else r.offset, r.ts, r.value or "") for r in spark.read.parquet(out).collect())
    assert found == [(0, -1, T0, "3"), (0, -1, T0, "3"), (0, 4, T0 - dt.timedelta(days=9), "4"), (0, 5, T0, ""), (0, far, T0, "1"), (1, 5, T0, "2")]
