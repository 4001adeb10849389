"""Routing replies to waiting requests, as a batch computation.

Per user key, events run in order of (ts, requests before replies, partition,
offset). A request becomes the key's pending request (replacing an older one);
a reply takes the pending request and clears it; a reply with nothing pending
is dropped. Hence a reply is matched exactly when the event just before it, in
its key's order, is a request — and that request is its match.

Finding "the event just before" is a lag. A plain window partitioned by key
would put a very busy key whole on one task, so events are first split into
time buckets: the lag runs within (key, bucket), and the first event of a
bucket takes the last event of the key's previous non-empty bucket, looked up
in a per-(key, bucket) summary that is small (bounded by keys × buckets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST, REPLY = 0, 1
EVENT_COLUMNS = ["key", "ts", "kind", "partition", "offset", "value"]


def routing_events(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Union of keyed requests (kind 0) and replies (kind 1), null keys dropped.

    Re-delivered copies may stay in: routing drops them itself, and they
    cannot change which request is pending last.
    """
    req = requests.where(F.col("key").isNotNull()).select(
        "key", "ts", F.lit(REQUEST).alias("kind"), "partition", "offset", "value"
    )
    rep = replies.where(F.col("key").isNotNull()).select(
        "key", "ts", F.lit(REPLY).alias("kind"), "partition", "offset", "value"
    )
    return req.unionByName(rep)


def _order_struct() -> F.Column:
    return F.struct("ts", "kind", "partition", "offset")


def with_predecessor(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``prev`` (struct kind, partition, offset) — the key's previous event, null for its first."""
    bucket = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / (bucket_seconds * 1_000_000))
    # Re-delivered copies are identical rows: a distinct drops them, on the map
    # side first, before the events are shuffled by (key, bucket).
    ev = events.withColumn("bucket", bucket).distinct()
    order = ["ts", "kind", "partition", "offset"]
    w = Window.partitionBy("key", "bucket").orderBy(*order)
    event = F.struct("kind", "partition", "offset")
    ev = ev.withColumn("_lag", F.lag(event).over(w)).withColumn("_next", F.lead(F.lit(1)).over(w))
    # The last event of every non-empty (key, bucket), read off the same sorted pass:
    # per key at most the number of buckets, so this side stays small.
    last = ev.where(F.col("_next").isNull()).select("key", "bucket", event.alias("_last"))
    prev_bucket = last.select(
        "key", "bucket", F.lag("_last").over(Window.partitionBy("key").orderBy("bucket")).alias("_carry")
    )
    joined = ev.join(prev_bucket, ["key", "bucket"], "left")
    return joined.withColumn("prev", F.coalesce("_lag", "_carry")).drop("_lag", "_next", "_carry", "bucket")


def route_replies(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Matched replies: (key, request_partition, request_offset, reply_partition, reply_offset, value)."""
    ev = with_predecessor(events, bucket_seconds)
    matched = ev.where((F.col("kind") == REPLY) & (F.col("prev.kind") == REQUEST))
    return matched.select(
        "key",
        F.col("prev.partition").alias("request_partition"),
        F.col("prev.offset").alias("request_offset"),
        F.col("partition").alias("reply_partition"),
        F.col("offset").alias("reply_offset"),
        "value",
    )


def pending_requests(events: DataFrame) -> DataFrame:
    """Per key, its last event when that is a request: the request still waiting.

    A grouped max_by, pre-aggregated per task, so a busy key costs no more
    than one row per task in the shuffle.
    """
    last = events.groupBy("key").agg(
        F.max_by(F.struct("kind", "partition", "offset", "ts"), _order_struct()).alias("e")
    )
    return last.where(F.col("e.kind") == REQUEST).select(
        "key", F.col("e.partition").alias("partition"), F.col("e.offset").alias("offset"), F.col("e.ts").alias("ts")
    )
