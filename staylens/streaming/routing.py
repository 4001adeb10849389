"""Routing replies to waiting requests, as a stream.

Spark keeps one small record per user key: its newest event. A micro-batch reads and
writes only the records of the keys that it holds, and each record expires on a timer of
its own. The timers follow the time of arrival, not the messages' own dates: a message
dated far into the future makes nobody else's request expire.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.operators.routing import REPLY, REQUEST, routing_events
from staylens.sources.storage import join
from staylens.streaming.requests import start_batches

SIX_HOURS_MS = 6 * 3600 * 1000
# How far the clocks of machines that take over from each other may differ.
CLOCK_DIFFERENCE = "1 hour"
ORDER = ["micros", "kind", "partition", "offset"]
MATCHED = "key string, request_partition int, request_offset bigint, reply_partition int, reply_offset bigint, value string"
MATCHED_COLUMNS = [column.split()[0] for column in MATCHED.split(", ")]


def match_replies(events: DataFrame, timeout_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Matched replies of a stream of routing events (key, ts, kind, partition, offset, value).

    Per key, events run in order of ts, requests before replies, partition and offset. A
    reply matches if the event before it is a request at most ``timeout_ms`` older. An event
    that is not newer than what its key has already seen is dropped: it was delivered
    again, or its turn has passed. Events without key or ts are dropped too.

    One key's events of a micro-batch meet in one task, so cap the micro-batches of a busy
    topic (``max_per_trigger``).
    """

    def match(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Most keys have a few events, for which plain tuples are many times faster than frames.
        values, arrived = {}, 0
        for frame in frames:
            arrived = max(arrived, int(frame["arrived"].max()))
            for event, value in zip(zip(*(frame[part].tolist() for part in ORDER)), frame["value"].tolist()):
                values.setdefault(event, value)
        events = sorted(values)
        if state.exists:
            seen = tuple(state.get)
            events = [seen, *events[bisect_right(events, seen):]]
        state.update(events[-1])
        state.setTimeoutTimestamp(arrived + timeout_ms)
        matched = [
            (key[0], *request[2:], *reply[2:], values[reply]) for request, reply in pairwise(events)
            if request[1] == REQUEST and reply[1] == REPLY and reply[0] - request[0] <= timeout_ms * 1000
        ]
        if matched:
            yield pd.DataFrame(matched, columns=MATCHED_COLUMNS)

    keyed = events.where("key is not null and ts is not null").withColumn("arrival", F.current_timestamp())
    keyed = keyed.withWatermark("arrival", CLOCK_DIFFERENCE).select(
        "key", F.unix_micros("ts").alias("micros"), "kind", "partition", "offset", "value",
        "arrival", F.unix_millis("arrival").alias("arrived"),
    )
    newest = "micros bigint, kind int, partition int, offset bigint"
    return keyed.groupBy("key").applyInPandasWithState(match, MATCHED, newest, "append", GroupStateTimeout.EventTimeTimeout)


def start_event_routing(events: DataFrame, out_path: str, checkpoint: str,
                        trigger: str | None = None, timeout_ms: int = SIX_HOURS_MS) -> StreamingQuery:
    """Write the matched replies of a stream of routing events to ``out_path``, one folder per batch.

    ``trigger=None`` processes what is available and stops; otherwise it is a
    processing-time interval.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join(out_path, f"batch_id={batch_id}"))

    return start_batches(match_replies(events, timeout_ms), handle, checkpoint, trigger)


def start_routing(requests: DataFrame, replies: DataFrame, out_path: str, checkpoint: str,
                  trigger: str | None = None, timeout_ms: int = SIX_HOURS_MS) -> StreamingQuery:
    """Route a reply stream to a request stream (both topic-shaped)."""
    return start_event_routing(routing_events(requests, replies), out_path, checkpoint, trigger, timeout_ms)
