"""Structured Streaming jobs over the request topic.

The topic is read with a fixed schema, either from a message broker (Kafka
format) or from files landing in a folder. Every job de-duplicates on
(topic, partition, offset). The state holds ranges of the offsets seen, so it
stays small although no message is ever too late to be accepted.

Outputs are written per micro-batch into ``batch_id=<n>`` folders with
overwrite, so a batch replayed after a failure replaces its own output instead
of adding duplicates; the checkpoint makes a restart continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.operators import messages as MSG
from staylens.operators import recommend as REC
from staylens.sources.storage import join
from staylens.sources.tables import SCHEMAS

# Offsets whose ranges are kept together. Blocks spread a partition's messages over tasks.
OFFSETS_PER_BLOCK = 65_536
MICRO_BATCH = "4 seconds"
MESSAGE_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]


def read_message_stream(
    spark: SparkSession,
    path_or_servers: str,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of (topic, partition, offset, ts, key, value).

    ``fmt='kafka'`` subscribes to ``topic`` on the broker list
    ``path_or_servers`` starting from the latest offsets; any file format reads
    new files of that folder with the fixed message schema.
    ``max_per_trigger`` caps each micro-batch (messages from a broker, files
    from a folder), so a backlog is worked off in bounded batches.
    """
    opts = dict(options or {})
    if max_per_trigger is not None:
        opts["maxOffsetsPerTrigger" if fmt == "kafka" else "maxFilesPerTrigger"] = str(max_per_trigger)
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", path_or_servers)
            .option("subscribe", topic)
            .option("startingOffsets", opts.pop("startingOffsets", "latest"))
            .options(**opts)
            .load()
        )
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").alias("ts"),
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        )
    return (
        spark.readStream.schema(SCHEMAS["preference_messages"]).options(**opts).format(fmt)
        .load(_as_glob(path_or_servers))
    )


def _as_glob(path: str) -> str:
    """Write a path as a one-match glob, so a single file (not only a folder) can be streamed."""
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/{name[:-1]}[{name[-1]}]"


def with_offsets(bounds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ranges of whole numbers as [start, end, start, end, ...], ends exclusive, after ``offsets`` outside them have joined."""
    starts, ends = np.concatenate((bounds[::2], offsets)), np.concatenate((bounds[1::2], offsets + 1))
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1]
    return np.column_stack((starts[np.append(True, apart)], ends[np.append(apart, True)])).ravel()


def each_once(stream: DataFrame) -> DataFrame:
    """Each message once, however late it comes.

    For every block of offsets of a topic partition, Spark keeps the ranges of offsets
    seen: one range once the block has no gap. Messages without topic, partition or
    offset pass as they come.
    """
    blocks = stream.withColumns({"ts": F.unix_micros("ts"), "block": F.floor(F.col("offset") / OFFSETS_PER_BLOCK)})

    def unseen(block: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bounds = np.array(state.get[0] if state.exists else [], dtype=np.int64)
        for frame in frames:
            if not any(map(pd.isna, block)):
                frame = frame.drop_duplicates("offset")
                frame = frame[np.searchsorted(bounds, frame.offset, side="right") % 2 == 0]
                bounds = with_offsets(bounds, frame.offset.to_numpy(np.int64)) if len(frame) else bounds
            yield frame
        state.update((bounds.tolist(),))

    once = blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        unseen, blocks.schema, "bounds array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return once.drop("block").withColumn("ts", F.timestamp_micros("ts"))


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def _run(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    if trigger is None:
        query.awaitTermination()
    return query


def start_dedup(stream: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """De-duplicate the topic into a Parquet folder (exactly once through the file sink log).

    ``trigger=None`` processes what is available and stops; otherwise it is a
    processing-time interval such as '4 seconds'.
    """
    writer = (
        each_once(stream).select(*MESSAGE_COLUMNS)
        .writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(_trigger(writer, trigger).start(), trigger)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str | None) -> StreamingQuery:
    """Give every micro-batch and its number to ``handler``, which may read the batch more than once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, trigger).start(), trigger)


def start_quarantine(stream: DataFrame, out_path: str, quarantine_path: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Mark every distinct message valid (reason null) or quarantined, and sink both.

    All marked messages go to ``out_path``; quarantined ones also to ``quarantine_path``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = MSG.mark_requests(batch).select("partition", "offset", "ts", "key", "value", "reason")
        marked.write.mode("overwrite").parquet(join(out_path, f"batch_id={batch_id}"))
        marked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            join(quarantine_path, f"batch_id={batch_id}")
        )

    return start_batches(each_once(stream), handle, checkpoint, trigger)


def start_reply_stream(stream: DataFrame, answers: DataFrame, replies_path: str, quarantine_path: str,
                       checkpoint: str, trigger: str | None = MICRO_BATCH,
                       publish: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Answer each valid request with one reply 'List(id, …)' under the request's key.

    ``answers`` is the stored answer table of a model fitted before the stream
    starts (at most 729 · 10 rows, broadcast to every batch), so a micro-batch
    only validates, looks up and writes. Invalid requests go to the quarantine
    sink. ``publish`` may also send each batch's replies to a broker.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = MSG.mark_requests(batch)
        valid = marked.where(F.col("reason").isNull()).select("partition", "offset", "key", "value")
        out = REC.answered(valid, answers)
        out.write.mode("overwrite").parquet(join(replies_path, f"batch_id={batch_id}"))
        marked.where(F.col("reason").isNotNull()).select("partition", "offset", "ts", "key", "value", "reason") \
            .write.mode("overwrite").parquet(join(quarantine_path, f"batch_id={batch_id}"))
        if publish is not None:
            publish(out)

    return start_batches(each_once(stream), handle, checkpoint, trigger)


def publish_messages(df: DataFrame, servers: str, topic: str) -> None:
    """Send (key, value) rows to a broker topic (batch write, used per micro-batch)."""
    df.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()
