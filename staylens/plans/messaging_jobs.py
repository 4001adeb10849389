"""Message jobs: reply decoding, cards, routing, and the request-topic streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import messages as MSG
from staylens.operators import routing as RT
from staylens.plans.catalogue_jobs import CATALOGUE_SQL, CATALOGUE_WITH_SENTIMENT_SQL, load_catalogue, sentiment_catalogue_merge
from staylens.plans.common import Workspace, write_and_read
from staylens.plans.sql_common import ROUTING_EVENTS, with_ctes
from staylens.plans.recommend_jobs import prepared_recommender
from staylens.sources.storage import exists
from staylens.sources.tables import read_table, table_path
from staylens.streaming import requests as STREAM
from staylens.streaming.routing import start_routing


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "preference_messages")
    replies = read_table(spark, data_dir, "reply_messages")
    return RT.routing_events(requests, replies)


def _read_batches(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).select(*columns)


def run_cards(replies: DataFrame, catalogue: DataFrame, ws: Workspace, name: str, more: tuple[str, ...] = ()) -> DataFrame:
    """Store the cards of ``replies`` as result ``name`` and export one JSON array per reply."""
    ranked = MSG.decode_replies(MSG.distinct_messages(replies))
    cards = write_and_read(MSG.reply_cards(ranked, catalogue, more), ws.path("results", name))
    MSG.cards_json(cards).write.mode("overwrite").json(ws.path("exports", name))
    return cards


# ---------------------------------------------------------------- query entry points
def reply_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked listing ids of each distinct reply message."""
    return MSG.decode_replies(MSG.distinct_messages(read_table(spark, data_dir, "reply_messages")))


def recommendation_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displayable cards for each reply's listings, exported as one JSON array per reply."""
    ws = Workspace(spark, data_dir)
    catalogue = load_catalogue(read_table(spark, data_dir, "listings"), ws.path("tables", "catalogue"))
    return run_cards(read_table(spark, data_dir, "reply_messages"), catalogue, ws, "cards")


def listing_sentiment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that also show the listing's share of positive reviews, from the catalogue that holds both."""
    catalogue = sentiment_catalogue_merge(spark, data_dir)
    replies = read_table(spark, data_dir, "reply_messages")
    return run_cards(replies, catalogue, Workspace(spark, data_dir), "sentiment_cards", ("positive_pct",))


def response_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies matched to the request pending for their key.

    Per key, in order of ts, requests before replies, then partition and
    offset: a request replaces the pending one, a reply takes it, a reply
    with nothing pending is dropped.
    """
    return RT.route_replies(_events(spark, data_dir))


def response_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies matched to waiting requests as both topics are read as streams; requests wait up to thirty days."""
    ws = Workspace(spark, data_dir)
    out = ws.path("streams", "routing", "replies")
    requests, replies = (
        STREAM.read_message_stream(spark, table_path(data_dir, name)) for name in ("preference_messages", "reply_messages")
    )
    start_routing(requests, replies, out, ws.path("streams", "routing", "checkpoint"), timeout_ms=30 * 24 * 3600 * 1000)
    schema = (
        "key string, request_partition int, request_offset bigint, reply_partition int, reply_offset bigint, value string"
    )
    columns = ["key", "request_partition", "request_offset", "reply_partition", "reply_offset", "value"]
    return _read_batches(spark, out, schema, columns)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still waiting for a reply after all replies are routed."""
    return RT.pending_requests(_events(spark, data_dir))


def request_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request topic read as a stream, each message once."""
    ws = Workspace(spark, data_dir)
    out = ws.path("streams", "dedup", "messages")
    stream = STREAM.read_message_stream(spark, table_path(data_dir, "preference_messages"))
    STREAM.start_dedup(stream, out, ws.path("streams", "dedup", "checkpoint"), trigger=None)
    return spark.read.parquet(out).select(*STREAM.MESSAGE_COLUMNS)


def request_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request marked valid or quarantined with a reason, as a stream."""
    ws = Workspace(spark, data_dir)
    out = ws.path("streams", "quarantine", "messages")
    stream = STREAM.read_message_stream(spark, table_path(data_dir, "preference_messages"))
    STREAM.start_quarantine(
        stream, out, ws.path("streams", "quarantine", "rejected"), ws.path("streams", "quarantine", "checkpoint"),
        trigger=None,
    )
    schema = "partition int, offset bigint, ts timestamp, key string, value string, reason string"
    return _read_batches(spark, out, schema, ["partition", "offset", "ts", "key", "value", "reason"])


def recommendation_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to the request topic, answered as a stream from a model fitted beforehand."""
    ws = Workspace(spark, data_dir)
    answers = prepared_recommender(spark, data_dir, ws)
    out = ws.path("streams", "replies", "messages")
    stream = STREAM.read_message_stream(spark, table_path(data_dir, "preference_messages"))
    STREAM.start_reply_stream(
        stream, answers, out, ws.path("streams", "replies", "rejected"), ws.path("streams", "replies", "checkpoint"),
        trigger=None,
    )
    schema = "partition int, offset bigint, key string, value string, n_ids int"
    return _read_batches(spark, out, schema, ["partition", "offset", "key", "value", "n_ids"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
_DISTINCT_REPLIES = """
distinct_replies AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM reply_messages),
reply_lists AS (
  SELECT "partition", "offset", key, regexp_extract_all(value, '-?[0-9]+') AS ids FROM distinct_replies
  WHERE regexp_matches(value, '^\\s*List\\(\\s*(-?[0-9]+\\s*(,\\s*-?[0-9]+\\s*)*)?\\)\\s*$')
     OR regexp_matches(value, '^\\s*\\[\\s*(-?[0-9]+\\s*(,\\s*-?[0-9]+\\s*)*)?\\]\\s*$')
),
decoded AS (
  SELECT "partition", "offset", key, CAST(generate_subscripts(ids, 1) AS INTEGER) AS rank,
         CAST(unnest(ids) AS BIGINT) AS listing_id
  FROM reply_lists
)"""

REPLY_DECODING_SQL = with_ctes(_DISTINCT_REPLIES) + 'SELECT "partition", "offset", key, rank, listing_id FROM decoded'

RECOMMENDATION_CARDS_SQL = with_ctes(_DISTINCT_REPLIES) + """,
catalogue AS (""" + CATALOGUE_SQL + """)
SELECT d."partition", d."offset", d.key, d.rank, d.listing_id, c.name, c.thumbnail_url, c.listing_url
FROM decoded d JOIN catalogue c USING (listing_id)
WHERE c.name IS NOT NULL AND length(c.name) > 0 AND c.listing_url IS NOT NULL AND length(c.listing_url) > 0
  AND length(c.thumbnail_url) > 5"""

SENTIMENT_CARDS_SQL = f"""
WITH cards AS ({RECOMMENDATION_CARDS_SQL}),
scored AS ({CATALOGUE_WITH_SENTIMENT_SQL})
SELECT c.*, s.positive_pct FROM cards c JOIN scored s ON s.listing_id = c.listing_id"""

_ORDERED_EVENTS = with_ctes(ROUTING_EVENTS) + """,
ordered AS (
  SELECT *,
    lag(kind) OVER w AS prev_kind, lag("partition") OVER w AS prev_partition, lag("offset") OVER w AS prev_offset,
    row_number() OVER (PARTITION BY key ORDER BY ts DESC, kind DESC, "partition" DESC, "offset" DESC) AS from_end
  FROM routing_events
  WINDOW w AS (PARTITION BY key ORDER BY ts, kind, "partition", "offset")
)
"""

ROUTED_REPLIES_SQL = _ORDERED_EVENTS + """
SELECT key, prev_partition AS request_partition, prev_offset AS request_offset,
       "partition" AS reply_partition, "offset" AS reply_offset, value
FROM ordered WHERE kind = 1 AND prev_kind = 0"""

PENDING_REQUESTS_SQL = _ORDERED_EVENTS + """
SELECT key, "partition", "offset", ts FROM ordered WHERE from_end = 1 AND kind = 0"""

DEDUPLICATED_REQUESTS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", ts, key, value
FROM preference_messages"""

QUARANTINED_REQUESTS_SQL = """
SELECT "partition", "offset", ts, key, value,
       CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
            WHEN NOT regexp_matches(value, '^[1-9]{3}$') THEN 'bad_value' END AS reason
FROM (""" + DEDUPLICATED_REQUESTS_SQL + ")"
