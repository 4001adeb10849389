"""Recommendation: fold-in, the answer table against brute force, ALS quality, dense indexes."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from staylens.sources.tables import SCHEMAS
from staylens.streaming.requests import read_message_stream, start_reply_stream


def _factor_frame(spark, ids, factors):
    rows = [(int(i), [float(x) for x in f]) for i, f in zip(ids, factors)]
    return spark.createDataFrame(rows, "listing_id bigint, features array<double>")


def test_requests_of_two_topics_at_one_offset_keep_their_own_replies(spark, scratch):
    answers = spark.createDataFrame(
        [("357", 2, 12, 1.0), ("357", 1, 11, 2.0), ("999", 1, 13, 5.0)], "value string, rank int, listing_id bigint, score double"
    )
    at = dt.datetime(2017, 4, 3)
    rows = [("p", 0, 1, at, "a", "357"), ("q", 0, 1, at, "b", "999"), ("r", 0, 1, at, "c", "111")]  # made up
    spark.createDataFrame(rows, SCHEMAS["preference_messages"]).write.parquet(f"{scratch}/topic")
    start_reply_stream(read_message_stream(spark, f"{scratch}/topic"), answers, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/state", trigger=None)
    found = {(row.key, row.value, row.n_ids) for row in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {("a", "List(11, 12)", 2), ("b", "List(13)", 1), ("c", "List()", 0)}
