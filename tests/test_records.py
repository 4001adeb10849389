"""Raw comma-separated files: what is loaded, what is rejected, and that text comes back unchanged."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from staylens.plans.common import Workspace
from staylens.plans.dump_jobs import run_calendar_load, run_rating_load
from staylens.sources import records as REC
from staylens.sources.text import read_labelled_text

HEADER = "listing_id,date,available,price"


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_calendar_files(spark, scratch):
    files = os.path.join(scratch, "calendar")
    write(f"{files}/city=Montréal", "a.csv", "\n".join([
        HEADER, '1,2017-01-02,"t","$1,250.00"', '1,2017-01-02,"t","$1,250.00"', '2,2017-01-02," f ",', '3,2017-01-03,"","a ""b""\n\\c,"',
        '4,,"t",', '5,2017-01-02,,', '6,2017-13-02,"t",', 'x,2017-01-02,"t",', '7,2017-01-02', '8,2017-01-02,"t","1",9',
    ]))
    write(f"{files}/city=2017", "b.csv", f'1,2017-01-02,"t",\n{HEADER}\n')
    write(f"{files}/city=2017", "c.csv", "")
    ws = Workspace(spark, scratch, root=f"{scratch}/ws")
    day = dt.date(2017, 1, 2)
    found = run_calendar_load(files, ws, f"{scratch}/loaded").collect()
    assert {tuple(row) for row in found} == {
        (1, day, "t", "$1,250.00", "Montréal"), (2, day, " f ", None, "Montréal"),
        (3, dt.date(2017, 1, 3), "", 'a "b"\n\\c,', "Montréal"), (1, day, "t", None, "2017"),
    }
    assert len(found) == 4
    rejects = spark.read.parquet(ws.path("rejects", "calendar_files")).select("reason").collect()
    assert sorted(row.reason for row in rejects) == ["available", "date", *["unreadable"] * 4]


def test_rating_files(spark, scratch):
    big = 2**62 + 1
    write(f"{scratch}/ratings", "a.csv", f"{big},1,7.0,80\n{big},1,7.0,80\n2,3,10,0\n2,1,11,5\n2,1,,5\n2,1,5,-1\n2,1,NaN,1\n,1,5,1\n2,1\n2,1,5,x\n")
    write(f"{scratch}/names", "a.csv", '1,"Loft, ""A""\n☀ "\n4,"unused"\n')
    ws = Workspace(spark, scratch, root=f"{scratch}/ws")
    found = run_rating_load(f"{scratch}/ratings", f"{scratch}/names", ws, f"{scratch}/loaded").collect()
    name = 'Loft, "A"\n☀ '
    assert sorted(tuple(row) for row in found) == [(2, 3, 10.0, 0, None), *[(big, 1, 7.0, 80, name)] * 2]
    rejects = spark.read.parquet(ws.path("rejects", "rating_files")).select("reason").collect()
    assert sorted(row.reason for row in rejects) == ["id", "price", "rating", "rating", "rating", "unreadable", "unreadable"]


def counted(spark, monkeypatch, reader: str):
    """An accumulator of how many records ``reader`` has parsed."""
    parsed, read = spark.sparkContext.accumulator(0), getattr(REC, reader)

    def noted(reason):
        parsed.add(1)
        return reason

    note = F.udf(noted, "string").asNondeterministic()
    monkeypatch.setattr(REC, reader, lambda *args: read(*args).withColumn("reason", note("reason")))
    return parsed


def test_calendar_files_are_parsed_once(spark, scratch, monkeypatch):
    write(f"{scratch}/calendar/city=Oslo", "a.csv", f'{HEADER}\n1,2017-01-02,"t",\n1,2017-01-02,"t",\n,,,\n,,,\n2,,"t","$1"\n')
    parsed = counted(spark, monkeypatch, "calendar_records")
    ws = Workspace(spark, scratch, root=f"{scratch}/ws")
    found = run_calendar_load(f"{scratch}/calendar", ws, f"{scratch}/loaded").collect()
    assert [tuple(row) for row in found] == [(1, dt.date(2017, 1, 2), "t", None, "Oslo")]
    assert spark.read.parquet(ws.path("rejects", "calendar_files")).count() == 3  # rejected copies stay separate
    assert parsed.value == 5


def test_rating_files_are_parsed_once(spark, scratch, monkeypatch):
    write(f"{scratch}/ratings", "a.csv", "1,1,7.0,80\n1,1,7.0,80\n,,,\n2,1,,5\n")
    write(f"{scratch}/names", "a.csv", "")
    parsed = counted(spark, monkeypatch, "rating_records")
    ws = Workspace(spark, scratch, root=f"{scratch}/ws")
    found = run_rating_load(f"{scratch}/ratings", f"{scratch}/names", ws, f"{scratch}/loaded").collect()
    assert [tuple(row) for row in found] == [(1, 1, 7.0, 80, None)] * 2
    assert spark.read.parquet(ws.path("rejects", "rating_files")).count() == 2
    assert parsed.value == 4


def test_ids_of_training_lines_do_not_depend_on_the_files(spark, scratch):
    lines = ["1\tgood\tstay", "0\tbad", "1\tgood\tstay", "x\t", "no tab"]
    write(f"{scratch}/one", "a.txt", "\n".join(lines))
    for i, line in enumerate(reversed(lines)):
        write(f"{scratch}/many", f"{i}.txt", line + "\n")
    one, many = (sorted(map(tuple, read_labelled_text(spark, f"{scratch}/{name}").collect())) for name in ("one", "many"))
    assert one == many and len({doc_id for doc_id, _, _ in one}) == 5
    assert sorted((str(label), str(text)) for _, label, text in one) == [("0", "bad"), ("1", "good\tstay"), ("1", "good\tstay"), ("None", ""), ("None", "None")]
