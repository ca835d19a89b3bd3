"""Erasing listeners, replacing deliveries, and reports written under a given header."""

import datetime as dt
import os

import edge_rows
from starmart.schemas import FACT_COLUMNS
from starmart.sources import csv_export
from starmart.sources.warehouse import Warehouse
from pyspark.sql import functions as F

TABLES = ["staging_events", "songplays", "users", "time"]


def _wh(spark, scratch_dir, name):
    wh = Warehouse(spark, root=os.path.join(scratch_dir, name), staging=f"{name}_s", dwh=f"{name}_d")
    wh.reset()
    return wh


def _rows(wh, table):
    df = wh.read(table)
    return sorted((tuple(r) for r in df.select([c for c in df.columns if c != "songplay_id"]).collect()), key=repr)


def _ids(wh):
    return {tuple(r[c] for c in FACT_COLUMNS): r.songplay_id for r in wh.read("songplays").collect()}


def test_report_records_keep_their_exact_text(spark, scratch_dir):
    rows = [("b\nc", 2), (' "q", ', 3), (None, 0), ("plain ", 1)]
    report = spark.createDataFrame(rows, "city string, n long").repartition(3)
    path = os.path.join(scratch_dir, "report.csv")
    for _ in range(2):
        csv_export.write_report(report, path, ["a,b", "n", ""], [-F.col("n")])
    records = [r.record for r in csv_export.read_records(spark, path).collect()]
    assert records == ['"a,b",n,', '" ""q"", ",3', '"b\nc",2', "plain ,1", ",0"]
    csv_export.write_report(spark.createDataFrame([(None,)], "n long"), path, ["n"], [])
    assert [r.record for r in csv_export.read_records(spark, path).collect()] == ["n", ""]
