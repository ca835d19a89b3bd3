"""The warehouse catalog: per-input isolation, reads by name, bucketed writes."""

import os

from starmart.plans import blocks
from starmart.sources.warehouse import Warehouse


def test_inputs_get_separate_warehouses(spark, scratch_dir):
    a = Warehouse.for_source(spark, os.path.join(scratch_dir, "in_a"))
    b = Warehouse.for_source(spark, os.path.join(scratch_dir, "in_b"))
    assert a.root != b.root and a.dwh != b.dwh and a.staging != b.staging
    again = Warehouse.for_source(spark, os.path.join(scratch_dir, "in_a") + "/")
    assert again.root == a.root and again.dwh == a.dwh


def test_reads_by_qualified_and_bare_name(spark, scratch_dir):
    wh = Warehouse(spark, root=os.path.join(scratch_dir, "w"), staging="wn_s", dwh="wn_d")
    wh.reset()
    wh.insert(spark.createDataFrame([("SO1", "T", "AR1", 2000, 1.5)], "a string, b string, c string, d int, e double"),
              "songs", columns=["song_id", "title", "artist_id", "year", "duration"])
    assert blocks.read_table(spark, "songs", wh.dwh).count() == 1
    current = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentDatabase(wh.dwh)
        assert blocks.read_table(spark, "songs").first().title == "T"
    finally:
        spark.catalog.setCurrentDatabase(current)
    assert wh.read_if_exists("never_written") is None
