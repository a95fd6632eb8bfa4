"""Compacted tables hold the newest versions in few files, also after a stop."""

from __future__ import annotations

import pytest

from builders import raw_lines
from caskline.operators import compaction
from caskline.sources import landing
from compare import assert_same_rows, spark_rows


def loads(spark):
    """Three made-up loads: line b is corrected, c moves to March, and February is left without a line."""
    line = lambda n, day, load: {"invoice_line_no": n, "date": day, "load_id": f"170000000{load}.000000"}
    return [raw_lines(spark, rows) for rows in (
        [line("a", "2025-01-01", 0), line("b", "2025-01-02", 0), line("c", "2025-02-01", 0), line("x", "n/a", 0)],
        [line("b", "2025-01-02", 1), line("d", "2025-01-05", 1), line("d", "2025-01-05", 1)],
        [line("c", "2025-03-01", 2)])]


def test_compaction_keeps_newest_versions_and_runs_once(spark, scratch_dir):
    batches = loads(spark)
    for batch in batches:
        landing.append_load(batch, scratch_dir)
    report = sorted(map(tuple, landing.compact_loads(spark, scratch_dir).collect()), key=str)
    assert report == [(2025, 1, 5, 3, 2, 1), (2025, 2, 1, 0, 1, 0), (2025, 3, 1, 1, 1, 1), (None, None, 1, 1, 1, 1)]
    everything = batches[0].union(batches[1]).union(batches[2])
    assert_same_rows(spark_rows(landing.read_landed(spark, scratch_dir)), spark_rows(landing.landed_rows(everything)))
    files = spark.read.parquet(scratch_dir).inputFiles()
    assert {r["files_before"] for r in landing.compact_loads(spark, scratch_dir).collect()} == {1}
    assert sorted(spark.read.parquet(scratch_dir).inputFiles()) == sorted(files)


def test_a_stop_while_replacing_loses_no_line(spark, scratch_dir, monkeypatch):
    batches = loads(spark)
    for batch in batches:
        landing.append_load(batch, scratch_dir)
    right = spark_rows(landing.landed_rows(batches[0].union(batches[1]).union(batches[2])))
    put = compaction._put_in_place

    def stop(spark, path, schema, parts, *_):
        # The worst moment: January's old files are gone, its new ones not there yet.
        compaction.clear_partitions(spark, path, schema, parts, spark.sql("SELECT 2025 AS year, 1 AS month").collect())
        raise KeyboardInterrupt
    monkeypatch.setattr(compaction, "_put_in_place", stop)
    with pytest.raises(KeyboardInterrupt):
        landing.compact_loads(spark, scratch_dir)
    monkeypatch.setattr(compaction, "_put_in_place", put)
    landing.compact_loads(spark, scratch_dir)
    assert_same_rows(spark_rows(landing.read_landed(spark, scratch_dir)), right)


def test_large_months_are_sorted_in_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(compaction, "DEALT_ROWS", 5)
    lines = raw_lines(spark, [{"invoice_line_no": f"n{k}", "date": "2025-01-01"} for k in range(60)])
    for _ in range(2):
        landing.append_load(lines, scratch_dir)
    assert [tuple(r) for r in landing.compact_loads(spark, scratch_dir).collect()] == [(2025, 1, 120, 60, 2, 1)]
    assert len(spark.read.parquet(f"{scratch_dir}/_compaction/00000001/rows").inputFiles()) > 1
