"""Stored tables get whole lines with as few shuffles as the work needs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import raw_lines
from caskline import jobs
from caskline.operators import incremental
from caskline.sources import landing
from caskline.streaming import jobs as streaming
from compare import assert_same_rows, spark_rows


@pytest.fixture()
def shuffles(monkeypatch):
    """Shuffles in the plans of all written tables that hold whole lines."""
    found, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if len(self._df.columns) >= 20:
            found.append(len(re.findall(r"(?<!Broadcast)Exchange ", self._df._jdf.queryExecution().executedPlan().toString())))
        return write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return found


# Of the first two tables stored. Those of a fact include the grouping of the two alias lists.
@pytest.mark.parametrize("job, most", [
    ("land_raw_lines", 1), ("stream_land_lines", 1), ("stream_daily_revenue", 1), ("refetch_months", 1), ("monthly_close", 1),
    ("refresh_marts", 3), ("repair_fact", 3), ("incremental_fact_refresh", 3), ("restandardize_fact", 3), ("full_refresh_build", 1)])
def test_first_load_shuffles_whole_lines_once(spark, data_root, shuffles, job, most):
    getattr(jobs, job)(spark, str(data_root / "sf0.001"))
    assert sum(shuffles[:2]) <= most


def test_restart_and_compaction_shuffle_whole_lines_once(spark, scratch_dir, shuffles):
    lines = raw_lines(spark, [{"date": f"2025-0{1 + k % 3}-01"} for k in range(9)])
    landing.land_months(spark, lines, f"{scratch_dir}/months", f"{scratch_dir}/progress")
    assert sum(shuffles) == 1
    for _ in range(2):
        landing.append_load(lines, f"{scratch_dir}/loads")
    shuffles.clear()
    landing.compact_loads(spark, f"{scratch_dir}/loads")
    assert sum(shuffles) == 1


def test_appended_loads_are_not_shuffled(spark, scratch_dir, shuffles):
    landing.append_load(raw_lines(spark, [{"date": f"2025-0{1 + k % 3}-01"} for k in range(9)]), scratch_dir)
    assert shuffles == [0]
    assert len(spark.read.parquet(scratch_dir).inputFiles()) == 3


@pytest.fixture()
def one_file(spark, scratch_dir, monkeypatch):
    """Lines stored in one file that is several times larger than a split may be."""
    monkeypatch.setattr(incremental, "SPLIT_BYTES", 5000, raising=False)
    raw_lines(spark, [{"invoice_line_no": f"n{k}"} for k in range(3000)]).coalesce(1).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    return f"{scratch_dir}/invoice_lines.parquet"


@pytest.mark.parametrize("by_month", [True, False])
def test_landing_reads_large_files_in_parts(spark, one_file, scratch_dir, monkeypatch, by_month):
    splits, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if re.search(r"(?<!Broadcast)Exchange ", self._df._jdf.queryExecution().executedPlan().toString()):
            splits.append(spark.read.parquet(one_file).rdd.getNumPartitions())
        return write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    lines, before = spark.read.parquet(one_file), spark.conf.get("spark.sql.files.maxPartitionBytes")
    if by_month:
        landing.land_months(spark, lines, f"{scratch_dir}/landed", f"{scratch_dir}/progress")
    else:
        landing.land_batch(spark, lines, f"{scratch_dir}/landed")
    assert splits and min(splits) > 1
    assert landing.read_landed(spark, f"{scratch_dir}/landed").count() == 3000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_streams_read_large_files_in_parts(spark, one_file, scratch_dir, monkeypatch):
    splits, land = [], streaming.land_batch

    def land_batch(spark, batch, target):
        splits.append(batch.rdd.getNumPartitions())
        land(spark, batch, target)
    monkeypatch.setattr(streaming, "land_batch", land_batch)
    assert jobs.stream_land_lines(spark, scratch_dir).count() == 3000
    assert min(splits) > 1


@pytest.mark.parametrize("broadcast", [True, False])
def test_newest_version_wins_wherever_versions_lie(spark, monkeypatch, broadcast):
    monkeypatch.setattr(incremental, "CROWDED", 5)
    monkeypatch.setattr(incremental, "DEALT_ROWS", 20)
    monkeypatch.setattr(incremental, "fits_broadcast", lambda _: broadcast)
    # Made-up lines: most have two versions in one month, some move, one is landed 30 times, some lack an id or a month.
    rows = [{"invoice_line_no": f"n{k % 60}", "date": f"2025-0{1 + k % 3}-01", "load_id": f"{k:03d}"} for k in range(120)]
    rows += [{"invoice_line_no": f"n{k}", "date": "2025-04-01", "load_id": "500"} for k in range(0, 60, 7)]
    rows += [{"invoice_line_no": "often", "load_id": f"{k:03d}"} for k in range(30)]
    rows += [{"invoice_line_no": None, "date": d, "load_id": load} for d, load in (("n/a", "1"), ("2025-n/a", "2"), (None, "3"))]
    lines = raw_lines(spark, rows)
    dealt = incremental.newest_by_partition(landing.with_month_folders(lines), "invoice_line_no", landing.PARTITIONS,
                                            landing.newest_first())
    assert_same_rows(spark_rows(dealt), spark_rows(landing.landed_rows(lines)))
    april = incremental.newest_by_partition(landing.with_month_folders(lines), "invoice_line_no", landing.PARTITIONS,
                                            landing.newest_first(), only=dealt.where(F.col("month") == 4).limit(1).collect())
    assert april.count() == 9
