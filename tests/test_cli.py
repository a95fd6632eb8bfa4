"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import duckdb

ROOT = Path(__file__).resolve().parents[1]


def test_cli_writes_job_result(data_root, scratch_dir):
    out = f"{scratch_dir}/kpis"
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    subprocess.run([sys.executable, "-m", "caskline", "executive_kpis", str(data_root / "sf0.001"),
                    out, "--master", "local[2]", "--checkpoint-dir", f"{scratch_dir}/ck"],
                   check=True, env=env, capture_output=True, timeout=600)
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{out}/*.parquet')").fetchall()
    assert len(rows) == 1 and rows[0][0] is not None


def test_cli_rejects_unknown_jobs(data_root, scratch_dir):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    done = subprocess.run([sys.executable, "-m", "caskline", "no_such_job", str(data_root), "x"],
                          env=env, capture_output=True, timeout=120)
    assert done.returncode != 0 and b"unknown job" in done.stderr
