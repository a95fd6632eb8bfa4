"""The library's folder reaches the Python workers of the shared session."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session", autouse=True)
def library_on_workers(spark):
    paths = spark.sparkContext.environment.get("PYTHONPATH", os.environ.get("PYTHONPATH", ""))
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, paths]))


@pytest.fixture()
def docs(spark):
    """Builds a document table from texts, with extra columns whose names clash with results."""
    def build(texts, ids=None, **columns):
        names = ["doc_id", "text", "source", "kept", "fp", "length", *columns]
        rows = [(k if ids is None else ids[k], t, None, "x", "y", -1, *[v[k] for v in columns.values()])
                for k, t in enumerate(texts)]
        kinds = "doc_id bigint, text string, source string, kept string, fp string, length int"
        frame = spark.createDataFrame(rows, kinds + "".join(f", {c} string" for c in columns))
        return frame.toDF(*names)
    return build
