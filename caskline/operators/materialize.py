"""Cutting lineage and reading scalars.

Intermediates that feed several branches of a plan (staged lines shared by
the fact and the store history, a month range, a dataset-wide mean) are
written once as a Parquet table under the shared folder named by
``spark.checkpoint.dir`` and read back, so the expensive upstream plan runs
once and a lost executor never forces a rerun from raw lines.  Parquet keeps
the copy columnar and compressed, which matters when the intermediate is the
size of the raw data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from caskline.session import checkpoint_dir


_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes the copies that ``materialize`` stored inside the block when the block ends.

    For work whose result is written before the block ends, such as a merge or a micro-batch.
    """
    outer, made = _copies.get(), []
    _copies.set(made)
    try:
        yield
    finally:
        _copies.set(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet table in the checkpoint folder and return the stored copy.

    Without a configured folder the rows are persisted instead, which keeps
    the lineage for recomputation after a lost executor.
    """
    spark = df.sparkSession
    try:
        base = checkpoint_dir(spark)
    except RuntimeError:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    path = f"{base}/caskline-work/stored-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if _copies.get() is not None:
        _copies.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of ``df`` brought to the driver (a single number or date)."""
    return df.agg(expr.alias("v")).first()["v"]
