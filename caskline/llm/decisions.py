"""Applying per-document decisions to a document table.

Decisions are narrow tables keyed by ``doc_id``.  The few columns needed are
joined back to the documents, whose texts move only when the decisions are too
many to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize

BROADCAST_IDS = 1_000_000


def _small(ids: DataFrame) -> bool:
    return ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS


def keep_documents(docs: DataFrame, decisions: DataFrame, keep: Column) -> DataFrame:
    """The rows of ``docs`` whose decision is not against them, with the columns of ``docs``.

    Rows that share a ``doc_id`` go or stay together; a row with a NULL ``doc_id`` always stays.
    """
    out = materialize(decisions.where(~keep).select("doc_id").distinct())
    return docs.join(F.broadcast(out) if _small(out) else out, "doc_id", "left_anti")


def repeat_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as ``copies`` of its ``doc_id`` says; once without a decision.

    Where rows share a ``doc_id``, their copies are dealt out evenly, the average rounded.
    """
    other = materialize(decisions.groupBy("doc_id").agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
                        .where(F.col("_copies") != 1))
    joined = docs.join(F.broadcast(other) if _small(other) else other, "doc_id", "left")
    repeated = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
