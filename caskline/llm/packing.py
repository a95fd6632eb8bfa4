"""Packing documents into fixed-length training sequences by length patterns.

Only the histogram of piece lengths decides how pieces go together, and it has
at most ``capacity`` entries.  Patterns of one to three lengths that fill a
sequence, or nearly, are enumerated from it; non-negative least squares finds
how often to repeat each pattern so that together they use up the histogram;
the counts are rounded down, and what is left over is packed best-fit from the
longest length on, again by the histogram.

The plan is a table of slots per length.  Pieces of one length are numbered in
parallel and look up the slot of their number, so no task handles all pieces of
a common length, and any number of documents share one small plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.llm.token_ids import word_ids
from caskline.operators.materialize import materialize

FIT_STEPS = 400
GAP_SHARES = (0.5, 0.4, 0.3, 0.22, 0.15, 0.1, 0.06, 0.03)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 text: str = "text", with_ids: bool = True) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)``: whole texts as ids, closed by ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``ids_crc32`` is their checksum; without
    ``with_ids`` only the checksum leaves the tokenizing tasks.  A document longer than ``capacity`` is
    cut into pieces of that length; only its first piece may be shorter.  NULL and empty texts are
    one piece with just the end id.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):     # bounds the ids held at once
                rows = []
                for doc_id, body in zip(batch["doc_id"][at:at + 256], batch["text"][at:at + 256]):
                    ids = encoder.encode(body) + end
                    total = len(ids) // 4
                    first = total % capacity or capacity
                    bounds = [0, *range(min(first, total), total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        part = ids[4 * a:4 * b]
                        rows.append((doc_id, k, a, b - a, crc32(part), *([part] if with_ids else [])))
                yield pd.DataFrame(rows, columns=kinds.names)

    read = docs.select("doc_id", F.col(text).alias("text"))
    kinds = T.StructType([
        read.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
        + ([T.StructField("ids", T.BinaryType())] if with_ids else []))
    return read.mapInPandas(cut, kinds)


def _patterns(lengths: np.ndarray, capacity: int, slack: int) -> np.ndarray:
    """Rows of up to three positions in ``lengths`` (-1: none) whose sum is within ``slack`` of capacity."""
    fits = np.full(capacity + 1, -1)         # the longest length that still fits a gap
    fits[lengths] = np.arange(len(lengths))
    fits = np.maximum.accumulate(fits)
    one = np.arange(len(lengths))
    singles = np.stack([one, np.full_like(one, -1), np.full_like(one, -1)], axis=1)
    second = fits[capacity - lengths]
    pairs = np.stack([one, second, np.full_like(one, -1)], axis=1)
    # A third length for each first one and several ways to split the gap beside it; all triples
    # would make the plan grow with the square of the capacity.
    triples = []
    for share in GAP_SHARES:
        middle = fits[((capacity - lengths) * share).astype(np.int64)]
        gap = np.where(middle >= 0, capacity - lengths - lengths[middle], 0)
        triples.append(np.stack([one, middle, fits[gap]], axis=1)[middle >= 0])
    every = np.concatenate([singles, pairs, *triples])
    filled = np.where(every >= 0, lengths[every], 0).sum(axis=1)
    return np.unique(np.sort(every[filled >= capacity - slack], axis=1), axis=0)


def _repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often each pattern repeats so that all of them give the histogram.

    Multiplicative updates keep every count non-negative and need only sums over the patterns.
    """
    used = patterns + 1                                       # 0 stands for no piece
    goal = np.append(0.0, histogram)
    counts = np.full(len(patterns), histogram.sum() / max(len(patterns), 1) / 2)
    wanted = goal[used].sum(axis=1)
    for _ in range(FIT_STEPS):
        given = np.bincount(used.ravel(), np.repeat(counts, 3), minlength=len(goal))
        given[0] = 0.0
        counts *= wanted / np.maximum(given[used].sum(axis=1), 1e-12)
    return counts


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots ``(length, first, pieces, each, sequence, offset)`` for all pieces of a length histogram.

    Pieces number ``first`` to ``first + pieces - 1`` of a length go ``each`` to a sequence, from
    sequence number ``sequence`` on, the first of them at ``offset``.
    """
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    taken = np.zeros_like(left)
    slots: list[tuple[int, int, int, int, int, int]] = []
    sequence = 0

    def repeat(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for k, each in sorted(pattern.items(), reverse=True):
            slots.append((int(lengths[k]), int(taken[k]), each * times, each, sequence, offset))
            taken[k] += each * times
            left[k] -= each * times
            offset += each * int(lengths[k])
        sequence += times

    if len(lengths):
        patterns = _patterns(lengths, capacity, slack=max(1, capacity // 256))
        counts = np.floor(_repeat_counts(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        for k in np.argsort(-counts, kind="stable")[:int((counts > 0).sum())]:
            pattern: dict[int, int] = {}
            for position in patterns[k].tolist():
                if position >= 0:
                    pattern[position] = pattern.get(position, 0) + 1
            times = min(int(counts[k]), *(int(left[p]) // each for p, each in pattern.items()))
            if times > 0:
                repeat(pattern, times)
    while left.any():                         # residuals: longest first, each gap filled as well as possible
        pattern, gap = {}, capacity
        while True:
            fitting = np.flatnonzero((lengths <= gap) & (left > 0))
            fitting = [k for k in fitting[::-1] if left[k] > pattern.get(int(k), 0)][:1]
            if not fitting:
                break
            k = int(fitting[0])
            pattern[k] = pattern.get(k, 0) + 1
            gap -= int(lengths[k])
        repeat(pattern, min(int(left[k]) // each for k, each in pattern.items()))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is from 1 to ``capacity``.

    Every row is placed once, rows that repeat a document included.  Sequences have no gaps: their
    pieces follow one another from offset 0.
    """
    spark: SparkSession = pieces.sparkSession
    pieces = materialize(pieces)
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_sequences(histogram, capacity),
                                  "length bigint, first bigint, pieces bigint, each bigint, sequence bigint, base bigint")
    # Pieces of one length are numbered bucket by bucket, the buckets in order.
    buckets = max(1, int(sum(histogram.values()) ** 0.5))
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))
    dealt = pieces.withColumn("_bucket", bucket)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = materialize(dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
                          .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "start")
    numbered = (dealt.withColumn("_inside", F.row_number().over(inside) - 1)
                .join(earlier, ["length", "_bucket"])
                .withColumn("_number", F.col("_before") + F.col("_inside")))
    at = F.col("_number") - F.col("first")
    # The plan has a few rows per length, whatever the number of pieces, so it is always small.
    return (numbered.join(F.broadcast(slots), (numbered["length"] == slots["length"])
                          & (F.col("_number") >= F.col("first"))
                          & (F.col("_number") < F.col("first") + F.col("pieces")))
            .select(*[numbered[c] for c in pieces.columns],
                    (F.col("sequence") + F.floor(at / F.col("each"))).cast("bigint").alias("sequence_id"),
                    (F.col("base") + at % F.col("each") * numbered["length"]).cast("bigint").alias("offset")))
