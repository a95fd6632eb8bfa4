"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one majority vote per bit over the hashes of all
word shingles of a text.  Fingerprints link when they differ in few bits.
Candidates come from an inverted index over byte positions: two fingerprints
that differ in at most ``d`` bits agree in at least ``8 - d`` of their eight
bytes, so they meet in some list of the index.  Inside a list the equal bytes
of each pair are counted, pairs below that guaranteed minimum are dropped, and
the rest are verified by their bit distance.

Equal fingerprints enter the index once, however many documents share them,
and a list hands on a spanning forest of its links rather than all pairs, so
large groups of copies stay linear.  Lists longer than ``LIST_ROWS`` are
compared block by block in separate tasks; no pair is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from caskline.llm.graph import components
from caskline.operators.materialize import materialize

LIST_ROWS = 8192
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 (seed 42) of each ``size``-word shingle with A-Z lower-cased; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    spans = zip(starts[:max(len(words) - size + 1, 1)].tolist(), (ends[min(size, len(words)) - 1:] - 1).tolist())
    return np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """A bit is set if over half of the hashes set it; no hashes: 0."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):     # eight one-byte counters share a 64-bit sum
        some = hashes[at:at + 255]
        for shift in range(8):
            counts[shift::8] += ((some >> np.uint64(shift)) & LANES).sum(keepdims=True).astype("<u8").view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every whole text; NULL and blank texts have fingerprint 0."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = [majority_bits(shingle_hashes(t, shingle_words)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": np.array(votes, np.uint64).view(np.int64)})

    read = docs.select("doc_id", F.col(text).alias("text"))
    return read.mapInPandas(vote, T.StructType([read.schema["doc_id"], T.StructField("fp", T.LongType())]))


def byte_keys(least_equal: int) -> list[int]:
    """Byte masks such that any two values with ``least_equal`` equal bytes agree under one of them.

    With four or more equal bytes, triples suffice: of positions dealt into three rings, take the
    triples inside a ring and those with two positions in a ring and one in the next.
    """
    if least_equal < 4:
        chosen = combinations(range(8), least_equal)
    else:
        ring = [position % 3 for position in range(8)]
        def wanted(triple: tuple[int, ...]) -> bool:
            rings = [ring[p] for p in triple]
            return any(rings.count(r) == 3 or (rings.count(r) == 2 and (r + 1) % 3 in rings) for r in rings)
        chosen = filter(wanted, combinations(range(8), 3))
    return [sum(0xFF << (8 * p) for p in positions) for positions in chosen]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near(one: np.ndarray, other: np.ndarray, least_equal: int, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and, verified, differ in few enough bits."""
    differ = one ^ other
    equal = (np.ascontiguousarray(differ).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = equal >= least_equal
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def _forest(values: np.ndarray, least_equal: int, max_bits: int) -> np.ndarray:
    """For each value of one list, the smallest position reachable through links inside the list."""
    root = np.arange(len(values))
    for at in range(len(values) - 1):
        met = np.flatnonzero(_near(values[at], values[at + 1:], least_equal, max_bits)) + at + 1
        if len(met):
            joined = np.unique(np.append(root[met], root[at]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return root


def _links_in_lists(least_equal: int, max_bits: int):
    def compare(lists: pd.DataFrame) -> pd.DataFrame:
        values = lists["fp"].to_numpy(np.int64).view(np.uint64)
        heads = np.ones(len(lists), bool)
        heads[1:] = (lists[["mask", "part", "low", "high"]].to_numpy()[1:]
                     != lists[["mask", "part", "low", "high"]].to_numpy()[:-1]).any(axis=1)
        starts = np.append(np.flatnonzero(heads), len(lists))
        sizes = np.diff(starts)
        a, b = [], []
        # Short lists, the great majority, are compared together: each value with its next, next but one, ...
        group = np.repeat(np.arange(len(sizes)), sizes)
        short = np.flatnonzero((sizes > 1)[group] & (sizes <= 16)[group])
        for step in range(1, 16):
            one, other = short[:-step], short[step:]
            same = group[one] == group[other]
            if not same.any():
                break
            one, other = one[same], other[same]
            near = _near(values[one], values[other], least_equal, max_bits)
            a.append(values[one[near]])
            b.append(values[other[near]])
        for k in np.flatnonzero(sizes > 16):
            own = values[starts[k]:starts[k + 1]]
            root = _forest(own, least_equal, max_bits)
            moved = root != np.arange(len(own))
            a.append(own[root[moved]])
            b.append(own[moved])
        join = lambda parts: np.concatenate(parts or [np.empty(0, np.uint64)]).view(np.int64)
        return pd.DataFrame({"a": join(a), "b": join(b)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lists arrive sorted; the last of a batch waits for the rest of its rows."""
        waiting = None
        for batch in batches:
            if waiting is not None:
                batch = pd.concat([waiting, batch], ignore_index=True)
            last = batch.iloc[-1]
            whole = ((batch["part"] != last["part"]) | (batch["mask"] != last["mask"])
                     | (batch["low"] != last["low"]) | (batch["high"] != last["high"])).to_numpy()
            waiting = batch[~whole]
            if whole.any():
                yield compare(batch[whole])
        if waiting is not None:
            yield compare(waiting)
    return run


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` values differing in at most ``max_bits`` bits.

    The links of each index list are reduced to a spanning forest: every two values within the
    distance are connected, directly or through others.
    """
    least_equal = 8 - max_bits
    if least_equal < 1:
        raise ValueError("max_bits must be at most 7: beyond it no byte is sure to agree")
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.lit(_signed(m)).alias("bits"))
                     for k, m in enumerate(byte_keys(least_equal))])
    index = (prints.select("fp").distinct().select("fp", F.explode(keys).alias("key"))
             .select("fp", "key.mask", F.col("fp").bitwiseAND(F.col("key.bits")).alias("part")))
    long = materialize(index.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("rows"))
                       .where(F.col("rows") > LIST_ROWS))
    whole = {"low": F.lit(0), "high": F.lit(0)}
    if long.isEmpty():
        lists = index.withColumns(whole)
    else:
        # Each value of a long list meets every block once, so all pairs are still compared.
        blocks = F.ceil(2 * F.col("rows") / LIST_ROWS).cast("int")
        split = (index.join(long, ["mask", "part"])
                 .withColumn("own", F.pmod(F.xxhash64("fp"), blocks).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .select("fp", "mask", "part", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high")))
        lists = index.join(long, ["mask", "part"], "left_anti").withColumns(whole).unionByName(split)
    lists = (lists.repartition("mask", "part", "low", "high")
             .sortWithinPartitions("mask", "part", "low", "high", "fp"))
    return lists.mapInPandas(_links_in_lists(least_equal, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)`` per document; the component's smallest ``doc_id`` names it.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, blank ones
    included.  Rows that repeat a ``doc_id`` count as one document; a NULL ``doc_id`` never names
    a component unless all of its members are NULL.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    values = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = components(similar_fingerprints(values, max_bits))
    rooted = materialize(values.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                         .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(lowest, "root").select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
