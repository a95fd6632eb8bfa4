"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own, and the two codebooks form a
grid of cells.  A vector is filed under the cell of its nearest centroids and
compared with the cells around it, visited in order of their distance from the
vector in a multi-sequence traversal: a heap walks the two sorted centroid lists
and yields their pairs, nearest first.  How far the traversal goes is measured on
a sample against brute force until the target recall is met.  Every candidate is
verified by its cosine in double precision.

Only the codebooks and the reach come from the sample; all vectors are
indexed.  Equal vectors enter the index once with their count.  Crowded cells
are cut into slices for separate tasks, and dense groups return link counts
per vector and spanning forests, not their pairs.  Vectors of different lengths
have an index each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.llm.graph import components
from caskline.operators.materialize import materialize

SAMPLE_VECTORS = 20_000
CELL_VECTORS = 1024
MAX_CENTROIDS = 128
SLICE_ROWS = 2048
VISIT_ROWS = 512
TARGET_RECALL = 0.97


def _gaps(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances from each point to all centroids, less the point's own squared length."""
    return (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Centroids by k-means."""
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(steps):
        own = np.argmin(_gaps(points, centroids), axis=1)
        counts = np.bincount(own, minlength=size)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


@dataclass
class MultiIndex:
    """Codebooks of both halves and how much farther than its own cell a vector looks."""
    halves: tuple[np.ndarray, np.ndarray]
    reach: float          # added squared distance up to which cells are visited

    def _both_gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        middle = self.halves[0].shape[1]
        return [_gaps(part, book) for part, book in zip((vectors[:, :middle], vectors[:, middle:]), self.halves)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (np.argmin(gaps, axis=1) for gaps in self._both_gaps(vectors))
        return first * len(self.halves[1]) + second

    def detours(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How much farther each vector is from the given cell than from its own."""
        return sum(np.take_along_axis(gaps, at[:, None], 1)[:, 0] - gaps.min(axis=1)
                   for gaps, at in zip(self._both_gaps(vectors), np.divmod(cells, len(self.halves[1]))))

    def visits(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """For each vector the cells within reach, nearest first: its own cell leads."""
        width = len(self.halves[1])
        for at in range(0, len(vectors), VISIT_ROWS):
            gaps = self._both_gaps(vectors[at:at + VISIT_ROWS])
            orders = [np.argsort(g, axis=1, kind="stable") for g in gaps]
            ranked = [np.take_along_axis(g, o, 1).tolist() for g, o in zip(gaps, orders)]
            for near, far, rows, columns in zip(*ranked, *[o.tolist() for o in orders]):
                heap, found = [(near[0] + far[0], 0, 0)], []
                limit = near[0] + far[0] + self.reach
                while heap and heap[0][0] <= limit:
                    _, a, b = heapq.heappop(heap)
                    found.append(rows[a] * width + columns[b])
                    if b + 1 < width:
                        heapq.heappush(heap, (near[a] + far[b + 1], a, b + 1))
                    if b == 0 and a + 1 < len(near):
                        heapq.heappush(heap, (near[a + 1] + far[0], a + 1, 0))
                yield found


def fit_index(sample: np.ndarray, total: int, threshold: float, target_recall: float = TARGET_RECALL,
              seed: int = 5) -> MultiIndex:
    """An index for ``total`` unit vectors, its reach set by brute force on the sample.

    The reach must find both the true neighbours in the sample and made-up ones at exactly the
    threshold, the hardest to find, since a sample may hold few true ones.
    """
    rng = np.random.default_rng(seed)
    size = int(np.clip(np.sqrt(total / CELL_VECTORS), 1, min(MAX_CENTROIDS, len(sample))))
    middle = sample.shape[1] // 2
    index = MultiIndex(tuple(_codebook(half, size, rng) for half in (sample[:, :middle], sample[:, middle:])), 0.0)
    probes = sample[:2000]
    near_a, near_b = np.nonzero(np.triu(probes @ probes.T >= threshold, 1))
    own = index.cells(probes)
    hard = _at_cosine(probes, threshold, rng)
    pairs = [(probes[near_a], own[near_a], probes[near_b], own[near_b]), (probes, own, hard, index.cells(hard))]
    for one, one_cell, other, other_cell in pairs:
        if len(one):
            # Of two vectors, the one in the higher-numbered cell visits the other.
            sends = one_cell >= other_cell
            detours = index.detours(np.where(sends[:, None], one, other), np.where(sends, other_cell, one_cell))
            index.reach = max(index.reach, float(np.quantile(detours, target_recall)) * (1 + 1e-9) + 1e-12)
    return index


def _at_cosine(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """A random unit vector at exactly ``cosine`` from each of ``vectors``."""
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(max(0.0, 1 - cosine ** 2)) * aside / np.where(length > 0, length, 1)


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(r, np.float64) for r in rows])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(members: tuple, guests: tuple | None, threshold: float) -> pd.DataFrame:
    """Link counts and a forest of the links between members and guests; without guests, among the members.

    Either side is its ids, copies and unit vectors.
    """
    inside = guests is None
    sides = [members] if inside else [members, guests]
    ids, copies, vectors = (np.concatenate([side[k] for side in sides]) for k in range(3))
    size = len(members[0])
    links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    for at in range(0 if inside else size, len(ids), 512):
        some = np.arange(at, min(at + 512, len(ids)))
        near = vectors[some] @ vectors[:size].T >= threshold
        if inside:
            near[np.arange(len(some)), some] = False
        links[some] += near @ copies[:size]
        if not inside:
            links[:size] += copies[some] @ near
        for k in np.flatnonzero(near.any(axis=1)):
            joined = np.unique(np.append(root[:size][near[k]], root[some[k]]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def search_slices(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Partial link counts and forests of slices, whose filed vectors arrive before their guests.

    Only the filed vectors of one slice are held; each batch of guests is compared as it arrives.
    """
    side = lambda rows: (rows["first"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["embedding"]))
    key, arriving, members = None, [], None
    for batch in batches:
        for group_key, group in batch.groupby(["target", "part"], sort=False):
            if group_key != key:
                if arriving:
                    yield _compare(side(pd.concat(arriving)), None, threshold)
                key, arriving, members = group_key, [], None
            filed, guests = group[group["filed"]], group[~group["filed"]]
            if len(filed):
                arriving.append(filed)
            if len(guests) and arriving:
                members, arriving = side(pd.concat(arriving)), []
                yield _compare(members, None, threshold)
            if len(guests) and members is not None:
                yield _compare(members, side(guests), threshold)
    if arriving:
        yield _compare(side(pd.concat(arriving)), None, threshold)


def _links(groups: DataFrame, threshold: float, sample_vectors: int) -> DataFrame:
    """Partial link counts and forests ``(vec_id, links, root)`` of distinct vectors of one length."""
    chosen = groups.orderBy(F.xxhash64("first"), "first").limit(sample_vectors).select("embedding").toPandas()
    index = fit_index(_unit(chosen["embedding"]), groups.count(), threshold)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visits = list(index.visits(_unit(batch["embedding"])))
            # Of two cells only the higher-numbered one sends its vectors to the other.
            yield batch.assign(cell=[cells[0] for cells in visits],
                               targets=[[other for other in cells if other <= cells[0]] for cells in visits])

    filed = materialize(groups.mapInPandas(
        file, "embedding array<float>, first bigint, copies bigint, cell int, targets array<int>"))
    # The grid bounds the number of cells, however many vectors there are.
    occupied = materialize(filed.groupBy(F.col("cell").alias("target"))
                           .agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("parts")))
    # In its own cell a vector is a member of one slice and a guest of the earlier ones.
    at_home = F.col("cell") == F.col("target")
    home = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    sent = (filed.withColumn("target", F.explode("targets")).join(F.broadcast(occupied), "target")
            .withColumn("home", home)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.when(at_home, F.col("home")).otherwise(F.col("parts") - 1))))
            .select("target", "part", "first", "copies", "embedding",
                    (at_home & (F.col("part") == F.col("home"))).alias("filed")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return search_slices(batches, threshold)

    return materialize(sent.repartition("target", "part").sortWithinPartitions("target", "part", F.desc("filed"))
                       .mapInPandas(search, "vec_id bigint, links bigint, root bigint"))


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9, sample_vectors: int = SAMPLE_VECTORS) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors of the same length with a cosine of at least ``threshold`` link.  Vectors that are NULL, empty or zero, or
    hold NULL, NaN or infinite components, link with nothing and are components of their own.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, value).alias("embedding"))
    # Equal vectors are one entry; adding zero turns -0.0 into 0.0.
    keyed = rows.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
    groups = materialize(keyed.where(F.col("embedding").isNotNull()).groupBy("embedding")
                         .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    lengths = [r["length"] for r in groups.select(F.size("embedding").alias("length")).distinct().collect()]
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.unionByName, [_links(groups.where(F.size("embedding") == length), threshold, sample_vectors)
                                           for length in sorted(lengths)])
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    roots = components(found.select("vec_id", "root")).select(F.col("node").alias("first"), "root")
    named = materialize(groups.join(counts, "first", "left").join(roots, "first", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first").alias("component_id")))
    return keyed.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
