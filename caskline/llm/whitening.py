"""Whitening embeddings: projections on the leading principal components, scaled to unit variance.

Vectors are laid on an integer grid first.  Sums over the grid are exact, so neither the order of
the rows nor the number of tasks changes a result.  Every distinct grid vector counts once, which
keeps a pile of copies from pulling the components towards itself.

Tasks add up the means and the centred products; only those sums, whose size depends on the vector
length alone, reach Spark's driver.  There the spectrum of the covariance is sliced: the signs of an
LDL' factorization of ``V - shift`` count the eigenvalues above a shift, bisection over such counts
isolates each leading eigenvalue, Rayleigh quotient iteration refines it, and two more counts certify
that it has the right number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize

# Grid numbers beyond this are no longer exact as doubles.
GRID_LIMIT = 2.0 ** 53
ROWS_AT_ONCE = 4096
PIVOT_GROWTH = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of LDL' pivots.

    The largest entry left is the pivot, alone or with its row partner as a 2 x 2 block, so the
    factors stay small for every shift.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        one = int(diagonal.argmax())
        off = np.abs(rest - np.diag(rest.diagonal()))
        a, b = divmod(int(off.argmax()), len(rest))
        if off[a, b] == 0 == diagonal[one]:
            break                                   # all that is left equals the shift
        if diagonal[one] >= PIVOT_GROWTH * off[a, b]:
            pivots = [one]
            above += int(rest[one, one] > 0)
        else:
            pivots = [a, b]                         # such a block has one eigenvalue of either sign
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair from the bracket's middle on, at right angles to the vectors already found."""
    size = len(matrix)
    vector = np.random.default_rng(size).standard_normal(size)
    value, tiny = (low + high) / 2, np.finfo(float).eps * np.abs(matrix).max()
    for step in range(40):
        vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:        # the first steps keep the middle as shift and settle on the bracketed vector
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 4 * size * tiny:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:               # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 4 * tiny) * np.eye(size), vector)
    vector -= found @ (found.T @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there may be fewer.
    """
    size = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    blur = 8 * size * np.finfo(float).eps * scale
    counts = {0.0: eigenvalues_above(covariance, blur), scale + blur: 0} if scale else {0.0: 0}
    vectors, values = np.empty((size, 0)), []
    for number in range(1, min(most, counts[0.0]) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            alone = counts[low] - counts[high] == 1
            if alone or high - low <= blur:
                value, vector = _rayleigh(covariance, low, high, vectors)
                if (eigenvalues_above(covariance, value - blur) >= number
                        > eigenvalues_above(covariance, value + blur)) or high - low <= blur:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(covariance, middle)
        vectors = np.column_stack([vectors, vector])
        values.append(value)
    return np.array(values), vectors


def _by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row positions and stacked vectors of each vector length, in bounded blocks."""
    lengths = vectors.str.len().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for block in range(0, len(at), ROWS_AT_ONCE):
            some = at[block:block + ROWS_AT_ONCE]
            yield some, np.stack(vectors.iloc[some].to_list()).astype(np.int64)


def _totals(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Per vector length, the sum over all fit vectors of ``measure(block)``, a flat array per block."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, block in _by_length(batch["x"]):
                length, part = block.shape[1], measure(block)
                sums[length] = sums[length] + part if length in sums else part
        for length, total in sums.items():
            yield pd.DataFrame({"length": length, "place": np.arange(len(total)), "total": total})

    summed = (fit.mapInPandas(add, f"length int, place int, total {kind}")
              .groupBy("length", "place").agg(F.sum("total").cast(kind).alias("total")))
    return {length: rows.sort_values("place")["total"].to_numpy()
            for length, rows in summed.toPandas().groupby("length")}


def on_grid(vector: str | Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """A vector's entries as whole numbers of 1 / ``steps``, plus ``offset``; NULL for unusable vectors.

    Unusable are NULL and empty vectors and those with an entry that is NULL, not finite or too
    large for an exact grid number.
    """
    column = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(column, lambda c: c.cast("double") * steps)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < GRID_LIMIT, F.lit(False))) & (F.size(scaled) > 0)
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + offset))


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 16, steps: int = 64,
           offset: int = 1_000_000) -> DataFrame:
    """``(key, n, deviation, whitened, explained, identity_error)`` for every usable vector.

    ``n`` is the number of distinct grid vectors, ``deviation`` the exact sum of ``(n * x - S) ** 2``
    over the entries (``S``: sums over the distinct vectors; NULL beyond a bigint), ``whitened`` the
    scaled projections on up to ``components`` components, ``explained`` their shares of the variance
    and ``identity_error`` how far the covariance of the whitened distinct vectors is from the identity.

    Repeated rows and NULL keys are kept as they come.  Vectors of different lengths are whitened
    apart.  Vectors without any variance have no components: their arrays are empty, the error is 0.
    """
    keyed = vectors.select(F.col(f"`{key}`").alias("key"), on_grid(F.col(f"`{vector}`"), steps, offset).alias("x"))
    # Keys travel as text: pandas would turn a number column with NULLs into rounded doubles.
    usable = materialize(keyed.where(F.col("x").isNotNull()).select(F.col("key").cast("string"), "x"))
    fit = materialize(usable.select("x").distinct())

    def sums(x: np.ndarray) -> np.ndarray:
        return np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), [len(x)]])

    counts, centres, left = {}, {}, {}
    for length, total in _totals(fit, sums, "bigint").items():
        n = counts[length] = int(total[-1])
        exact = [(int(high) << 32) + int(low) for high, low in zip(total[:length], total[length:])]
        centres[length] = np.array([(2 * s + n) // (2 * n) for s in exact], np.int64)
        # What the whole-number centre leaves of the sums is exact and at most half an entry per vector.
        left[length] = np.array([s - n * int(c) for s, c in zip(exact, centres[length])], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centres[x.shape[1]]).astype(float)
        return (y.T @ y).ravel()                    # whole numbers, exact below 2 ** 53

    models = {}
    for length, total in _totals(fit, products, "double").items():
        mean = left[length] / counts[length]
        covariance = total.reshape(length, length) / counts[length] - np.outer(mean, mean)
        values, directions = leading_components(covariance, components)
        models[length] = (mean, directions / np.sqrt(values), values / max(np.trace(covariance), 1e-300))

    def project(x: np.ndarray) -> np.ndarray:
        mean, scaled, _ = models[x.shape[1]]
        return (x - centres[x.shape[1]] - mean) @ scaled

    def spread(x: np.ndarray) -> np.ndarray:
        white = project(x)
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    errors = {}
    for length, total in _totals(fit, spread, "double").items():
        width = models[length][1].shape[1]
        mean = total[width * width:] / counts[length]
        covariance = total[:width * width].reshape(width, width) / counts[length] - np.outer(mean, mean)
        errors[length] = float(np.abs(covariance - np.eye(width)).max(initial=0.0))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, x in _by_length(batch["x"]):
                length = x.shape[1]
                n, rest = counts[length], left[length]
                apart = (x - centres[length]).astype(float) * n - rest
                fits = (apart ** 2).sum(axis=1) < 2.0 ** 62.99
                exact = (((x - centres[length]) * n - rest) ** 2).sum(axis=1)
                yield pd.DataFrame({
                    "key": batch["key"].iloc[at].to_numpy(), "n": n,
                    "deviation": pd.Series(exact, dtype="Int64").where(fits),
                    "whitened": list(project(x)), "explained": [models[length][2]] * len(x),
                    "identity_error": errors.get(length, 0.0)})

    white = usable.mapInPandas(apply, "key string, n bigint, deviation bigint, whitened array<double>, "
                                      "explained array<double>, identity_error double")
    return white.withColumn("key", F.col("key").cast(keyed.schema["key"].dataType)).withColumnRenamed("key", key)
