"""Connected components of a link table, computed as joins and minima.

Alternating star contraction: every node points its larger neighbours, then
its smaller ones, at the smallest node it knows, until nothing moves.  The
number of steps grows with the logarithm of the graph, each step is stored
under the checkpoint folder, and only a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``links`` has two columns of one orderable type; direction, repeated links
    and self-links do not matter, and links with a NULL end are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"),
                                                   F.least(a, b).alias("root")).distinct())
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # The minima are stored first: both join inputs are then plain shuffles, which adaptive
        # execution can split when one node has very many neighbours.
        lowest = materialize(both.groupBy("node").agg(F.min("root").alias("low"))
                             .select("node", F.least("node", "low").alias("low")))
        larger = materialize(both.where(F.col("root") > F.col("node")).join(lowest, "node")
                             .select(F.col("root").alias("node"), F.col("low").alias("root"))
                             .distinct())
        lowest = materialize(larger.groupBy("node").agg(F.min("root").alias("low")))
        smaller = (larger.join(lowest, "node")
                   .select(F.col("root").alias("node"), F.col("low").alias("root"))
                   .where(F.col("node") != F.col("root")))
        stars = materialize(smaller.union(lowest).distinct())
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars
