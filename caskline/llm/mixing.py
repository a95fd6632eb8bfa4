"""Mixing sources to target weights with whole copies of documents.

Every source gets a target in words from its weight, never more than
``max_copies`` times its own size; what a capped source leaves is shared again
by weight.  A source's documents then have one expected number of copies each.
The whole part is certain.  The fraction is settled by pivotal rounding: two
documents pair up, words move at random from one's chance to the other's until
one chance is 0 or 1, and the other carries the rest on.  The words expected in
total never change on the way, so a source misses its target by at most the
document that is still open at the end.

The rounding is a reduction tree.  Each group of about ``FAN_IN`` documents of a
source is settled in one task down to a single open document, and the open ones
form the groups of the next level.  What they leave open is often a long
document.  About ``LAST_DOCUMENTS`` documents of every source therefore wait for
the end.  From the longest on, each is paired with all shorter ones together, so
that the last one open, which is drawn, is a short one.  All randomness is a hash of the
seed and document ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.words import word_count
from caskline.operators.joins import lookup_join
from caskline.operators.materialize import materialize
from caskline.operators.ranking import rank_and_running_sum

FAN_IN = 256
LAST_DOCUMENTS = 1000


def _source_key(source: str = "source") -> Column:
    """A key that is never NULL, with NULL sources after all others."""
    return F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """``(key, source_size, documents, target)`` per source of ``sizes`` (``key``, ``size``).

    Sources in code-point order take the weights in turn, starting over when they run out.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = rank_and_running_sum(totals.withColumn("_none", F.lit(0.0)), [F.col("key").asc()], "_none",
                                  "_rank", "_running")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = materialize(ranked.select(
        "key", "source_size", "documents", (F.lit(float(max_copies)) * F.col("source_size")).alias("most"),
        F.get(cycle, ((F.col("_rank") - 1) % len(weights)).cast("int")).alias("weight")))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0       # words per unit of weight; rises as capped sources hand back their excess
    while True:
        open_ = F.col("weight") * level < F.col("most")
        capped, weight = sources.agg(F.sum(F.when(~open_, F.col("most"))), F.sum(F.when(open_, F.col("weight")))).first()
        if not weight or (wanted - (capped or 0.0)) / weight <= level * (1 + 1e-12):
            break
        level = (wanted - (capped or 0.0)) / weight
    return sources.select("key", "source_size", "documents",
                          F.least(F.col("weight") * level, F.col("most")).alias("target"))


def _uniform(seed: int, *ids: Column) -> Column:
    """A number from 0 up to 1 that depends only on the seed and the ids."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ids), 11) / F.lit(float(1 << 53))


def _pivot(carried: Column, other: Column, seed: int) -> Column:
    """Struct of the document that is settled (``done``) and the one still open (``carry``)."""
    def moved(gains: Column, loses: Column, words: Column) -> Column:
        # One document takes words from the other until it is certain or the other has none left.
        full = gains["size"] * (1 - gains["chance"]) <= loses["size"] * loses["chance"]
        settled = F.when(full, gains.withField("chance", F.lit(1.0))).otherwise(
            loses.withField("chance", F.lit(0.0)))
        rest = F.when(full, loses.withField("chance", F.greatest(loses["chance"] - words / loses["size"], F.lit(0.0)))
                      ).otherwise(gains.withField("chance", F.least(gains["chance"] + words / gains["size"], F.lit(1.0))))
        return F.struct(settled.alias("done"), rest.alias("carry"))

    to_carried = F.least(carried["size"] * (1 - carried["chance"]), other["size"] * other["chance"])
    to_other = F.least(carried["size"] * carried["chance"], other["size"] * (1 - other["chance"]))
    first = _uniform(seed, carried["doc_id"], other["doc_id"]) * (to_carried + to_other) <= to_other
    return F.when(first, moved(carried, other, to_carried)).otherwise(moved(other, carried, to_other))


def _settle(rows: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Per group, from its longest document to its shortest: the settled ones (``done``) and the open one (``doc``)."""
    gathered = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("doc.size")).alias("first"), F.xxhash64(F.lit(seed), "doc.doc_id").alias("then"), "doc"))).alias("all"))
    kind = gathered.select(F.col("all")[0]["doc"].alias("doc")).schema["doc"].dataType.simpleString()

    def settle(state: Column, item: Column) -> Column:
        step = F.transform(F.array(_pivot(state["carry"], item["doc"], seed)), lambda s: F.struct(
            s["carry"].cast(kind).alias("carry"),
            F.concat(state["done"], F.array(s["done"].cast(kind))).alias("done")))
        return F.get(step, F.lit(0))

    start = F.struct(F.get("all", F.lit(0))["doc"].cast(kind).alias("carry"),
                     F.array().cast(f"array<{kind}>").alias("done"))
    state = F.aggregate(F.slice("all", F.lit(2), F.size("all")), start, settle)
    return materialize(gathered.select(*keys, state.alias("state")).select(*keys, "state.done", F.col("state.carry").alias("doc")))


def _settle_last(rows: DataFrame, seed: int) -> DataFrame:
    """The documents of the last group of each source, all but one or two with a chance of 0 or 1.

    From the longest on, every document is paired with all shorter ones that ``waited``.  They still have
    one chance in common, so together they can take up what a long document leaves in a single step.
    """
    size, chance = (lambda item, name=name: item["doc"][name] for name in ("size", "chance"))
    gathered = rows.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("waited", (-F.col("doc.size")).alias("first"),
                                             F.xxhash64(F.lit(seed), "doc.doc_id").alias("then"), "doc"))).alias("all"),
        F.sum(F.when(F.col("waited"), F.col("doc.size")).otherwise(0)).cast("double").alias("rest"),
        F.coalesce(F.max(F.when(F.col("waited"), F.col("doc.chance"))), F.lit(0.0)).alias("common"))

    def whole(value: Column) -> Column:
        return F.when(value < 1e-12, 0.0).when(value > 1 - 1e-12, 1.0).otherwise(value)

    def settle(state: Column, item: Column) -> Column:
        own = F.when(item["waited"], state["common"]).otherwise(chance(item))
        rest = state["rest"] - F.when(item["waited"], size(item)).otherwise(0)
        gain = F.least(size(item) * (1 - own), rest * state["common"])
        loss = F.least(size(item) * own, rest * (1 - state["common"]))
        gains = _uniform(seed + 1, item["doc"]["doc_id"]) * (gain + loss) < loss
        moved = F.when(gains, gain).otherwise(-loss)
        common = F.when(rest > 0, whole(state["common"] - moved / F.greatest(rest, F.lit(1.0)))).otherwise(state["common"])
        return F.struct(rest.alias("rest"), common.alias("common"),
                        F.concat(state["chances"], F.array(whole(own + moved / size(item)))).alias("chances"))

    start = F.struct("rest", "common", F.array().cast("array<double>").alias("chances"))
    chances = F.aggregate("all", start, settle)["chances"]
    settled = materialize(gathered.select(F.arrays_zip(F.col("all.doc").alias("doc"), chances.alias("chance")).alias("pairs")))
    return settled.select(F.explode("pairs").alias("pair")).select("pair.doc.*", F.col("pair.chance").alias("_chance")) \
        .withColumn("chance", F.col("_chance")).drop("_chance")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_copies: float = 2.0, seed: int = 42) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` counts words; documents without words take no part and get no copies.  Rows that
    repeat a ``doc_id`` are separate documents; NULL ids are allowed.
    """
    sizes = materialize(docs.select("doc_id", _source_key().alias("key"), word_count(F.col("text")).alias("size")))
    targets = materialize(source_targets(sizes, weights, share, max_copies))
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (lookup_join(sizes, targets, "key")
            .withColumn("expected", expected)
            .withColumn("whole", F.floor(F.col("expected") + 1e-12).cast("bigint"))
            .withColumn("chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
            .withColumn("groups", F.ceil(F.col("documents") / FAN_IN).cast("bigint")))
    document = ["doc_id", "size", "source_size", "target", "whole", "chance"]
    # Documents settled last, of all lengths: enough words to take up what a long one left open.
    is_last = F.pmod(F.xxhash64(F.lit(seed - 1), "doc_id"), F.ceil(F.col("documents") / LAST_DOCUMENTS)) == 0
    rows = materialize(rows.select("key", "groups", is_last.alias("is_last"), F.struct(*document).alias("doc")))
    settled = [rows.where(F.col("doc.chance") == 0).select("doc.*")]
    open_rows = rows.where(F.col("doc.chance") > 0)
    pending, last = open_rows.where(~F.col("is_last")).drop("is_last"), open_rows.where("is_last").select("key", "doc")
    level = 0
    while True:
        group = F.pmod(F.xxhash64(F.lit(seed + level), "doc.doc_id"), F.col("groups"))
        stage = _settle(pending.withColumn("group", group), ["key", "groups", "group"], seed)
        settled.append(stage.select(F.explode("done").alias("doc")).select("doc.*"))
        pending = stage.select("key", F.ceil(F.col("groups") / FAN_IN).cast("bigint").alias("groups"), "doc")
        level += 1
        if (stage.agg(F.max("groups")).first()[0] or 1) <= 1:
            break
    final = _settle_last(pending.select("key", "doc", F.lit(False).alias("waited")).unionByName(
        last.withColumn("waited", F.lit(True))), seed)
    drawn = _uniform(seed, F.col("doc_id")) < F.col("chance")
    settled.append(final.withColumn("chance", drawn.cast("double")))
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "size", "source_size", "target",
                         (F.col("whole") + F.col("chance").cast("bigint")).alias("copies"))
