"""Quality rules learned from labelled documents as an ordered decision list.

``document_statistics`` measures every text with built-in functions.
``learn_rules`` covers the low-quality labelled documents one rule at a time:
a rule grows by adding the threshold that best separates low quality from the
rest on two thirds of the labelled rows, is pruned back on the other third,
and what it covers is set aside before the next rule.  Each step is one small
aggregate, a histogram of at most ``CUTS + 1`` bins per statistic, so the
driver never sees documents.  ``verdict`` turns the list into one CASE
expression that tries the rules in order.

NULL and empty texts have zero statistics; a NULL or repeated ``doc_id`` is
carried along, and labels that are NULL are ignored.  Without labelled
rows the list is empty and only the fixed base rule rejects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.words import WORD, let, windows, words
from caskline.operators.materialize import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
CUTS = 32


@dataclass(frozen=True)
class Condition:
    """``feature > cut`` or ``feature <= cut``."""
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more; ``hashes`` has one hash per window start."""
    def covered(starts: Column) -> Column:
        after = F.slice(starts, F.lit(2), F.size(starts))
        steps = F.zip_with(starts, after, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        def twin(item: Column, at: Column) -> Column:
            same = F.lit(False)
            for other in (F.get(ordered, at - 1), F.get(ordered, at + 1)):
                same = same | F.coalesce(item["h"] == other["h"], F.lit(False))
            return same
        return F.sort_array(F.transform(F.filter(ordered, twin), lambda item: item["i"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                  let(let(ordered, repeated), covered)).otherwise(F.lit(0))


def document_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, symbols, repeats and capitals, and their shares.

    Only ``doc_id`` is kept of the other columns, so names cannot clash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: line.rlike(WORD))
    counted = (
        docs.select("doc_id", body.alias("_text"))
        .withColumn("_words", words(F.col("_text")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", windows(F.col("_hashes"), WINDOW, lambda i: F.xxhash64(
            *[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)])))
        .withColumn("_lines", lines)
        .select(
            "doc_id",
            F.size("_words").cast("bigint").alias("n_words"),
            (F.length("_text") - F.regexp_count("_text", F.lit(r"[\x20\x09-\x0D]"))).cast("bigint").alias("word_chars"),
            F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(F.col("_windows")).cast("bigint").alias("n_repeat_words"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            F.size(F.array_distinct("_hashes")).cast("bigint").alias("n_distinct_words"),
            F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        ))
    return counted.withColumns(_shares())


def _shares() -> dict[str, Column]:
    def part(count: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(count) / F.col(whole)).otherwise(F.lit(0.0))
    return {
        "mean_word_length": part("word_chars", "n_words"),
        "symbol_share": part("n_symbols", "word_chars"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "distinct_share": part("n_distinct_words", "n_words"),
        "capital_share": part("n_capitals", "word_chars"),
    }


FEATURES = ["mean_word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
            "capital_share", "n_words"]


def base_failed() -> Column:
    """The fixed rule: under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _gain(low: float, rest: float, low_before: float, rest_before: float) -> float:
    """Information gained about low quality, weighted by the low-quality rows still covered."""
    if low <= 0:
        return 0.0
    return low * (math.log2(low / (low + rest)) - math.log2(low_before / (low_before + rest_before)))


def learn_rules(stats: DataFrame, labels: DataFrame, features: list[str] | None = None,
                max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.95,
                min_support: int = 5) -> list[list[Condition]]:
    """Rules that reject low-quality documents, in the order in which they apply.

    ``labels`` has ``doc_id`` and ``quality`` (0: low).  A rule is accepted while at least
    ``min_precision`` of the held-back rows that it covers are of low quality, and it covers at
    least ``min_support`` low-quality rows.
    """
    features = features or FEATURES
    marked = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
              .agg((F.min("quality") == 0).alias("_low")))
    rows = materialize(stats.join(marked, "doc_id").where(~base_failed())
                       .select("_low", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("_grow"),
                               *[F.col(f).cast("double").alias(f) for f in features]))
    steps = [k / CUTS for k in range(1, CUTS)]
    found = rows.agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in features],
                     *[F.percentile_approx(F.when(F.col("_low"), F.col(f)), steps, 10_000).alias(f"low_{f}")
                       for f in features]).first()
    cuts = {f: sorted({*(found[f] or []), *(found[f"low_{f}"] or [])}) for f in features}
    if not any(cuts.values()):
        return []
    # Each statistic becomes the number of its cuts below it, once; every later step reads these.
    bins = F.array(*[_cuts_below(F.col(f), cuts[f]) for f in features])
    rows = materialize(rows.select("_low", "_grow", bins.alias("_bins"), *features))

    rules: list[list[Condition]] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        rule: list[Condition] = []
        tried: list[tuple[float, float]] = []     # held-back rows covered by each prefix: low, rest
        covered = left
        while True:
            tally = _histogram(rows.where(covered))
            grown, held = tally[True], tally[False]
            low, rest = _total(grown)
            if rule:
                tried.append(_total(held))
            if not low or not rest or len(rule) == max_conditions:
                break
            gain, best = max(((_gain(*side, low, rest), (k, at, above))
                              for k, f in enumerate(features) for at in range(len(cuts[f]))
                              for above, side in _sides(grown[k], at)), default=(0.0, None))
            if gain <= 1e-9:
                break
            k, at, above = best
            rule.append(Condition(features[k], above, cuts[features[k]][at]))
            covered = covered & rule[-1].column()
        worth = [(low - rest) / (low + rest) if low + rest else -1.0 for low, rest in tried]
        if not worth:
            break
        keep = worth.index(max(worth)) + 1
        low, rest = tried[keep - 1]
        if low < min_support / 3 or low < min_precision * (low + rest):
            break
        rules.append(rule[:keep])
        left = left & ~_all(rules[-1])
    return rules


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < value))


def _histogram(rows: DataFrame) -> dict[bool, dict[int, dict[int, tuple[int, int]]]]:
    """Low-quality and other rows per fold, feature and bin."""
    cells = (rows.select("_grow", "_low", F.posexplode("_bins").alias("feature", "bin"))
             .groupBy("_grow", "feature", "bin")
             .agg(F.count_if("_low").alias("low"), F.count_if(~F.col("_low")).alias("rest")).collect())
    tally: dict = {True: {}, False: {}}
    for cell in cells:
        tally[cell["_grow"]].setdefault(cell["feature"], {})[cell["bin"]] = (cell["low"], cell["rest"])
    for fold in tally.values():
        fold.setdefault(0, {})
    return tally


def _total(fold: dict) -> tuple[float, float]:
    return tuple(sum(cell[side] for cell in fold[0].values()) for side in (0, 1))


def _sides(bins: dict[int, tuple[int, int]], at: int):
    """Rows above and up to cut number ``at``; a bin is the number of cuts below its values."""
    for above in (True, False):
        inside = [cell for b, cell in bins.items() if (b > at) == above]
        yield above, (sum(c[0] for c in inside), sum(c[1] for c in inside))


def _all(rule: list[Condition]) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents to keep: the base rule, then the learned rules in order."""
    chain = F.when(base_failed(), F.lit(False))
    for rule in rules:
        chain = chain.when(_all(rule), F.lit(False))
    return chain.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, **learning) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``; texts are read once."""
    stats = materialize(document_statistics(docs))
    rules = learn_rules(stats, labels, **learning)
    return stats.withColumn("base_failed", base_failed()).withColumn("kept", verdict(rules))
