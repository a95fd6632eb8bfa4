"""Spelling variants: words one letter apart, and the common form that a rare spelling belongs to.

All words are laid into two tries, one read forwards and one backwards, whose nodes are numbered.
A word with one position skipped is then a pair of numbers: the node before the position and the
backward node after it.  Two words that share such a pair differ in that one letter.  A word cut in
two without skipping gives pairs too; where they meet a skipped one, the other word has one letter
more.  Joining the pairs finds every neighbour and nothing else, and no pair is shared by more words
than the alphabet has letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
WORDS_PER_PART = 100_000


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """``(word, n)``: runs of letters with A-Z lower-cased, and how often they stand in all texts.

    Words shorter than ``min_letters`` or rarer than ``min_count`` are left out.  NULL and empty
    texts have no words; repeated rows count each time.
    """
    run = re.compile(f"{LETTERS}{{{min_letters},}}")     # greedy: a run is taken whole or not at all

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled, found = Counter(), Counter()
            for body in batch.column("text"):
                spelled.update(run.findall(body.as_py() or ""))
            for word, n in spelled.items():
                found[word.translate(LOWER)] += n
            yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common at the start."""
    for at, (one, other) in enumerate(zip(a, b)):
        if one != other:
            return at
    return min(len(a), len(b))


def trie_nodes(words: DataFrame, backward: bool = False) -> DataFrame:
    """``(word, place, nodes, new)``: the numbers of the nodes that a word passes in the trie of all words.

    ``nodes`` runs from the root (0) to the whole word; equal starts have equal numbers.  With
    ``backward`` words are read from their end.  ``place`` grows with the order of the words as read,
    and ``new`` tells which letters differ from the one before.

    Words are sorted into parts of about ``WORDS_PER_PART`` that are numbered in parallel.  In a
    sorted list a node can only be shared with the word before, so all that a part needs from the
    others is the last word of each.
    """
    parts = max(1, -(-words.count() // WORDS_PER_PART))
    path = F.reverse("word") if backward else F.col("word")
    ordered = materialize(words.select("word", path.alias("path")).repartitionByRange(parts, "path")
                          .withColumn("part", F.spark_partition_id()))
    # One word per part reaches Spark's driver: a hundred-thousandth of the vocabulary.
    ends, before, nodes = {}, "", [0]
    for part, last in sorted(map(tuple, ordered.groupBy("part").agg(F.max("path")).collect())):
        same = _shared(before, last)
        start = (before, nodes)
        nodes = nodes[:same + 1] + [part << 32 | depth for depth in range(same + 1, len(last) + 1)]
        ends[part] = (*start, last, nodes)
        before = last

    schema = pa.schema([("place", pa.int64()), ("nodes", pa.list_(pa.int64())), ("new", pa.list_(pa.bool_()))])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = None, 0
        for batch in batches:
            places, found, new = [], [], []
            for part, word in zip(batch.column("part").to_pylist(), batch.column("path").to_pylist()):
                if part != current:
                    current, place = part, 0
                    before, passed, last, last_nodes = ends[part]
                    fresh = part << 32 | len(last)
                same, ahead = _shared(before, word), _shared(word, last)
                passed = passed[:same + 1]
                for depth in range(same + 1, len(word) + 1):
                    if depth <= ahead:
                        passed.append(last_nodes[depth])
                    else:
                        fresh += 1
                        passed.append(fresh)
                before = word
                places.append(part << 32 | place)
                found.append(passed)
                new.append([a != b for a, b in zip(word, "\0" + word)])
                place += 1
            columns = [pa.array(values, kind) for values, kind in zip((places, found, new), schema.types)]
            yield pa.RecordBatch.from_arrays([batch.column("word"), *columns], names=["word", *schema.names])

    return (ordered.repartition("part").sortWithinPartitions("part", "path")
            .mapInArrow(number, "word string, place bigint, nodes array<bigint>, new array<boolean>"))


def neighbours(spelled: DataFrame) -> DataFrame:
    """``(place, near, near_n)``, both ways, for every two words that differ by one letter.

    ``spelled`` has one row per word: its ``place`` and ``n``, the ``forward`` and ``backward`` nodes,
    and which letters are ``new``, that is, differ from the letter before.
    """
    length = F.size("forward") - 1
    cuts = spelled.select("place", "n", "backward", "new", length.alias("length"),
                          F.posexplode("forward").alias("at", "before"))
    rest = F.col("length") - F.col("at")
    whole = cuts.select("place", "n", "before", F.element_at("backward", rest + 1).alias("after"),
                        F.lit(False).alias("skips"))
    # Skipping either letter of a double one gives the same word: a longer word counts only by the first.
    skipped = cuts.where(rest > 0).select(
        "place", "n", "before", F.element_at("backward", rest).alias("after"), F.lit(True).alias("skips"),
        F.element_at("new", F.col("at") + 1).alias("counts"))
    one = skipped.drop("counts").unionByName(whole)
    other = skipped.select("before", "after", F.col("place").alias("near"), F.col("n").alias("near_n"), "counts")
    met = (one.join(other, ["before", "after"])
           .where((F.col("place") != F.col("near")) & (F.col("skips") | F.col("counts"))))
    there = F.struct("place", "near", "near_n")
    back = F.struct(F.col("near").alias("place"), F.col("place").alias("near"), F.col("n").alias("near_n"))
    # Words that both skip a letter meet from either side; a whole word meets the longer one only once.
    return met.select(F.inline(F.when(F.col("skips"), F.array(there)).otherwise(F.array(there, back))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(place, root)``: where following ``form`` from each ``place`` ends; both are word numbers.

    Forms never lead in a circle.  Each step doubles the distance covered.
    """
    chains = materialize(forms.select("place", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("place").alias("root"), F.col("root").alias("_next"))
        longer = materialize(chains.join(onward, "root", "left").select("place", F.coalesce("_next", "root").alias("root"),
                                                                       F.col("_next").isNotNull().alias("moved")))
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return chains


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with its near words and the form it is a rare spelling of.

    ``words`` has distinct ``word`` values with their counts ``n``.  Near words differ by one letter
    inserted, deleted or replaced; ``n_near`` counts them.  ``form`` is the near word with the largest
    count (of equal ones the first in code-point order) if that is at least ``times`` the word's own,
    else NULL; ``form_n`` is its count.  ``root`` is the last word reached by following forms, the word
    itself without one.  Rows with a NULL word or count are left out.
    """
    words = materialize(words.select("word", "n").where(F.col("word").isNotNull() & F.col("n").isNotNull()))
    backward = trie_nodes(words, backward=True).select("word", F.col("nodes").alias("backward"))
    spelled = materialize(trie_nodes(words).withColumnRenamed("nodes", "forward").join(words, "word").join(backward, "word"))
    # Places follow the order of the words, so the smaller place is the first in code-point order.
    best = F.max(F.struct(F.col("near_n"), (-F.col("near")).alias("back")))
    near = materialize(neighbours(spelled).groupBy("place").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
                       .select("place", "n_near", (-F.col("best.back")).alias("form"), F.col("best.near_n").alias("form_n")))
    own = spelled.select("place", "word", "n")
    forms = materialize(near.join(own, "place").where(F.col("form_n") >= times * F.col("n")).select("place", "form", "form_n"))
    named = (follow_forms(forms).join(forms, "place")
             .join(own.select(F.col("place").alias("form"), F.col("word").alias("form_word")), "form")
             .join(own.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root")
             .select("place", "form_word", "form_n", "root_word"))
    return (own.join(near.select("place", "n_near"), "place", "left").join(named, "place", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
