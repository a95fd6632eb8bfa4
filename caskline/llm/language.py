"""Language of a text by hierarchical discrimination.

The first decision is the language family, the second the language within it.
Each is a vote among linear support vector machines, one for every pair of
classes, over hashed character n-grams; machines inside a family see only its
languages and so learn what tells close relatives apart.  They are trained
from scratch on a bounded sample of documents with a known language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.llm.text_features import ngram_features
from caskline.operators.joins import lookup_join
from caskline.operators.materialize import materialize

BITS, CHAR_SIZES = 16, (1, 2, 3)
MAX_TRAINING_DOCUMENTS = 1000      # of each language
UNDETERMINED = "und"

# Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk tr uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members.split()}


def _features(text: str) -> np.ndarray:
    return ngram_features(text.lower(), BITS, CHAR_SIZES, words=False)


@dataclass
class Machines:
    """One column of ``weights`` for every pair of ``classes``, positive for the first of the pair."""
    classes: list[str]
    weights: np.ndarray

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(combinations(range(len(self.classes)), 2))

    def vote(self, features: np.ndarray) -> tuple[str, float]:
        """The class with most pairwise wins, ties by margin, and the confidence of its closest win."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights[features].mean(axis=0)
        wins = np.zeros(len(self.classes))
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin > 0 else b] += 1
            wins[a] += 1e-6 * np.tanh(margin)
            wins[b] -= 1e-6 * np.tanh(margin)
        best = int(wins.argmax())
        least = min((m if a == best else -m) for (a, b), m in zip(self.pairs, margins) if best in (a, b))
        return self.classes[best], float(1.0 / (1.0 + np.exp(-np.clip(4 * least, -50, 50))))


def train_machines(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8,
                   penalty: float = 1e-4, seed: int = 11) -> Machines:
    """Linear support vector machines by stochastic subgradient descent on the hinge loss."""
    classes = sorted(set(labels))
    pairs = list(combinations(classes, 2))
    weights = np.zeros((1 << BITS, len(pairs)), np.float32)
    rng = np.random.default_rng(seed)
    for column, (first, second) in enumerate(pairs):
        own = [(f, x, 1.0 if label == first else -1.0) for (f, x), label in zip(samples, labels)
               if label in (first, second)]
        vector, scale, step = np.zeros(1 << BITS), 1.0, 0
        for _ in range(epochs):
            for k in rng.permutation(len(own)):
                features, values, side = own[k]
                step += 1
                rate = 1.0 / (penalty * (step + 1.0 / penalty))
                margin = side * scale * float(vector[features] @ values)
                scale *= 1.0 - rate * penalty
                if margin < 1.0:
                    vector[features] += rate * side / scale * values
        weights[:, column] = scale * vector
    return Machines(classes, weights)


@dataclass
class LanguageModel:
    """Machines among families, and among the languages of each family."""
    families: Machines
    languages: dict[str, Machines]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence from 0 to 1; ``und`` and 0 for texts without a letter."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = _features(text)
        family, sure = self.families.vote(features)
        language, surer = self.languages[family].vote(features)
        return language, min(sure, surer)


def train(texts: list[str], languages: list[str], family_of: Mapping[str, str] = FAMILY_OF) -> LanguageModel:
    """A model of all languages that occur in ``languages``."""
    samples = []
    for text in texts:
        features, counts = np.unique(_features(text), return_counts=True)
        samples.append((features, counts / max(float(np.sqrt((counts.astype(float) ** 2).sum())), 1.0)))
    families = [family_of.get(language, language) for language in languages]
    within = {}
    for family in sorted(set(families)):
        own = [k for k, f in enumerate(families) if f == family]
        within[family] = train_machines([samples[k] for k in own], [languages[k] for k in own])
    return LanguageModel(train_machines(samples, families), within)


def train_from(docs: DataFrame, usable: Column, max_documents: int = MAX_TRAINING_DOCUMENTS,
               family_of: Mapping[str, str] = FAMILY_OF) -> LanguageModel | None:
    """Train on at most ``max_documents`` per language of the documents for which ``usable`` holds.

    Only rows with a language and a text with letters count; without any there is no model.  The
    rows are those with the lowest hash of their id, so reruns train alike.
    """
    known = materialize(docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "doc_id", "lang", (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)).alias("at")))
    # Twice the share wanted of each language passes first, so that no task ranks all rows of a common one.
    shares = known.groupBy("lang").agg((2 * max_documents / F.count(F.lit(1))).alias("share"))
    order = Window.partitionBy("lang").orderBy("at", "doc_id")
    chosen = (lookup_join(known, materialize(shares), "lang").where(F.col("at") <= F.col("share"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_documents).select("doc_id"))
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), "doc_id").toPandas()
    sample = sample[sample["lang"].notna() & sample["text"].notna()].sort_values("doc_id", kind="stable")
    return train(sample["text"].tolist(), sample["lang"].tolist(), family_of) if len(sample) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text; without a model all are undetermined."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(t) if model else (UNDETERMINED, 0.0) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]})

    read = docs.select("doc_id", "text")
    return read.mapInPandas(predict, T.StructType([
        read.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
