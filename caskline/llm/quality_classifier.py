"""Text quality by supervised subword embeddings.

Every word, word pair and character n-gram has a learned vector, found by
hashing.  A document is the average of its vectors, and a softmax layer on top
gives the probability of each class.  Vectors and layer are trained together
by stochastic gradient descent on a bounded sample of labelled documents, read
whole.

The layer is linear, so once trained each feature has one number: what its
vector adds to the difference between the classes.  Scoring averages those
numbers over all features of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.llm.text_features import ngram_features

BITS, CHAR_SIZES = 17, (2, 4)
MAX_TRAINING_DOCUMENTS = 4000


@dataclass
class QualityModel:
    """``gain`` per feature and ``bias``, both towards class 1."""
    gain: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability of class 1; a text without features is judged by the bias alone."""
        features = ngram_features(text or "", BITS, CHAR_SIZES)
        margin = self.bias + (float(self.gain[features].mean()) if len(features) else 0.0)
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -50, 50))))


def train(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 6, rate: float = 2.0,
          seed: int = 7) -> QualityModel:
    """Stochastic gradient descent, one document a step, with a rate that falls to zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
    samples = []
    for text, label in zip(texts, labels):
        features, counts = np.unique(ngram_features(text or "", BITS, CHAR_SIZES), return_counts=True)
        samples.append((features.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32), int(label)))
    steps, done = epochs * len(samples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(samples)):
            features, shares, label = samples[k]
            document = shares @ vectors[features]
            logits = layer @ document + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[label] -= 1.0
            pace = rate * (1 - done / steps)
            back = error @ layer
            layer -= pace * np.outer(error, document)
            bias -= 0.1 * pace * error
            # Scaled by the number of features, so that long documents teach as much as short ones.
            vectors[features] -= pace * np.sqrt(len(features)) * shares[:, None] * back
            done += 1
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def train_from(docs: DataFrame, labels: DataFrame, usable: Column,
               max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents for which ``usable`` holds.

    They are those with the lowest hash of their id, so reruns train alike.
    """
    chosen = (labels.where(usable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    return train(sample["text"].tolist(), sample["quality"].tolist())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every whole text, NULL and empty ones included."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    read = docs.select("doc_id", "text")
    return read.mapInPandas(score, T.StructType([read.schema["doc_id"], T.StructField("score", T.DoubleType())]))
