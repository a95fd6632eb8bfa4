"""Archive references, source targets and rank-based token ids on rows made up for the tests."""

from __future__ import annotations

import os
import random
from struct import unpack

import pytest
from pyspark.sql import functions as F

from caskline.llm import mixing, token_files, token_ids, warc
from caskline.llm.token_ids import BytePairIds, WordEndIds, word_ids


def test_references_are_exact_and_repeated_ids_keep_their_payloads(spark, scratch_dir):
    big = 2 ** 60 + 1
    rows = [(big, "a" * 40), (big + 1, "a" * 40), (big + 2, "b"), (3, "same"), (5, "own"), (5, "same"), (9, None)]
    pages = spark.createDataFrame([(k, None, html) for k, html in rows], "page_id bigint, url string, html string")
    chunks = warc.read_chunks(warc.write_archives(pages, scratch_dir)).where("is_last").collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"] or 0, r["bytes_so_far"]) for r in chunks) == [
        (3, "response", 0, 4), (5, "response", 0, 3), (5, "revisit", 3, 4), (9, "response", 0, 0),
        (big, "response", 0, 40), (big + 1, "revisit", big, 40), (big + 2, "response", 0, 1)]
    assert {bytes(r["payload"]) for r in chunks if r["page_id"] == 5 and r["payload"]} == {b"own"}


def test_sources_meet_their_targets_despite_long_documents(spark):
    """Targets are computed anew: weights 5, 2, 1 in turn share 150% of all words, at most twice a source."""
    rng = random.Random(4)
    lengths = {name: [rng.choice((3, 40, 300)) for _ in range(600)] + [9000] * long
               for name, long in (("a", 3), ("b", 4), ("c", 1), (None, 2))}
    rows = [(k, "w " * n, source) for k, (source, n) in enumerate((s, n) for s, all_ in lengths.items() for n in all_)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(7)
    mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    found = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()}
    size = {name: sum(all_) for name, all_ in lengths.items()}
    weight, targets, free = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * sum(size.values())
    while True:
        level = free / sum(w for name, w in weight.items() if name not in targets)
        over = [name for name in weight if name not in targets and weight[name] * level > 2 * size[name]]
        if not over:
            break
        for name in over:
            targets[name] = 2 * size[name]
            free -= targets[name]
    targets |= {name: weight[name] * level for name in weight if name not in targets}
    for name, row in found.items():
        assert row["target"] == pytest.approx(targets[name])
        assert abs(row["taken"] - row["target"]) <= 0.005 * row["target"] and row["most"] <= 2


def test_ids_joined_by_rank_equal_the_tokenizers():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer, rng = word_ids(path), Tokenizer.from_file(path), random.Random(1)
    assert isinstance(encoder, BytePairIds)
    pool = ["a", "B", "é", "ß", " ", "  ", "\n", "\t", " ", "'s", "1", "²", "!", "中", "🙂", "́", "the", " of",
            "<|endoftext|>", "x" * 600, " " * 600]
    texts = ["".join(rng.choices(pool, [9] * 18 + [1, .1, .1], k=rng.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "ab" * 100_000]:
        ids = encoder.encode(text)
        assert list(unpack(f"<{len(ids) // 4}I", ids)) == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_marked_words_equal_the_tokenizers(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer, rng = word_ids(path), Tokenizer.from_file(path), random.Random(2)
    assert isinstance(encoder, WordEndIds)
    latin = [chr(c) for c in range(0x180) if not token_ids.NOT_LATIN.search(chr(c))]
    pool = ["a", "B", "é", "ß", " ", "  ", "\n", "\xa0", "'s", "'", "'LL", "1", "²", "!", "—", "’", "…", "the", " of", "ing "]
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += ["".join(rng.choices(latin, k=40)) for _ in range(1000)]
    monkeypatch.setattr(WordEndIds, "_words", None)         # no text falls back to the slower way
    for text in texts:
        ids = encoder.encode(text)
        assert list(unpack(f"<{len(ids) // 4}I", ids)) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_tokenize_each_text_once(spark, scratch_dir):
    calls = spark.sparkContext.accumulator(0)

    class Counting:
        """Stands in for a tokenizer: one id per character, some beyond 16 bits."""
        def encode(self, text):
            calls.add(1)
            return (text or "").encode("utf-32-le")

    docs = spark.createDataFrame([(k, "a🙂b"[:k % 4]) for k in range(40)], "doc_id bigint, text string")
    before, token_files.word_ids = token_files.word_ids, lambda _: Counting()
    try:
        found = token_files.read_token_files(token_files.write_token_files(docs, scratch_dir, "none")).collect()
    finally:
        token_files.word_ids = before
    assert {r["doc_id"]: bytes(r["ids"]).decode("utf-32-le") for r in found} == {k: "a🙂b"[:k % 4] + "\1" for k in range(40)}
    assert calls.value == 40
