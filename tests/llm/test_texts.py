"""Text operators against brute force, round trips and held-out accuracy, odd rows included.

All texts, numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from caskline.llm import (language, mixing, packing, pseudonyms, quality_classifier, quality_rules, simhash,
                          token_files)
from caskline.llm.token_ids import word_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "one", "a b c d e a b c d e a b", "x\n\nx\ny\r\nx", "é ß #$% <b>", "word " * 3000,
       "same text here for two rows", "same text here for two rows"]


def brute_statistics(text):
    words = WORD.findall(text or "")
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_brute_force(docs):
    rows = quality_rules.document_statistics(docs(ODD)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == dict(enumerate(map(brute_statistics, ODD)))


def test_learned_rules_find_what_labels_mark(spark, docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(150)]
    junk = [" ".join(word() + "***" for _ in range(60)) for _ in range(90)]
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 240, 2)] + [(0, None)], "doc_id bigint, quality int")
    judged = quality_rules.judge_documents(docs(clean + junk), labels).collect()
    assert all(r["kept"] == (r["doc_id"] < 150) for r in judged)
    unlabelled = quality_rules.judge_documents(docs(clean), labels.where("false")).collect()
    assert all(r["kept"] for r in unlabelled)
    assert quality_rules.judge_documents(docs([]), labels).count() == 0


def brute_fingerprint(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force(docs):
    rows = simhash.fingerprints(docs(ODD + ["A B É c D e f"])).collect()
    assert {r["doc_id"]: r["fp"] % 2 ** 64 for r in rows} == dict(enumerate(map(brute_fingerprint, ODD + ["A B É c D e f"])))


@pytest.mark.parametrize("max_bits, list_rows", [(4, 8192), (4, 40), (2, 8192), (6, 8192)])
def test_similar_fingerprints_connect_as_all_pairs_do(spark, monkeypatch, max_bits, list_rows):
    monkeypatch.setattr(simhash, "LIST_ROWS", list_rows)     # 40: the long lists are split
    rng = np.random.default_rng(max_bits)
    seeds = rng.integers(0, 2 ** 63, 12, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(300)]
    values = np.unique([int(seeds[k % 12]) ^ f for k, f in enumerate(flips)] + [0]).astype(np.uint64)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")
    found = {(r["a"], r["b"]) for r in simhash.similar_fingerprints(prints, max_bits).collect()}
    near = {(int(a), int(b)) for a in range(len(values)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= max_bits)}

    def groups(links, count):
        root = list(range(count))
        def top(k):
            while root[k] != k:
                k = root[k]
            return k
        for a, b in links:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return [top(k) for k in range(count)]
    at = {int(v): k for k, v in enumerate(values.view(np.int64))}
    links = {(at[a], at[b]) for a, b in found}
    assert groups(links, len(values)) == groups(near, len(values))


def test_copies_form_groups_named_by_their_smallest_document(docs):
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs(ODD)).collect()}
    assert (rows[0], rows[1], rows[2]) == (0, 0, 0) and rows[9] == rows[8] == 8 and rows[3] == 3


def test_personal_data_changes_within_its_format(docs):
    text = ("Und.34@mail.example.com und.34@mail.example.com 4028005252517056 27.189.188.194 +1 (017) 555-7713 "
            "017-555-7713 2024-02-29 12/31/1999 123-45-6789")
    keep = ["4028005252517057 2023-02-30 000-12-1234 plain 12 words", None, "", "no digits"]
    rows = pseudonyms.pseudonymize_documents(docs([text, *keep]), "key").orderBy("doc_id").collect()
    new, old = rows[0]["text"].split(" "), text.split(" ")
    assert [r["text"] for r in rows[1:]] == keep
    assert len(rows[0]["text"]) == len(text)
    assert new[0].lower() == new[1] and new[6].replace(")", "")[-8:] == new[7][-8:]
    changed = [k for k, (a, b) in enumerate(zip(old, new)) if a != b]
    assert changed == [0, 1, 2, 3, 5, 6, 7, 8, 9, 10]
    digits = [int(c) for c in reversed(new[2])]
    assert sum(digits[::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) % 10


def test_the_permutation_is_one(spark):
    pairs = spark.range(17 * 13).select(pseudonyms.permute(
        F.floor(F.col("id") / 13), F.col("id") % 13, (17, 13), "key", "test").alias("p")).select("p.a", "p.b")
    assert {tuple(r) for r in pairs.collect()} == {(a, b) for a in range(17) for b in range(13)}


def test_mixing_meets_targets_and_reruns_agree(docs):
    rng = random.Random(5)
    frame = docs(["w " * rng.randint(0, 40) for _ in range(3000)], origin=[str(min(k % 7, 4)) for k in range(3000)])
    frame = frame.withColumn("source", F.when(F.col("origin") != "3", F.col("origin")))
    rows = mixing.mix_sources(frame).collect()
    again = mixing.mix_sources(frame.repartition(5)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again)) and len(rows) == 3000
    taken, target = Counter(), {}
    for r in rows:
        source = min(r["doc_id"] % 7, 4)
        taken[source] += r["copies"] * r["size"]
        target[source] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_mixing_takes_blank_and_missing_tables(docs):
    assert all(r["copies"] == 0 for r in mixing.mix_sources(docs([None, "", " "])).collect())
    assert mixing.mix_sources(docs([])).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    texts = ODD[1:] + ["  a b", "a  b \n c ", "It's 12ab, don't!", "İSTANBUL ΣΑΣ", "<|endoftext|> x",
             "a <|startoftext|>b c<|endoftext|>", "é ́ a\x1c b"]
    assert [np.frombuffer(word_ids(path).encode(t), "<u4").tolist() for t in texts] == \
        [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_packing_places_every_piece_once_without_gaps(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    texts = ODD + ["ab " * rng.randint(1, 90) for _ in range(300)]
    pieces = packing.pack_pieces(packing.token_pieces(docs(texts), path, capacity=64), capacity=64).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert len(p["ids"]) == 4 * p["length"] and p["start"] * 4 == len(whole.get(p["doc_id"], b""))
        whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert whole == {k: word_ids(path).encode(t) + bytes(4) for k, t in enumerate(texts)}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(p["length"] for p in pieces) / 64 + 1


def test_packed_corpus_holds_the_ids_of_every_document(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = {}
    for p in sorted(corpus_pipeline.pack_sequences(spark, docs(ODD), "").collect(), key=lambda p: (p["doc_id"], p["piece"])):
        assert zlib.crc32(p["ids"]) == p["ids_crc32"]
        whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + p["ids"]
    assert whole == {k: word_ids(path).encode(t) + bytes(4) for k, t in enumerate(ODD)}


def test_codes_stay_within_the_limit_and_decode(spark):
    rng = np.random.default_rng(2)
    for size, top in ((1, 3), (64, 2), (65, 900), (70_000, 40_000)):
        ids = np.minimum(rng.zipf(1.15, size) - 1, top).astype(np.uint32)
        bits = token_files.code_lengths(np.bincount(ids), limit=17)
        code = token_files.Code(bits)
        assert bits.max() <= 17 and (code.decode(*code.encode(ids), size) == ids).all()


def test_token_files_round_trip(docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs(ODD), scratch_dir, path)
    start = 0
    for row in sorted(token_files.read_token_files(files).collect(), key=lambda r: r["doc_id"]):
        ids = word_ids(path).encode(ODD[row["doc_id"]]) + (1).to_bytes(4, "little")
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row["n_tokens"]
    assert start > 3000


def sample(spark, data_root):
    source = data_root / "sf0.01"
    return spark.read.parquet(str(source / "documents.parquet")), spark.read.parquet(str(source / "labels.parquet"))


def test_quality_scores_hold_out(spark, data_root, docs):
    frame, labels = sample(spark, data_root)
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.train_from(frame, labels, ~kept)
    rows = quality_classifier.score_documents(frame, model).join(labels, "doc_id").where(kept).collect()
    assert np.mean([(r["score"] >= 0.3) == bool(r["quality"]) for r in rows]) > 0.93
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score_documents(docs(ODD), model).collect())


def test_languages_hold_out(spark, data_root, docs):
    frame, _ = sample(spark, data_root)
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train_from(frame, ~kept)
    rows = language.identify(frame, model).join(frame.select("doc_id", "lang"), "doc_id").where(kept & F.col("lang").isNotNull()).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.95
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs(ODD + ["12 34"]), model).collect()}
    assert odd[0] == odd[1] == odd[2] == odd[10] == "und" and odd[8] != "und"
