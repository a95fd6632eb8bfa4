"""Spelling variants, licence scans and whitening against plain versions on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from caskline.llm import licences, spelling, whitening

PHRASES = {"gnu general public license": "gpl", "cc by": "cc-by", "mit license": "mit"}


# --- spelling variants ---------------------------------------------------------------------

def one_letter_apart(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= times * counts[word]:
                form[word] = best

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(spark, counts, times):
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    return {r["word"]: tuple(r[c] for c in ("form", "root", "n", "n_near", "form_n"))
            for r in spelling.group_variants(words, times).collect()}


def test_variants_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_PER_PART", 40)        # nodes are then shared across parts
    rng = np.random.default_rng(5)
    counts = {"".join(rng.choice(list("abé"), rng.integers(1, 7))): int(10 ** rng.uniform(0, 4)) for _ in range(400)}
    assert variants(spark, counts, 3) == plain_variants(counts, 3)


def test_double_letters_ties_and_chains(spark):
    counts = {"boook": 1, "book": 10, "books": 100, "bookz": 100, "cooks": 1000, "a" * 300: 2, "a" * 299: 50}
    found = variants(spark, counts, 10)
    assert found == plain_variants(counts, 10)
    assert found["boook"][:2] == ("book", "cooks") and found["boook"][3] == 1
    assert found["book"][0] == "books"


def test_words_are_whole_runs_with_only_ascii_lowered(spark, docs):
    texts = ["Émigrés ÉMIGRÉS, reading-READING readings2", None, "", "reading", "x" * 200_000 + " " + "X" * 200_000]
    counted = {r["word"]: r["n"] for r in spelling.count_words(docs(texts), min_letters=7, min_count=2).collect()}
    assert counted == {"reading": 3, "x" * 200_000: 2}


def test_no_words_no_variants(spark, docs):
    words = spelling.count_words(docs([None, "short words"]))
    assert spelling.group_variants(words).count() == 0


# --- licences --------------------------------------------------------------------------------

@pytest.mark.parametrize(("expression", "named", "accepted"), [
    ("MIT", {"mit"}, True),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, False),
    ("(GPL-2.0-or-later OR MIT) AND Apache-2.0 */", {"gpl", "mit", "apache"}, True),
    ("GPL-3.0 AND MIT OR ISC", {"gpl", "mit", "isc"}, True),       # and binds before or
    ("GPL-3.0 AND (MIT OR ISC)", {"gpl", "mit", "isc"}, False),
    ("MIT or whatever you like", {"mit"}, True),
    ("((MIT", {"mit"}, True),
])
def test_expressions(expression, named, accepted):
    assert licences.evaluate(expression) == (named, accepted)


@pytest.mark.parametrize("expression", ["", "(", "AND MIT", "see the file"])
def test_no_expression(expression):
    assert licences.evaluate(expression) is None


def test_scan_counts_every_place(docs):
    texts = [
        "MIT License. The mit-license, CC BY CC BY 4.0",
        "submit license; mit licenses",                            # parts of words do not count
        "# SPDX-License-Identifier: GPL-2.0-only OR Apache-2.0\nprint()",
        None, "", "naïve GNU\n General PUBLIC license",
    ]
    found = {r["doc_id"]: r for r in licences.scan_licences(docs(texts), PHRASES).collect()}
    first = found[0]
    assert (first["n_words"], first["n_base"], first["first_word"], first["last_word"]) == (11, 4, 0, 7)
    assert first["base_labels"] == ["cc-by", "mit"]
    assert found[1]["n_base"] == 0 and found[1]["score"] == 0 and found[1]["first_word"] is None
    assert found[2]["labels"] == ["apache", "gpl"] and found[2]["base_labels"] == [] and found[2]["accepted"]
    assert [found[k]["n_words"] for k in (3, 4)] == [0, 0]
    assert (found[5]["n_words"], found[5]["first_word"], found[5]["labels"]) == (5, 1, ["gpl"])


def test_scan_keeps_repeated_and_missing_ids(docs):
    big = 2 ** 60 + 1
    found = licences.scan_licences(docs(["MIT license", "x", "cc by"], ids=[big, big, None]), PHRASES)
    assert sorted((r["doc_id"] or 0, r["n_base"]) for r in found.collect()) == [(0, 1), (big, 0), (big, 1)]
    assert licences.scan_licences(docs([]), PHRASES).count() == 0


# --- whitening ---------------------------------------------------------------------------------

def test_slicing_counts_and_components():
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    spectrum = np.array([9.0, 9.0, 9.0, 5.0, 5.0 - 1e-7, 2.0, 1.0, 0.5, 0.1, 0.0, 0.0, 0.0])
    matrix = q @ np.diag(spectrum) @ q.T
    matrix = (matrix + matrix.T) / 2
    assert [whitening.eigenvalues_above(matrix, s) for s in (10, 8, 4, 1.5, 0.05, -1)] == [0, 3, 5, 6, 9, 12]
    values, vectors = whitening.leading_components(matrix, 16)
    assert np.allclose(values, spectrum[:9], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def vectors(spark, rows):
    exact = [(k, v and [c if c is None else float(c) for c in v], 0, "x") for k, v in rows]
    frame = spark.createDataFrame(exact, "id bigint, v array<float>, n int, whitened string")
    return whitening.whiten(frame, "id", "v", components=3)


def test_whitening_matches_dense_algebra(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 6)) * [4, 3, 2, 1, 0.5, 0.2] + 1).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(1000 + k, data[0].tolist()) for k in range(500)]
    odd = [(2 ** 60 + 1, data[1].tolist()), (None, data[2].tolist()), (5001, None), (5002, [1.0, None, 1, 1, 1, 1]),
           (5003, [float("nan")] * 6), (5004, [float("inf")] * 6), (5005, [])]
    found = vectors(spark, rows + odd).collect()
    assert len(found) == 802 and 2 ** 60 + 1 in {r["id"] for r in found}

    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T - 1e6, bias=True)
    values, directions = (a[..., ::-1][..., :3] for a in np.linalg.eigh(covariance))
    expected = (x - sums / n) @ directions / np.sqrt(values)
    by_id = {r["id"]: r for r in found}
    white = np.array([by_id[k]["whitened"] for k in range(300)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert [by_id[k]["deviation"] for k in range(300)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(by_id[0]["explained"], values / np.trace(covariance))
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9
    assert by_id[1000]["whitened"] == by_id[0]["whitened"]


def test_whitening_of_other_lengths_and_still_vectors(spark):
    found = {r["id"]: r for r in vectors(spark, [(1, [1, 2]), (2, [3, 4]), (3, [5] * 3), (4, [5] * 3)]).collect()}
    assert [len(found[k]["whitened"]) for k in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert abs(found[1]["whitened"][0]) == pytest.approx(1)
    assert (found[3]["n"], found[3]["deviation"], found[3]["identity_error"]) == (1, 0, 0)
    assert vectors(spark, []).count() == 0
