"""Web archives and embedding groups against brute force."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pytest

from caskline.llm import embedding_index, warc


def test_archives_round_trip_in_chunks(spark, scratch_dir):
    html = ["<p>a</p>", None, "", "é" * 5000, "<p>a</p>", "line\r\n\r\nWARC/1.1\r\n", "é" * 5000]     # made up
    pages = spark.createDataFrame([(k, f"http://x.example/ {k}\n", h, "clash") for k, h in enumerate(html)],
                                  "page_id bigint, url string, html string, record_type string")
    chunks = warc.read_chunks(warc.write_archives(pages, scratch_dir), chunk_bytes=999).collect()
    for page_id, text in enumerate(html):
        own = sorted((c for c in chunks if c["page_id"] == page_id), key=lambda c: c["chunk"])
        payload = (text or "").encode()
        first = min(k for k, h in enumerate(html) if (h or "") == (text or ""))
        last = own[-1]
        assert (last["bytes_so_far"], last["is_last"]) == (len(payload), True)
        assert last["digest_so_far"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if first == page_id:
            assert last["record_type"] == "response" and last["refers_to"] is None
            assert b"".join(c["payload"] for c in own) == payload and all(len(c["payload"]) <= 999 for c in own)
        else:
            assert (last["record_type"], last["refers_to"]) == ("revisit", first)
    assert warc.read_chunks(warc.write_archives(pages.where("false"), scratch_dir)).count() == 0


def test_payloads_are_cut_before_they_are_written(spark, scratch_dir):
    html = ["é" * 5000, "", None, "x" * 1400]     # made up
    pages = spark.createDataFrame([(k, None, h, None) for k, h in enumerate(html)],
                                  "page_id bigint, url string, html string, refers_to bigint")
    assert max(len(r["part"]) for r in warc.payload_chunks(pages, chunk_bytes=700).collect()) == 700
    archives = warc.write_archives(pages, scratch_dir, least_bytes=1, chunk_bytes=700)
    payloads = {r["page_id"]: bytes(r["payload"]) for r in warc.read_chunks(archives).collect()}
    assert payloads == {k: (h or "").encode() for k, h in enumerate(html)}


@pytest.mark.parametrize("slice_rows", [2048, 16])
def test_embedding_links_match_brute_force(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(embedding_index, "SLICE_ROWS", slice_rows)      # 16: crowded cells are split
    monkeypatch.setattr(embedding_index, "CELL_VECTORS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    rows = [(centres[k % 60] + rng.normal(size=16) * 0.15).astype(np.float32).tolist() for k in range(600)]
    rows += [rows[0]] * 5 + [[0.0] * 16, None, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16]
    frame = spark.createDataFrame([(k, r, -1) for k, r in enumerate(rows)], "vec_id bigint, embedding array<float>, cell int")
    found = {r["vec_id"]: r for r in embedding_index.near_duplicates(frame).collect()}
    unit = np.array(rows[:605], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    got = np.array([found[k]["n_links"] for k in range(605)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert found[600]["component_id"] == 0
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k in range(605, 610))
    assert embedding_index.near_duplicates(frame.where("false")).count() == 0


def test_guests_of_a_slice_are_compared_batch_by_batch(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5, 8))[np.arange(400) % 5] + rng.normal(size=(400, 8)) * 0.2
    rows = pd.DataFrame({"target": 0, "part": 0, "first": np.arange(400), "copies": 1 + np.arange(400) % 3,
                         "embedding": list(vectors), "filed": np.arange(400) < 30})
    unit, held = embedding_index._unit, []
    monkeypatch.setattr(embedding_index, "_unit", lambda some: held.append(len(some)) or unit(some))
    found = pd.concat(embedding_index.search_slices((rows[at:at + 20] for at in range(0, 400, 20)), 0.9))
    near = unit(rows["embedding"]) @ unit(rows["embedding"]).T >= 0.9
    near[30:, 30:] = False
    np.fill_diagonal(near, False)
    links = near @ rows["copies"].to_numpy()
    assert found.groupby("vec_id")["links"].sum().to_dict() == {k: n for k, n in enumerate(links) if n}
    assert max(held) == 30


def test_cells_are_visited_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(embedding_index, "CELL_VECTORS", 10)
    monkeypatch.setattr(embedding_index.MultiIndex, "visits", None)      # here only, not in the workers
    rng = np.random.default_rng(8)
    rows = [(k, (np.eye(8)[k % 8] + rng.normal(size=8) * 0.01).tolist()) for k in range(160)]
    found = embedding_index.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert {(r["n_links"], r["component_id"] == r["vec_id"] % 8) for r in found.collect()} == {(19, True)}


def test_vectors_visit_few_cells_and_find_their_neighbours():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = embedding_index.fit_index(vectors[:4000], 1_000_000, 0.9)
    held = np.bincount(index.cells(vectors), minlength=len(index.halves[0]) * len(index.halves[1]))
    probes = vectors[4000:]                     # not part of the sample
    near = embedding_index._at_cosine(probes, 0.9, rng)
    own, other = index.cells(probes), index.cells(near)
    visits, back = (list(index.visits(v)) for v in (probes, near))
    assert [cells[0] for cells in visits] == own.tolist()
    found = [b in there if a >= b else a in here for a, b, there, here in zip(own, other, visits, back)]
    assert np.mean(found) >= 0.9
    assert np.mean([held[cells].sum() for cells in visits]) < 0.25 * len(vectors)


def test_vectors_link_only_within_their_length(spark):
    rows = [(k, [1.0, 0.0][:1 + k % 2]) for k in range(6)]
    found = embedding_index.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert {tuple(r) for r in found.collect()} == {(k, 2, k % 2) for k in range(6)}
