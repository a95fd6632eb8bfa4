"""Token ids as compressed files: canonical Huffman codes with a length limit.

Code lengths come from the counts of all ids in the corpus, found by package
merge, so no code is longer than ``MAX_BITS`` and a single table lookup decodes
an id.  Files hold documents in ascending ``doc_id`` order as independent
blocks.  A block stores the bit offset of every ``STRIDE``-th id; decoding
starts at all of these checkpoints at once.

A file is ``MAGIC``, the size and the zlib-compressed code lengths, then blocks:
counts of documents, ids and 32-bit words, the document ids, their id counts,
the checkpoints and the bit stream.  All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from struct import calcsize, pack, unpack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.llm.storage import create, locate, spread
from caskline.llm.token_ids import word_ids
from caskline.operators.materialize import materialize

MAGIC = b"IDHUFF1\n"
MAX_BITS = 20
STRIDE = 64
BLOCK_IDS = 1 << 18
BLOCK_HEAD = "<IQQ"
NO_ID = np.iinfo(np.int64).min


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits per id (0: unused) of the shortest prefix code with no code over ``limit`` bits."""
    used = np.flatnonzero(counts)
    bits = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        bits[used] = 1
        return bits
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    weights, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        sorting = np.argsort(merged, kind="stable")
        weights = merged[sorting]
        levels.append(sorting < len(leaves))
    chosen = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:chosen].sum())
        bits[order[:own]] += 1
        chosen = 2 * (chosen - own)
    return bits


class Code:
    """Encoding and decoding tables of a set of canonical code lengths."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.width = int(bits.max(initial=1))
        ids = np.flatnonzero(bits)
        ids = ids[np.argsort(bits[ids], kind="stable")]        # canonical: by length, then by id
        span = np.left_shift(1, self.width - bits[ids].astype(np.int64))
        self.codes = np.zeros(len(bits), np.uint64)
        self.codes[ids] = (np.cumsum(span) - span) >> (self.width - bits[ids].astype(np.int64))
        self.ids = np.zeros(1 << self.width, np.uint32)
        self.ids[:span.sum()] = np.repeat(ids, span)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """32-bit words of the bit stream, and the bit offset of every ``STRIDE``-th id."""
        bits = self.bits[ids].astype(np.int64)
        ends = np.cumsum(bits)
        starts = ends - bits
        words = np.zeros((int(ends[-1]) >> 5) + 3 if len(ids) else 2, np.uint64)
        if len(ids):
            # A code reaches into at most two words; all codes that begin in a word are summed at once.
            wide = self.codes[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
            word = starts >> 5
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] += np.add.reduceat(wide >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
        return words.astype("<u4"), starts[::STRIDE].astype("<u8")

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, read from all checkpoints in parallel."""
        words = words.astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = checkpoints.astype(np.int64)
        ids = np.zeros((len(at), STRIDE), np.uint32)
        mask = np.uint64((1 << self.width) - 1)
        for step in range(STRIDE):
            at = at[:len(at) if step < (count - 1) % STRIDE + 1 else len(checkpoints) - 1]
            window = (pairs[at >> 5] >> (64 - self.width - (at & 31)).astype(np.uint64)) & mask
            found = self.ids[window.astype(np.int64)]
            ids[:len(at), step] = found
            at = at + self.bits[found]
        return ids.ravel()[:count]


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``(doc_id, wide, ids)`` of every document: little-endian numbers of 16 bits each, or 32 where one is ``wide``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_path), int(end_id).to_bytes(4, "little")
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(text.as_py()) + end, "<u4") for text in batch["text"]]
            wide = [bool(x.max() >> 16) for x in ids]
            short = [x.astype("<u4" if w else "<u2").tobytes() for x, w in zip(ids, wide)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(wide, pa.bool_()), pa.array(short, pa.binary())],
                                             ["doc_id", "wide", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id bigint, wide boolean, ids binary"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Document ids and token ids of successive documents, about ``BLOCK_IDS`` token ids at a time."""
    names, held, waiting = [], [], 0
    for batch in batches:
        for name, wide, ids in zip(batch["doc_id"], batch["wide"], batch["ids"]):
            names.append(name.as_py())
            held.append(np.frombuffer(ids.as_py(), "<u4" if wide.as_py() else "<u2"))
            waiting += len(held[-1])
            if waiting >= BLOCK_IDS:
                yield names, held
                names, held, waiting = [], [], 0
    if held:
        yield names, held


def id_counts(stored: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus; as many numbers as the vocabulary has entries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for _, held in _blocks(batches):
            some = np.bincount(np.concatenate(held), minlength=len(total))
            some[:len(total)] += total
            total = some
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = stored.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents as token files; returns ``(part, path, ids)``, one row per file in order.

    Each text is closed by ``end_id``; NULL and empty texts have only that.  Rows that repeat a
    ``doc_id`` are neighbours, and NULL ids come first.
    """
    # The code needs the counts of all ids, so the ids are kept until then: texts are tokenized once.
    stored = materialize(token_ids(docs, tokenizer_path, end_id))
    bits = code_lengths(id_counts(stored))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(bits)
        path, out, total = None, None, 0
        for names, held in _blocks(batches):
            if out is None:
                path, out = create(folder, ".ids")
                table = zlib.compress(bits.tobytes())
                out.write(MAGIC + pack("<I", len(table)) + table)
            ids = np.concatenate(held)
            words, checkpoints = code.encode(ids)
            out.write(pack(BLOCK_HEAD, len(held), len(ids), len(words)))
            out.write(np.array([NO_ID if name is None else name for name in names], "<i8").tobytes())
            out.write(np.array([len(x) for x in held], "<u8").tobytes())
            out.write(checkpoints.tobytes())
            out.write(words.tobytes())
            total += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]),
                                              pa.array([total])], ["part", "path", "ids"])

    ordered = stored.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return materialize(ordered.mapInArrow(write, "part int, path string, ids bigint"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from the files of ``write_token_files``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                system, inner = locate(path)
                with system.open_input_stream(inner) as file:
                    if file.read(len(MAGIC)) != MAGIC:
                        raise ValueError(f"{path} is not a token file")
                    table = file.read(unpack("<I", file.read(4))[0])
                    code = Code(np.frombuffer(zlib.decompress(table), np.uint8))
                    while head := file.read(calcsize(BLOCK_HEAD)):
                        docs, count, words = unpack(BLOCK_HEAD, head)
                        names = np.frombuffer(file.read(8 * docs), "<i8")
                        sizes = np.frombuffer(file.read(8 * docs), "<u8").astype(np.int64)
                        checkpoints = np.frombuffer(file.read(8 * -(-count // STRIDE)), "<u8")
                        ids = code.decode(np.frombuffer(file.read(4 * words), "<u4"), checkpoints, count)
                        ends = np.cumsum(sizes)
                        yield pd.DataFrame({
                            "doc_id": pd.array(names, "Int64").copy() if NO_ID not in names else
                            pd.array([None if n == NO_ID else n for n in names.tolist()], "Int64"),
                            "start": start + ends - sizes, "n_tokens": sizes,
                            "ids": [ids[b - n:b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist())]})
                        start += count

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)      # one row per file
    placed = materialize(files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))))
    return spread(placed, "part").mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
