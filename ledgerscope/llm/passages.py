"""Removal of passages that an earlier document already holds.

A window is a number of consecutive words; a word goes when some window over
it also starts in a document with a smaller id.  Grouping every window of a
corpus would shuffle far more than the corpus itself, so a count-min sketch
goes first:

1. Every window is represented by its anchor, the smallest hash among the
   shorter word runs inside it.  Equal windows have equal anchors, and
   neighbouring windows mostly share one, so there are few anchors to count.
   Each task counts the documents of its anchors in a sketch; the sketches are
   merged, cell by cell, into flags for "two or more".
2. A window whose anchor is flagged in every row of the sketch may be repeated.
   Only these windows are grouped, by a 96-bit hash of their words, which
   gives the smallest document of each.  The sketch can only overestimate, so
   no repeated window is lost.
3. Documents with such a window of a smaller document lose the words under it.

The sketch grows with the corpus, so that about one unrepeated window in fifty
passes it at any size.  It consists of blocks, and all cells of an anchor lie
in one block.  A sketch that fits every task is broadcast.  Beyond that size
the anchors travel to the blocks instead, and those found repeated are joined
back to their documents.  Exact copies of a text need no windows at all and are
set aside first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows
from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import saved

#: Words of an anchor.
ANCHOR_WORDS = 7
#: Rows of the sketch.
SKETCH_ROWS = 2
#: Bytes of text for each cell of a row; some six anchors then share forty cells.
BYTES_PER_CELL = 4
#: Largest row, as a power of two in cells, of a sketch that goes to every task (64 MB for both rows).
SHARED_BITS = 28
#: Largest row of one block, as a power of two in cells.
BLOCK_BITS = 25
#: Cells or anchors that a task gathers before it sends them on.
GATHERED = 4_000_000
#: Largest number of copy ids that goes to every task; a longer list is joined.
BROADCAST_IDS = 2_000_000

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _runs(hashes: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * factor + hashes[k:k + count]
    return out ^ (out >> np.uint64(29))


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window."""
    size = min(ANCHOR_WORDS, window)
    runs = _runs(hashes, size, _FACTORS[0]) * _FACTORS[1]
    count = max(0, len(hashes) - window + 1)
    out = runs[:count]
    for k in range(1, window - size + 1):
        out = np.minimum(out, runs[k:k + count])
    return out


def _sketch_bits(size: int) -> int:
    """Cells of a sketch row for ``size`` bytes of text, as a power of two."""
    return max(12, (size // BYTES_PER_CELL).bit_length())


def _block_bits(bits: int) -> int:
    """Cells of a block's row, as a power of two; there are at least 64 blocks."""
    return min(BLOCK_BITS, bits - 6)


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in each row of the sketch, numbered block by block and row by row."""
    inner = _block_bits(bits)
    blocks = (anchors * np.uint64(0x8CB92BA72F3D8DD7)) >> np.uint64(64 - bits + inner)
    return np.stack([((blocks * np.uint64(SKETCH_ROWS) + np.uint64(row)) << np.uint64(inner))
                     + ((anchors * factor) >> np.uint64(64 - inner))
                     for row, factor in zip(range(SKETCH_ROWS), (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)))])


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every stretch of equal neighbours."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *edges], [*edges, len(values)])) if len(values) else []


def _gathered(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Anchors of many documents at once, one of a kind per document, and the documents' ids."""
    anchors, keys, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch["id"].to_pylist(), batch["text"]):
            anchors.append(np.unique(_anchors(_word_hashes(text.as_py()), window)))
            keys.append(np.full(len(anchors[-1]), key, np.int64))
            held += len(anchors[-1])
            if held * SKETCH_ROWS > GATHERED:
                yield np.concatenate(anchors), np.concatenate(keys)
                anchors, keys, held = [], [], 0
    if held:
        yield np.concatenate(anchors), np.concatenate(keys)


def _sketch(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """``block`` and ``flags``: one bit per cell, set where two or more documents fall into it."""
    inner = _block_bits(bits)
    size = SKETCH_ROWS << inner

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, _ in _gathered(batches, window):
            found = np.sort(_cells(anchors, bits).ravel())
            # Two of a kind say as much as more of them.
            found = np.r_[found[:2], found[2:][found[2:] != found[:-2]]]
            blocks = found // np.uint64(size)
            inside = (found % np.uint64(size)).astype("<u4")
            parts = _stretches(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(blocks[a]) for a, _ in parts], pa.int32()),
                 pa.array([inside[a:b].tobytes() for a, b in parts], pa.binary())], names=["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks arrive sorted, so one block's counters are held at a time."""
        block, counts = None, np.zeros(size, np.uint8)

        def flags() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                               "flags": [np.packbits(counts > 1).tobytes()]})

        for batch in batches:
            for number, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                if number != block:
                    if block is not None:
                        yield flags()
                    block, counts[:] = number, 0
                found, times = np.unique(np.frombuffer(cells.as_py(), "<u4"), return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(times, 2), 2)
        if block is not None:
            yield flags()

    counted = docs.select("id", "text").mapInArrow(count, "block int, cells binary")
    return counted.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, flags binary")


def _flagged(cells: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Whether all cells of an anchor are set."""
    found = np.ones(cells.shape[1], bool)
    for row in cells:
        found &= (flags[row >> np.uint64(3)] >> (7 - (row & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return found


def _repeated_anchors(docs: DataFrame, sketch: DataFrame, window: int, bits: int) -> DataFrame:
    """``id`` and ``anchors``: each document's anchors that the sketch calls repeated.

    Anchors go to the task that holds their block.  Those that a sending task
    sees in two documents are repeated for certain and stay behind, so a
    passage in very many documents costs its block one question a task.
    """
    size = SKETCH_ROWS << _block_bits(bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, keys in _gathered(batches, window):
            _, place, times = np.unique(anchors, return_inverse=True, return_counts=True)
            blocks = np.where(times[place] > 1, -1, (_cells(anchors, bits)[0] // np.uint64(size)).astype(np.int64))
            order = np.argsort(blocks, kind="stable")
            blocks, anchors, keys = blocks[order], anchors[order], keys[order]
            parts = _stretches(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(blocks[a]) for a, _ in parts], pa.int32()),
                 pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                 pa.array([anchors[a:b].tobytes() for a, b in parts], pa.binary())], names=["block", "ids", "anchors"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's flags arrive before the questions to it."""
        flags = np.zeros(0, np.uint8)
        for batch in batches:
            for block, ids, asked, bytes_of in zip(*(batch[name] for name in ("block", "ids", "anchors", "flags"))):
                if bytes_of.is_valid:
                    flags = np.frombuffer(bytes_of.as_py(), np.uint8)
                    continue
                keys, anchors = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(asked.as_py(), np.uint64)
                if block.as_py() >= 0:
                    found = _flagged(_cells(anchors, bits) % np.uint64(size), flags)
                    keys, anchors = keys[found], anchors[found]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(anchors.view(np.int64))], names=["id", "anchor"])

    asked = saved(docs.select("id", "text").mapInArrow(ask, "block int, ids binary, anchors binary"), "passage-anchors")
    asked = asked.withColumn("flags", F.lit(None).cast("binary"))
    sent = asked.filter("block >= 0").unionByName(sketch, allowMissingColumns=True)
    sent = sent.repartition("block").sortWithinPartitions("block", F.col("flags").isNull())
    found = [rows.mapInArrow(answer, "id bigint, anchor bigint") for rows in (sent, asked.filter("block < 0"))]
    return found[0].unionByName(found[1]).groupBy("id").agg(F.collect_list("anchor").alias("anchors"))


def _candidate_windows(docs: DataFrame, window: int, size: int) -> DataFrame:
    """``a``, ``b`` (the window's hash) and ``id`` for windows that may be repeated, once per document.

    ``size`` is the number of bytes in all texts.
    """
    bits = _sketch_bits(size)
    sketch = _sketch(docs, window, bits)
    shared = None
    if bits <= SHARED_BITS:
        flags = np.zeros((SKETCH_ROWS << bits) // 8, np.uint8)
        part = (SKETCH_ROWS << _block_bits(bits)) // 8
        for row in sketch.toLocalIterator():  # at most SHARED_BITS long
            flags[row.block * part:(row.block + 1) * part] = np.frombuffer(row.flags, np.uint8)
        shared = docs.sparkSession.sparkContext.broadcast(flags)
        docs = docs.select("id", "text", F.lit(None).cast("array<bigint>").alias("anchors"))
    else:
        docs = docs.join(_repeated_anchors(docs, sketch, window, bits), "id").select("id", "text", "anchors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                sides: list[list[np.ndarray]] = [[], [], []]
                for key, text, repeated in zip(*batch.slice(start, 512).columns):
                    hashes = _word_hashes(text.as_py())
                    anchors = _anchors(hashes, window)
                    if shared is not None:
                        chosen = _flagged(_cells(anchors, bits), shared.value)
                    else:
                        chosen = np.isin(anchors.view(np.int64), repeated.values.to_numpy())
                    if chosen.any():
                        a, first = np.unique(_runs(hashes, window, _FACTORS[0])[chosen], return_index=True)
                        sides[0].append(a)
                        sides[1].append(_runs(hashes, window, _FACTORS[1])[chosen][first] >> np.uint64(32))
                        sides[2].append(np.full(len(a), key.as_py(), np.int64))
                if sides[0]:
                    a, b, keys = map(np.concatenate, sides)
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.astype(np.uint32).view(np.int32)),
                                                      pa.array(keys)], names=["a", "b", "id"])

    return docs.mapInArrow(run, "a bigint, b int, id bigint")


def _strip(text: str | None, repeated: list[int] | None, copy: bool, window: int) -> tuple[int, int, str]:
    """Number of words, number of removed words, and the rest joined by single spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    gone = np.zeros(len(words) + 1, np.int64)
    if copy and len(words) >= window:
        gone[0] = 1
    elif repeated:
        at = np.flatnonzero(np.isin(_runs(_word_hashes(text), window, _FACTORS[0]).view(np.int64), repeated))
        np.add.at(gone, at, 1)
        np.add.at(gone, at + window, -1)
    keep = np.cumsum(gone)[:-1] == 0
    rest = b" ".join([word for word, stays in zip(words, keep.tolist()) if stays]) if not keep.all() else b" ".join(words)
    return len(words), int(len(words) - keep.sum()), rest.decode("utf-8", "surrogatepass")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` of every row.

    Removed are all words under a window of ``window`` words that also starts
    in a document with a smaller id; windows are those of the input.  The
    words left are joined by single spaces.  Ids are integers.  Null texts
    have no words.  Rows that share an id count as one document, and rows
    without an id neither lose words nor take any from others.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    digests = saved(docs.filter(F.col("id").isNotNull() & F.col("text").isNotNull()).select(
        "id", F.md5("text").alias("digest"), F.octet_length("text").alias("size")), "text-digests")
    first = saved(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"),
                  "copied-texts")
    total = first.agg(F.sum("n")).first()[0] or 0
    copies = saved(with_key_value(digests.drop("size"), first, "digest", "first", total).filter("id > first").select(
        "id", F.lit(True).alias("copy")).distinct(), "copies")
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    marked = docs.join(copies, "id", "left")
    originals = marked.filter(F.col("copy").isNull() & F.col("id").isNotNull())
    size = digests.agg(F.sum("size")).first()[0] or 0
    windows = saved(_candidate_windows(originals, window, size), "repeated-windows")
    windows = windows.withColumn("key", F.struct("a", "b"))
    owners = windows.groupBy("key").agg(F.min("id").alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = with_key_value(windows, owners, "key", "owner", windows.count()).filter("id > owner").groupBy("id").agg(
        F.collect_set("a").alias("repeated"))
    # Copies lose all their words anyway, so their texts stay where they are.
    others = marked.filter(F.col("copy").isNotNull() | F.col("id").isNull())
    rows = originals.join(repeated, "id", "left").unionByName(others, allowMissingColumns=True).withColumn(
        "copy", F.coalesce("copy", F.lit(False)))

    def strip(ids, texts, windows_of, copied):
        out = [_strip(*row, window) for row in zip(texts, windows_of, copied)]
        return (ids, *zip(*((n, removed, hashlib.sha256(rest.encode("utf-8", "surrogatepass")).hexdigest(), rest)
                            for n, removed, rest in out)))

    return map_rows(rows, ["id", "text", "repeated", "copy"],
                    "id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string",
                    strip).withColumnRenamed("id", id_col)
