"""Token ids in seekable compressed files.

A file is a row of independent zstandard frames followed by a seek table, in
the public seekable format: a skippable frame with each frame's compressed
size, original size and checksum, and a fixed footer.  Each data frame holds
some documents (ids, lengths, then their token ids as little-endian unsigned
32-bit integers); the last frame before the table lists the data frames with
their first document, so a reader fetches the table, the list and the one frame
it needs.

Tokenizers that drop white space give each word the same ids wherever it
stands, so a worker tokenises a word once and keeps its ids.
"""

from __future__ import annotations

import os
import re
import struct
import tempfile
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Token ids per data frame, at least.
FRAME_IDS = 65_536
#: Words whose ids a worker keeps.
KEPT_WORDS = 1_000_000
#: Texts that are tokenised together.
CHUNK_ROWS = 2048
#: Stands in a file for a missing id; the smallest number, so that such rows sort first.
NO_ID = -(1 << 63)
_SKIPPABLE, _FOOTER = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _END = struct.Struct("<III"), struct.Struct("<IBI")

Document = tuple[int | None, bytes]


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def write_frames(path: str, documents: Iterable[Document], frame_ids: int = FRAME_IDS) -> tuple[int, int]:
    """Write documents (id, packed token ids), sorted by id; returns their number and that of the token ids.

    The file appears under its name when it is complete.
    """
    store, target = _location(path)
    partial = f"{target}.{uuid.uuid4().hex}.part"
    packer, sizes, frames = zstandard.ZstdCompressor(level=3), [], []
    documents_written = ids_written = 0
    with store.open_output_stream(partial) as out:
        def put(data: bytes) -> None:
            packed = packer.compress(data)
            out.write(packed)
            sizes.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

        def put_documents(waiting: list[Document]) -> None:
            keys = np.array([NO_ID if key is None else key for key, _ in waiting], "<i8")
            lengths = np.array([len(ids) // 4 for _, ids in waiting], "<u4")
            frames.append((int(keys[0]), len(waiting)))
            put(struct.pack("<I", len(waiting)) + keys.tobytes() + lengths.tobytes() + b"".join(ids for _, ids in waiting))

        waiting, held = [], 0
        for key, ids in documents:
            waiting.append((key, ids))
            held += len(ids) // 4
            documents_written, ids_written = documents_written + 1, ids_written + len(ids) // 4
            if held >= frame_ids:
                put_documents(waiting)
                waiting, held = [], 0
        if waiting:
            put_documents(waiting)
        put(np.array(frames, "<i8").tobytes())
        table = b"".join(_ENTRY.pack(*entry) for entry in sizes) + _END.pack(len(sizes), 0x80, _FOOTER)
        out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
    store.move(partial, target)
    return documents_written, ids_written


class FrameReader:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, target = _location(path)
        self.file = store.open_input_file(target)
        end = self.file.size()
        count, _, magic = _END.unpack(self._read(end - _END.size, _END.size))
        if magic != _FOOTER:
            raise ValueError(f"{path} has no seek table")
        table = self._read(end - _END.size - count * _ENTRY.size, count * _ENTRY.size)
        self.entries, at = [], 0
        for packed, size, checksum in _ENTRY.iter_unpack(table):
            self.entries.append((at, packed, size, checksum))
            at += packed
        self.frames = np.frombuffer(self.frame(count - 1), "<i8").reshape(-1, 2).tolist()

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, number: int) -> bytes:
        """One frame's contents, checked against the seek table."""
        start, packed, size, checksum = self.entries[number]
        data = zstandard.ZstdDecompressor().decompress(self._read(start, packed), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data

    def documents(self, number: int) -> Iterator[tuple[int, np.ndarray]]:
        data = self.frame(number)
        count = struct.unpack_from("<I", data)[0]
        keys = np.frombuffer(data, "<i8", count, 4)
        ends = np.cumsum(np.frombuffer(data, "<u4", count, 4 + 8 * count), dtype=np.int64)
        ids = np.frombuffer(data, "<u4", offset=4 + 12 * count)
        for key, start, end in zip(keys.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            yield key, ids[start:end]

    def find(self, key: int) -> np.ndarray | None:
        """Token ids of one document (the first of that id), reading only the frames that can hold it."""
        first = [start for start, _ in self.frames]
        for number in range(max(0, bisect_right(first, key - 1) - 1), bisect_right(first, key)):
            for found, ids in self.documents(number):
                if found == key:
                    return ids
        return None

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for number in range(len(self.frames)):
            yield from self.documents(number)


class WordTokenizer:
    """Token ids of whole texts, for tokenizers whose tokens never hold or cross white space."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end_id], "<u4").tobytes()
        # Stands between words; no other character has its id.
        self.mark, self.mark_id = "\x01", -1
        ids = self._ids(f"{self.mark} {self.mark}")
        if len(ids) == 2:
            self.mark_id = ids[0]
        self.kept: dict[str, bytes] = {"": b""}
        # A tokenizer that marks the last token of a word needs nothing between plain words.
        self.last = np.array(sorted(number for token, number in self.tokenizer.get_vocab().items()
                                    if token.endswith("</w>")), "<u4")
        self.folds_case = bool(len(self.last)) and self._ids("AbÀ").tolist() == self._ids("abà").tolist()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words; a plain word is looked up in lower case and apart from a comma or stop after it."""
        parts, stems, others = [], set(), []
        for word in words:
            end = word[-1:] if word[-1:] in (",", ".") else ""
            stem = word[:len(word) - len(end)].lower()
            # Latin letters only: others may change their kind when they are normalised.
            if self.folds_case and stem.isalpha() and max(stem) < "\u0250":
                parts.append((word, stem, end))
                stems.add(stem)
                if end:
                    stems.add(end)
            else:
                others.append(word)
        new = [stem for stem in stems if stem not in self.kept]
        for start in range(0, len(new), 1000):
            part = new[start:start + 1000]
            ids = self._ids(" ".join(part))
            self._keep(part, ids, np.flatnonzero(np.isin(ids, self.last)) + 1, 0)
        for word, stem, end in parts:
            self.kept[word] = self.kept[stem] + self.kept[end]
        plain = [w for w in others if self.mark not in w] if self.mark_id >= 0 else []
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            ids = self._ids(f" {self.mark} ".join([*part, ""]))
            self._keep(part, ids, np.flatnonzero(ids == self.mark_id) + 1, 1)
        for word in set(others).difference(plain):
            self.kept[word] = self._ids(word).tobytes()

    def _keep(self, words: list[str], ids: np.ndarray, cuts: np.ndarray, between: int) -> None:
        """Each word's ids end ``between`` ids before its cut."""
        packed, ends = ids.tobytes(), (4 * cuts).tolist()
        for word, low, high in zip(words, [0, *ends[:-1]], ends, strict=True):
            self.kept[word] = packed[low:high - 4 * between]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Packed token ids of each text, with the end id."""
        if len(self.kept) > KEPT_WORDS:
            self.kept = {"": b""}
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        # No word holds a space, so one joined string is the quickest way to all of them.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")
        distinct = joined[0].as_py().split(" ")
        known = list(map(self.kept.get, distinct))
        if new := [word for word, ids in zip(distinct, known) if ids is None]:
            self._learn(new)
            known = list(map(self.kept.get, distinct))
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        pool, pool_starts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        # Every word's ids are copied from the pool to where the word stands.
        order = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[order])))
        ids = pool[np.repeat(pool_starts[order] - ends[:-1], sizes[order]) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [ids[low:high].tobytes() + self.end for low, high in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _worker_tokenizer(model: bytes, end_id: int) -> WordTokenizer:
    """The tokenizer of this worker, which keeps its words from task to task."""
    with tempfile.NamedTemporaryFile(suffix=".json") as copy:
        copy.write(model)
        copy.flush()
        return WordTokenizer(copy.name, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Tokenise every text and write the documents in ascending id order.

    Returns one row per file: ``path``, ``n_docs``, ``n_tokens`` and
    ``start``, the token ids in all files before it.  Null texts count as
    empty: they hold the end id only.  Rows without an id come first, with
    ``NO_ID`` in the file.  Repeated rows are all written, and rows that share
    an id stand in the order of their texts.  A task that runs again writes the
    same file again.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_tokenizer(model.value, end_id)

        def documents() -> Iterator[Document]:
            for batch in batches:
                for start in range(0, batch.num_rows, CHUNK_ROWS):
                    keys, texts = batch.slice(start, CHUNK_ROWS).columns
                    yield from zip(keys.to_pylist(), encoder.encode(texts))

        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}.zst"
        written = write_frames(path, documents())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [written[0]], "n_tokens": [written[1]]})

    store, target = _location(folder)
    store.create_dir(target)
    rows = docs.select(F.col(id_col).cast("bigint"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    # One row per file, so this stays small.
    files = sorted(rows.mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint").collect())
    starts = np.cumsum([0] + [f.n_tokens for f in files]).tolist()
    return spark.createDataFrame([(f.path, f.n_docs, f.n_tokens, start) for f, start in zip(files, starts) if f.n_docs],
                                 "path string, n_docs bigint, n_tokens bigint, start bigint")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: ``id_col``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the token ids of all documents before it, and the
    checksum covers the document's ids as little-endian 32-bit integers.
    """
    names = [id_col, "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                reader = FrameReader(path)
                for number in range(len(reader.frames)):
                    rows = []
                    for key, ids in reader.documents(number):
                        rows.append((None if key == NO_ID else key, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    count = max(1, files.count())
    return files.select("path", "start").repartition(count).mapInArrow(read, ", ".join(f"`{n}` bigint" for n in names))
