"""SentencePiece encoding and decoding with a unigram model.

The pieces are kept in a double-array trie over UTF-8 bytes, and the encoding
of a text is the split into pieces with the largest sum of log scores.  Pieces
hold the white-space marker only at their front, so no piece crosses from a
word into the next space and every stretch of spaces with its word is split on
its own; a worker keeps the splits it has seen.  New stretches are searched
together: the trie is walked from all their characters at once, then the best
scores move forward one start offset at a time.

Characters that no piece covers are written as byte pieces, so decoding gives
back every text exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_rows

SPACE = "▁"
#: How much worse an uncovered character scores than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Stretches whose split a worker keeps.
KEPT_STRETCHES = 400_000

_STRETCH = re.compile(r" *[^ ]+| +")


class DoubleArrayTrie:
    """Trie of byte strings in two arrays: the child of ``s`` by byte ``b`` is ``base[s] + b + 1``."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        size = 2 * len(children) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken, place = bytearray(size), {0: 0}
        taken[0] = 1
        search_from = [0] * 257  # by number of children: where the last such node found room
        for node, following in enumerate(children):
            if not following:
                continue
            steps = [byte + 1 for byte in sorted(following)]
            start = search_from[len(steps)]
            if len(steps) == 1:
                start = taken.index(0, start + steps[0]) - steps[0]
            while any([taken[start + step] for step in steps]):
                start += 1
            search_from[len(steps)] = start
            slot = place[node]
            base[slot] = start
            for step in steps:
                child = following[step - 1]
                taken[start + step] = 1
                check[start + step], value[start + step] = slot, values[child]
                place[child] = start + step
            if start + 1024 > size:
                size *= 2
                taken.extend(bytes(size - len(taken)))
                base, check, value = (np.concatenate([a, np.full(size - len(a), fill, np.int32)])
                                      for a, fill in ((base, 0), (check, -1), (value, -1)))
        self.base, self.check, self.value = base, check, value

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end and value of every key found in ``data`` from ``starts`` on, before their ``ends``."""
        found, state, at = [], np.zeros(len(starts), np.int32), starts
        while len(starts):
            inside = at < ends
            starts, ends, state, at = starts[inside], ends[inside], state[inside], at[inside]
            child = self.base[state] + data[at] + 1
            right = self.check[child] == state
            starts, ends, state, at = starts[right], ends[right], child[right], at[right] + 1
            value = self.value[state]
            known = value >= 0
            found.append((starts[known], at[known], value[known]))
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


class PieceModel:
    """Pieces with log scores, by id; ``byte_ids`` are the 256 byte pieces in order."""

    def __init__(self, pieces: Sequence[tuple[int, str, float]], byte_ids: Sequence[int], size: int):
        texts = {piece.replace(SPACE, " ").encode(): number for number, piece, _ in pieces}
        if any(b" " in text.lstrip(b" ") for text in texts):
            raise ValueError("a piece holds white space after other characters")
        self.trie = DoubleArrayTrie(texts)
        self.scores = np.full(size + 1, -np.inf)
        for number, _, score in pieces:
            self.scores[number] = score
        self.unknown = size
        self.scores[size] = min((score for *_, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_ids = np.array(byte_ids, np.int32)
        self.bytes = [b""] * size
        for text, number in texts.items():
            self.bytes[number] = text
        for byte, number in enumerate(byte_ids):
            self.bytes[number] = bytes([byte])
        self._kept: dict[str, bytes] = {}

    def _split(self, stretches: list[str]) -> list[bytes]:
        """The best pieces of each stretch, as packed 32-bit ids."""
        coded = [s.encode("utf-8", "surrogatepass") for s in stretches]
        data = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum([len(c) for c in coded])
        begins = np.r_[0, ends[:-1]]
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        owner = np.searchsorted(ends, chars, "right")
        start, end, piece = self.trie.matches(data.astype(np.int32), chars, ends[owner])
        after = np.r_[chars[1:], len(data)]
        covered = np.zeros(len(data) + 1, bool)
        single = after[np.searchsorted(chars, start)] == end
        covered[start[single]] = True
        bare = ~covered[chars]
        start, end = np.r_[start, chars[bare]], np.r_[end, after[bare]]
        piece = np.r_[piece, np.full(int(bare.sum()), self.unknown)]
        # Best scores belong to a stretch's own ends: position p + stretch number keeps its start and its end apart.
        which = np.searchsorted(ends, start, "right")
        offset = start - begins[which]
        order = np.argsort(offset, kind="stable")
        score = self.scores[piece]
        best = np.full(len(data) + len(coded), -np.inf)
        came, used = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        numbers = np.arange(len(coded))
        best[begins + numbers] = 0
        source, target = start + which, end + which
        bounds = np.flatnonzero(np.diff(np.r_[-1, offset[order]]))
        for low, high in zip(bounds, np.r_[bounds[1:], len(order)]):
            part = order[low:high]
            total = best[source[part]] + score[part]
            better = total > best[target[part]]
            part = part[better]
            goal = target[part]
            best[goal], came[goal], used[goal] = total[better], source[part], part
        at, stop = ends + numbers, begins + numbers
        paths, places = [], []
        while len(at):
            going = at > stop
            at, stop, numbers = at[going], stop[going], numbers[going]
            paths.append(used[at])
            places.append(numbers)
            at = came[at]
        edge, number = np.concatenate(paths)[::-1], np.concatenate(places)[::-1]
        order = np.argsort(number, kind="stable")
        edge, number = edge[order], number[order]
        width = np.where(piece[edge] == self.unknown, end[edge] - start[edge], 1)
        ids = np.repeat(piece[edge], width).astype(np.int32)
        raw = np.flatnonzero(ids == self.unknown)
        shift = np.arange(len(ids)) - np.repeat(np.cumsum(width) - width, width)
        ids[raw] = self.byte_ids[data[(np.repeat(start[edge], width) + shift)[raw]]]
        cuts = 4 * np.cumsum(np.bincount(number, width, len(coded))).astype(np.int64)
        packed = ids.tobytes()
        return [packed[low:high] for low, high in zip(np.r_[0, cuts[:-1]].tolist(), cuts.tolist())]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a text is read as if a space stood before it."""
        if len(self._kept) > KEPT_STRETCHES:
            self._kept.clear()
        kept = self._kept
        split = [_STRETCH.findall(" " + text) if text else [] for text in texts]
        new = list({stretch for stretches in split for stretch in stretches if stretch not in kept})
        if new:
            kept.update(zip(new, self._split(new)))
        return [np.frombuffer(b"".join(map(kept.__getitem__, stretches)), np.int32) for stretches in split]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece ids, without the space in front."""
        data = b"".join(map(self.bytes.__getitem__, ids))
        return data[data.startswith(b" "):].decode("utf-8", "replace")


def load_pieces(path: str) -> PieceModel:
    """The pieces of a SentencePiece model file.

    Scores of a unigram model are log probabilities and are taken as they
    are.  A byte-pair model only ranks its pieces, so its scores are set by
    Zipf's law: the piece of rank r has a probability in proportion to 1 / r.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    plain = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
    if model.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.UNIGRAM:
        total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
        plain = [(i, piece, -math.log(rank) - total) for rank, (i, piece, _) in enumerate(plain, 1)]
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces, which uncovered characters need")
    return PieceModel(plain, byte_ids, len(model.pieces))


def encode_documents(docs: DataFrame, model: PieceModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_pieces``, ``piece_ids`` and ``exact`` for every row.

    ``exact`` says that decoding the ids gives the text back.  Null and empty
    texts have no pieces.  Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(ids, texts):
        found = shared.value.encode(texts)
        exact = [shared.value.decode(pieces.tolist()) == (text or "") for pieces, text in zip(found, texts)]
        return ids, [len(pieces) for pieces in found], found, exact

    return map_rows(docs, [id_col, text_col], f"id {kind}, n_pieces bigint, piece_ids array<int>, exact boolean",
                    encode).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id",
                     ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``id_col`` and the text that the piece ids stand for (null ids: null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kind = encoded.schema[id_col].dataType.simpleString()
    return map_rows(encoded, [id_col, ids_col], f"id {kind}, decoded string", lambda keys, lists: (
        keys, [None if ids is None else shared.value.decode(ids) for ids in lists])
    ).withColumnsRenamed({"id": id_col, "decoded": text_col})
