"""Benchmark passages in training documents, found with a suffix automaton.

All test items are joined into one generalised suffix automaton over words:
its states stand for the word sequences that occur in some item, and walking a
document through it gives, at every word, the longest sequence ending there
that also occurs in an item.  Whenever that length reaches the window length,
the window's words are hit; an item shorter than a window is one window as a
whole.

Most document words never take part in a match.  Each text is therefore turned
into item word numbers first, and only runs of words whose neighbouring pairs
all occur in the items are walked; a run shorter than the shortest window
cannot hold one.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows

#: Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))

#: Largest total length of the test items, in characters; the automaton goes to every task.
MAX_ITEM_CHARS = 200_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of the items' words, with the items of every window."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = 13):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        number = self.vocabulary.setdefault
        texts = [(item, [number(word, len(self.vocabulary) + 1) for word in words_of(text)])
                 for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min([window, *(len(words) for _, words in texts)])
        #: State and length of a window, with the items that hold it.
        self.items_at: dict[tuple[int, int], set] = defaultdict(set)
        for item, words in texts:
            size = min(window, len(words))
            for state, length, _ in self._walk(words, size):
                if length == size:
                    self.items_at[state, size].add(item)
        self.sizes = sorted({size for _, size in self.items_at}, reverse=True)
        pairs = {(a, b) for _, words in texts for a, b in zip(words, words[1:])}
        base = len(self.vocabulary) + 1
        self.pairs = np.array(sorted(a * base + b for a, b in pairs), np.int64)

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the sequence that ends in state ``last``; the new sequence's state."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _walk(self, words: Iterable[int], longest: int):
        """State, matched length (at most ``longest``) and position after each word."""
        state = length = 0
        for position, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                if length > longest:
                    length = longest
                while self.length[self.link[state]] >= length:
                    state = self.link[state]
            yield state, length, position

    def _windows(self, words: list[int]):
        """End position, size and items of every window that occurs in ``words``."""
        for state, length, position in self._walk(words, self.window):
            for size in self.sizes:
                if size <= length:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    items = self.items_at.get((state, size))
                    if items:
                        yield position, size, items

    def matches(self, text: str | None) -> tuple[int, np.ndarray, set]:
        """Number of words, a flag per hit word, and the items with a window in ``text``."""
        words = words_of(text)
        hit = np.zeros(len(words), bool)
        found: set = set()
        if not self.items_at or len(words) < self.shortest:
            return len(words), hit, found
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        linked = self._known_pairs(numbers)
        edges = np.flatnonzero(np.diff(np.r_[False, linked, False]))
        runs = list(zip(edges[::2], edges[1::2] + 1))
        if self.shortest == 1:
            runs = [(0, len(words))]
        for start, end in runs:
            if end - start >= self.shortest:
                for position, size, items in self._windows(numbers[start:end].tolist()):
                    hit[start + position + 1 - size:start + position + 1] = True
                    found |= items
        return len(words), hit, found

    def _known_pairs(self, numbers: np.ndarray) -> np.ndarray:
        """For each word but the last, whether it and the next one are neighbours in an item."""
        known = (numbers[:-1] > 0) & (numbers[1:] > 0)
        if len(self.pairs):
            at = np.flatnonzero(known)
            keys = numbers[at] * (len(self.vocabulary) + 1) + numbers[at + 1]
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known[at] = self.pairs[place] == keys
        else:
            known[:] = False
        return known


def build_automaton(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                    window: int = 13) -> ItemAutomaton:
    """The automaton of a table of test items, refused above ``MAX_ITEM_CHARS`` characters."""
    size = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    if size > MAX_ITEM_CHARS:
        raise ValueError(f"test items hold {size} characters; at most {MAX_ITEM_CHARS} fit every task")
    return ItemAutomaton(((row[0], row[1]) for row in items.select(id_col, text_col).toLocalIterator()), window)


def without_hits(text: str | None, hit: np.ndarray) -> str | None:
    """``text`` without its hit words and what stands between neighbouring ones."""
    if text is None or not hit.any():
        return text
    data = text.encode("utf-8", "surrogatepass")
    spaces = np.frombuffer(data.translate(_FOLD), np.uint8) == 32
    edges = np.flatnonzero(np.diff(np.r_[True, spaces, True]))
    starts, ends = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    kept, at = [], 0
    for first, last in zip(runs[::2], runs[1::2] - 1):
        kept.append(data[at:starts[first]])
        at = ends[last]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       max_share: float = 0.05, with_row: bool = False) -> DataFrame:
    """What each document shares with the test items, and its text without it.

    Columns: ``id_col``, ``n_words``, ``n_hit`` (words inside a window that
    also occurs in an item), ``n_items`` and ``item_ids`` (items with such a
    window, sorted as text), ``items_sha256`` of their comma-joined ids,
    ``contaminated`` (any hit, and at least ``max_share`` of the words) and
    ``clean_text``, where the hit spans are removed from contaminated
    documents; others keep their text.  Null and wordless texts have no
    words and are clean; null items and items without words match nothing.
    Repeated rows stay repeated.
    ``with_row`` adds the input row as the struct ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        build_automaton(items, item_id_col, item_text_col, window))
    kind = docs.schema[id_col].dataType.simpleString()
    per_mille = round(1000 * max_share)

    def judge(ids, texts):
        automaton = shared.value
        rows = []
        for key, text in zip(ids, texts):
            words, hit, found = automaton.matches(text)
            hits = int(hit.sum())
            names = sorted(map(str, found))
            bad = hits > 0 and 1000 * hits >= per_mille * words
            rows.append((key, words, hits, len(names), names, hashlib.sha256(",".join(names).encode()).hexdigest(),
                         bad, without_hits(text, hit) if bad else text))
        return zip(*rows)

    return map_rows(docs, [id_col, text_col],
                    f"id {kind}, n_words bigint, n_hit bigint, n_items bigint, item_ids array<string>, "
                    "items_sha256 string, contaminated boolean, clean_text string",
                    judge, with_row).withColumnRenamed("id", id_col)
