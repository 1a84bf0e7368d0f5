"""Language of documents and of their words, by a linear-chain conditional random field.

Every word gets a score per language from its letters: n-grams of the word
between boundary marks (those at a boundary are its affixes), and the word
itself as a lexicon entry.  A learned matrix scores the change from one
word's language to the next one's.  Forward-backward turns both into the
probability of each language at each word, so a foreign passage inside a text
is labelled as such; a document's language is the one with the largest mean
probability over its words.

The weights are fitted on a bounded sample of labelled documents.  Labels
exist per document only, so training chains are spliced from passages of
differently labelled documents, which also teaches the model where languages
change.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows

#: Bytes of text labelled at once; a word takes about 50 times its size in probabilities.
CHUNK_BYTES = 2**21
#: Labelled documents per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 300
UNDETERMINED = "und"

#: Letters of a word; a longer run, as in scripts without spaces, is read as several words.
_LETTERS = 24
_WORD = re.compile(rf"[^\W\d_]{{1,{_LETTERS}}}")
_BUCKETS = 1 << 18
_BLOCK = 128
#: Words whose scores a worker keeps.
_KEPT_WORDS = 500_000


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _features(words: Sequence[str]) -> np.ndarray:
    """Hashed features of each word, one row per word; bucket 0 pads."""
    letters = np.array(words, f"U{_LETTERS}").view(np.uint32).reshape(len(words), _LETTERS).astype(np.uint64)
    sizes = (letters > 0).sum(1)
    marked = np.zeros((len(words), _LETTERS + 2), np.uint64)
    marked[:, 0] = 1
    marked[:, 1:-1] = letters
    marked[np.arange(len(words)), sizes + 1] = 2
    columns, gram = [], marked
    for n in (2, 3, 4):
        gram = gram[:, :-1] * np.uint64(0x9E3779B97F4A7C15) + marked[:, n - 1:] + np.uint64(n)
        hashed = 1 + (gram >> np.uint64(40)) % np.uint64(_BUCKETS - 1)
        hashed[np.arange(gram.shape[1])[None, :] + n > (sizes + 2)[:, None]] = 0
        columns.append(hashed if n < 4 else hashed[:, :1])
    whole = np.zeros(len(words), np.uint64)
    for i in range(_LETTERS):
        whole = (whole ^ letters[:, i]) * np.uint64(0x100000001B3) + np.uint64(i)
    columns.append((1 + (whole >> np.uint64(40)) % np.uint64(_BUCKETS - 1))[:, None])
    return np.concatenate(columns, axis=1).astype(np.int32)


def _scaled(values: np.ndarray, axes: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axes, keepdims=True)


class LanguageModel:
    """Weights of the random field: ``emission[feature, language]`` and ``transition[from, to]``."""

    def __init__(self, languages: Sequence[str], emission: np.ndarray, transition: np.ndarray):
        self.languages, self.emission, self.transition = list(languages), emission, transition
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._scores = self.word_scores([])

    def _known_scores(self, chains: list[list[str]]) -> np.ndarray:
        """Scores of all words of ``chains``; those of words seen before are kept, up to a bound."""
        if len(self._number) > _KEPT_WORDS:
            self._forget()
        number, before = self._number, len(self._number)
        ids = np.fromiter((number.setdefault(w, len(number)) for chain in chains for w in chain), np.int64)
        new = list(islice(reversed(number), len(number) - before))[::-1]
        if new:
            self._scores = np.concatenate([self._scores, self.word_scores(new)])
        return self._scores[ids]

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        parts = [self.emission[_features(words[i:i + 8192])].sum(1) for i in range(0, len(words), 8192)]
        return np.concatenate([np.empty((0, len(self.languages)), np.float32), *parts])

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Language probabilities at each word of several documents laid end to end.

        The chains are cut into blocks.  The blocks' transfer matrices are
        multiplied out side by side and give the messages at every block's
        ends; a second sweep fills in the words between them.
        """
        size = len(self.languages)
        blocks = -(-lengths // _BLOCK)
        first = np.cumsum(blocks) - blocks
        offsets = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(lengths)), lengths)
        within = np.arange(len(scores)) - offsets[owner]
        row, column = first[owner] + within // _BLOCK, within % _BLOCK
        emit = np.ones((_BLOCK, int(blocks.sum()), size))
        emit[column, row] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-30
        real = np.zeros(emit.shape[:2], bool)
        real[column, row] = True
        move = np.exp(self.transition - self.transition.max())

        through = np.tile(np.eye(size), (emit.shape[1], 1, 1))
        for t in range(_BLOCK):
            step = _scaled((through @ move) * emit[t][:, None, :], (1, 2))
            through = np.where(real[t][:, None, None], step, through)
        ahead = np.full((emit.shape[1], size), 1 / size)
        back = np.full((emit.shape[1], size), 1 / size)
        for j in range(1, int(blocks.max(initial=0))):
            at = first[blocks > j] + j
            ahead[at] = _scaled((ahead[at - 1][:, None, :] @ through[at - 1])[:, 0])
            at = (first + blocks - 1)[blocks > j] - j
            back[at] = _scaled((through[at + 1] @ back[at + 1][:, :, None])[:, :, 0])

        forward = np.empty_like(emit)
        for t in range(_BLOCK):
            ahead = np.where(real[t][:, None], _scaled((ahead @ move) * emit[t]), ahead)
            forward[t] = ahead
        for t in reversed(range(_BLOCK)):
            forward[t] *= back
            back = np.where(real[t][:, None], _scaled((emit[t] * back) @ move.T), back)
        return _scaled(forward[column, row])

    def label_words(self, text: str | None) -> list[tuple[str, str]]:
        """Each word of ``text`` with its most probable language."""
        words = words_of(text)
        best = self.marginals(self.word_scores(words), np.array([len(words)])).argmax(1) if words else ()
        return [(word, self.languages[i]) for word, i in zip(words, best)]

    def shares(self, texts: Sequence[str | None]) -> np.ndarray:
        """Mean probability of each language over the words of each text; zeros without letters."""
        chains = [words_of(text) if has_letter(text) else [] for text in texts]
        lengths = np.array([len(chain) for chain in chains])
        out = np.zeros((len(chains), len(self.languages)))
        full = lengths > 0
        if full.any():
            found = self.marginals(self._known_scores(chains), lengths[full])
            starts = np.cumsum(lengths[full]) - lengths[full]
            out[full] = np.add.reduceat(found, starts, axis=0) / lengths[full, None]
        return out


def fit(texts: Sequence[str], labels: Sequence[str], chains: int = 1500, length: int = 64,
        rounds: int = 40, seed: int = 7) -> LanguageModel:
    """Fit the field by conditional likelihood on chains spliced from labelled documents."""
    languages = sorted(set(labels))
    size = len(languages)
    random = np.random.default_rng(seed)
    documents = [[d for d in map(words_of, (t for t, lab in zip(texts, labels) if lab == language)) if d]
                 for language in languages]
    number: dict[str, int] = {}
    words, truth = np.zeros((chains, length), np.int64), np.zeros((chains, length), np.int64)
    usable = [i for i in range(size) if documents[i]]
    for chain in range(chains if usable else 0):
        at, language = 0, random.choice(usable)
        while at < length:
            document = documents[language][random.integers(len(documents[language]))]
            start = random.integers(len(document))
            part = document[start:start + min(length - at, int(random.integers(8, 60)))]
            words[chain, at:at + len(part)] = [number.setdefault(w, len(number)) for w in part]
            truth[chain, at:at + len(part)] = language
            at, language = at + len(part), random.choice(usable)
    model = LanguageModel(languages, np.zeros((_BUCKETS, size), np.float32), np.zeros((size, size)))
    if not usable or size < 2:
        return model
    features = _features(list(number))
    flat, lengths = words.ravel(), np.full(chains, length)
    target = np.eye(size)[truth.ravel()]
    pairs = np.zeros((size, size))
    np.add.at(pairs, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    used, places = np.unique(features, return_inverse=True)
    places = places.reshape(features.shape)
    weights, squares = np.zeros((len(used), size)), np.full((len(used), size), 1e-8)
    for _ in range(rounds):
        scores = weights[places].sum(1)[flat]
        found = model.marginals(scores, lengths)
        error = np.stack([np.bincount(flat, (target - found)[:, k], len(number)) for k in range(size)], 1)
        slope = np.stack([np.bincount(places.ravel(), np.repeat(error[:, k], places.shape[1]), len(used))
                          for k in range(size)], 1) / chains - 1e-4 * weights
        squares += slope ** 2
        weights += 0.15 * slope / np.sqrt(squares)
        weights[used == 0] = 0
        near = found.reshape(chains, length, size)
        expected = np.einsum("cti,ctj->ij", near[:, :-1], near[:, 1:])
        model.transition += 0.3 * (np.log(pairs + 1) - np.log(expected + 1))
    model.emission[used] = weights
    return model


def fit_on_table(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, or all where it has fewer.

    A hash of the id draws them, so no language is ever sorted or gathered.
    """
    known = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        id_col, text_col, lang_col)
    sizes = known.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64(id_col), F.lit(10**9)) / 10**9
    rows = known.join(F.broadcast(sizes), lang_col).filter(draw * F.col("_n") < per_language).orderBy(id_col).collect()
    return fit([row[text_col] or "" for row in rows], [row[lang_col] or "" for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", with_row: bool = False) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``shares`` (probability mass per language).

    ``score`` is the predicted language's mean probability over all words,
    between 0 and 1.  Null texts and texts without a letter get ``und`` and
    score 0.  Repeated rows stay repeated.  Very long texts are labelled a few
    at a time, each of them whole.
    ``with_row`` adds the input row as the struct ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(ids, texts):
        names = shared.value.languages
        shares = shared.value.shares(texts)
        best = shares.argmax(1) if names else np.zeros(len(texts), int)
        score = shares.max(1, initial=0.0)
        return (ids, [names[i] if s > 0 else UNDETERMINED for i, s in zip(best, score)],
                np.minimum(score, 1.0), [dict(zip(names, row)) for row in shares.tolist()])

    return map_rows(docs, [id_col, text_col], f"id {kind}, lang_pred string, score double, shares map<string,double>",
                    predict, with_row, chunk_bytes=CHUNK_BYTES).withColumnRenamed("id", id_col)
