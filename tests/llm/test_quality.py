"""Counts against plain Python, and the distance against its definition."""

import math
import random
import re

import pytest

from ledgerscope.llm import quality

SCHEMA = "doc_id bigint, text string, lang string, kept string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts(spark):
    random.seed(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "é x #|\x1f y\x0bz", "l m\nl m\n\n\n l m\nl m", "a b c " * 3000]
    texts += [" ".join(random.choices("abcdefgh"[:k], k=n)) + "\n<x>" * (n % 3) for k in (2, 5, 8) for n in (5, 40, 90, 300)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:7] for r in quality.score_quality(docs, []).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert quality.score_quality(docs.limit(0), quality.language_references(docs)).count() == 0


def test_distances(spark):
    rows = [(1, "the cat of the hat, " * 30, "en", None), (2, "der Hut und das Ei " * 40, "de", None),
            (3, "the cat###", "en", None), (4, "THE CAT OF THE HAT!! " * 30, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    references = quality.language_references(docs.filter("doc_id < 3"), common_words=3)
    assert [r.name for r in references] == ["de", "en"] and references[1].words["the"] == 0.4
    got = {r.doc_id: r for r in quality.score_quality(docs, references).collect()}
    assert got[1].word_distance == pytest.approx(0, abs=1e-6) and got[1].class_distance == pytest.approx(0, abs=1e-6)
    assert got[3].word_distance is None

    def plain(p, q):
        return math.sqrt(sum(x / 2 * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x))

    words = [[*r.words.values(), 1 - sum(r.words.values())] for r in references]
    assert got[4].word_distance == pytest.approx(min(plain([0] * (len(w) - 1) + [1], w) for w in words))
    letters = [0, 14 / 16, 0, 0, 2 / 16]
    assert got[4].class_distance == pytest.approx(min(plain(letters, r.classes) for r in references))


def test_junk_goes_and_prose_stays(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = quality.score_quality(docs, quality.language_references(docs)).join(docs, "doc_id")
    assert scored.filter("kept and n_symbols > n_words").count() == 0
    prose = scored.filter("not base_failed and n_symbols = 0")
    assert prose.filter("not kept").count() == 0 and prose.count() > 500


def test_letters_without_words_go(spark, sf001):
    random.seed(4)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    letters = "etaoinshrdlucm" * 3 + "wfgypbvk"
    made_up = [(i, " ".join("".join(random.choices(letters, k=random.randrange(2, 9))) for _ in range(random.randrange(100, 400))), None, None)
               for i in range(300)]
    scored = quality.score_quality(spark.createDataFrame(made_up, SCHEMA), quality.language_references(docs))
    assert scored.filter("base_failed").count() == 0 and scored.filter("kept").count() < 3


def test_distance_of_a_text_without_common_words(spark):
    language = quality.Language("en", (0.8, 0.1, 0.0, 0.0, 0.1), {"the": 0.2, "of": 0.1})
    row = quality.score_quality(spark.createDataFrame([(1, "word " * 200, None, None)], SCHEMA), [language]).first()
    assert row.word_distance == pytest.approx(quality._wordless_distance(language))
