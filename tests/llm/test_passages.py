"""Repeated passages against a dictionary of all windows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import passages

SCHEMA = "doc_id bigint, text string, copy string, id string"


def plain(rows, window=13):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k:k + window]), i)
    out = {}
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for j in range(window)}
        rest = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(rest.encode()).hexdigest(), rest)
    return out


@pytest.mark.parametrize("shared_bits", [passages.SHARED_BITS, 0])
def test_same_words_go(spark, monkeypatch, shared_bits):
    """With a sketch that every task holds, and with one that stays in pieces."""
    monkeypatch.setattr(passages, "SHARED_BITS", shared_bits)
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "A", "a"]
    shared = [random.choices(vocabulary, k=k) for k in (12, 13, 14, 40)]
    texts = [None, "", "x", " ".join(["same"] * 30), " ".join(["same"] * 20), "a b c", "a b c"]
    for n in range(80):
        words = random.choices(vocabulary, k=random.choice([5, 20, 100]))
        for passage in random.sample(shared, n % 4):
            at = random.randrange(len(words))
            words[at:at] = passage
        texts += [random.choice([" ", "\n", "\t "]).join(words)] * random.choice([1, 1, 1, 3])
    ids = random.sample(range(10**6), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA).repartition(6)
    got = {r.doc_id: tuple(r)[1:] for r in passages.remove_repeated_passages(docs).collect()}
    assert got == plain(rows)
    assert sum(removed > 0 for _, removed, *_ in got.values()) > 50


def test_empty_table_and_rows_without_id(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text, None, None), (2, text, None, None), (2, text, None, None)], SCHEMA)
    assert [r.n_removed for r in passages.remove_repeated_passages(docs).collect()] == [0, 0, 0]


@pytest.mark.parametrize("shared_bits", [passages.SHARED_BITS, 0])
@pytest.mark.parametrize("texts", [50, 2000])
def test_few_unrepeated_windows_pass_at_any_size(spark, monkeypatch, shared_bits, texts):
    monkeypatch.setattr(passages, "SHARED_BITS", shared_bits)
    rng = random.Random(texts)
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) + " " + passage) for i in range(texts)]
    docs = spark.createDataFrame(rows, "id bigint, text string").repartition(4)
    found = passages._candidate_windows(docs, 13, sum(len(text) for _, text in rows))
    per_window = found.groupBy("a", "b").count()
    assert per_window.filter(F.col("count") == texts).count() == 1
    assert per_window.filter("count = 1").count() < 0.05 * 200 * texts
