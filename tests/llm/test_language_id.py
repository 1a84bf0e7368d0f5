"""The random field against summation over all label sequences, and its accuracy on held-out documents."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import language_id as li
from ledgerscope.llm.batches import map_rows


@pytest.mark.parametrize("block", [3, 128])
def test_marginals_equal_the_sum_over_all_labellings(block, monkeypatch):
    monkeypatch.setattr(li, "_BLOCK", block)
    random = np.random.default_rng(1)
    model = li.LanguageModel(["a", "b", "c"], np.zeros((2, 3)), random.normal(size=(3, 3)))
    lengths = np.array([1, 7, 3, 6])
    scores = random.normal(size=(lengths.sum(), 3))
    got, at = model.marginals(scores, lengths), 0
    for length in lengths:
        want = np.zeros((length, 3))
        for start, *labels in product(range(3), repeat=length + 1):
            weight = np.exp(sum(model.transition[a, b] for a, b in zip([start, *labels], labels))
                            + sum(scores[at + t, k] for t, k in enumerate(labels)))
            want[range(length), labels] += weight
        assert np.allclose(got[at:at + length], want / want.sum(1, keepdims=True))
        at += length


def test_every_letter_of_a_long_run_is_labelled():
    model = li.fit(["abab baba abba " * 20, "xyxy yxyx xyyx " * 20], ["a", "x"])
    run = "abba" * 10 + "xyyx" * 60 + "abba" * 10
    labels = model.label_words(run)
    assert "".join(word for word, _ in labels) == run
    assert model.shares([run])[0].argmax() == model.languages.index("x")


def test_held_out_documents_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = li.fit_on_table(docs.filter(~held))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 ²½ !?")], "doc_id bigint, text string")
    got = li.identify_languages(docs.filter(held).select("doc_id", "text").union(odd), model)
    rows = got.join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    known = [r for r in rows if r.doc_id >= 0]
    right = sum(r.lang_pred == r.lang for r in known) / len(known)
    assert right > 0.97, right
    assert [(r.lang_pred, r.score) for r in rows if r.doc_id < 0] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    assert li.identify_languages(docs.limit(0), model).count() == 0
    mixed = "Eine von den zu und der das ist " * 3 + "the of and that with from this " * 3
    labels = [lang for _, lang in model.label_words(mixed)]
    assert labels[:20].count("de") > 15 and labels[-18:].count("en") > 14
    assert li.identify_languages(odd, li.fit_on_table(docs.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_long_texts_are_labelled_a_few_at_a_time(spark):
    texts = [f"the cat {i} and the dog sat on the mat " * 2500 for i in range(60)]
    model = li.fit(["the cat and the dog sat", "der Hund und die Katze"] * 5, ["en", "de"] * 5, chains=20, rounds=3)
    held = map_rows(spark.createDataFrame([(t,) for t in texts[:40]], "text string").coalesce(1), ["text"], "n int",
                    lambda part: ([len(part)] * len(part),), chunk_bytes=2**20).agg({"n": "max"}).first()[0]
    assert 1 < held <= 20
    got = li.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model)
    assert got.filter("lang_pred = 'en'").count() == 60
