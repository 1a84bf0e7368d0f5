"""License notices against a plain search for phrases, and notices with changed words."""

import random
import re

from ledgerscope.llm import licenses

SCHEMA = "doc_id bigint, text string, label string, at string"


def plain_places(text):
    """(label, first word) of every phrase in the text."""
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {t.label: t.text.split() for t in licenses.PHRASES}
    return len(words), sorted((i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p)


def test_phrases(spark):
    random.seed(11)
    words = ["cc", "by", "By-", "general", "PUBLIC", "license", "all", "rights", "reserved", "é", "x1"]
    texts = [None, "", " ,;\n", "cc", "CC-BY", "cc by cc by", "all rights reserve", "all rights reserved" * 2, "K cc\x00by"]
    texts += [" ".join(random.choices(words, k=n)) for n in (3, 10, 40, 200, 3000) for _ in range(8)]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)] + [(None, "cc by", None, None)] * 2
    got = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and sum(r.doc_id is None for r in got) == 2
    for r in got:
        n_words, places = plain_places("cc by" if r.doc_id is None else texts[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            n_words, len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places}))), r
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_changed_notices(spark):
    notice = next(t.text for t in licenses.NOTICES if t.label == "bsd")
    words = notice.split()
    filler = [f"w{i}" for i in range(300)]
    texts = {
        1: [*filler, *words, *filler],
        2: [*filler, *words[:9], "or", "otherwise", *words[9:14], *words[15:], *filler],
        3: [*filler, *words[:6], *filler, *words[6:12], *filler],
        4: random.Random(5).sample(words, len(words)),
        5: words[:7],
    }
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(
        [(i, " ".join(text), None, None) for i, text in texts.items()], SCHEMA)).collect()}
    assert [i for i in texts if got[i].labels == "bsd"] == [1, 2] and got[1].score == 1 and 0.7 <= got[2].score < 1
    assert [(s.label, s.start, s.end) for s in got[2].spans] == [("bsd", 300, 300 + len(words) + 1)]
    assert got[3].labels == got[4].labels == got[5].labels == "" and got[3].n_base == 0


def test_empty_table_and_no_templates(spark):
    docs = spark.createDataFrame([(1, "cc by", None, None)], SCHEMA)
    assert licenses.find_licenses(docs.limit(0)).count() == 0
    assert licenses.find_licenses(docs, notices=()).first().labels == "cc-by"
