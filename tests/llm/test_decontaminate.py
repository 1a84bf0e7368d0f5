"""Benchmark passages against a plain search for every window."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscope.llm.decontaminate import ItemAutomaton, find_contamination, without_hits, words_of


def plain_words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_matches(text, items, window):
    words = plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        item_words = plain_words(item_text)
        size = min(window, len(item_words))
        for i in range(len(item_words) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item_words[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(words), hit, found


few_words = st.lists(st.sampled_from(["a", "b", "C", "é", "9", "dd"]), max_size=12).map(" ".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(few_words, max_size=5), few_words.map(lambda t: t + " x, " + t.upper()), st.integers(1, 5))
def test_matches_equal_those_of_a_plain_search(item_texts, text, window):
    items = list(enumerate(item_texts))
    words, hit, found = ItemAutomaton(items, window).matches(text)
    assert (words, set(hit.nonzero()[0].tolist()), found) == plain_matches(text, items, window)


def test_words():
    text = "Ab-c\td9_É ß\x7fz{|} q"
    assert [w.decode() for w in words_of(text)] == plain_words(text)


def test_table_of_documents(spark):
    random.seed(3)
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"Start, {item.upper()}! end", "x"), (2, None, "x"), (3, "", "x"), (4, "w1 w2 w3", "x"),
            (5, item + " filler" * 1000, "x"), (5, item + " filler" * 1000, "x"), (6, "tiny Item", None)]
    items = spark.createDataFrame([(10, item), (9, item + " more"), (8, None), (7, "..."), (6, "tiny item")],
                                  "item_id bigint, text string")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_hit string")
    got = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1].n_items, got[1].contaminated) == (22, 20, 2, True)
    assert got[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert got[1].clean_text == "Start, ! end"
    assert (got[2].n_words, got[2].contaminated, got[2].clean_text) == (0, False, None)
    assert (got[5].n_hit, got[5].contaminated, got[5].clean_text) == (20, False, rows[4][1])
    assert (got[6].n_items, got[6].contaminated, got[6].clean_text) == (1, True, "")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).filter("contaminated").count() == 0


def test_removing_spans_keeps_the_rest():
    automaton = ItemAutomaton([(1, "b c")], 13)
    text = "(a) B, c; d b-c"
    assert without_hits(text, automaton.matches(text)[1]) == "(a) ; d "
