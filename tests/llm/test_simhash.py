"""Near-duplicate classes against a comparison of all pairs."""

import random

import pytest
import xxhash

from ledgerscope.llm import simhash

SCHEMA = "doc_id bigint, text string, fp string, id string"


def plain_fingerprint(text, width=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in prints}


def test_classes_equal_those_of_all_pairs(spark):
    random.seed(5)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = [None, "", " \n ", "One", "one", "two WORDS", "ÀB c d e", "Àb C d e"]
    for _ in range(40):
        words = random.choices(vocabulary, k=random.choice([3, 30, 200, 900]))
        texts.append(" ".join(words))
        for _ in range(random.choice([0, 1, 4])):
            words[random.randrange(len(words))] = random.choice(vocabulary)
            texts.append(" ".join(words))
    rows = [(i * 7 % 1009, text, "clash", "clash") for i, text in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    classes = plain_components(prints)
    assert got == {i: (f"{prints[i]:016x}", classes[i]) for i in prints}
    assert len(set(classes.values())) < len(rows) - 20


@pytest.mark.parametrize("leaf", [2, 256])
def test_search_in_a_shard_loses_no_close_pair(leaf, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    random.seed(leaf)
    centres = [random.getrandbits(64) for _ in range(6)]
    prints = [c ^ sum({1 << random.randrange(64) for _ in range(random.randrange(7))}) for c in centres for _ in range(40)]
    fps = simhash.np.array(prints, dtype="uint64")
    parent = simhash._representatives(fps, simhash.np.ones(len(fps), bool), 4)
    assert dict(enumerate(parent.tolist())) == plain_components(dict(enumerate(prints)))


def test_empty_table_and_rows_without_id(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", None, None), (3, "a b c d e f", None, None), (3, "a b c d e f", None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("3", "3"), ("None", "None")]
