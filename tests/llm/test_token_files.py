"""Token files: exact round trips, random access, damage, and the same ids as the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerscope.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN = Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def tokenizer():
    return tf.WordTokenizer(PATH, 1)


def plain_ids(text):
    return np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=8), st.sampled_from([" ", "\n", "it's", "<|endoftext|>", "́", "É", "\r\n"])), max_size=8))
def test_same_ids_as_the_tokenizer(tokenizer, parts):
    text = "".join(parts)
    assert tokenizer.encode(pa.array(["a b", text, None]))[1] == plain_ids(text).tobytes()


def test_every_latin_letter_in_a_word(tokenizer):
    letters = [chr(code) for code in range(0x21, 0x2B0)]
    texts = [form for c in letters for form in (c, f"a{c}", f"{c}b,", f"Xa{c}b.", c + c)]
    assert tokenizer.encode(pa.array(texts)) == [plain_ids(text).tobytes() for text in texts]


def test_random_access_and_damage(scratch):
    path = f"{scratch}/a.zst"
    documents = [(i // 2 * 2, np.arange(i % 7 * 10, dtype="<u4").tobytes()) for i in range(200)]
    assert tf.write_frames(path, documents, frame_ids=100) == (200, sum(len(d) // 4 for _, d in documents))
    reader = tf.FrameReader(path)
    assert [(k, ids.tobytes()) for k, ids in reader] == documents and len(reader.frames) > 20
    for key in (0, 2, 64, 198):
        assert reader.find(key).tobytes() == dict(reversed(documents))[key]
    assert reader.find(3) is None and reader.find(-5) is None and reader.find(999) is None
    with open(path, "r+b") as file:
        file.seek(reader.entries[3][0] + reader.entries[3][1] - 2)
        file.write(b"\0\1")
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(tf.FrameReader(path))


def test_table(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").filter("doc_id % 9 = 0")
    docs = docs.union(spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 1, ""), (-1, "a b"), (-5, "c")], docs.schema))
    rows = tf.read_token_files(tf.write_token_files(docs, f"{scratch}/out", PATH)).collect()
    start, want = 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = plain_ids(row.text)
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows)) == want
    shared = spark.createDataFrame([(3, "b c d"), (None, "x"), (3, "a"), (-1, "y z"), (3, None)], docs.schema)
    rows = tf.read_token_files(tf.write_token_files(shared, f"{scratch}/shared", PATH)).orderBy("start").collect()
    assert [(r.doc_id, r.ids_crc32) for r in rows] == [
        (i, zlib.crc32(plain_ids(text))) for i, text in [(None, "x"), (-1, "y z"), (3, None), (3, "a"), (3, "b c d")]]
    assert tf.read_token_files(tf.write_token_files(docs.limit(0), f"{scratch}/none", PATH)).count() == 0
