"""The whole pipeline over a small table with planted rows."""

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    # Planted documents, made up for the test.
    text = " ".join(f"the thing {chr(97 + i % 26)}ver{chr(97 + i % 7)}on of that" for i in range(60))
    planted = spark.createDataFrame(
        [(10**9, "1234 ... 5678", "en", "s", 13), (10**9 + 1, text, "en", "s", len(text)),
         (10**9 + 2, text, "en", "s", len(text)), (10**9 + 3, item, "en", "s", len(item)),
         (10**9 + 4, "Write to the man of that house: jo@mail.example.org and be there", "en", None, 1)], docs.schema)
    table = docs.unionByName(planted)
    columns = table.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in table.select("doc_id").collect()}
        stage(spark, table, sf001).write.parquet(f"{scratch}/{number}")
        table = spark.read.parquet(f"{scratch}/{number}")
        gone = {i - 10**9 for i in before - {r.doc_id for r in table.select("doc_id").collect()} if i >= 10**9}
        assert gone == {"language_id": {0}, "near_duplicates": {2}, "decontamination": {3}}.get(name, set()), name
        if name != "pieces":
            assert table.columns == columns
        if name == "personal_data":
            kept = table.filter("doc_id = 1000000004").first()
            assert kept.text == "Write to the man of that house: <EMAIL> and be there" and kept.n_chars == len(kept.text)
    assert table.filter("not exact").count() == 0 and table.count() > 200


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(80)) for word in ("red", "sea", "oak"))
    rows = [(None, one), (7, one), (7, one), (5, two), (5, three), (6, two), (None, "a b c d e"), (None, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, one), (5, two), (5, three), (None, "a b c d e")], key=str)
