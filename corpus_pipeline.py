"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, tables_folder) and returns the documents it
keeps, in the columns it got; the last one returns piece ids.  ``run`` writes
every stage to the session's shared folder and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import decontaminate, language_id, personal_data, pieces, simhash
from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import saved
from ledgerscope.sources.tables import table_path

#: Documents in which no language reaches this mean probability are rejected.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those that look like no known language."""
    model = language_id.fit_on_table(docs)
    found = language_id.identify_languages(docs, model, with_row=True)
    return found.filter((F.col("lang_pred") != language_id.UNDETERMINED)
                        & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every near-duplicate class, the one with the smallest id.

    Rows are told apart by a number of their own, since ids may repeat or be null.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(rows.select("_row", "text"), "_row", shingle_words=4, max_bits=4)
    members = saved(found.join(rows.select("_row", "doc_id"), "_row").select("_row", "doc_id", "component_id"),
                    "near-duplicate-classes")
    kept = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"].alias("kept"),
        F.count(F.lit(1)).alias("n")).filter("n > 1")
    total = kept.agg(F.sum("n")).first()[0] or 0
    copies = with_key_value(members, kept, "component_id", "kept", total).filter(F.col("_row") != F.col("kept"))
    return rows.join(copies.select("_row"), "_row", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return decontaminate.find_contamination(docs, items, with_row=True).filter(~F.col("contaminated")).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.find_personal_data(docs, with_row=True)
    text = F.col("masked_text")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return found.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of the remaining documents."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
