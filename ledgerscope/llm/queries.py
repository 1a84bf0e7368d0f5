"""Every corpus operator as a function of (spark, tables_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import (decontaminate, html_text, language_id, licenses, passages, personal_data,
                             pieces, quality, sharding, simhash, token_files, whitening)
from ledgerscope.session import scratch_root
from ledgerscope.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(id_col: str = "doc_id") -> F.Column:
    """Documents that no language model may learn from: a quarter, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_on_table(docs.filter(~held_out()))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document (4-word shingles, 4 differing bits)."""
    return simhash.near_duplicates(_read(spark, root, "documents"), shingle_words=4, max_bits=4)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a 13-word window shared with a benchmark item."""
    return decontaminate.find_contamination(
        _read(spark, root, "documents"), _read(spark, root, "benchmark"), window=13, max_share=0.05).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(_read(spark, root, "documents"), model)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    return personal_data.find_personal_data(_read(spark, root, "documents")).drop("masked_text")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to compressed files and list the documents read back from them."""
    files = token_files.write_token_files(
        _read(spark, root, "documents"), scratch_root(spark, "token-files"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_read(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a 13-word window of an earlier document."""
    return passages.remove_repeated_passages(_read(spark, root, "documents"), window=13).drop("kept_text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, its distance from the corpus languages, and the verdict."""
    docs = _read(spark, root, "documents")
    return quality.score_quality(docs, quality.language_references(docs))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into 16 equal shards and list where each one went."""
    return sharding.shard_listing(_read(spark, root, "documents"), shards=16)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.find_licenses(_read(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the first 32 principal components, scaled to unit variance; one row per component."""
    rows = whitening.whiten(_read(spark, root, "embeddings"), components=32)
    return rows.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error",
                       F.posexplode("whitened").alias("_at", "_value"), "explained").select(
        "vec_id", (F.col("_at") + 1).alias("component"), "n", "deviation", F.col("_value").alias("whitened"),
        F.element_at("explained", F.col("_at") + 1).alias("explained"), "identity_error")
