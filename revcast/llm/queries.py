"""The operators applied to the corpus tables: functions of ``(spark, tables_folder)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text) as ``<name>.parquet``. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm import (extraction, language, lexical_search, licenses, packing, privacy, quality, segmentation,
                         shingle_join, simhash, url_filter, vector_search)
from revcast.llm.storage import read_table

#: End token of packed documents.
END_ID = 2
#: Site rules of the URL filter: host and path, with the verdict for what lies below.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def surrogate_key() -> str:
    """The secret that fixes surrogates: SURROGATE_KEY, or a public default fit for trial runs only."""
    return os.environ.get("SURROGATE_KEY", "trial-run")


def labelled_documents(docs: DataFrame) -> DataFrame:
    """Documents whose language label may be learned from; a quarter, by doc_id, is held out."""
    return docs.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) != 2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector by inner product of components in 64ths, rounded down."""
    vectors = read_table(spark, root, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("values"))
    best = vector_search.top_k(vectors, vectors.where("id % 20 = 0"), k=20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two different sampled segmentations of every document, checked by decoding them."""
    found = segmentation.sampled_segmentations(read_table(spark, root, "documents").select("doc_id", "text"),
                                               read_tokenizer("piece_bpe_32k.model"), k=2)
    return found.select("doc.doc_id", "sample", "n_pieces", F.crc32("ids").alias("ids_crc32"), "log_prob", "perturbed",
                        "log_inclusion", "decoded")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with held-out documents marked."""
    docs = read_table(spark, root, "documents")
    found = language.identify(docs.select("doc_id", "text"), labelled_documents(docs))
    return found.select(
        "doc.doc_id", (F.pmod(F.crc32(F.col("doc.doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"),
        "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for its personal data and secrets, and how many were replaced."""
    replaced = privacy.replace_entities(read_table(spark, root, "documents").select("doc_id", "text"), surrogate_key())
    return replaced.select("doc.doc_id", F.col("new_text").alias("text"), F.size("entities").alias("n_entities"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    judged = quality.judge(read_table(spark, root, "documents").select("doc_id", "text", "source"), keep=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    definition = read_tokenizer("word_bpe_49k.json").decode()
    return packing.pack(read_table(spark, root, "documents"), definition, END_ID).drop("ids")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL by the site rules, or else by its looks."""
    judged = url_filter.judge(read_table(spark, root, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "blocked_score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = extraction.main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents most like each benchmark item by their terms, to find leaked test passages."""
    return lexical_search.best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=20)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by the similarity of its five-word shingles."""
    return shingle_join.similar_documents(read_table(spark, root, "documents"), words=5, percent=80)
