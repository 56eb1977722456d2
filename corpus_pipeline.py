"""Turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, tables_folder)`` and works on what
the stage before it kept: drop documents of low quality, drop those without a
recognisable language, keep one of each group of near-duplicates, replace
personal data, and pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm import language, packing, privacy, quality, simhash
from revcast.llm.queries import END_ID, labelled_documents, read_tokenizer, surrogate_key
from revcast.llm.storage import as_row, read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and whose host isn't rejected."""
    return quality.judge(docs).where("kept").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a recognised language, which replaces a missing label."""
    found = language.identify(docs, labelled_documents(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    label = F.coalesce(F.col("doc.lang"), F.col("lang_pred"))
    return found.select(F.col("doc").withField("lang", label).alias("doc")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, and the first such row if several have it.

    Rows are told apart by a number of their own, so missing and repeated ids neither lose a group nor keep copies.
    """
    rows = stored(docs.select(as_row(docs), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(order.alias("order"), "doc.text"), key="order")
    first = stored(groups.where("order.row = component_id.row").select("order.row"), "kept-documents")
    # The row numbers grow with the documents, so they are never broadcast; a hash join spares sorting the texts.
    return rows.join(first.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def replace_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = privacy.replace_entities(docs, surrogate_key())
    changed = F.col("doc").withField("text", F.col("new_text")).withField("n_chars", F.length("new_text").cast("long"))
    return replaced.select(F.when(F.size("entities") > 0, changed).otherwise(F.col("doc")).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the packed training sequences, with their token ids."""
    return packing.pack(docs, read_tokenizer("word_bpe_49k.json").decode(), END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read by the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
