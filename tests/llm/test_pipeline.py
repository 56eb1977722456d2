"""The corpus pipeline on a table with odd rows."""

import os

import corpus_pipeline
from revcast.llm.storage import read_table


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = read_table(spark, root, "documents")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= n
        n = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == n
    assert corpus_pipeline.run(spark, root).count() == packed.count()


def test_each_text_is_parsed_once_for_its_language(spark):
    docs = spark.createDataFrame([(1, "one two three", "en"), (2, "uno dos tres", None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made up for the test: missing and repeated ids.
    texts = ["the quick brown fox jumps over a lazy dog", "seven ships sailed south before the storm came",
             "bread needs flour water salt and some patience", "no other row says what this one says"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[2]), (None, texts[2]), (4, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, (None, None, 4, 4)))
