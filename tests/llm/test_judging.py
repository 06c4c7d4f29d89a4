"""Language identification on held-out rows, quality measures by brute force, and the pipeline's contract."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from odd_rows import PROSE, TEXTS, documents
from pricefence.llm import language_id, quality


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_languages_of_odd_rows(spark):
    model = language_id.learn_languages(documents(spark))
    rows = documents(spark).select("doc_id", language_id.predict_language(spark, model, "text").alias("g")).collect()
    none = {i for i, t in enumerate(TEXTS) if not any(c.isalpha() for c in t or "")}
    assert {r.doc_id for r in rows if r.g.lang == "und"} == none
    assert all(r.g.score == (0 if r.doc_id in none else 1) for r in rows)
    untaught = language_id.learn_languages(documents(spark).limit(0))
    assert {r[0].lang for r in documents(spark).select(language_id.predict_language(spark, untaught, "text")).collect()} == {"und"}


def test_corpus_without_labels_is_kept(spark):
    import corpus_pipeline
    letters = {i for i, t in enumerate(TEXTS) if any(c.isalpha() for c in t or "")}
    unlabelled = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    # the only label is in the part that the model does not learn from
    one_label = documents(spark).withColumn("lang", F.when(F.col("doc_id") == held_out_id(spark), "en"))
    for table in (unlabelled, one_label):
        assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == letters


def held_out_id(spark):
    return documents(spark).where(language_id.held_out("doc_id") & F.col("text").rlike("[a-z]")).first().doc_id


def test_measures_equal_brute_force(spark):
    texts = [*TEXTS, "a b c a b c a b\nsame line\nsame line\n\n", PROSE]
    for row in quality.text_measures(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_rules_that_agree_outweigh_the_others():
    good, bad, odd = (1, 1, 1, 1), (1, -1, -1, 1), (1, 1, 0, 1)
    model = quality.fit_votes([(good, 900), (bad, 80), (odd, 20)])
    assert model.odds(good) > 0 > model.odds(bad) and model.odds(odd) > 0
    assert quality.fit_votes([]).evidence == []


def test_quality_of_an_empty_table(spark):
    assert quality.judge_quality(documents(spark).limit(0)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, scratch, data_dir):
    import corpus_pipeline
    # made up: the last text holds a made-up key
    texts = [*TEXTS, PROSE[::-1] * 3 + " api_key=abcdefghijklmnopqrs"]
    table = documents(spark, texts)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = table
        stage(spark, table, f"{data_dir}/sf0.001").write.parquet(f"{scratch}/{i}")
        table = spark.read.parquet(f"{scratch}/{i}")
        if i < 4:
            assert table.columns == before.columns
        if i == 3:
            assert table.where("text like '%abcdefghijklmnopqrs%'").count() == 0
    assert {r.doc_id for r in table.collect()} >= {3, 4, 6, 12} and table.where("doc_id in (0, 1, 2, 5)").count() == 0


# Made up: rows that repeat an id, lack one, or are equal, some with a made-up key.
def test_pipeline_decides_by_row(spark, data_dir):
    import corpus_pipeline
    secret = PROSE[::-1] + " api_key=abcdefghijklmnopqrs"
    question = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").first()["text"]
    rows = [(1, PROSE), (1, PROSE), (1, secret), (None, secret), (None, secret), (2, question), (2, "another text of its own"), (None, question)]
    table = spark.createDataFrame([(i, text, "x", "y") for i, text in rows], "doc_id long, text string, text_digest string, row string")
    stage = dict(corpus_pipeline.STAGES)
    tables = f"{data_dir}/sf0.001"
    kept = stage["near duplicates"](spark, table, tables)
    key = lambda r: (str(r[0]), r[1])
    assert kept.columns == table.columns
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=key) == sorted([(1, PROSE), (1, secret), (2, question), (2, "another text of its own")], key=key)
    clean = stage["benchmark decontamination"](spark, table, tables).collect()
    assert len(clean) == 6 and question not in {r.text for r in clean}
    redacted = stage["secret scan"](spark, table, tables).collect()
    assert len(redacted) == len(rows) and sum("[secret]" in r.text for r in redacted) == 3 and not any("abcdefghij" in r.text for r in redacted)
