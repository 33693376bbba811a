"""Stages of the corpus pipeline on small rows.  All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from salescope.llm import mixing
from salescope.llm.queries import MIX

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in rows], COLUMNS)


def prose(seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(60))


def test_repeated_rows_stay_once(spark):
    docs = documents(spark, [(2, prose(1))] * 3 + [(1, prose(1)), (3, prose(2)), (3, prose(2)), (3, prose(3))])
    once = corpus_pipeline.near_dedup(spark, docs, "")
    left = corpus_pipeline.suffix_dedup(spark, once, "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted([(1, prose(1)), (3, prose(2)), (3, prose(3))])


def test_documents_without_an_id_stay(spark):
    docs = documents(spark, [(None, prose(1)), (None, prose(2)), (None, prose(2)), (7, prose(2)), (8, prose(3))])
    left = corpus_pipeline.near_dedup(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, prose(1)), (7, prose(2)), (8, prose(3))}
    assert len(left) == 3


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = documents(spark, [(None, f"{i:04} {prose(1)}") for i in range(2000)])
    mixed = mixing.mix_documents(docs.withColumn("half", F.when(F.col("text") < "1500", "a").otherwise("b")),
                                 {"half": {"a": 0.5, "b": 0.5}}, shortfall=0.0).where("selected")
    assert 900 < mixed.count() < 1100


def test_characters_outside_cuts_stay(spark):
    marked = [(i, f"\ufffd {prose(i)} \ufffd") for i in range(5)]
    assert {(r.doc_id, r.text) for r in corpus_pipeline.suffix_dedup(spark, documents(spark, marked), "").collect()} == set(marked)
    # The repeated bytes end inside a character: its rest goes, the mark before it stays.
    cut = [(1, "\ufffd" + "r" * 200 + "\u3042 one"), (2, "x" + "r" * 200 + "\u3044 two")]
    assert {r.doc_id: r.text for r in corpus_pipeline.suffix_dedup(spark, documents(spark, cut), "").collect()} == {
        1: "\ufffd one", 2: "x two"}


def test_other_columns_pass_the_mix(spark):
    names = ["topic", "tokens", "probability", "selected"]
    docs = documents(spark, [(i, prose(i)) for i in range(300)]).withColumns({n: F.lit("mine") for n in names})
    mixed = corpus_pipeline.source_mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert {tuple(r) for r in mixed.select(names).distinct().collect()} == {("mine",) * 4}


def test_a_scarce_source_gets_its_share(spark):
    docs = documents(spark, [(i, prose(1)) for i in range(10_000)]).withColumn(
        "source", F.when(F.col("doc_id") % 10 == 0, "src0").otherwise("src1"))
    drawn = corpus_pipeline.source_mix(spark, docs, "").toPandas()
    assert abs((drawn["source"] == "src0").mean() - MIX["source"]["src0"]) < 0.04


def test_the_mix_keeps_most_documents(spark):
    langs = ["en"] * 60 + ["de"] * 16 + ["fr"] * 15 + ["es"] * 9
    docs = spark.createDataFrame([(i, prose(1), langs[i // 20 % 100], f"src{i % 20}") for i in range(4000)],
                                 "doc_id long, text string, lang string, source string")
    assert corpus_pipeline.source_mix(spark, docs, "").count() > 2400
