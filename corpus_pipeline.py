"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept and returns the same
columns, whatever their names; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import mixing
from salescope.llm.near_dedup import near_duplicates
from salescope.llm.packing import pack_documents
from salescope.llm.quality_rules import keep_good
from salescope.llm.queries import MIX, tokenizer_file
from salescope.llm.staging import staged
from salescope.llm.suffix_dedup import remove_repeats


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, percent=80, key="__row").select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = (rows.select("__row", "doc_id").join(groups, "__row")
            .groupBy("component_id").agg(first.alias("__row")).select("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 200 bytes or more that occur more than once.

    Characters that a cut leaves incomplete go too.
    """
    others = [c for c in docs.columns if c != "text"]
    left = remove_repeats(docs.select(F.struct(others).alias("row"), "text"), key="row", whole_characters=True)
    return left.select("row.*", F.col("kept").cast("string").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sample whose tokens have the wanted shares of source, language and topic."""
    rows = docs.select(F.struct(docs.columns).alias("row"), "doc_id", "text", "source", "lang",
                       mixing.text_topic(F.col("text")).alias("topic"))
    return mixing.mix_documents(rows, MIX).where("selected").select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", quality),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
