"""Language-model data jobs over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import mixing
from salescope.llm.cover_tree import top_inner_products
from salescope.llm.dominance_packing import pack_whole_documents
from salescope.llm.hard_negatives import mine_hard_negatives
from salescope.llm.lexical_search import search_documents
from salescope.llm.near_dedup import near_duplicates
from salescope.llm.packing import pack_documents
from salescope.llm.quality_rules import judge_quality
from salescope.llm.sharding import assign_shards
from salescope.llm.staging import staging_folder
from salescope.llm.suffix_dedup import remove_repeats
from salescope.llm.token_shards import write_token_shards
from salescope.llm.toxicity import held_out, score_toxicity, train_toxicity
from salescope.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls

SHARDS = 40

#: Wanted shares of the tokens.  Further languages, and documents without one, keep their actual share.
#: No document is repeated, so a share far above the actual one would cost most of the other documents.
MIX = {
    "source": {"src0": 0.06, mixing.OTHER: 0.94},
    "lang": {"en": 0.58, "de": 0.165, "fr": 0.155, "es": 0.1},
    "topic": {"general": 0.96, "contact": 0.02, "legal": 0.01, "tabular": 0.01},
}

URL_RULES = (
    UrlRule("com/", ALLOW),
    UrlRule("example.com/en/", BLOCK),
    UrlRule("www.example.com/en/", ALLOW),
    UrlRule("net/es/", BLOCK),
    UrlRule("net/fr/", BLOCK),
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _whole_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Id, label and whole-number vector of every embedding whose components are all finite."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return _table(spark, base, "embeddings").where(finite).select("vec_id", "label", whole.alias("vector"))


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without strings of 200 bytes that occur elsewhere too."""
    left = remove_repeats(_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learnt without a fifth of the labels."""
    docs = _table(spark, base, "documents")
    labels = _table(spark, base, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = _whole_vectors(spark, base).select("vec_id", "vector")
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, base, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = _table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents' chances in a sample with the wanted mix, and which ones are drawn."""
    docs = _table(spark, base, "documents").withColumn("topic", mixing.text_topic(F.col("text")))
    return mixing.mix_documents(docs, MIX).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "selected")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts behind the quality rules, and which documents pass them."""
    judged = judge_quality(_table(spark, base, "documents").select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), "failed_rules")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their 5-word shingles, directly or through others."""
    return near_duplicates(_table(spark, base, "documents"), percent=85)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of each document among 40, and its shard among 41."""
    rows = _table(spark, base, "documents").select(
        "doc_id", (F.octet_length(_text()) + 16).cast("long").alias("size"), F.crc32(_text()).alias("text_crc32"))
    return assign_shards(rows, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Binary token shards in training order: where each sequence was written."""
    folder = staging_folder(spark, "token-shards")
    return write_token_shards(_table(spark, base, "documents"), tokenizer_file(),
                              folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def hard_negative_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Rows of another label that score 80% or more of a positive, for every hundredth vector.

    Labels of every seventh row are shifted first, so that some near rows are mislabelled.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _whole_vectors(spark, base).withColumn("label", shifted)
    return mine_hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def whole_document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in as few sequences of 4096 tokens as possible."""
    pieces = pack_whole_documents(_table(spark, base, "documents"), tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find where its text has leaked."""
    return search_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
