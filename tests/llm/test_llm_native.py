"""Quality rules and sharding on small rows, with odd ones among them."""

import re

from pyspark.sql import functions as F

from salescope.llm.quality_rules import judge_quality, keep_good
from salescope.llm.sharding import assign_shards

TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "x y\nx y\n \nx y", "the cat # $$ sat " * 9,
         "the of and to in is it that for was on are as with be this have from or by then " * 2,
         "é ü\x0bñ\x0cß", "word " * 5000, "a b c d e f g h i a b c d e f g h"]


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_metrics_match_a_plain_count(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    got = {r[0]: tuple(r[1:]) for r in judge_quality(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_good_rows_keep_their_columns(spark):
    good = "The cat of the house was on the mat and it is in the sun with a bird that sings for you by day"
    rows = spark.createDataFrame([(1, good, "kept"), (2, "junk", None), (3, None, None)], "doc_id long, text string, passed string")
    assert [tuple(r) for r in keep_good(rows).collect()] == [(1, good, "kept")]
    assert keep_good(rows.limit(0)).count() == 0


def test_stop_words_count_only_in_languages_that_have_a_list(spark):
    russian = "Утром рыбаки вышли в море и долго ждали ветра, а вечером вернулись домой с полными сетями и спели старую песню о далёком береге"
    finnish = "Kalastajat lähtivät aamulla merelle ja odottivat tuulta kauan mutta illalla he palasivat kotiin verkot täynnä kalaa sekä lauloivat vanhan laulun kaukaisesta rannasta"
    listed = " ".join(f"keyword{i}" for i in range(30))
    rows = [(1, russian, "ru"), (2, russian, None), (3, finnish, "fi"), (4, listed, "en"), (5, listed, None), (6, listed, "en-US")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_good(docs).collect()} == {1, 2, 3}
    assert {r.doc_id for r in keep_good(docs.drop("lang")).collect()} >= {1, 2}


def test_shards_move_rows_only_to_the_new_one(spark):
    keys = spark.range(2000).select(F.when(F.col("id") < 700, 7).when(F.col("id") > 1990, None).otherwise(F.col("id")).alias("k"))
    rows = assign_shards(keys, "k", [1.0, 1.0, 2.0, 0.0]).toPandas()
    assert len(rows) == 2000 and 3 not in set(rows["shard"])
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {4}
    assert rows.groupby("k", dropna=False)["shard"].nunique().max() == 1
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    spread = rows.drop_duplicates("k")["shard"].value_counts(normalize=True)
    assert abs(spread[2] - 0.5) < 0.06
