"""Packing, token shards, top-k search, mixing, toxicity and URL verdicts.  All texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import mixing
from salescope.llm.cover_tree import SLICE, Search, top_inner_products
from salescope.llm.packing import pack_documents
from salescope.llm.token_shards import permuted, read_slots, write_token_shards
from salescope.llm.tokens import ChunkTokenizer
from salescope.llm.toxicity import fit, hashed_terms, score_toxicity, telling_terms, train_toxicity
from salescope.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, score_addresses

ODD = [None, "", "  ", "É ñandú's it's 12²3 a_b", "<|endoftext|> x", "a\x1cb c", "日本語 テキスト", "word " * 7000, "same", "same"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chunks_give_the_tokenizers_own_ids(tokenizer):
    own, chunked = Tokenizer.from_file(tokenizer), ChunkTokenizer(tokenizer)
    texts = [t or "" for t in ODD] + ["K\u0301 J\u030c \u0130x \u03a3\u03a3 b.", "It's o'. X.. 12. a_, b!._ <|endoftext|>. C,", "\xa0", "w" * 70 + ". z"]
    for _ in range(2):  # new chunks, then known ones
        for text, ids in zip(texts, chunked.encode_all(texts), strict=True):
            assert ids.tolist() == own.encode(text, add_special_tokens=False).ids
    assert chunked.encode_all([]) == []


def test_packing_places_every_token_once(spark, tokenizer):
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    pieces = pack_documents(rows, tokenizer).toPandas()
    own = Tokenizer.from_file(tokenizer)
    for doc, text in enumerate(ODD):
        parts = pieces[pieces["doc_id"] == doc].sort_values("start")
        ids = np.frombuffer(b"".join(parts["ids"]), dtype="<u4").tolist()
        assert ids == own.encode(text or "", add_special_tokens=False).ids + [1]
        assert parts["start"].tolist() == [0, *np.cumsum(parts["length"])[:-1]]
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        size = parts["length"].sum()
        assert parts["offset"].tolist() == [0, *np.cumsum(parts["length"])[:-1]]
        assert size <= 2048 and size & (size - 1) == 0
    assert pack_documents(rows.limit(0), tokenizer).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 1000, 4097):
        assert sorted(permuted(np.arange(size), size, 9)) == list(range(size))


def test_shards_hold_all_tokens_in_slot_order(spark, tokenizer, tmp_path):
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").coalesce(1)
    folder = f"file://{tmp_path}/shards"
    records = write_token_shards(rows, tokenizer, folder, seed=4, length=64).toPandas().sort_values("slot")
    assert records["slot"].tolist() == list(range(len(records)))
    stored = read_slots(folder, 0, len(records), length=64)
    order = permuted(np.arange(len(records)), len(records), 4)
    own = Tokenizer.from_file(tokenizer)
    want = [i for t in ODD for i in [*own.encode(t or "", add_special_tokens=False).ids, 1]]
    assert stored[order].ravel()[:len(want)].tolist() == want
    assert (read_slots(folder, 5, 3, length=64) == stored[5:8]).all()
    with pytest.raises(FileExistsError):
        write_token_shards(rows, tokenizer, folder)
    assert write_token_shards(rows.limit(0), tokenizer, f"{folder}-none").count() == 0


def test_top_k_matches_all_products(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.integers(-4, 5, (900, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [1, None, 1, 1, 1, 1])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(data.where("vec_id % 50 = 0"), data, 5).collect()}
    want = {}
    for q in range(0, 900, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert top_inner_products(data.limit(0), data, 5).count() == 0


def test_mixing_meets_the_targets(spark):
    rows = spark.createDataFrame([(i, "x" * 400, "big" if i % 10 else "small", None if i % 3 else "en") for i in range(20_000)],
                                 "doc_id long, text string, source string, lang string")
    mixed = mixing.mix_documents(rows, {"source": {"small": 0.3, mixing.OTHER: 0.7}, "lang": {"en": 0.5, mixing.OTHER: 0.5}}, shortfall=0.0)
    drawn = mixed.where("selected").toPandas()
    assert abs((drawn["source"] == "small").mean() - 0.3) < 0.03
    assert abs((drawn["lang"] == "en").mean() - 0.5) < 0.03
    assert mixing.mix_documents(rows.limit(0), {"source": {"small": 1.0}}).count() == 0


def test_values_without_a_target_keep_their_share(spark):
    langs = ["en", "en", "en", "en", "en", "de", "de", "de", None, "fi"]
    rows = spark.createDataFrame([(i, "x" * 400, langs[i % 10]) for i in range(20_000)], "doc_id long, text string, lang string")
    for targets in ({"en": 0.5, "de": 0.5}, {"en": 0.4, "de": 0.4, "absent": 0.2}):
        drawn = mixing.mix_documents(rows, {"lang": targets}, shortfall=0.0).where("selected").toPandas()
        assert abs(drawn["lang"].isna().mean() - 0.1) < 0.01
        assert abs((drawn["lang"] == "fi").mean() - 0.1) < 0.01
        assert abs((drawn["lang"] == "en").mean() - 0.4) < 0.02


def test_toxicity_is_learnt_from_held_in_documents(spark):
    r = random.Random(1)
    def text(bad):
        return " ".join(["".join(r.choices("abcdef", k=3)) for _ in range(40)] + ([r.choice(["dolt", "oaf", "twit"])] if bad else []))
    rows = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(2000)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in rows[:1500]] + [(3, None)], "doc_id long, toxic int")
    scores = {s.doc_id: s.score for s in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == b for i, _, b in rows[1500:]) >= 490
    assert 0 <= scores[9000] < 0.5
    blank = score_toxicity(docs, train_toxicity(docs, labels.limit(0))).select("score").distinct().collect()
    assert len(blank) == 1 and blank[0].score < 0.5


def paired_words(count, label, seed):
    """Texts that each hold two given words or not, with the label that the two decide."""
    r = random.Random(seed)
    docs, toxic = [], []
    for _ in range(count):
        first, second = r.random() < 0.5, r.random() < 0.5
        words = ["".join(r.choices("abcdef", k=3)) for _ in range(20)] + ["harbour"] * first + ["lantern"] * second
        docs.append(hashed_terms(" ".join(words)))
        toxic.append(label(first, second))
    return docs, np.array(toxic)


def test_words_that_matter_only_together_are_learnt():
    docs, toxic = paired_words(4000, lambda a, b: a != b, seed=1)
    pair = hashed_terms("harbour lantern")
    assert not np.isin(pair, telling_terms(docs, toxic, 1024)).any()  # single weights can't tell the label
    machine = fit(docs, toxic)
    new, truth = paired_words(1000, lambda a, b: a != b, seed=2)
    assert np.mean([(machine.score(d) >= 0.5) == y for d, y in zip(new, truth)]) > 0.98


def test_toxicity_score_is_the_sum_over_words_and_pairs():
    docs, toxic = paired_words(2000, lambda a, b: a and b, seed=3)
    machine = fit(docs, toxic)
    for doc in [*docs[:50], hashed_terms("")]:
        at = [i for i, term in enumerate(machine.terms) if term in doc]
        total = machine.bias + sum(machine.weights[i] for i in at)
        total += sum(machine.factors[i] @ machine.factors[j] for i in at for j in at if i < j)
        assert machine.score(doc) == pytest.approx(1 / (1 + math.exp(-total)))


def test_many_equal_vectors_are_compared_in_slices():
    count = 2 * SLICE + 5
    same, ids = np.ones((count, 3)), np.arange(count)[::-1]
    search = Search(same, ids, same, ids, 3)
    assert (search.scores == 3).all()
    for own, found in zip(ids, search.found):
        assert found.tolist() == [i for i in range(4) if i != own][:3]


def test_urls_follow_the_longest_rule_and_then_the_model(spark):
    rules = [UrlRule("com/", ALLOW), UrlRule("spam.com/ad/", BLOCK), UrlRule("www.spam.com/ad/", ALLOW)]
    urls = [None, "no scheme", "http://A.Com/x?q", "http://x.spam.com/ad/1#f", "http://www.spam.com/ad/1", "http://spam.com", "http://comb/x"]
    urls += [f"http://site{i}.com/news/{i}" for i in range(300)] + [f"http://p{i}.spam.com/ad/casino{i}" for i in range(300)]
    urls += ["http://p7.spam.org/ad/casino7", "http://site7.org/news/7"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, rules).collect()}
    assert got[0] == got[1] == ("", "", None, ALLOW)
    assert got[2] == ("a.com", "/x", "com/", ALLOW)
    assert got[3] == ("x.spam.com", "/ad/1", "spam.com/ad/", BLOCK)
    assert got[4][2:] == ("www.spam.com/ad/", ALLOW)
    assert got[5][:3] == ("spam.com", "", None) and got[6][2] is None
    assert got[607][3] == BLOCK and got[608][3] == ALLOW
    assert judge_urls(rows.limit(0), rules).count() == 0
    assert judge_urls(rows.withColumn("address", F.lit("mine")), rules).select("address").distinct().collect() == [("mine",)]


def test_url_scores_use_every_context(spark):
    r = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(400)]
    rows = [("".join(r.choices(letters[:300] if i % 2 else letters[100:], k=30)), (ALLOW, BLOCK, None)[i % 3]) for i in range(3000)]
    examples = spark.createDataFrame(rows, "address string, verdict string")
    taught = examples.where("verdict IS NOT NULL AND pmod(xxhash64(address), 5) <> 0").collect()
    seen, steps = Counter(), Counter()
    for address, verdict in taught:
        padded = "\x02" * 4 + address
        for at in range(4, len(padded)):
            for order in range(5):
                seen[verdict, padded[at - order:at]] += 1
                steps[verdict, padded[at - order:at + 1]] += 1
    assert len(seen) > 50_000

    def likelihood(verdict, padded, at):
        p = 1 / 128
        for order in range(5):
            p = (steps[verdict, padded[at - order:at + 1]] + 2 * p) / (seen[verdict, padded[at - order:at]] + 2)
        return p

    got = {s.address: s.score for s in score_addresses(examples)[0].collect()}
    assert len(got) == 3000
    for address, _ in rows[:300]:
        padded = "\x02" * 4 + address
        want = sum(math.log(likelihood(ALLOW, padded, at) / likelihood(BLOCK, padded, at)) for at in range(4, len(padded)))
        assert got[address] == pytest.approx(want / len(address), abs=1e-6)


def test_held_out_label_fold(spark):
    from salescope.llm.toxicity import held_out
    assert spark.range(1000).where(held_out(F.col("id"))).count() in range(150, 250)
