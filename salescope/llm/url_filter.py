"""Judge web addresses by rules first and by a character model where no rule fits.

Two smoothed variable-order Markov models, one of accepted and one of rejected
addresses, predict each character from those before it.  The difference of their
log-likelihoods, divided by the address's length, is the score; the threshold is
calibrated on addresses that the models did not see.  Training examples are the
addresses that the rules decide.

Contexts of up to ``ORDER`` characters are counted over all addresses and backed
off to shorter ones where they are rare.  The counts stay in Spark tables, however
many there are, and are joined with the characters of the addresses.

Defined results for odd rows: a null address, or one without ``://``, has an
empty host and path, fits no rule, scores 0 and is allowed; repeated addresses
get equal verdicts; without both accepted and rejected examples every address
that no rule blocks is allowed.  Other columns pass through, and a column that
has the name of a result is replaced by it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.staging import staged

ORDER = 4
SMOOTHING = 2.0
UNIT = float(1 << 32)  # steps of one in which log ratios are added up
START = "\x02"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``address`` is a host and the beginning of a path, as in ``example.com/en/``."""

    address: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.address.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path without query and fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def apply_rules(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Address and verdict of the longest rule that fits, else null."""
    by_length = sorted(rules, key=lambda r: -len(r.address))
    hits = [(r, r.fits(host, path)) for r in by_length]
    return (F.coalesce(*[F.when(hit, r.address) for r, hit in hits], F.lit(None).cast("string")),
            F.coalesce(*[F.when(hit, r.verdict) for r, hit in hits], F.lit(None).cast("string")))


def _character_ratios(counts: DataFrame) -> DataFrame:
    """The log-likelihood ratio of the last character of each ``gram``, given those before it.

    ``counts`` holds how often each gram of ``ORDER`` + 1 characters stands in
    accepted and in rejected examples.  A gram's shorter ends are the contexts
    that its estimate backs off to.
    """
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.right("gram", n)))
    steps = (counts.select(ends.alias("gram"), "good", "bad").groupBy("gram")
             .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
             .withColumn("context", F.expr("left(gram, length(gram) - 1)")))
    seen = steps.groupBy("context").agg(F.sum("good").alias("seen_good"), F.sum("bad").alias("seen_bad"))
    steps = staged(steps.join(seen, "context"), "url-steps")

    def smoothed(kind: str, shorter: Column) -> Column:
        return (F.col(kind) + SMOOTHING * shorter) / (F.col(f"seen_{kind}") + SMOOTHING)

    first = F.lit(1 / 128)
    known = steps.where(F.length("gram") == 1).select("gram", smoothed("good", first).alias("p"), smoothed("bad", first).alias("q"))
    for length in range(2, ORDER + 2):
        shorter = known.withColumnRenamed("gram", "end")
        known = (steps.where(F.length("gram") == length).withColumn("end", F.right("gram", F.lit(length - 1)))
                 .join(shorter, "end").select("gram", smoothed("good", F.col("p")).alias("p"), smoothed("bad", F.col("q")).alias("q")))
    return known.select("gram", F.log(F.col("p") / F.col("q")).alias("ratio"))


def score_addresses(examples: DataFrame) -> tuple[DataFrame, float]:
    """The ``score`` of every distinct ``address`` and the least score that is accepted.

    The score is the mean log-likelihood ratio of a character; positive speaks for
    acceptance.  The models learn from the rows with a ``verdict``; a fifth of
    those addresses sets the threshold instead.
    """
    aside = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    addresses = staged(examples.where("address <> ''").groupBy("address", "verdict").agg(F.count("*").alias("rows"))
                       .withColumns({"id": F.monotonically_increasing_id(), "aside": aside}), "url-addresses")
    taught = {r["verdict"] for r in addresses.where(~F.col("aside") & F.col("verdict").isNotNull())
              .select("verdict").distinct().collect()}
    if len(taught) < 2:
        return addresses.select("address", F.lit(0.0).alias("score")), 0.0

    padded = F.concat(F.lit(START * ORDER), "address")
    grams = F.transform(F.sequence(F.lit(1), F.length("address")), lambda at: F.substring(padded, at, F.lit(ORDER + 1)))
    placed = addresses.withColumn("gram", F.explode(grams))

    def rows(verdict: str) -> Column:
        return F.sum(F.when(~F.col("aside") & (F.col("verdict") == verdict), F.col("rows")).otherwise(0))

    ratios = staged(_character_ratios(placed.groupBy("gram").agg(rows(ALLOW).alias("good"), rows(BLOCK).alias("bad"))), "url-ratios")
    # Whole numbers add up to the same sum in any order.
    total = F.sum(F.round(F.col("ratio") * UNIT).cast("long")) / UNIT
    sums = placed.select("id", "gram").join(ratios, "gram").groupBy("id").agg(total.alias("total"))
    scored = staged(addresses.join(sums, "id").withColumn("score", F.col("total") / F.length("address"))
                    .select("address", "verdict", "rows", "aside", "score"), "url-scores")
    return scored.select("address", "score"), _threshold(scored.where("aside AND verdict IS NOT NULL"))


def _threshold(scored: DataFrame) -> float:
    """Where the shares of wrongly judged accepted and rejected addresses are least in sum."""
    counts = scored.groupBy(F.round("score", 2).alias("score"), "verdict").agg(F.sum("rows").alias("count")).toPandas()
    if counts["verdict"].nunique() < 2:
        return 0.0
    table = counts.pivot_table(index="score", columns="verdict", values="count", fill_value=0).sort_index()
    good, bad = table[ALLOW] / table[ALLOW].sum(), table[BLOCK] / table[BLOCK].sum()
    wrong = good.cumsum() - good + 1 - (bad.cumsum() - bad)
    return float(min(table.index[int(np.argmin(wrong))] - 0.005, 0.0))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``."""
    host, path = host_and_path(F.col(url))
    split = pages.withColumns({"host": host, "path": path})
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "verdict": verdict, "__address": F.concat("host", "path")})
    scores, threshold = score_addresses(ruled.select(F.col("__address").alias("address"), "verdict"))
    score = F.coalesce("__score", F.lit(0.0))
    judged = F.when(score >= threshold, ALLOW).otherwise(BLOCK)
    return (ruled.drop("score").join(scores.select(F.col("address").alias("__address"), F.col("score").alias("__score")), "__address", "left")
            .withColumns({"score": score, "verdict": F.coalesce("verdict", judged)}).drop("__address", "__score"))
