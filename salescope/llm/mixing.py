"""Mix sources, languages and topics to target shares of the tokens.

Iterative proportional fitting: the token weights of the (source, language,
topic) cells are scaled to each set of target shares in turn until all hold at
once.  The quotient of fitted and actual weight, times a common factor, is the
probability with which a cell's documents are sampled.  No document is repeated, so
the factor is as large as it can be while cells with at most ``shortfall`` of the
fitted tokens are taken whole and may fall short of their share.

Targets name the values that matter; all other values and nulls fall under
``OTHER``, which keeps its actual share unless a target names it.  The number of cells is therefore bounded by the size of the targets,
and only the cells' sums reach the driver.  Targets of absent values are shared
out among the present ones.

Defined results for odd rows: null or empty texts weigh one token; a document's
key and the seed alone decide whether it is drawn, so repeated keys are drawn
together; without a key its text decides; an empty table gives an empty sample.  A column that
has the name of a result is replaced by it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "*other*"
CHARS_PER_TOKEN = 4
ROUNDS = 100


def token_weight(text: Column) -> Column:
    """Estimated tokens of a text, one at least."""
    return F.greatest(F.coalesce(F.length(text), F.lit(0)) / CHARS_PER_TOKEN, F.lit(1.0))


def text_topic(text: Column) -> Column:
    """A coarse topic from marks that a text carries."""
    legal = text.contains("icensed under") | text.contains("opyright") | text.contains("ights reserved")
    return (F.when(legal, "legal")
            .when(text.contains("@") & text.rlike(r"\w@[\w-]+\.\w"), "contact")
            .when(text.contains(" | "), "tabular")
            .otherwise("general"))


def complete_shares(shares: Mapping[str, float], tokens: Mapping[str, float]) -> dict[str, float]:
    """``shares`` with one for ``OTHER``; if none is stated, its actual share of ``tokens``."""
    if OTHER in shares:
        return dict(shares)
    rest = tokens.get(OTHER, 0.0) / max(sum(tokens.values()), 1.0)
    named = sum(share for value, share in shares.items() if value in tokens)
    return {value: share * (1 - rest) / (named or 1.0) for value, share in shares.items()} | {OTHER: rest}


def rake(cells: np.ndarray, marginals: list[tuple[np.ndarray, np.ndarray]], rounds: int = ROUNDS) -> np.ndarray:
    """Scale the weights ``cells`` until each marginal holds.

    A marginal is the group number of every cell and the target share of every group.
    """
    fitted = cells.astype(float).copy()
    for _ in range(rounds):
        moved = 0.0
        for group, target in marginals:
            actual = np.bincount(group, weights=fitted, minlength=len(target))
            wanted = np.where(actual > 0, target, 0)
            scale = np.divide(wanted / wanted.sum() * fitted.sum(), actual, out=np.zeros(len(target)), where=actual > 0)
            fitted *= scale[group]
            moved = max(moved, np.abs(scale[actual > 0] - 1).max())
        if moved < 1e-6:
            break
    return fitted


def probabilities(actual: np.ndarray, fitted: np.ndarray, shortfall: float) -> np.ndarray:
    """Sampling rates of the cells whose weights are ``actual`` and should be in ratio ``fitted``."""
    scale = fitted / actual
    order = np.argsort(-scale)
    short = np.cumsum(fitted[order]) > shortfall * fitted.sum()
    return np.minimum(1.0, scale / scale[order[np.argmax(short)]])


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], key: str = "doc_id",
                  text: str = "text", seed: int = 17, shortfall: float = 0.05) -> DataFrame:
    """``docs`` with ``tokens``, ``probability`` and ``selected``.

    ``targets`` maps each column to the target shares of its values.  Values
    without a target keep the share that they have, unless ``OTHER`` has one.
    """
    named = {}
    for i, (column, shares) in enumerate(targets.items()):
        named[f"__cell{i}"] = F.when(F.col(column).isin(*[v for v in shares if v != OTHER]), F.col(column)).otherwise(OTHER)
    weighed = docs.withColumns({**named, "tokens": token_weight(F.col(text))})
    cells = weighed.groupBy(*named).agg(F.sum("tokens").alias("tokens")).toPandas()
    marginals = []
    for name, stated in zip(named, targets.values()):
        shares = complete_shares(stated, cells.groupby(name)["tokens"].sum().to_dict())
        values = sorted(shares)
        place = {v: i for i, v in enumerate(values)}
        marginals.append((cells[name].map(place).to_numpy(dtype=int),
                          np.array([max(shares[v], 1e-9) for v in values])))
    if len(cells):
        cells["__p"] = probabilities(cells["tokens"].to_numpy(), rake(cells["tokens"].to_numpy(), marginals), shortfall)
    else:
        cells["__p"] = []
    schema = ", ".join([*[f"{n} string" for n in named], "__p double"])
    rates = docs.sparkSession.createDataFrame(
        [(*[str(row[n]) for n in named], float(row["__p"])) for _, row in cells.iterrows()], schema)
    name = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), F.col(text))).otherwise(F.xxhash64(F.lit(seed), F.col(key)))
    drawn = F.shiftrightunsigned(name, 11) / F.lit(2.0 ** 53)
    return (weighed.join(F.broadcast(rates), list(named)).drop("probability")
            .withColumnRenamed("__p", "probability").withColumn("selected", drawn < F.col("probability"))
            .drop(*named))
