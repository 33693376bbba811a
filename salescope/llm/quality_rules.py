"""Rule-based quality filter for documents, as one Spark projection.

A table of thresholds (``Rule``) is compiled into column expressions over the
text's length, symbol, stop-word and line ratios.  Everything runs inside Spark;
no user function is called, and each row is judged on its own, so nothing is
shuffled.

Words are runs of characters other than ASCII white space.  Defined results for
odd rows: a null or empty text has no words and fails the length rule; repeated
rows get equal verdicts; other columns pass through untouched, and a column that
has the name of a result is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words in a window that counts as repeated

STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not",
    "of", "on", "or", "that", "the", "this", "to", "was", "with", "you",
    "als", "auch", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "es", "für",
    "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "ce", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pour",
    "que", "qui", "sur", "un", "une",
    "con", "del", "el", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)


#: Stop words as they stand inside a sentence, at its start and in capitals.
_STOP_FORMS = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})


@dataclass(frozen=True)
class Rule:
    """A document fails the rule ``name`` when ``metric`` lies outside [least, most].

    A metric that is null for a document can't fail it.
    """

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


#: Limits for web text.  Ratios are per word, shares are parts of one.
WEB_TEXT_RULES = (
    Rule("length", "n_words", least=20),
    Rule("repeated_windows", "repeat_word_share", most=0.30),
    Rule("word_length", "mean_word_length", least=2, most=25),
    Rule("symbols", "symbol_ratio", most=0.25),
    Rule("exclamations", "exclamation_ratio", most=0.5),
    Rule("stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of metrics fails, as one array expression."""
    failed = []
    for rule in rules:
        outside = F.lit(False)
        if rule.least is not None:
            outside |= F.col(rule.metric) < rule.least
        if rule.most is not None:
            outside |= F.col(rule.metric) > rule.most
        failed.append(F.when(outside, rule.name))
    return F.array_compact(F.array(*failed))


def _words(body: Column) -> Column:
    """The words of a text.  Splitting at one plain character is far cheaper than at a pattern."""
    for space in "\t\n\x0b\x0c\r":
        body = F.replace(body, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(body, " "), "")


def _joined(values: str, step: int) -> Column:
    """Each hash of the column joined with the one ``step`` later, or with null at the end.

    Windows cut short by the end of the text differ from all full ones.
    """
    return F.zip_with(values, F.slice(values, step + 1, F.size(values)),
                      lambda a, b: F.xxhash64(a, b))


def _repeat_words(docs: DataFrame, hashes: str) -> DataFrame:
    """Add ``n_repeat_words``: words inside 8-word windows that the text holds twice or more.

    Each step is a column of its own, so that Spark computes it once.
    """
    docs = docs.withColumn(hashes, _joined(hashes, 1)).withColumn(hashes, _joined(hashes, 2))
    # A text without a repeated 4-word window, as most are, has no longer one either.
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    docs = docs.withColumn(hashes, F.when(repeats, F.col(hashes)))
    docs = docs.withColumn(hashes, _joined(hashes, 4))
    docs = docs.withColumn("__placed", F.sort_array(F.transform(
        hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    docs = docs.withColumn("__twins", F.zip_with(
        "__placed", F.slice("__placed", 2, F.size("__placed")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
    docs = docs.withColumn("__starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact("__twins")))))
    steps = F.zip_with("__starts", F.slice("__starts", 2, F.size("__starts")),
                       lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop(
        hashes, "__placed", "__twins", "__starts")


def _has_stop_words(docs: DataFrame, body: Column, lang: str) -> Column:
    """Whether the stop words cover a document's language, or its script if the language isn't known."""
    letters = F.length(F.regexp_replace(body, r"\P{L}+", ""))
    latin = F.length(F.regexp_replace(body, r"[^\p{IsLatin}]+", ""))
    if lang not in docs.columns:
        return 2 * latin >= letters
    code = F.lower(F.regexp_extract(F.col(lang), "^[A-Za-z]+", 0))
    return F.when(code != "", code.isin(*STOP_WORD_LANGUAGES)).otherwise(2 * latin >= letters)


def text_metrics(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the counts and ratios that the rules refer to.

    The share of stop words is null in languages that the list doesn't cover.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "__words": _words(body),
        "__lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "__marks": F.length(F.regexp_replace(body, r"[^!?]+", "")),
        "__covered": _has_stop_words(docs, body, lang),
    })
    counted = split.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_stop_words": F.size(F.filter("__words", lambda w: w.isin(*_STOP_FORMS))).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
    }).drop("__words", "__lines")
    words = F.greatest("n_words", F.lit(1))
    return _repeat_words(counted, "__hashes").withColumns({
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "exclamation_ratio": F.col("__marks") / words,
        "stop_word_share": F.when(F.col("__covered"), F.col("n_stop_words") / words),
        "repeat_word_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }).drop("__marks", "__covered")


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = WEB_TEXT_RULES,
                  text: str = "text") -> DataFrame:
    """``docs`` with its metrics, the names of the failed rules and ``passed``."""
    judged = text_metrics(docs, text).withColumn("failed_rules", compile_rules(rules))
    return judged.withColumn("passed", F.size("failed_rules") == 0)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = WEB_TEXT_RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns.

    An exploded list of one or no element does the filtering: Spark would push a
    plain condition below the projections and compute their steps many times over.
    """
    judged = judge_quality(docs.withColumn("__row", F.struct(*docs.columns)), rules, text)
    one = F.when(F.col("passed"), F.array(F.lit(True)))
    return judged.select("__row", F.explode(one)).select("__row.*")
