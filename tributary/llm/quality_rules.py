"""Quality rules whose cutoffs come with a guarantee.

Every document is measured inside its own row.  A fixed base rule drops very
short and mostly repetitive texts.  Further rules each bound one measure, and
their cutoffs are chosen from labelled documents.  Per language, an exact
binomial test shows whether all rules together reject less than the allowed
share of good documents.  It is made for one cutoff after the other, from loose
to strict, and stops at the first failure, so that the tests of a sequence
share one error level.  From where it stops, a second sequence tightens one
rule after the other.  All tests together hold at the stated confidence
(Bonferroni over languages, and over the places where the second sequence can
start).  Where the labels are too few, the rules stay off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.workspace import checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: What each rule compares with its cutoff; higher is worse.
RULES = {
    "symbols_per_word": "n_symbols / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
}
CUTOFFS = (3.0, 2.0, 1.0, 0.75, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02)
#: Part of the error level that the second sequence has.
TIGHTENING = 0.1


def _occurrences(text: Column, characters: str) -> Column:
    """Characters of a regular expression's class in a text."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated_words(windows: Column) -> Column:
    """Words in three-word windows that occur twice or more.

    ``windows`` holds each window's hash, ``key``, and where it begins, ``at``,
    sorted by both, so that equal windows are neighbours.  The positions of
    those, in text order, each add the words that no earlier one covers.
    """

    def repeated(x: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get(windows, j)["key"] == x["key"], F.lit(False))
        return same(i + 1) | same(i - 1)

    def cover(so_far: Column, i: Column) -> Column:
        return F.struct(i.alias("last"), (so_far["words"] + F.least(F.lit(3), i - so_far["last"])).alias("words"))

    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    positions = F.sort_array(F.transform(F.filter(windows, repeated), lambda x: x["at"]))
    return F.aggregate(positions, start, cover, lambda total: total["words"])


def text_measures(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang"
) -> DataFrame:
    """``id``, ``stratum``, the measures and ``base_failed`` of every document."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    plain = docs.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    words = plain.select(
        "id", "stratum",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
        (F.length("text") - _occurrences(F.col("text"), r"\x20\x09-\x0D")).alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        _occurrences(F.col("text"), CAPITALS).alias("n_capitals"),
    )
    sized = words.withColumn("n_words", F.size("words")).withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))

    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at"))

    hashed = sized.select(
        "id", "stratum", "word_chars", "n_symbols", "n_capitals",
        "n_words",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.slice(F.transform("words", window), F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0))).alias("windows"),
    )
    ordered = hashed.withColumn("windows", F.sort_array("windows"))
    counted = ordered.withColumn("n_repeat_words", _repeated_words(F.col("windows")))
    counts = ("word_chars", "n_symbols", "n_capitals", "n_words", "n_lines", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select("id", "stratum", *[F.col(c).cast("long").alias(c) for c in counts], failed.alias("base_failed"))


def _chance_of_so_few(rejected: Column, good: Column, share: float) -> Column:
    """P(X <= rejected) for X binomial over ``good`` draws of probability ``share``.

    The largest term comes from logarithms, the smaller ones from the ratio
    of neighbouring terms, so nothing underflows for large counts.
    """
    odds = share / (1 - share)
    ways = F.aggregate(
        F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>")),
        F.lit(0.0), lambda total, i: total + F.log((good - i + 1) / i),
    )
    largest = ways + rejected * F.log(F.lit(odds)) + good * F.log(F.lit(1 - share))

    def smaller(so_far: Column, i: Column) -> Column:
        k = rejected - i
        term = so_far["term"] * (k + 1) / ((good - k) * odds)
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(largest) * F.aggregate(steps, start, smaller, lambda a: a["total"])


def _steps_passed(good: DataFrame, rejected: list[Column], share: float, error: float) -> DataFrame:
    """``stratum`` and ``passed``, the number of steps shown to be safe before the first that is not.

    ``rejected`` says for each step whether it rejects a document; ``error``
    is split evenly over the strata.
    """
    counts = checkpointed(good.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("good"), F.array(*map(F.count_if, rejected)).alias("rejected")
    ))
    level = error / max(counts.count(), 1)

    def is_safe(n: Column) -> Column:
        chance = _chance_of_so_few(n, F.col("good"), share)
        return F.when(n < share * F.col("good"), chance).otherwise(1.0) <= level

    failure = F.array_position(F.transform("rejected", is_safe), F.lit(False))
    return counts.select("stratum", F.when(failure == 0, len(rejected)).otherwise(failure - 1).cast("int").alias("passed"))


def certified_cutoffs(
    measures: DataFrame, good_ids: DataFrame, max_false_rejection: float = 0.02, confidence: float = 0.95
) -> DataFrame:
    """``stratum`` and a cutoff for each rule, which together are shown to be safe.

    ``good_ids`` has one column, the ids of documents labelled good.  Strata
    without safe cutoffs are left out.
    """
    good_id = good_ids.columns[0]
    good = measures.where("NOT base_failed").join(good_ids.distinct(), measures["id"] == good_ids[good_id], "left_semi")
    good = checkpointed(good.select("stratum", *[F.expr(measure).alias(rule) for rule, measure in RULES.items()]))
    error = 1 - confidence
    together = [F.greatest(*RULES) > cutoff for cutoff in CUTOFFS]
    starts = _steps_passed(good, together, max_false_rejection, error * (1 - TIGHTENING)).where("passed > 0")
    starts = checkpointed(starts.select(F.col("stratum").alias("of"), F.get(F.array(*map(F.lit, CUTOFFS)), F.col("passed") - 1).alias("start")))

    def limit(i: int, passed: Column) -> Column:
        """Cutoff of rule ``i`` after so many steps of the second sequence."""
        own = F.least(passed - i * len(CUTOFFS), F.lit(len(CUTOFFS)))
        return F.when(own > 0, F.least("start", F.get(F.array(*map(F.lit, CUTOFFS)), own - 1))).otherwise(F.col("start"))

    one_by_one = [
        reduce(Column.__or__, [F.col(rule) > limit(i, F.lit(step)) for i, rule in enumerate(RULES)])
        for step in range(1, len(RULES) * len(CUTOFFS) + 1)
    ]
    started = good.join(F.broadcast(starts), good["stratum"].eqNullSafe(starts["of"]))
    tightened = _steps_passed(started, one_by_one, max_false_rejection, error * TIGHTENING / len(CUTOFFS))
    return starts.join(tightened, starts["of"].eqNullSafe(tightened["stratum"])).select(
        "stratum", *[limit(i, F.col("passed")).alias(rule) for i, rule in enumerate(RULES)]
    )


def judged(
    docs: DataFrame,
    good_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    A null or blank text has no words and fails the base rule.  A null
    stratum is a stratum of its own.  Repeated rows are judged alike, one by
    one.  Without labels only the base rule applies.
    """
    measures = checkpointed(text_measures(docs, id_column, text_column, stratum_column))
    cutoffs = certified_cutoffs(measures, good_ids, max_false_rejection, confidence)
    limits = cutoffs.withColumnRenamed("stratum", "judged_stratum")
    exceeded = reduce(Column.__or__, [
        F.coalesce(F.expr(f"n_words > 0 AND {measure} > {rule}"), F.lit(False)) for rule, measure in RULES.items()
    ])
    return measures.join(limits, measures["stratum"].eqNullSafe(limits["judged_stratum"]), "left").select(
        *measures.columns, (~F.col("base_failed") & ~exceeded).alias("kept")
    )


def acceptable_documents(docs: DataFrame, good_ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    rejected = judged(docs, good_ids, id_column).where(~F.col("kept")).select(F.col("id").alias("rejected_id"))
    return docs.join(rejected, docs[id_column].eqNullSafe(rejected["rejected_id"]), "left_anti")
