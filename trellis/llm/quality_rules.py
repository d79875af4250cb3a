"""Quality rules combined by weak supervision.

Each rule votes that a text is fit for training, votes that it is not, or
abstains. Expectation-maximisation over the counts of vote patterns estimates
how often each rule is right, without labels, and a text is kept when its
posterior probability of being fit reaches one half.
"""

from __future__ import annotations

from functools import reduce
from math import prod
from operator import mul, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table

WINDOW = 5
ROUNDS = 100
#: How often a rule is thought to vote against fit texts, and how many votes on fit texts that belief is worth.
FALSE_ALARMS, BELIEF = 0.002, 1000
SYMBOLS = "#*$%&|<>"
_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words in ``WINDOW``-word windows that occur twice or more in the array, the first time included."""
    def joined(one: Column, two: Column, apart: int) -> Column:
        """Hashes of each element of ``one`` with the element of ``two`` that is ``apart`` places on."""
        later = F.slice(two, apart + 1, F.size(two))
        return F.zip_with(F.slice(one, 1, F.size(later)), later, lambda a, b: F.xxhash64(a, b))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(joined(one, one, 1), lambda two: let(
        joined(two, two, 2), lambda four: joined(four, one, 4))))

    def covered(sorted_windows: Column) -> Column:
        twice = F.filter(sorted_windows, lambda x, i: F.coalesce(F.get(sorted_windows, i + 1)["h"] == x["h"], F.lit(False)) | (
            (i > 0) & (F.get(sorted_windows, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n))

    return F.when(F.size(words) < WINDOW, F.lit(0).cast("bigint")).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(let(F.sort_array(
            F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, for each row's whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = let(F.array_remove(F.split(text, _SPACE), ""), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    # a search for single characters is far cheaper than a pattern, and most texts hold none of them
    symbols = F.when(reduce(or_, [text.contains(c) for c in SYMBOLS]), count(f"[{SYMBOLS}]")).otherwise(F.lit(0).cast("bigint"))
    return docs.select("doc_id", words.alias("w"), lines.alias("l"), symbols.alias("n_symbols"),
                       count(r"\p{Lu}").alias("n_capitals")).select("doc_id", "w.*", "l.*", "n_symbols", "n_capitals")


def rule_votes() -> dict[str, Column]:
    """1 for fit, 0 for unfit, null to abstain."""

    def vote(bad: str, good: str) -> Column:
        return F.when(F.expr(bad), 0).when(F.expr(good), 1)

    return {
        "repeats": vote("6 * n_repeat_words > n_words", "n_repeat_words = 0 and n_words >= 20"),
        "symbols": vote("10 * n_symbols > n_words", "n_symbols = 0 and n_words > 0"),
        "lines": vote("3 * n_dup_lines > n_lines", "n_dup_lines = 0 and n_lines >= 2"),
        "word_length": vote("word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 12 * n_words and n_words > 0"),
        "capitals": vote("3 * n_capitals > word_chars", "10 * n_capitals < word_chars"),
    }


def _posterior(names: list[str], prior: float, against: dict[str, tuple[float, float]]) -> Column:
    """Probability that a text is fit, given its votes.

    ``against`` holds how often each rule votes against unfit and against fit texts.
    """

    def weight(fit: int) -> Column:
        return reduce(mul, [F.when(F.col(n) == 0, against[n][fit]).when(F.col(n) == 1, 1 - against[n][fit]).otherwise(1.0)
                            for n in names], F.lit(prior if fit else 1 - prior))

    return weight(1) / (weight(1) + weight(0))


def fit_votes(votes: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of fit texts and the accuracy of each rule on either class, by expectation-maximisation.

    Works on the counts of vote patterns, at most 3 to the number of rules
    however many texts there are. Flaws seldom come together, so agreement alone
    would not tell which texts are unfit. The rules are thought to be precise:
    each starts with ``BELIEF`` imagined votes on fit texts, ``FALSE_ALARMS`` of
    them against, which the votes on many texts outweigh. One imagined vote of
    each kind keeps the rates on unfit texts off 0 and 1.
    """
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*names).count().collect()]
    prior, against = 0.8, [(0.3, FALSE_ALARMS)] * len(names)

    def weight(pattern: tuple, fit: int) -> float:
        return prod((rates[fit] if vote == 0 else 1 - rates[fit] for vote, rates in zip(pattern, against) if vote is not None),
                    start=prior if fit else 1 - prior)

    for _ in range(ROUNDS):
        fit = [(p, n, n * weight(p, 1) / (weight(p, 1) + weight(p, 0))) for p, n in patterns]
        prior = (sum(f for _, _, f in fit) + 1) / (sum(n for _, n, _ in fit) + 2)
        against = [tuple((sum(m for vote, m in votes if vote == 0) + no) / (sum(m for vote, m in votes if vote is not None) + total)
                         for votes, no, total in (([(p[i], n - f) for p, n, f in fit], 1, 2),
                                                  ([(p[i], f) for p, _, f in fit], FALSE_ALARMS * BELIEF, BELIEF))) for i in range(len(names))]
    return prior, dict(zip(names, against))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row for
    each row of ``docs``: doc_id, the counts of ``text_measures``, base_failed
    (fewer than 10 words, or over a fifth of them in repeated windows),
    probability (posterior of being fit) and kept (not base_failed and a
    probability of at least one half).
    """
    measures = write_table(text_measures(docs), fresh_dir(docs.sparkSession, "text-measures"))
    rules = rule_votes()
    votes = measures.withColumns({f"vote_{n}": v for n, v in rules.items()})
    names = [f"vote_{n}" for n in rules]
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    # what fails the base rules is settled, and would only teach the other rules about short and repeated texts
    return (votes.withColumns({"base_failed": failed, "probability": _posterior(names, *fit_votes(votes.filter(~failed), names))})
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5)).drop(*names))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
