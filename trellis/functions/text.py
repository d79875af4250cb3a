"""Tokenisers, stop-word removal and n-grams as column expressions.

Three tokenisers behave differently on purpose:

- :func:`tokenize` lower-cases and splits at every single white-space
  character, keeping leading and inner empty tokens but not trailing ones.
- :func:`regex_tokenize` lower-cases, splits at every character outside
  ``[A-Za-z0-9_]`` and drops empty tokens, so accented letters separate words.
- :func:`space_split` keeps case and every empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words: Spark ML's default list for StopWordsRemover, in its order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
]

# Characters that separate word tokens: anything but ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at each white-space character; trailing empty tokens dropped.

    ``''`` gives ``['']``, text of only white space gives ``[]``, null gives null.
    """
    text = _col(text)
    body = F.regexp_replace(F.lower(text), r"\s+$", "")
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(body == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(body, r"\s", -1)))


def regex_tokenize(text: Column | str, separator: str = NON_WORD) -> Column:
    """Lower-case, split at every separator character, drop empty tokens."""
    return F.array_remove(F.split(F.lower(_col(text)), separator, -1), "")


def space_split(text: Column | str) -> Column:
    """Split at each single space, keeping case and every empty token."""
    return F.split(_col(text), " ", -1)


def remove_stopwords(tokens: Column | str, words: list[str] | None = None) -> Column:
    """Drop tokens equal to a stop word ignoring case; order, case and repeats of the rest kept."""
    stop = F.array(*[F.lit(w) for w in (words or ENGLISH_STOP_WORDS)])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, F.lower(t)))


def ngrams(tokens: Column | str, n: int = 3) -> Column:
    """Sliding n-grams joined by one space; fewer than n tokens give an empty array.

    The n shifted slices of the tokens are zipped and each tuple joined, so
    the per-gram lambda only sees its own tuple and the tokens are read a
    fixed number of times per row.
    """
    tokens = _col(tokens)
    count = F.size(tokens) - F.lit(n - 1)
    shifted = [F.slice(tokens, F.lit(i + 1), F.greatest(count, F.lit(1))).alias(str(i)) for i in range(n)]
    grams = F.transform(F.arrays_zip(*shifted), lambda z: F.concat_ws(" ", *[z[str(i)] for i in range(n)]))
    return F.when(tokens.isNull(), F.lit(None)).when(
        F.size(tokens) >= F.lit(n), grams).otherwise(F.array().cast("array<string>"))


def token_count(tokens: Column | str) -> Column:
    """Number of tokens; null tokens give null."""
    tokens = _col(tokens)
    return F.when(tokens.isNotNull(), F.size(tokens)).cast("int")


def explode_rows(array: Column | str) -> Column:
    """One row per element, and a null row for an empty or null array.

    Used with a filter on the element instead of ``explode``: for a plain
    explode the optimizer adds a non-empty filter below the projection that
    repeats the whole array expression, which is costly for tokenisers.
    """
    return F.explode_outer(_col(array))
