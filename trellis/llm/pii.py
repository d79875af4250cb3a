"""Format-preserving pseudonyms for personal data in text.

Numbers that pass their format's own test (payment cards, network addresses,
phone numbers, calendar dates) are permuted within that format by a keyed
Feistel network: the same value becomes the same other valid value in every
document, so records stay linked, and different values stay different. Mail
addresses and access tokens have no such format and become keyed digests of
their own shape.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.quality_rules import let
from trellis.sources.tables import read_table

ROUNDS = 8
#: Days in 400 years of the Gregorian calendar are 27 * 5411; dates are permuted within such a cycle.
_DAY_PARTS, _FIRST_DAY = (27, 5411), "1800-01-01"

_NAME = r"[\p{L}\p{N}._%+-]"
#: Patterns of what may be personal data; a match is replaced only if it passes the test of its kind.
PATTERNS = {
    "mail": rf"(?<!{_NAME}){_NAME}{{1,64}}+@[A-Za-z0-9-]{{1,63}}+(?:\.[A-Za-z0-9-]{{1,63}}+){{1,8}}",
    "token": r"""(?i:(?<=(?:token|secret|key|password)\s?[=:]\s?["']?)[0-9a-f]{20,64}+(?![0-9a-z]))""",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d/-])\d{4}-\d\d-\d\d(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
}
_ANY = "|".join(PATTERNS.values())


def permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``, by an alternating Feistel network."""

    def noise(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")

    pair = lambda a, b: F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), pair(F.call_function("div", value, right), value % right),
        lambda s, i: F.when(i % 2 == 1, pair((s["a"] + noise(i, s["b"]) % left) % left, s["b"]))
        .otherwise(pair(s["a"], (s["b"] + noise(i, s["a"]) % right) % right)),
        lambda s: s["a"] * right + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced one by one."""
    gaps = F.split(text, r"\d", -1)
    return let(digits, lambda new: F.array_join(F.zip_with(
        gaps, F.transform(F.sequence(F.lit(1), F.length(new)), lambda i: F.substring(new, i, F.lit(1))),
        lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), ""))


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits as another one of the same length."""
    half = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    n = F.length(digits)
    value = permute(digits.cast("bigint"), half(F.floor(n / 2)), half(n - F.floor(n / 2)), key, kind)
    return F.lpad(value.cast("string"), n, F.lit("0"))


def _card(text: Column, key: str) -> Column:
    """All digits but the last are permuted; the last one is the check digit again."""
    def checked(body: Column) -> Column:
        return F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                                     lambda number: F.call_function("luhn_check", number)), 1)

    digits = _digits(text)
    body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.when(F.call_function("luhn_check", digits), _refill(text, let(body, checked)))


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("bigint"))

    def dotted(n: Column) -> Column:
        return F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])

    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, p: total * 256 + p)
    return F.when(F.array_max(parts) < 256, let(permute(number, F.lit(65536), F.lit(65536), key, "address"), dotted))


def _date(text: Column, key: str) -> Column:
    day = F.datediff(F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))), F.lit(_FIRST_DAY).cast("date"))
    left, right = _DAY_PARTS
    return F.when((day >= 0) & (day < left * right), F.date_add(
        F.lit(_FIRST_DAY).cast("date"), permute(day.cast("bigint"), F.lit(left), F.lit(right), key, "date").cast("int")).cast("string"))


def _phone(text: Column, key: str) -> Column:
    """The country code stays."""
    country = F.regexp_extract(text, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substring(text, F.length(country) + 1, F.length(text))
    return F.when(F.length(_digits(text)).between(8, 15), F.concat(country, _refill(rest, _permute_digits(_digits(rest), key, "phone"))))


def _digest(kind: str, text: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lower(text)), 256)


def _mail(text: Column, key: str) -> Column:
    """A reserved domain keeps the result from reaching anyone."""
    return F.concat(F.lit("u"), F.substring(_digest("mail", text, key), 1, 16), F.lit("@example.org"))


def _token(text: Column, key: str) -> Column:
    new = F.substring(_digest("token", text, key), F.lit(1), F.length(text))
    return F.when(text == F.upper(text), F.upper(new)).otherwise(new)


def pseudonym(match: Column, key: str) -> Column:
    """What replaces a match of ``PATTERNS``; null if it fails the test of its format."""
    return (F.when(match.contains("@"), _mail(match, key))
            .when(match.rlike("^[0-9A-Fa-f]{20,}$"), _token(match, key))
            .when(match.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(match, key))
            .when(match.rlike(r"^\d{4}-\d\d-\d\d$"), _date(match, key))
            .when(match.rlike(r"^\d") & (F.length(_digits(match)) >= 13), _card(match, key))
            .otherwise(_phone(match, key)))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal data in ``column``, and leave every other column and row as it is.

    Texts without personal data come back unchanged, null stays null. Numbers
    that only look like a card, an address or a date are no personal data and
    stay. The same ``key`` gives the same pseudonyms; keep it secret.
    """
    text = F.col(f"`{column}`")
    replaced = let(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), lambda found: F.when(F.size(found) == 0, text).otherwise(
        F.array_join(F.zip_with(F.split(text, _ANY, -1), found, lambda gap, match: F.concat(
            gap, F.coalesce(pseudonym(match, key), match, F.lit("")))), "")))
    # most texts hold no digit and no @, and are not searched any further
    return docs.withColumn(column, F.when(text.rlike("[0-9@]|(?i:token|secret|key|password)"), replaced).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The secret in ``spark.trellis.pseudonymKey``, or a new one, whose pseudonyms no later run repeats."""
    return spark.conf.get("spark.trellis.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(read_table(spark, data_dir, "documents"), session_key(spark))
