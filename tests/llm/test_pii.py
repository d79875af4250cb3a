"""Pseudonyms of personal data. All names, numbers, addresses and tokens here are made up for the test."""

import datetime
import re

from pyspark.sql import functions as F

from trellis.llm.pii import permute, pseudonymise


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def test_permutation_is_one_to_one(spark):
    values = spark.range(27 * 541).select("id", permute(F.col("id"), F.lit(27), F.lit(541), "k", "x").alias("new")).collect()
    assert sorted(r.new for r in values) == list(range(27 * 541))
    assert sum(r.new == r.id for r in values) < 20


def test_formats_are_kept_and_values_stay_linked(spark):
    found = {"card": "4539578763621486", "spaced": "4539 5787 6362 1486", "phone": "+1 (212) 555-0187", "ip": "10.0.200.7",
             "date": "1984-02-29", "mail": "été.lee@mail.example.com", "token": 'token = "' + "0a1b2c3d4e" * 4 + '"'}
    rows = [(name, f"Ünï {value}, end.") for name, value in found.items()] + [("again", f"x {found['card']} {found['card']}")]
    rows += [("none", None), ("empty", ""), ("plain", "No 7 of 12 items; 3.5 $1 \\1\nline"), ("bad card", "4539578763621487"),
             ("bad ip", "10.0.300.7 and 1.2.3.4.5"), ("bad date", "2023-02-30")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id string, text string, found string")
    got = {r.doc_id: r.text for r in pseudonymise(docs, "secret").collect()}
    for name in ("none", "empty", "plain", "bad card", "bad ip", "bad date"):
        assert got[name] == dict(rows)[name]
    for name, value in found.items():
        assert value not in got[name] and got[name].startswith("Ünï ") and got[name].endswith(", end.")
    new = {name: text[4:-6] for name, text in got.items() if name in found}
    assert re.fullmatch(r"\d{16}", new["card"]) and luhn(new["card"])
    assert new["spaced"].replace(" ", "") == new["card"] and re.fullmatch(r"(\d{4} ){3}\d{4}", new["spaced"])
    assert got["again"] == f"x {new['card']} {new['card']}"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new["phone"])
    assert all(int(p) < 256 for p in new["ip"].split(".")) and new["ip"].count(".") == 3
    assert 1800 <= datetime.date.fromisoformat(new["date"]).year < 2200
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new["token"]) and re.fullmatch(r"u[0-9a-f]{16}@example.org", new["mail"])
    assert got == {r.doc_id: r.text for r in pseudonymise(docs, "secret").collect()}
    assert got["card"] != {r.doc_id: r.text for r in pseudonymise(docs, "other").collect()}["card"]


def test_very_long_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a" * 300_000 + " 10.1.1.1"), (2, "9" * 200_000), (3, "1.2" * 60_000)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonymise(docs, "k").collect()}
    assert got[1][:300_001] == "a" * 300_000 + " " and got[2] == "9" * 200_000 and got[3] == "1.2" * 60_000
    assert pseudonymise(docs.limit(0), "k").count() == 0
