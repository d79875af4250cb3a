"""Conversation repair against a search over all edits. The turns are made up for the tests."""

import random
import re
from hashlib import sha256

from trellis.llm.conversations import conversation_reports, repair_conversations

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
RIGHT, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def brute_force(turns):
    """Cost, letters and lines of the best edits, by trying all that can still end well."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    stack = [(0, "", (), 0)]
    while stack:
        cost, letters, lines, i = stack.pop()
        if best and cost > best[0] or not BEGUN.fullmatch("".join(line[0] for line in lines)):
            continue
        if i == len(turns) and RIGHT.fullmatch("".join(line[0] for line in lines)):
            found = (cost, letters, lines)
            best = found if best is None else min(best, found)
        if letters.count("I") < 4:
            stack += [(cost + 3, letters + "I", (*lines, f"{role}:"), i) for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            stack.append((cost + 4, letters + "D", lines, i + 1))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                stack.append((cost + extra, letters + "K", (*lines, f"{role}:{text}"), i + 1))
                stack += [(cost + extra + 3, letters + "R", (*lines, f"{new}:{text}"), i + 1) for new in ("user", "assistant")]
    numbers = [t[0] for t in turns if t[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1], sha256("\n".join(best[2]).encode()).hexdigest())


def test_reports_equal_a_search_over_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conversation in range(80):
        for turn in range(rng.randint(1, 5)):
            rows.append((conversation, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]),
                         rng.choice(["Yes.", "No!", "Why?  ", "so", " \n", "", "é", "Fine."])))
    got = {r[0]: tuple(r)[1:] for r in conversation_reports(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()}
    assert len(got) == 80
    for conversation in range(80):
        assert got[conversation] == brute_force([r[1:] for r in rows if r[0] == conversation]), conversation


def test_long_conversations_cross_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(c, t, ("user", "assistant")[t % 2], f"Turn {t}.") for c in (1, 2) for t in range(101)]
        got = conversation_reports(spark.createDataFrame(rows, COLUMNS)).orderBy("conv_id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert [(r.audit, r.cost) for r in got] == [("K" * 101 + "I", 3)] * 2


def test_nulls_extra_columns_and_no_rows(spark):
    rows = [(None, None, None, None, "x"), (1, 0, "user", "Hi.", "y"), (1, 0, "user", "Hi.", "y"), (1, 1, "assistant", "Long. " * 100_000, None)]
    turns = spark.createDataFrame(rows, COLUMNS + ", fault string")
    got = [(r.conv_id, r.role, r.edit, r.fault) for r in repair_conversations(turns).collect()]
    assert sorted(got, key=str) == sorted([(None, " ", "D", "blank"), (1, "user", "K", None), (1, "user", "D", "duplicate"), (1, "assistant", "K", None)], key=str)
    assert conversation_reports(turns.limit(0)).collect() == []
