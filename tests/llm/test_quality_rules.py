"""Text measures against brute force, and verdicts on invented good and bad texts."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from trellis.llm.quality_rules import _posterior, fit_votes, judge_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}))


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"word{rng.randint(0, 9999)}" for _ in range(n)]
    texts = [None, "", " \n\t", "é 𝄞 |x|", "a a a a a a a a", "\x0ba b\x0cc\rd e\x85f\xa0g", "one line\none line\n\none line \n" * 3]
    texts += [" ".join(rng.choices("abc", k=rng.randint(3, 60))) + "\nend" for _ in range(40)]
    good = [" ".join(fresh(30)) + ".\n" + " ".join(fresh(40)) + "." for _ in range(120)]
    bad = [" ".join(w + "###" for w in fresh(60)) for _ in range(12)]
    rows = list(enumerate(texts + good + bad))
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    first = len(texts)
    assert all(got[first + i].kept for i in range(120)) and not any(got[first + 120 + i].kept for i in range(12))


def test_a_rule_that_flags_many_good_texts_is_not_believed(spark):
    names = list("abcde")
    # invented votes: 5 % of the texts have two flaws each, and rule b alone is against a third of all
    counts = [tuple(int(n not in pair) for n in names) + (500,) for pair in combinations(names, 2)]
    counts += [(1, 0, 1, 1, 1, 33000), (1, 1, 1, 1, 1, 62000)]
    patterns = spark.createDataFrame(counts, [*names, "n"])
    prior, against = fit_votes(patterns.select(*names, F.explode(F.sequence(F.lit(1), "n"))), names)
    judged = patterns.withColumn("fit", _posterior(names, prior, against)).collect()
    assert against["b"][1] > 0.3
    assert all((r.fit >= 0.5) == (r.n > 500) for r in judged)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
