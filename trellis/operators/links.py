"""Links in stored web pages, and the breadth-first crawl over them.

Link extraction is a set of regular expressions, not an HTML parser: it
drops comments and script elements, finds ``a`` start tags in any case, and
reads their ``href`` attribute with double, single or no quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.html import decode_references
from trellis.sources.files import completed_attempt, new_attempt

# Comments (to their end, or the end of the page) and script elements.
HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)"
# An ``a`` start tag; quoted attribute values may contain ``>``.
ANCHOR_TAG = r"""(?i)<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>"""
# The raw value of the tag's href attribute, quotes included.
HREF_VALUE = (r"""(?is)^<a(?>\s+(?!href[\s=>])[^\s=>]++(?>\s*+=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+"""
              r"""\s+href\s*+=\s*+("[^"]*+"|'[^']*+'|(?:[^\s>"'][^\s>]*+)?)""")
# Default scope of the crawl: hosts under the .test domain.
DEFAULT_SCOPE = r"\.test"


def _unquote(c: Column) -> Column:
    quoted = c.startswith('"') | c.startswith("'")
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - F.lit(2))).otherwise(c)


def extract_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, ordinal, href`` for every anchor with an href, in page order."""
    visible = F.regexp_replace(F.col(html_col), HIDDEN_MARKUP, "")
    tags = F.regexp_extract_all(visible, F.lit(ANCHOR_TAG), 0)
    raw = F.transform(tags, lambda t: F.when(t.rlike(HREF_VALUE), F.regexp_extract(t, HREF_VALUE, 1)))
    with_href = F.filter(raw, lambda v: v.isNotNull())
    per_page = pages.where(F.col(html_col).isNotNull()).select(
        F.col(url_col).alias("url"), with_href.alias("_hrefs"))
    rows = per_page.select("url", F.posexplode_outer("_hrefs").alias("_pos", "_v")).where(F.col("_v").isNotNull())
    return rows.select("url", (F.col("_pos") + 1).cast("int").alias("ordinal"),
                       decode_references(_unquote(F.col("_v"))).alias("href"))


def filter_links(links: DataFrame, pattern: str = DEFAULT_SCOPE) -> DataFrame:
    """Links whose href contains a match of ``pattern`` (unanchored, case-sensitive)."""
    return links.where(F.col("href").rlike(pattern))


class CrawlRoundLimit(RuntimeError):
    """The crawl still had new URLs when it reached its round limit."""


def crawl(spark: SparkSession, links: DataFrame, pages: DataFrame, seeds: list[str], state_dir: str,
          max_rounds: int = 10000, stop_after: int | None = None) -> DataFrame | None:
    """Breadth-first crawl over stored links, persisted round by round.

    ``links`` has ``url, href``; ``pages`` lists the stored ``url`` values.
    Round k's newly found URLs (with ``depth = k``) are written under
    ``state_dir/round=k``; together the finished rounds are the visited set
    and the last one is the frontier. Started again over the same folder,
    the crawl resumes after its last finished round; an unfinished round is
    written again as a new attempt, never over the old one. URLs compare as
    plain strings; a URL without a stored page is a leaf. Returns ``url,
    depth, stored`` for every URL reached in one or more steps, or None when
    stopped by ``stop_after``. Reaching ``max_rounds`` with URLs still to
    visit raises :class:`CrawlRoundLimit`.
    """
    def round_path(k: int) -> str:
        return f"{state_dir}/round={k}"

    rounds: list[str] = []
    while True:
        done = completed_attempt(spark, round_path(len(rounds)))
        if done is None:
            break
        rounds.append(done)
    if not rounds:
        spark.createDataFrame([(s, 0) for s in dict.fromkeys(seeds)], "url string, depth int") \
            .write.parquet(new_attempt(round_path(0)))
        rounds.append(completed_attempt(spark, round_path(0)))
    # Pages are parsed once per crawl: every round and every restart reads the written links.
    if completed_attempt(spark, f"{state_dir}/links") is None:
        links.select(F.col("url").alias("_from"), F.col("href").alias("url")).distinct() \
            .write.parquet(new_attempt(f"{state_dir}/links"))
    edges = spark.read.parquet(completed_attempt(spark, f"{state_dir}/links"))
    while True:
        last = len(rounds) - 1
        frontier = spark.read.parquet(rounds[last])
        if frontier.isEmpty():
            break
        if stop_after is not None and last >= stop_after:
            return None
        if last >= max_rounds:
            raise CrawlRoundLimit(f"crawl not finished after {max_rounds} rounds")
        visited = spark.read.parquet(*rounds).select("url")
        found = (edges.join(frontier.select(F.col("url").alias("_from")), "_from", "left_semi")
                 .select("url").distinct()
                 .join(visited, "url", "left_anti")
                 .withColumn("depth", F.lit(last + 1).cast("int")))
        found.write.parquet(new_attempt(round_path(last + 1)))
        rounds.append(completed_attempt(spark, round_path(last + 1)))
    reached = spark.read.parquet(*rounds[1:]) if len(rounds) > 1 else \
        spark.createDataFrame([], "url string, depth int")
    stored = pages.select("url").distinct().withColumn("_stored", F.lit(True))
    return (reached.join(stored, "url", "left")
            .select("url", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("_stored", F.lit(False)).alias("stored")))
