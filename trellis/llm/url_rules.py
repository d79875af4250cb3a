"""URL rules that also reach the aliases of a page.

A page is the same page as the target of its redirect and of its canonical
link. Those links are edges; connected components over them carry a block from
any address of a page to all its others, unless a rule allows one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.components import connected_components
from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table

#: (verdict, host, path) of the standing rules.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ATTRIBUTE = r"""(?is)\s%s\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (verdict, rule), or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    return F.coalesce(F.lit(None).cast("struct<verdict:string,rule:string>"), *[
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")))
        for verdict, h, p in ranked])


def _attribute(tag: Column, name: str) -> Column:
    return F.concat(*[F.regexp_extract(tag, _ATTRIBUTE % name, i) for i in (1, 2, 3)])


def _address(url: Column) -> Column:
    """Host, path and query; scheme and fragment do not tell pages apart."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) from each page's address to the targets of its canonical link and its redirect."""
    tags = pages.filter(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|http-equiv")).select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\s[^>]*+>"), F.lit(0))).alias("tag"))
    target = (F.when(F.lower(_attribute(F.col("tag"), "rel")) == "canonical", _attribute(F.col("tag"), "href"))
              .when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh",
                    F.regexp_extract(_attribute(F.col("tag"), "content"), r"""(?is)^[^;,]*[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1)))
    found = tags.select("url", F.trim(F.replace(target, F.lit("&amp;"), F.lit("&"))).alias("to")).filter("to <> ''")
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path_of(F.col("url")), r"(?s)^.*/", 0), F.lit("")), F.lit("/")))
    full = (F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
            .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
            .when(F.col("to").startswith("/"), F.concat(site, "to"))
            .otherwise(F.concat(folder, "to")))
    return found.select(_address(F.col("url")).alias("a"), _address(full).alias("b"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Give every page a verdict by its own rule, else by the rules on its aliases.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns a
    row for each row of ``pages``: page_id, host, path, rule (host and path of
    the longest fitting rule, or null) and verdict. A page without a rule of its
    own is blocked if a rule blocks any address of its component and none allows
    one; stored or not, every linked address counts. Null urls and urls without
    ``://`` have no host, path or aliases and are allowed. Rules are few and held
    in the plan.
    """
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    links = write_table(alias_links(pages.select("url", "html")).distinct(), fresh_dir(pages.sparkSession, "alias-links"))
    groups = connected_components(links)
    host = F.regexp_extract("id", r"(?s)^[^/?]*", 0)
    path = F.regexp_extract("id", r"(?s)^[^/?]*([^?]*)", 1)
    decided = (groups.withColumn("verdict", matching_rule(host, path, rules)["verdict"]).groupBy("component")
               .agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"), F.bool_or(F.col("verdict") == "block").alias("blocked"))
               .filter("blocked and not allowed").select("component"))
    blocked = groups.join(decided, "component").select(F.col("id").alias("address"), F.lit("block").alias("inherited"))
    own = matching_rule(F.col("host"), F.col("path"), rules)
    return (parsed.withColumns({"own": own, "address": F.when(F.col("url").contains("://"), _address(F.col("url")))})
            .join(blocked, "address", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standing rules on every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
