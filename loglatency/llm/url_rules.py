"""Allow and block decisions for URLs, shared among redirect equivalents.

A rule names a host and a path prefix; it fits that host and all its
subdomains, and the longest fitting rule wins.  A URL that no rule fits takes
the decision of its equivalents: pages joined by redirects and canonical links
form components, in which an explicit allow comes before any block.  Without
either, the URL is allowed.  Link targets are read as a browser does: ``&amp;``
stands for ``&``, and relative ones start from the page's own address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.components import components


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Where a page says that its address is another one.
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
CANONICAL_TARGET = r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
REFRESH_TARGET = r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    def step(taken: Column, part: Column) -> Column:
        return F.when(part == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))).when(
            part == ".", taken).otherwise(F.concat(taken, F.array(part)))

    parts = F.split(path, "/", -1)  # the first is empty, since paths start with a slash
    folder = F.when(path.rlike(r"/\.{1,2}\z"), "/").otherwise("")
    return F.concat(F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array(F.lit("")), step, lambda taken: F.array_join(taken, "/")), folder)


def link_target(page: Column, link: Column) -> Column:
    """The absolute URL that ``link`` means on the page with URL ``page``; null
    where it leads to no other address."""
    link = F.regexp_replace(F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&"), r"#.*\z", "")
    rest = F.regexp_extract(link, r"(?s)^[^?]*(.*)", 1)  # the query, with its question mark
    path = F.regexp_extract(link, r"(?s)^([^?]*)", 1)
    folder = F.regexp_extract(F.concat(F.lit("/"), F.ltrim(url_path(page), F.lit("/"))), r"(?s)^(.*/)", 1)
    site = F.concat(F.lit("http://"), url_host(page))
    return F.when(link.rlike(ABSOLUTE), link).when(link.rlike(SCHEME) | (link == ""), F.lit(None)).when(
        link.startswith("//"), F.concat(F.lit("http:"), link)).when(
        path == "", F.concat(site, url_path(page), rest)).when(
        path.startswith("/"), F.concat(site, without_dots(path), rest)).otherwise(
        F.concat(site, without_dots(F.concat(folder, path)), rest))


def _address(url: Column) -> Column:
    """A number for what the server is asked for: the URL without scheme and fragment."""
    return F.xxhash64(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per page (page_id, url, html): host, path, the rule that fits, and the verdict.

    A null or schemeless URL has an empty host and path, no rule and no
    equivalents.  Null html declares no links.  Repeated rows are each judged.
    """
    # Cut once behind a generator, so that no rule's condition repeats the cutting.
    parts = F.struct(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                     F.when(F.col("url").contains("://"), _address(F.col("url"))).alias("address"))
    judged = pages.select("page_id", F.inline(F.array(parts))).withColumn(
        "own", fitting_rule(F.col("host"), F.col("path"), rules))
    declared = F.array(*[
        F.regexp_extract(F.regexp_extract("html", tag, 0), target, 1)
        for tag, target in ((CANONICAL_TAG, CANONICAL_TARGET), (REFRESH_TAG, REFRESH_TARGET))])
    links = pages.where("url LIKE '%://%'").select("url", F.explode(declared).alias("link")).where("link != ''").select(
        _address(F.col("url")).alias("a"), F.explode(F.array(link_target(F.col("url"), F.col("link")))).alias("target")).where(
        "target IS NOT NULL").withColumn("b", _address(F.col("target")))
    groups = components(links.select("a", "b"))
    # Decisions come from pages and from link targets that may be no pages themselves.
    targets = links.select(F.inline(F.array(F.struct(
        F.col("b").alias("address"), url_host(F.col("target")).alias("host"), url_path(F.col("target")).alias("path")))))
    ruled = judged.where("own IS NOT NULL").select("address", "own.verdict").unionAll(
        targets.select("address", fitting_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
        .where("verdict IS NOT NULL"))
    of_group = groups.withColumnRenamed("id", "address")
    decided = ruled.join(of_group, "address", "left").groupBy(
        F.coalesce("component", "address").alias("component")).agg(F.min("verdict").alias("shared"))  # allow sorts before block
    return (
        judged.join(of_group, "address", "left").withColumn("component", F.coalesce("component", "address"))
        .join(decided, "component", "left")
        .select("page_id", "host", "path", "own.rule", F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"))
    )


def judged_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
