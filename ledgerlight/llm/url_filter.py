"""URL filter: fixed host rules, and path templates judged by the pages behind them.

Each host's paths form a tree of segments.  Segments with digits and rare ones
become wildcards; so do branches whose pages are as good or bad as those of their
sisters.  The templates left are rejected where too many of their labelled
pages are bad, with counts smoothed towards a share known beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.common import read_table
from ledgerlight.llm.text_labels import label_texts, learn_labels, page_text

#: Rules of the pages query: host, slash and start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Pages that a segment needs to stand for itself, and standard errors by which it must differ from its sisters.
LEAST_PAGES, LEAST_DIFFERENCE = 20, 3.0
#: Smoothing: so many imaginary labelled pages with this share of bad ones join every template.
PRIOR_PAGES, PRIOR_BAD = 10.0, 0.05


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent domain of it and whose path starts the page's, else null."""

    def fits(rule: str) -> Column:
        rule_host, slash, start = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def path_segments(path: Column) -> Column:
    """A path's segments with those that hold a digit as wildcards."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def merge_branches(leaves: DataFrame, depth: int) -> DataFrame:
    """Turn segment number ``depth`` of each open template into a wildcard where it is rare or no different from its sisters.

    ``leaves`` has ``host``, ``segments``, ``template`` (segments merged so
    far), ``pages``, ``labelled``, ``bad`` and ``open``.  Where the pages below
    a parent are few, or all good or all bad, no deeper segment can stand out
    either: all of them become wildcards at once, and the template is closed.
    """
    here = F.when(F.col("open"), F.get("template", depth))
    rows = leaves.withColumn("parent", F.concat_ws("/", F.slice("template", 1, depth))).withColumn("segment", here)
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    branches = rows.where(here.isNotNull()).groupBy("host", "parent", "segment").agg(*sums)
    parents = branches.groupBy("host", "parent").agg(*(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "bad")))
    parents = parents.where((F.col("all_pages") >= LEAST_PAGES) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_labelled")))
    others = F.col("all_labelled") - F.col("labelled")
    pooled = F.try_divide("all_bad", "all_labelled")
    difference = F.abs(F.try_divide("bad", "labelled") - F.try_divide(F.col("all_bad") - F.col("bad"), others))
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("labelled")) + F.try_divide(F.lit(1.0), others)))
    stands_out = (F.col("pages") >= LEAST_PAGES) & (difference > LEAST_DIFFERENCE * error)
    judged = branches.join(parents, ["host", "parent"]).select("host", "parent", "segment", F.coalesce(stands_out, F.lit(False)).alias("kept"))
    merged = F.when(~F.col("open") | F.col("kept"), F.col("template")).otherwise(
        F.transform("template", lambda s, i: F.when((i < depth) | (F.col("kept").isNotNull() & (i > depth)), s).otherwise(F.lit("*")))
    )
    still_open = F.col("kept").isNotNull() & (F.size("template") > depth + 1)
    return rows.join(judged, ["host", "parent", "segment"], "left").select(
        "host", "segments", merged.alias("template"), "pages", "labelled", "bad", still_open.alias("open")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], is_bad: Column, id_col: str = "page_id", url_col: str = "url", most_bad: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` of every page.

    ``is_bad`` labels a page (null: no label).  A rule that fits decides;
    otherwise the page is blocked if the smoothed share of bad pages under its
    template exceeds ``most_bad``.  Urls that are null or lack ``://`` have an
    empty host and path, no template, and are allowed.  Repeated pages count and
    are judged each; other columns are ignored.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), is_bad.cast("int").alias("label"))
    parts = parts.withColumn("segments", path_segments(F.col("path")))
    leaves = (
        parts.where("host <> ''").groupBy("host", "segments")
        .agg(F.count("*").alias("pages"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad"))
        .withColumn("template", F.col("segments")).withColumn("open", F.size("segments") > 0).checkpoint()
    )
    depth = 0
    while not leaves.where("open").isEmpty():
        leaves = merge_branches(leaves, depth).checkpoint()
        depth += 1
    share = (F.sum("bad") + PRIOR_PAGES * PRIOR_BAD) / (F.sum("labelled") + PRIOR_PAGES)
    templates = leaves.groupBy("host", "template").agg(share.alias("bad_share"))
    judged = leaves.select("host", "segments", "template").join(templates, ["host", "template"])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    by_template = F.when(F.col("bad_share") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return parts.drop("label").join(judged, ["host", "segments"], "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "bad_share"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page of the crawl by its url.

    Pages are labelled by a classifier that learned from the labelled
    documents: bad are those of low quality and toxic ones.
    """
    docs, labels, pages = (read_table(spark, data_dir, name) for name in ("documents", "labels", "pages"))
    classifier = learn_labels(docs, labels, (F.col("quality") == 0) | (F.col("toxic") == 1))
    labelled = label_texts(pages.select("page_id", "url", "html"), page_text(F.col("html")), classifier)
    return judge_urls(labelled.select("row.page_id", "row.url", "bad"), RULES, F.col("bad"))
