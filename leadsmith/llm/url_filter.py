"""Judging URLs by rules and, where no rule fits, by the path template they belong to.

The URLs of a host follow a few templates: /user/17/profile and /user/18/profile are both
/user/*/profile. A folder with a digit in its name is variable if it has many siblings like it.
Other folders stay as they are at any depth: they are sections, and a label in one says nothing
about its neighbours. Of the pages in a folder, those with enough URLs to be judged alone stay as
they are too, and all others become one wildcard. Templates whose labelled
URLs look alike are merged, so that small ones share their evidence, and a template is rejected
if too few of its labelled URLs are good. Labels come from the rules, so a template carries a
rule's judgement to URLs that the rule itself misses.

Everything is grouped or joined by host and template. A host with a large share of all URLs is
pre-aggregated, and its joins are split by adaptive execution.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.tables import keep
from leadsmith.sources.tables import read_raw

# Verdict and rule: a host with all its subdomains, then the start of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
LEAST_URLS = 3  # as many bad ones reject a template
LEAST_VALUES = 5  # as many folders with digits, side by side, are values of one variable
PRIOR_GOOD, PRIOR_WEIGHT = 0.75, 4
BANDS = 8


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an absolute URL; both empty for null or other text."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit("")) for n in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda r: -len(r[1]))
    return tuple(
        reduce(lambda rest, r: F.when(fits(r[1]), F.lit(r[value])).otherwise(rest), reversed(longest), F.lit(None).cast("string"))
        for value in (1, 0))


def folder_templates(folders: DataFrame) -> DataFrame:
    """``host``, ``_folder`` and ``_branch``, the folder with a wildcard for each variable segment.

    Segments are siblings if the folders above them are equal, apart from names with digits.
    """
    names = F.split("_folder", "/")
    above = F.xxhash64(F.transform(F.slice(names, F.lit(1), F.col("_at")), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)))
    numbered = folders.distinct().select("host", "_folder", F.posexplode(names).alias("_at", "_name")).where(
        F.col("_name").rlike("[0-9]")).withColumn("_above", above)
    siblings = ["host", "_at", "_above"]
    variable = numbered.groupBy(*siblings).agg(F.count_distinct("_name").alias("_values")).where(F.col("_values") >= LEAST_VALUES)
    places = numbered.join(variable, siblings).groupBy("host", "_folder").agg(F.collect_set("_at").alias("_places"))
    branch = F.array_join(F.transform(names, lambda s, at: F.when(F.array_contains("_places", at), "*").otherwise(s)), "/")
    return places.select("host", "_folder", branch.alias("_branch"))


def add_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to a table with ``host`` and ``path``: the folders, then the page or ``*``.

    Variable folders are wildcards. A slash after a page with a digit in its name does not matter.
    """
    path = F.regexp_replace(F.regexp_replace("path", "/+", "/"), "([^/]*[0-9][^/]*)/$", "$1")
    parts = {"_folder": F.regexp_extract(path, r"(?s)^(.*)/", 1), "_page": F.substring_index(path, "/", -1)}
    placed = keep(urls.withColumns(parts), "url-folders")
    split = placed.join(folder_templates(placed.select("host", "_folder")), ["host", "_folder"], "left").withColumn(
        "_folder", F.coalesce("_branch", "_folder")).drop("_branch")
    page = ["host", "_folder", "_page"]
    common = split.where("_page != ''").groupBy(*page).agg(F.count("*").alias("_n")).where(
        F.col("_n") >= LEAST_URLS).select(*page, F.lit(True).alias("_common"))
    last = F.when(F.col("_page") == "", "").when(F.col("_common"), F.concat(F.lit("/"), "_page")).otherwise("/*")
    return split.join(common, page, "left").withColumn("template", F.concat("_folder", last)).drop("_folder", "_page", "_common")


def _good_share(good: str, labelled: str) -> Column:
    return (F.col(good) + PRIOR_GOOD * PRIOR_WEIGHT) / (F.col(labelled) + PRIOR_WEIGHT)


def judge_templates(urls: DataFrame, least_good: float = 0.5) -> DataFrame:
    """``host``, ``template``, ``good_share`` and ``rejected`` from ``urls`` with a ``good`` label.

    Shares are smoothed towards a mostly good prior, so a template without labels is kept and a
    few bad URLs do not reject it. Templates of a host with as many segments and about the same
    share, on a scale on which chance deviations are equally wide, are merged first.
    """
    each = urls.groupBy("host", "template").agg(
        F.count("good").alias("labelled"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("well"))
    band = F.floor(F.asin(F.sqrt(_good_share("well", "labelled"))) * (2 * BANDS / 3.141592653589793))
    each = each.withColumns({"depth": F.size(F.split("template", "/")), "band": band})
    branch = ["host", "depth", "band"]
    merged = each.groupBy(*branch).agg(F.sum("labelled").alias("all_labelled"), F.sum("well").alias("all_well"))
    return each.join(merged, branch).withColumn("good_share", _good_share("all_well", "all_labelled")).select(
        "host", "template", "good_share", (F.col("good_share") < least_good).alias("rejected"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``good_share``.

    One row for each row of ``pages``, repeated ones too. A null or relative URL has an empty
    host and path, fits no rule and is allowed. Other columns are not read.
    """
    host, path = url_parts()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "by_rule": verdict}).withColumn("good", F.col("by_rule") == "allow")
    placed = keep(add_templates(ruled), "placed-urls")
    judged = placed.join(judge_templates(placed), ["host", "template"])
    by_template = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_template).alias("verdict"), "template", "good_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page in ``folder`` may be used, by its URL."""
    return judge_urls(read_raw(spark, folder, "pages"))
