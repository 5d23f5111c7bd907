"""Accepting or rejecting URLs by rules, and by a tree of path templates beyond them.

URLs that a rule covers are labelled by it. Per host, paths form a tree in which
variable segments are wildcards. Branches whose labels do not set them apart from
their siblings are merged with them, and every branch gets the share of blocked URLs among its
labelled ones, smoothed towards what holds above it. URLs that no rule covers are blocked if
the labelled ones of their branch are mostly blocked; a branch without labels says nothing. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ascii_lower, own_columns, stored

# (host, path, verdict); a rule holds for its host and all subdomains.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

# Segments that name one page rather than a part of a site: any with a digit, or very long ones.
VARIABLE = r"[0-9]|.{40}"
LEVELS = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the path, A-Z lower-cased, and the path; both empty without ``://``."""
    return (ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that covers a URL, as a struct (rule, verdict), else null.

    The longest host wins, then the longest path; of equals, the first listed.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (-len(r[0]), -len(r[1])), reverse=True):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(covers, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def path_template(path: Column, children: int = LEVELS) -> Column:
    """The branches of a path from the root down: variable segments are ``*``, all below ``LEVELS`` is ``**``."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    general = F.transform(parts, lambda part: F.when(part.rlike(VARIABLE), "*").otherwise(part))
    return F.when(F.size(general) > children, F.concat(F.slice(general, 1, children), F.array(F.lit("**")))).otherwise(general)


def branch_purity(urls: DataFrame, max_children: int, prior_urls: float, min_z: float, min_labelled: int = 5) -> DataFrame:
    """(host, template, purity) for (host, template, blocked) rows, ``blocked`` being null without a label.

    From the root down, the share of blocked URLs among a branch's labelled ones is smoothed with
    its parent's as if that had been seen ``prior_urls`` times. A branch that lies within ``min_z``
    standard errors of its parent, or a sparse one of more than ``max_children``
    siblings, is merged: it keeps the parent's share. Any other branch with fewer than
    ``min_labelled`` labels has no share.
    """
    counts = stored(urls.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")), "url-tree")
    overall = counts.agg(F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share")).first()["share"] or 0.0
    paths = (counts.select("host", "template", "n", "labelled", "blocked", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level"))
             .withColumn("branch", F.slice("template", F.lit(1), F.col("level"))))
    nodes = stored(paths.groupBy("host", "branch").agg(F.sum("n").alias("n_branch"), F.sum("labelled").alias("l_branch"), F.sum("blocked").alias("b_branch"))
                   .withColumn("parent", F.slice("branch", F.lit(1), F.greatest(F.size("branch") - 1, F.lit(0)))), "url-tree")
    children = nodes.groupBy("host", "parent").agg(F.count("*").alias("n_children"), F.sum("n_branch").alias("n_parent"))
    sparse = (F.col("n_children") > max_children) & (F.col("n_branch") * max_children < F.col("n_parent"))
    seen = nodes.join(children, ["host", "parent"]).select("host", "branch", "l_branch", "b_branch", sparse.alias("sparse"))

    def step(above: Column, node: Column) -> Column:
        usual = F.coalesce(above, F.lit(float(overall)))
        error = F.sqrt(F.greatest(usual * (1 - usual), F.lit(1e-4)) / node["l_branch"])
        similar = F.abs(node["b_branch"] / node["l_branch"] - usual) < min_z * error
        return (F.when(node["sparse"], above).when(node["l_branch"] < min_labelled, F.lit(None))
                .when(similar, usual).otherwise((node["b_branch"] + prior_urls * usual) / (node["l_branch"] + prior_urls)))

    # At most LEVELS + 2 branches lie on a path.
    return (paths.select("host", "template", "level", "branch").join(seen, ["host", "branch"])
            .groupBy("host", "template")
            .agg(F.array_sort(F.collect_list(F.struct("level", "l_branch", "b_branch", "sparse"))).alias("path"))
            .select("host", "template", F.aggregate("path", F.lit(float(overall)), step).alias("purity")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], threshold: float = 0.5,
               max_children: int = 50, prior_urls: float = 5.0, min_z: float = 1.0) -> DataFrame:
    """A verdict for every row of ``pages``: page_id, host, path, rule, template, purity, verdict.

    Null and malformed URLs have an empty host and path and are judged like any other.
    Repeated rows each keep their row and count each in the tree. ``pages`` may hold any
    other columns; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    split = own_columns(pages, ["page_id", "url"]).select("page_id", F.col("url").cast("string")).select(
        "page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("template", path_template(F.col("path")))
    labelled = ruled.select("host", "template", F.when(F.col("match").isNotNull(), (F.col("match.verdict") == "block").cast("int")).alias("blocked"))
    purity = branch_purity(labelled, max_children, prior_urls, min_z)
    return ruled.join(purity, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
        F.coalesce("match.verdict", F.when(F.col("purity") >= threshold, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the rule that covers it and whether it is allowed."""
    return judge_urls(read_table(spark, tables_dir, "pages"), RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
