"""URL filter: hand-written rules first, then what they teach about URL templates.

Paths of a host form a tree of segments. A segment that stands out at its place or
that a rule's path names stays as it is; the rest, such as numbers and slugs, become
one wildcard. That turns millions of URLs into a few templates per host, and what a
rule says of one section isn't taken to hold for the sections beside it. Pages that a rule allows or
blocks are the labels of their templates. Branches of one host that differ in
their segments but not, statistically, in their labels are merged, and a template
is blocked if the smoothed share of blocked pages in its branch is high.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.steps import finished

#: A segment stays in the template from this share of its siblings' pages on, and from this many pages on.
LEAST_SHARE, LEAST_PAGES = 0.05, 3
#: Branches are merged if their shares of blocked pages differ by fewer standard errors.
ALIKE = 2.0
#: Templates are blocked from this smoothed share on; it is 0.5 without any label.
LEAST_PURITY = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits_host(self) -> Column:
        return (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))

    def fits(self) -> Column:
        return self.fits_host() & F.startswith("path", F.lit(self.path))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to the path, in lower case, and the path; empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _first_fit(rules: Sequence[Rule], value: str) -> Column:
    """``value`` ("rule" or "verdict") of the longest rule that fits, null without one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        found = F.when(rule.fits(), str(rule) if value == "rule" else rule.verdict).otherwise(found)
    return found


def _names(rules: Sequence[Rule], segments: str) -> Column:
    """For each of a path's ``segments``, what stands for it where it doesn't stand out.

    That is the segment itself if a rule's path leads through it, ``tag-*`` if a
    rule's path ends within it, after ``tag-``, and else ``*``.
    """
    paths = sorted(((re.sub("/+", "/", r.path), r.fits_host()) for r in rules), key=lambda p: len(p[0]))

    def name(segment: Column, i: Column) -> Column:
        before = F.concat(F.lit("/"), F.array_join(F.transform(F.slice(segments, 1, i), lambda s: F.concat(s, F.lit("/"))), ""))
        found = F.lit("*")
        for path, fits_host in paths:
            start, end = path[: path.rfind("/") + 1], path[path.rfind("/") + 1 :]
            if end:
                found = F.when(fits_host & (before == start) & F.startswith(segment, F.lit(end)), f"{end}*").otherwise(found)
        for path, fits_host in paths:
            if path.count("/") > 1:
                through = F.startswith(F.lit(path), F.concat(before, segment, F.lit("/")))
                found = F.when(fits_host & through, segment).otherwise(found)
        return found

    return F.transform(segments, name)


def with_templates(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` (host, path, pages, ...) with ``template``: the path with its variable segments as ``*``."""
    known = urls.withColumn("_rest", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    known = known.withColumn("_names", _names(rules, "_rest"))
    while True:
        # Each level reads the last one three times, so it is written out in between.
        known = finished(known.withColumn("_segment", F.get("_rest", F.lit(0))))
        counts = known.where("_segment is not null").groupBy("host", "template", "_segment").agg(F.sum("pages").alias("n"))
        siblings = counts.groupBy("host", "template").agg(F.sum("n").alias("all"))
        if siblings.where(F.col("all") >= LEAST_PAGES).isEmpty():
            break  # No segment from here on has the pages to stand out.
        stands_out = (F.col("n") >= LEAST_PAGES) & (F.col("n") >= LEAST_SHARE * F.col("all"))
        fixed = counts.join(siblings, ["host", "template"]).where(stands_out)
        fixed = fixed.select("host", "template", "_segment", F.lit("/").alias("_fixed"))
        longer = F.concat("template", F.lit("/"), F.when(F.col("_fixed").isNull(), F.get("_names", F.lit(0))).otherwise(F.col("_segment")))
        known = (
            known.join(fixed, ["host", "template", "_segment"], "left")
            .withColumn("template", F.when(F.col("_segment").isNull(), F.col("template")).otherwise(longer))
            .withColumns({c: F.expr(f"slice({c}, 2, greatest(size({c}) - 1, 0))") for c in ("_rest", "_names")})
            .drop("_fixed", "_segment")
        )
    rest = F.array_join(F.transform("_names", lambda s: F.concat(F.lit("/"), s)), "")
    return known.withColumn("template", F.concat("template", rest)).drop("_rest", "_names", "_segment")


def blocked_templates(labelled: DataFrame) -> DataFrame:
    """Templates (host, template) to block, learned from ``labelled`` (host, template, pages, blocked)."""
    counts = labelled.groupBy("host", "template").agg(
        F.sum("pages").alias("n"), F.sum(F.col("pages") * F.col("blocked").cast("long")).alias("bad")
    )
    # Branches that could be one: the same host and the same number of segments.
    family = Window.partitionBy("host", F.size(F.split("template", "/")))
    in_order = family.orderBy("share", "template")
    ranked = counts.withColumn("share", (F.col("bad") + 1) / (F.col("n") + 2))
    error = F.col("share") * (1 - F.col("share")) / (F.col("n") + 2)
    ranked = ranked.withColumn("error", error)
    apart = F.col("share") - F.lag("share").over(in_order) > ALIKE * F.sqrt(F.col("error") + F.lag("error").over(in_order))
    branch = Window.partitionBy("host", F.size(F.split("template", "/")), "branch")
    merged = ranked.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "branch", F.sum("apart").over(in_order)
    )
    purity = (F.sum("bad").over(branch) + 1) / (F.sum("n").over(branch) + 2)
    return merged.withColumn("purity", purity).where(F.col("purity") >= LEAST_PURITY).select("host", "template")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``template``, ``rule`` and ``verdict`` (allow or block).

    The longest rule that fits decides; where none does, the template decides,
    and one without labels is allowed. A null URL, or one without ``://``, has an
    empty host and path. Columns of ``pages`` with the names of added ones are
    replaced.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    own = {c: f"_{i}" for i, c in enumerate(pages.columns) if c not in ("host", "path", "template", "rule", "verdict")}
    split = pages.select(*[F.col(c).alias(n) for c, n in own.items()], host.alias("host"), path.alias("path"))
    ruled = split.withColumns({"rule": _first_fit(rules, "rule"), "_ruled": _first_fit(rules, "verdict")})
    urls = ruled.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.first("_ruled").alias("verdict"))
    urls = finished(with_templates(urls, rules))
    labelled = urls.where("verdict is not null").withColumn("blocked", F.col("verdict") == "block")
    learned = urls.select("host", "path", "template").join(
        blocked_templates(labelled).withColumn("_blocked", F.lit("block")), ["host", "template"], "left"
    )
    return ruled.join(learned, ["host", "path"]).select(
        *[F.col(n).alias(c) for c, n in own.items()], "host", "path", "template", "rule",
        F.coalesce("_ruled", "_blocked", F.lit("allow")).alias("verdict"),
    )
