"""URL filter: explicit rules first, then a tree of path templates per host.

URLs of a host are generalised to templates, in which segments that vary become
wildcards. Templates with the same parent whose labels don't differ
statistically are judged together. A template is blocked when most of its
labelled URLs are bad, with a prior that protects templates with few labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.main_text import split_url
from bidscope.llm.tables import stored

#: Segments of a path that count one by one; what follows is one more segment.
DEPTH = 6
#: A segment below this share of its siblings' URLs is variable.
MIN_SHARE = 0.05
#: So is one with fewer URLs, as on small hosts.
MIN_URLS = 3
#: Sibling templates are merged when their shares of bad URLs differ by fewer standard errors.
MERGE_ERRORS = 2.0
#: Weight of the prior, in URLs, and its share of bad ones.
PRIOR_URLS, PRIOR_BAD = 10, 0.1
#: Share of bad URLs from which a template is blocked.
MIN_PURITY = 0.8


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of `rules` (host and path prefix, with its verdict) that fits, and its verdict.

    A rule fits its host and all subdomains, for paths that start with the
    rule's path. Both are null where none fits.
    """
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = name.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    return rule, F.when(rule.isNotNull(), F.try_element_at(verdicts, rule))


def path_shape(path: Column) -> Column:
    """`path` with every run of digits as `#`, and long hexadecimal names as `#` too."""
    return F.regexp_replace(F.regexp_replace(path, "[0-9a-f]{16,}", "#"), "[0-9]+", "#")


def path_templates(shapes: DataFrame) -> DataFrame:
    """Adds `template` and `parent` to rows (host, shape, urls): one row per host and shape.

    Level by level, a segment stays if it has at least MIN_SHARE of the URLs
    that agree with it so far, and MIN_URLS of them, and is a wildcard otherwise. At most
    1 / MIN_SHARE segments stay below a template; they are found by sums and
    joined back, so that no task holds all URLs of a host.
    """
    rows = stored(shapes.withColumn("parts", F.split("shape", "/", DEPTH + 1)).withColumns({"template": F.lit(""), "parent": F.lit("")}), "path-levels")
    deepest = rows.agg(F.max(F.size("parts"))).first()[0] or 1
    for k in range(1, deepest):
        rows = rows.withColumn("part", F.get("parts", F.lit(k)))
        segments = rows.groupBy("host", "template", "part").agg(F.sum("urls").alias("own"))
        totals = segments.groupBy("host", "template").agg(F.sum("own").alias("total"))
        usual = segments.join(totals, ["host", "template"]).where((F.col("own") >= MIN_SHARE * F.col("total")) & (F.col("own") >= MIN_URLS))
        usual = usual.select("host", "template", "part", F.lit(True).alias("usual"))
        rows = rows.join(usual, ["host", "template", "part"], "left")
        step = F.concat("template", F.lit("/"), F.when(F.col("usual"), F.col("part")).otherwise("*"))
        longer = F.col("part").isNotNull()
        # Both columns are set at once: the parent is the template before this step.
        rows = rows.withColumns(
            {"parent": F.when(longer, F.col("template")).otherwise(F.col("parent")), "template": F.when(longer, step).otherwise(F.col("template"))}
        )
        rows = stored(rows.drop("part", "usual"), "path-levels")
    return rows.drop("parts")


def judged_templates(shapes: DataFrame, labelled: str = "urls") -> DataFrame:
    """The purity of each shape's template, from rows (host, shape, urls, bad): host, shape, template, purity.

    `labelled` names the column that counts the URLs with a label, good or bad.

    Templates under one parent that don't differ significantly from all of them
    together take the share of bad URLs of those together. Templates without
    labelled URLs have the purity of the prior.
    """
    rows = path_templates(shapes)
    templates = rows.groupBy("host", "parent", "template").agg(F.sum(labelled).alias("n"), F.sum("bad").alias("b"))
    # A parent has few templates, since rare segments share a wildcard.
    siblings = Window.partitionBy("host", "parent")
    templates = templates.withColumn("all_n", F.sum("n").over(siblings)).withColumn("all_b", F.sum("b").over(siblings))
    share = F.try_divide("all_b", "all_n")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("n")))
    # Null, and so not alike, for templates without labels.
    alike = F.abs(F.try_divide("b", "n") - share) <= MERGE_ERRORS * error
    n, b = (F.when(alike, F.col(f"all_{c}")).otherwise(F.col(c)) for c in "nb")
    purity = ((b + PRIOR_BAD * PRIOR_URLS) / (n + PRIOR_URLS)).alias("purity")
    return rows.join(templates.select("host", "parent", "template", purity), ["host", "parent", "template"]).select("host", "shape", "template", "purity")


def judged_urls(urls: DataFrame, rules: dict[str, str], row: Column, url: str = "url", label: str | None = None) -> DataFrame:
    """The verdict on every URL: row, host, path, rule, verdict, template and purity.

    `rules` maps a host with a path prefix, such as `example.org/fr/`, to
    `block` or `allow`. `label` names a column that is true for bad URLs, false
    for good ones and null for others; URLs without a label have their rule's
    verdict as label. Templates are judged by labelled URLs only, and URLs
    without a rule get their template's verdict.

    A null URL, or one without `://`, has an empty host and path; such URLs share
    one template. Repeated rows count as often as they occur. Other columns are
    ignored.
    """
    host, path = split_url(F.col(url))
    given = F.col(label) if label else F.lit(None)
    rows = urls.select(row.alias("row"), host.alias("host"), path.alias("path"), given.cast("boolean").alias("label"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("shape", path_shape(F.col("path")))
    bad = F.coalesce("label", F.col("verdict") == "block")
    shapes = rows.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("urls"), F.count(bad).alias("labelled"), F.count_if(F.coalesce(bad, F.lit(False))).alias("bad"))
    known = judged_templates(shapes, "labelled")
    own = F.when(F.col("purity") >= MIN_PURITY, F.lit("block")).otherwise("allow")
    return rows.join(known, ["host", "shape"]).select("row", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "template", "purity")
