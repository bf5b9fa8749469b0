"""URL filtering by path templates learnt for each host.

Every URL runs down a tree of its host's path segments.  Segments with digits
and segments that few URLs share become wildcards, so pages made from one
template meet in one node.  Labelled URLs give each node a purity, the smoothed
share of good ones; a node that does not differ clearly from its parent shares
the parent's purity, and those that do are judged together with siblings like
them.  URLs of impure templates are blocked, after fixed rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import saved

#: URLs that must share a segment under one node for it to be kept as it is.
SHARED_BY = 20
#: Labelled URLs that the parent's purity counts as, and what is assumed without any.
PRIOR_WEIGHT, PRIOR_PURITY = 4.0, 0.5
#: Standard errors by which a node must differ from its parent to be judged on its own.
CLEAR_DIFFERENCE = 2.0
#: Templates below this purity are blocked.
PURE_FROM = 0.4


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for URLs without ``://``."""
    def part(group: int) -> Column:
        found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
        return F.coalesce(found, F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null; blocking wins ties."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """All segments of a path; those with digits as ``*``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def _smoothed(prior: Column) -> Column:
    return (F.col("good") + PRIOR_WEIGHT * prior) / (F.col("labelled") + PRIOR_WEIGHT)


def _differs(purity: Column) -> Column:
    """Whether a node's labels are too unlike ``purity`` for chance."""
    error = F.sqrt(F.col("labelled") * purity * (1 - purity))
    return F.abs(F.col("good") - F.col("labelled") * purity) > CLEAR_DIFFERENCE * error


def _judged_nodes(tree: DataFrame) -> DataFrame:
    """``host``, ``node``, ``purity`` and whether the node's URLs can be told apart further, for every node.

    Nodes that differ clearly from their parent are pooled with siblings whose
    share of good labels is the same to a tenth, so that many small branches of
    one kind count as the evidence they are together.  A node that differs
    clearly from its pool is judged by its own labels.
    """
    nodes = tree.groupBy("host", "parent", "node").agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good"), F.count("*").alias("branches"),
        F.max("purity").alias("above"))
    share = F.try_divide("good", "labelled")
    kind = F.when(_differs(F.col("above")), F.struct(
        (share > F.col("above")).alias("better"), F.round(10 * share).cast("int").alias("tenths")))
    nodes = nodes.withColumn("kind", kind)
    pools = nodes.where(F.col("kind").isNotNull()).groupBy("host", "parent", "kind").agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good"), F.max("above").alias("above")).select(
        "host", "parent", "kind", _smoothed(F.col("above")).alias("pooled"))
    purity = F.coalesce("pooled", "above")
    own = F.col("pooled").isNotNull() & _differs(purity)
    # Without labels all that lies deeper has the node's purity.
    return nodes.join(pools, ["host", "parent", "kind"], "left").select(
        "host", "node", F.when(own, _smoothed(purity)).otherwise(purity).alias("purity"),
        ((F.col("branches") > 1) & (F.col("labelled") > 0)).alias("divisible"))


def template_purity(urls: DataFrame) -> DataFrame:
    """``host``, ``segments`` and ``purity`` from ``host``, ``segments`` and ``label`` (1 good, 0 bad, null).

    The tree grows by one segment at a time until no node can be divided.  Only
    counts of equal branches are shuffled, so a host with most of the URLs is no
    larger than its tree.
    """
    tree = saved(urls.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("good")), "url_branches")
    hosts = tree.groupBy("host").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good")).select(
        "host", _smoothed(F.lit(PRIOR_PURITY)).alias("purity"))
    growing, done, depth = tree.join(hosts, "host").withColumn("node", F.lit("")), [], 0
    while True:
        growing = growing.withColumn("own", F.coalesce(F.get("segments", F.lit(depth)), F.lit("")))
        common = growing.groupBy("host", "node", "own").agg(F.sum("n").alias("shared")).where(
            F.col("shared") >= SHARED_BY)
        step = F.when((F.col("own") == "") | F.col("shared").isNotNull(), F.col("own")).otherwise("*")
        tree = saved(growing.join(common, ["host", "node", "own"], "left").withColumns(
            {"parent": F.col("node"), "node": F.concat_ws("/", "node", step)}).drop("own", "shared"), "url_tree")
        tree = saved(tree.join(_judged_nodes(tree).withColumnRenamed("purity", "learnt"), ["host", "node"]).select(
            "host", "segments", "n", "labelled", "good", "node", F.col("learnt").alias("purity"),
            (F.col("divisible") & (F.size("segments") > depth)).alias("open")), "url_tree")
        done.append(tree.where(~F.col("open")).select("host", "segments", "purity"))
        growing, depth = tree.where("open").drop("open"), depth + 1
        if growing.isEmpty():
            return reduce(DataFrame.unionAll, done)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``page_id``, ``url``, ``label``.

    A URL without a host gets the verdict of all such URLs together.  Repeated
    rows count as often as they occur and each get their own row.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), "label").withColumn(
        "segments", _segments(F.col("path")))
    judged = urls.join(template_purity(urls), ["host", "segments"], "left")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("purity") < PURE_FROM, "block").otherwise("allow")
    return judged.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), learnt).alias("verdict"), "purity")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL.

    The last number in a path is the document that the page shows; its quality
    label is the URL's.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(F.col("doc_id").isNotNull()).groupBy(
        F.col("doc_id").alias("_doc")).agg(F.min("quality").alias("label"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"([0-9]{1,18})[^0-9]*$", 1)
    return judge_urls(pages.withColumn("_doc", number.try_cast("long")).join(labels, "_doc", "left"))
