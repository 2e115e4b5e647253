"""Allow or block pages by their address: by given rules, else by what is known of similar addresses.

For each host, path segments that vary from page to page become wildcards, which leaves a small tree of
path templates. Pages that a rule decides serve as labels: a template whose labelled pages are nearly all
blocked is blocked as a whole. A template without labels on its host takes the verdict of the same template on
other hosts, as sites of one kind are laid out alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.llm.spread import small_side, stored
from cinepulse.sources.tables import read_table

#: Verdict, host, start of the path. A rule also holds for subdomains, and the longest one wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: A segment is fixed if it has this share of the pages at its place on the host, and this many pages. One
#: that a rule names needs only the pages.
FIXED_SHARE, FIXED_PAGES = 0.05, 5

#: Branches whose shares of blocked pages differ by fewer standard errors than this are merged.
SIMILAR_ERRORS = 1.64

#: Labelled pages, half of them blocked, that are added to each template's own: so many, or one for each so
#: many pages without a label if that is more. A few labels do not decide about a large template.
SMOOTHING, UNLABELLED = 4, 50
LEAST_BLOCKED = 0.9

#: Hosts that must have labels for a template before others take its verdict from them.
LEAST_HOSTS = 5


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both empty for null and for texts without ``://``."""
    at = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def first_rule(rules: tuple[tuple[str, str, str], ...], value: int | None = None) -> Column:
    """The longest rule that fits, as host and path, or its part ``value``; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):  # the last one that fits is the longest
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(host + path if value is None else rule[value])).otherwise(found)
    return found


def with_template(pages: DataFrame) -> DataFrame:
    """Add ``template``: the path with the segments that vary on its host as ``*``.

    ``named`` is how many segments of the path the page's rule names. Those stay apart from the others, as
    the rule says nothing about pages elsewhere.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    places = pages.select("host", "named", F.posexplode(segments).alias("depth", "segment")).groupBy("host", "depth", "segment").agg(
        F.count(F.lit(1)).alias("count"), F.max(F.col("depth") < F.col("named")).alias("ruled"))
    totals = places.groupBy("host", "depth").agg(F.sum("count").alias("total"))
    fixed = (
        places.where(F.col("count") >= FIXED_PAGES).join(totals, ["host", "depth"])
        .where((F.col("count") >= FIXED_SHARE * F.col("total")) | F.col("ruled"))
        .groupBy("host").agg(F.collect_set(F.concat_ws("/", "depth", "segment")).alias("__fixed"))
    )
    template = F.transform(segments, lambda s, k: F.when(F.array_contains("__fixed", F.concat_ws("/", k, s)), s).otherwise("*"))
    return (
        pages.join(small_side(stored(fixed, "path-segments")), "host", "left")
        .withColumn("__fixed", F.coalesce("__fixed", F.array().cast("array<string>")))
        .withColumn("template", F.concat(F.lit("/"), F.array_join(template, "/")))
        .drop("__fixed")
    )


def is_blocked(bad: Column, known: Column, unlabelled: Column) -> Column:
    """Whether the smoothed share of blocked pages among the labelled ones is large enough."""
    added = F.greatest(F.lit(SMOOTHING), unlabelled / UNLABELLED)
    return (bad + added / 2) / (known + added) >= LEAST_BLOCKED


def labelled_templates(branches: DataFrame) -> DataFrame:
    """``own_verdict`` for each ``host`` and ``template`` with labels: whether to block it.

    A template's last fixed segment tells it from its siblings. Where its share of blocked pages is like
    that of all siblings together, it is judged by their pooled pages. Those without fixed segments have no siblings.
    """
    siblings = Window.partitionBy("host", F.col("template").rlike("[^*/]"), F.regexp_replace("template", "/[^*/][^/]*((?:/\\*)*)$", "/*$1"))
    pooled = branches.where("known > 0")
    for name in ("known", "bad", "open"):
        pooled = pooled.withColumn(f"all_{name}", F.sum(name).over(siblings))
    share = F.col("all_bad") / F.col("all_known")
    alike = F.abs(F.col("bad") / F.col("known") - share) <= SIMILAR_ERRORS * F.sqrt(share * (1 - share) / F.col("known"))
    either = lambda name: F.when(alike, F.col(f"all_{name}")).otherwise(F.col(name))
    return pooled.select("host", "template", is_blocked(either("bad"), either("known"), either("open")).alias("own_verdict"))


def shared_templates(branches: DataFrame) -> DataFrame:
    """``shared_verdict`` for each ``template`` with a fixed segment that has labels on LEAST_HOSTS hosts or more."""
    pooled = branches.where(F.col("template").rlike("[^*/]")).groupBy("template").agg(
        F.sum("bad").alias("bad"), F.sum("known").alias("known"), F.sum("open").alias("open"), F.count_if(F.col("known") > 0).alias("hosts"))
    verdict = is_blocked(F.col("bad"), F.col("known"), F.col("open"))
    return pooled.where(F.col("hosts") >= LEAST_HOSTS).select("template", verdict.alias("shared_verdict"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (allow or block) to each page.

    ``rules`` is a short list. Repeated rows are all judged, and count as often. Columns that have one of
    the new names are replaced; an empty table stays empty.
    """
    pages = with_address(pages.drop("host", "path", "rule", "label", "named", "template", "verdict"))
    named = F.size(F.filter(F.split(F.coalesce(first_rule(rules, 2), F.lit("")), "/"), lambda s: s != ""))
    ruled = stored(pages.withColumn("rule", first_rule(rules)).withColumn("label", first_rule(rules, 0)).withColumn("named", named), "page-addresses")
    judged = with_template(ruled)
    branches = stored(judged.groupBy("host", "template").agg(
        F.count("label").alias("known"), F.count_if(F.col("label") == "block").alias("bad"), F.count_if(F.col("label").isNull()).alias("open")), "templates")
    own = small_side(stored(labelled_templates(branches).withColumnRenamed("own_verdict", "__own"), "own-verdicts"))
    shared = small_side(stored(shared_templates(branches).withColumnRenamed("shared_verdict", "__shared"), "shared-verdicts"))
    learned = F.when(F.coalesce("__own", "__shared", F.lit(False)), "block").otherwise("allow")
    return (
        judged.join(own, ["host", "template"], "left").join(shared, "template", "left")
        .withColumn("verdict", F.coalesce("label", learned)).drop("label", "named", "__own", "__shared")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
