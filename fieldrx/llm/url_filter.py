"""URL filtering with allow/block rules and learned path templates.

Rules decide the urls they fit. For the rest, the paths of each host form a
tree: frequent segments stay as they are, variable ones become a wildcard.
Templates whose labelled urls are statistically alike are merged, and a
template is rejected when most of its urls are labelled and nearly all of those
are known to be bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import join_groups, read, staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host with its path prefix, and the verdict for urls under it.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

DEPTH = 4
MIN_SHARE = 0.02
MIN_PAGES = 5
PRIOR_WEIGHT = 5.0
PRIOR_PURITY = 0.5
MIN_PURITY = 0.8
MIN_LABELLED = 10
MIN_LABELLED_SHARE = 0.8
ALIKE_Z = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://`` or for null."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        found = F.when(fits, rule).otherwise(found)
    return found


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host, path``: the host with its generalised path.

    Digits in a segment count as one sign. Level by level, a segment stays if
    it has a fair share of the pages at its place in the tree and is otherwise
    a wildcard; what is deeper than ``DEPTH`` segments is one wildcard.
    """
    shape = F.regexp_replace(F.substr("path", F.lit(2)), "[0-9]+", "0")
    rows = urls.withColumn("segments", F.split(shape, "/", DEPTH + 1)).withColumn("template", F.col("host"))
    for level in range(DEPTH):
        segment = F.get("segments", F.lit(level))
        rows = rows.withColumn("branch", F.when(segment.isNotNull(), F.concat("template", F.lit("/"), segment)))
        branches = rows.where("branch is not null").groupBy("template", "branch").agg(F.count("*").alias("n_pages"))
        nodes = branches.groupBy("template").agg(F.sum("n_pages").alias("n_here"))
        frequent = (
            branches.join(nodes, "template")
            .where((F.col("n_pages") >= MIN_PAGES) & (F.col("n_pages") >= MIN_SHARE * F.col("n_here")))
            .select("branch", "n_pages")
        )
        rows = staged(
            join_groups(rows, frequent, "branch", "n_pages", F.xxhash64("host", "path"))
            .withColumn("template", F.when(F.col("branch").isNull(), F.col("template"))
                        .when(F.col("n_pages").isNotNull(), F.col("branch"))
                        .otherwise(F.concat("template", F.lit("/*"))))
            .drop("branch", "n_pages"),
            "url-tree",
        )
    deeper = F.size("segments") > DEPTH
    return rows.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("segments")


def rejected_templates(templated: DataFrame) -> DataFrame:
    """``template, n_pages, rejected`` from rows of ``host, template, bad`` (null: not labelled).

    Labelled templates of a host whose share of bad urls is within
    ``ALIKE_Z`` standard errors of the host's are merged: they are judged by
    their common counts, smoothed towards ``PRIOR_PURITY``. Rules may label
    only the bad urls of a host, so labels say little about the urls beside
    them: a template is rejected only with ``MIN_LABELLED`` labelled urls of its
    own that make up ``MIN_LABELLED_SHARE`` of its pages.
    """
    counts = staged(
        templated.groupBy("host", "template").agg(
            F.count("*").alias("n_pages"), F.count("bad").alias("n"), F.count_if("bad").alias("n_bad")
        ),
        "url-templates",
    )
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("n_bad").alias("host_bad"))
    share = F.try_divide("host_bad", "host_n")
    alike = (F.col("n") > 0) & (
        F.abs(F.try_divide("n_bad", "n") - share) <= ALIKE_Z * F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    )
    judged = counts.join(hosts, "host").withColumn("branch", F.when(F.coalesce(alike, F.lit(False)), "").otherwise(F.col("template")))
    merged = judged.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("n_bad").alias("all_bad"))
    purity = (F.col("all_bad") + PRIOR_WEIGHT * PRIOR_PURITY) / (F.col("all_n") + PRIOR_WEIGHT)
    known = (F.col("n") >= MIN_LABELLED) & (F.col("n") >= MIN_LABELLED_SHARE * F.col("n_pages"))
    return judged.join(merged, ["host", "branch"]).select("template", "n_pages", (known & (purity >= MIN_PURITY)).alias("rejected"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row.

    ``rules`` is a short hand-written list. Its verdicts are also the labels
    that templates learn from. Null and malformed urls have an empty host and
    path and are judged like any other template.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    bad = F.lit(None).cast("boolean")
    for name, verdict in rules.items():
        bad = F.when(F.col("rule") == name, verdict == "block").otherwise(bad)
    templated = path_templates(parsed.withColumn("rule", rule).withColumn("bad", bad))
    rejected = staged(rejected_templates(templated), "url-verdicts")
    joined = join_groups(templated, rejected, "template", "n_pages", F.xxhash64("page_id"))
    return joined.select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce("bad", "rejected", F.lit(False)), "block").otherwise("allow").alias("verdict"),
        "template",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read(spark, data_dir, "pages"), RULES).drop("template")
