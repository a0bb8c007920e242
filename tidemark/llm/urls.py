"""Allow and block rules for page addresses.

A rule names a host, which stands for all its subdomains, and the start of a
path.  Each address is spelled out as every host suffix and path start that a
rule could have; those are joined with the rules on a short prefix of their
digests, the full digest confirms a match, and the longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

#: (host, path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT = "allow"
PREFIX_HEX = 8


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    rows = [F.struct(*(F.lit(v).alias(c) for v, c in zip(r, ("host", "path", "verdict")))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT) -> DataFrame:
    """`pages` with `host`, `path`, `rule` (null if none fits) and `verdict`.

    The host is what follows the first `://`, in lower case; an address
    without that, or null, has neither host nor path and gets the default.
    Of fitting rules of equal length the one with the longer host wins, then
    a block.  Repeated rows are judged each.  Columns of `pages` with one of the
    four names are replaced.
    """
    url = F.col(url_col)
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    lower = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, F.coalesce(lower, F.lit("")).alias("host"), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))

    usable = rules.where("host is not null and path is not null")
    most, lengths = usable.agg(F.max(F.length("host")), F.array_sort(F.collect_set(F.length("path")))).first()
    # Only the end of a host that a rule could equal is taken apart, so long hosts cost no more than short ones.
    labels = F.split(F.expr(f"right(concat('.', host), {(most or 0) + 1})"), r"\.")
    hosts = F.transform(F.sequence(F.lit(2), F.greatest(F.size(labels), F.lit(2))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)) if lengths else F.array(F.lit(None).cast("string"))
    spelled = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.sha2(F.concat(h, p), 256))))

    digest = F.sha2(F.concat("host", "path"), 256)
    order = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
    )
    keyed = usable.select(F.left(digest, F.lit(PREFIX_HEX)).alias("__key"), digest.alias("__digest"), order.alias("__rule"))
    row = parts.withColumn("__row", F.monotonically_increasing_id())
    tried = row.select("*", F.explode_outer(spelled).alias("__try")).withColumn("__key", F.left("__try", F.lit(PREFIX_HEX)))
    fits = tried.join(keyed, "__key", "left").withColumn("__rule", F.when(F.col("__try") == F.col("__digest"), F.col("__rule")))
    best = fits.groupBy("__row", *parts.columns).agg(F.max("__rule").alias("__rule"))
    return best.select(*parts.columns, F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).drop("url")
