"""Allow and block rules for hosts and paths, applied in a sorted sweep.

A rule covers a host with all its subdomains and the paths that begin with
its own.  Written as ``path, host from right to left``, the addresses it
covers are one interval of the sorted order, and two intervals either nest or
lie apart.  A sweep in that order opens and closes the rules like brackets:
the depth is a running sum, and the innermost open rule at an address is the
last one that was opened at its depth.  The order is cut into ranges, each
swept on its own; what is open where a range begins follows from one summary
row per range and depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(path, host):
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.concat(path, F.lit("\n"), F.array_join(labels, "."), F.lit("."))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    ``rules`` has the columns ``verdict``, ``host`` and ``path``.  Of the rules
    that fit, the one with the most characters wins; if one host and path has
    both verdicts, it is blocked.  Returns one row per page: ``page_id``, ``host``
    (ASCII letters in lower case), ``path``, ``rule`` (host and path of the
    winning rule, or null) and ``verdict`` (the rule's, or ``default``).  A url
    that is null or has no ``://`` has an empty host and path.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    judged = pages.select("page_id", F.translate(F.coalesce(F.regexp_extract("url", pattern, 1), F.lit("")), UPPER, LOWER).alias("host"),
                          F.coalesce(F.regexp_extract("url", pattern, 2), F.lit("")).alias("path"))
    rules = rules.groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    if not lengths:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    head = F.substring("path", 1, lengths[-1])
    places = judged.select("host", head.alias("head")).distinct()
    points = places.select("host", "head", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where("length(head) >= n").select(
        _key(F.expr("substring(head, 1, n)"), F.col("host")).alias("key"), F.lit(2).alias("kind"), F.lit(0).alias("change"),
        F.lit(None).cast("struct<size:int,rule:string,verdict:string>").alias("opened"), "host", "head")
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict")
    none = F.lit(None).cast("string")
    opens = rules.select(_key(F.col("path"), F.col("host")).alias("key"), F.lit(1).alias("kind"), F.lit(1).alias("change"),
                         rule.alias("opened"), none.alias("host"), none.alias("head"))
    # the first key after all that begin with "...com." is "...com/"
    closes = opens.select(F.expr("concat(left(key, length(key) - 1), '/')").alias("key"), F.lit(0).alias("kind"), F.lit(-1).alias("change"),
                          F.lit(None).cast(opens.schema["opened"].dataType).alias("opened"), "host", "head")
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = stored(points.unionByName(opens).unionByName(closes).repartitionByRange(ranges, "key", "kind").withColumn(
        "range", F.spark_partition_id()), "url-events")
    # one row per range: the depth at which it begins
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    start = events.groupBy("range").agg(F.sum("change").alias("change")).select(
        "range", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("depth", F.sum("change").over(order)).join(F.broadcast(start), "range").withColumn(
        "depth", F.col("depth") + F.col("start"))
    ends = events.groupBy("range", "depth").agg(F.max_by("opened", F.when(F.col("kind") == 1, F.col("key"))).alias("last"))
    earlier = Window.partitionBy("depth").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("range", "depth", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("range", "depth").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("top", F.last("opened", ignorenulls=True).over(inside)).where("kind = 2 and depth > 0").join(
        ends, ["range", "depth"]).groupBy("host", "head").agg(F.max(F.coalesce("top", "carried")).alias("won"))
    return judged.withColumn("head", head).join(found, ["host", "head"], "left").select(
        "page_id", "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
