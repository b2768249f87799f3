"""Remove lines that many sites repeat, such as menus, notices and licence lines.

Every line's sites are counted with a HyperLogLog sketch, which is built where the lines are read and
merged by aggregation; so a line that is everywhere costs no more than one that is rare. Only where a
sketch lies close to the threshold are the line's distinct sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tables import written

#: A line on so many sites is boilerplate.
SITES = 10
#: Log2 of the sketch's registers, and the share by which a sketch may err (five standard errors).
REGISTERS = 11
ERROR = 0.12


def _lines(docs: DataFrame, text_col: str, site_col: str) -> DataFrame:
    """``row, at, line, tag, site`` of every line that isn't blank; (line, tag) is a 96-bit hash."""
    listed = docs.select("_row", F.col(site_col).cast("string").alias("site"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line"))
    trimmed = F.trim("line")
    return listed.filter(trimmed != "").select("_row", "at", F.xxhash64(trimmed).alias("line"), F.hash(trimmed).alias("tag"), "site")


def boilerplate(lines: DataFrame, sites: int) -> DataFrame:
    """``line, tag`` of the lines that occur on at least ``sites`` sites."""
    key = ["line", "tag"]
    # A line on one site only needs no sketch.
    site = F.xxhash64("site")
    spread = lines.filter("site IS NOT NULL").groupBy(*key).agg(F.min(site).alias("a"), F.max(site).alias("b"), F.count("*").alias("n"))
    several = spread.filter((F.col("a") != F.col("b")) & (F.col("n") >= sites)).select(*key)
    repeated = lines.join(several, key)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS)))
    sketched = written(repeated.groupBy(*key).agg(estimate.alias("estimate")), "line-sites")
    near = sketched.filter(F.col("estimate").between(int(sites * (1 - ERROR)), -int(-sites * (1 + ERROR) // 1))).select(*key)
    exact = lines.join(near, key).select(*key, "site").distinct().groupBy(*key).agg(F.count("site").alias("n")).filter(F.col("n") >= sites)
    return sketched.join(near, key, "left_anti").filter(F.col("estimate") >= sites).select(*key).unionByName(exact.select(*key))


def remove_boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source", sites: int = SITES) -> DataFrame:
    """All rows of ``docs`` with boilerplate lines taken out of their text.

    Adds ``lines_removed``; a column of that name is replaced. Lines are compared without leading and
    trailing blanks; blank lines stay. A null text stays null. Rows without a site do not count
    towards a line's sites, but lose its copies as well.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(*names, F.monotonically_increasing_id().alias("_row"))
    lines = _lines(rows, text_col, site_col)
    found = written(boilerplate(lines, sites), "boilerplate")
    hits = lines.join(found, ["line", "tag"]).groupBy("_row").agg(F.collect_list("at").alias("_gone"))

    def kept(text: Column) -> Column:
        left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_gone", i))
        return F.when(F.col("_gone").isNull(), text).otherwise(F.array_join(left, "\n"))

    joined = rows.join(hits, "_row", "left")
    return joined.select(*[kept(F.col(c)).alias(c) if c == text_col else F.col(c) for c in names],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))
