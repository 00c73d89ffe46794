"""Removal of lines that a site repeats on many of its pages, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emojitally.session import stage


def _line_keys(text: Column) -> Column:
    """A hash of each line without its outer blanks; null for blank lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.08,
                      least_pages: int = 3) -> DataFrame:
    """``site, keys``: hashes of the lines that stand on over ``ratio`` of a site's pages.

    A page counts once for a line it holds several times. Lines on fewer than
    ``least_pages`` pages are never boilerplate: two pages with the same line
    can as well be copies of each other, which would lose all their text.
    A site's list has at most (mean distinct lines of a page) / ``ratio`` entries.
    """
    pages = pages.select(F.col(site).alias("site"), F.col(text).alias("text")).filter("site is not null")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    holding = (pages.select("site", F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("key"))
               .filter("key is not null").groupBy("site", "key").agg(F.count("*").alias("holding"))
               .filter(F.col("holding") >= least_pages))
    return (holding.join(totals, "site").filter(F.col("holding") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("key").alias("keys")))


def remove_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.08,
                       least_pages: int = 3) -> DataFrame:
    """The pages in all their columns, boilerplate lines cut from ``text``; ``n_lines`` and ``n_removed`` follow.

    Blank lines stay. Pages without a site are of no site's making and stay
    whole, a null text stays null, repeated rows count as pages of their own,
    and columns named like the two counts are replaced.
    """
    found = stage(boilerplate_lines(pages, site, text, ratio, least_pages)).withColumnRenamed("site", "of_site")
    rows = pages.drop("n_lines", "n_removed").select(F.struct("*").alias("page"))
    rows = rows.join(found, F.col("page")[site] == F.col("of_site"), "left")
    lines = F.split(F.col("page")[text], "\n")
    kept = F.when(F.col("keys").isNull(), lines).otherwise(
        F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("keys", F.xxhash64(F.trim(line)))))
    return (rows.select("page", lines.alias("lines"), kept.alias("kept"))
            .select(F.col("page").withField(text, F.array_join("kept", "\n")).alias("page"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"))
            .select("page.*", "n_lines", "n_removed"))
