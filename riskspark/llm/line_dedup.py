"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate of its site if more than a given share of the site's
different pages hold it. Copies of a page count as one, so that a page copied a
thousand times isn't taken for a thousand pages with the same menu. So do near
copies: pages that say nothing of their own, as what they hold besides repeated
lines is nothing or those lines with a few words changed. A short page under a
long menu does say something of its own. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.storage import stored


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: str) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")


def _word_pairs(lines: Column) -> Column:
    """Hashes of the neighbouring words in the lines; the last word of a line is paired with its end."""
    words = lambda line: F.split(F.trim(line), r"\s+")
    pairs = lambda line: F.zip_with(words(line), F.slice(words(line), 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    return F.array_distinct(F.flatten(F.transform(lines, pairs)))


def _near_copies(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """``site``, ``page`` and ``lines`` (hashes) of the different pages that say nothing of their own.

    At least half of the word pairs in their other lines occur in the site's ``frequent`` lines too.
    """
    frequent = stored(frequent.groupBy("site").agg(F.collect_list("line").alias("frequent")), "frequent-lines")
    is_frequent = lambda line: F.array_contains("frequent", _line_hash(line))
    holders = pages.join(frequent, "site").filter(F.exists(_lines("text"), is_frequent))
    wording = (holders.select("site", F.explode(F.filter(_lines("text"), is_frequent)).alias("line")).distinct()
               .select("site", F.explode(_word_pairs(F.array("line"))).alias("pair"))
               .groupBy("site").agg(F.collect_set("pair").alias("wording")))
    others = _word_pairs(F.filter(_lines("text"), lambda line: ~is_frequent(line)))
    return (holders.join(stored(wording, "frequent-wording"), "site")
            .select("site", "page", "text", "wording", others.alias("others"))
            .filter(2 * F.size(F.array_intersect("others", "wording")) >= F.size("others"))
            .select("site", "page", F.array_distinct(F.transform(_lines("text"), _line_hash)).alias("lines")).distinct())


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str, max_ratio: float,
                      min_pages: int) -> DataFrame:
    """Hashes of each site's boilerplate lines: ``site`` and the array ``boilerplate``.

    At most (lines of a page) / ``max_ratio`` lines of a site can qualify. All
    near copies of a site together count as one page.
    """
    pages = docs.select(F.coalesce(docs[site_col].cast("string"), F.lit("")).alias("site"),
                        F.xxhash64(docs[text_col]).alias("page"), docs[text_col].alias("text")).filter("text is not null")
    by_line = pages.select("site", "page", F.explode(F.array_distinct(F.transform(_lines("text"), _line_hash))).alias("line"))
    # Distinct rows first, then counts: both combine before the shuffle, so no site or line fills a task.
    holding = by_line.distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("holding"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    repeated = stored(holding.filter(F.col("holding") >= min_pages).join(totals, "site"), "repeated-lines")
    is_boilerplate = (F.col("holding") >= min_pages) & (F.col("holding") > max_ratio * F.col("total"))

    copies = stored(_near_copies(pages, repeated.filter(is_boilerplate)), "near-copies")
    copied = copies.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("copied"))
    copies = copies.groupBy("site").agg(F.count(F.lit(1)).alias("copies"))
    counted = repeated.join(copied, ["site", "line"], "left").join(copies, "site", "left").fillna(0, ["copied", "copies"]).select(
        "site", "line", (F.col("holding") - F.greatest(F.col("copied") - 1, F.lit(0))).alias("holding"),
        (F.col("total") - F.greatest(F.col("copies") - 1, F.lit(0))).alias("total"))
    return counted.filter(is_boilerplate).groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     max_ratio: float = 0.065, min_pages: int = 5,
                     dropped_col: str = "lines_dropped") -> DataFrame:
    """``docs`` without the boilerplate lines of each site, and how many lines went.

    Notices that only a tenth of a site's pages carry go too, also where chance
    makes it fewer; ordinary sentences recur on less than a twentieth.
    Lines are compared without surrounding blanks; blank lines stay. They go
    whatever their share of the page. Null texts stay null with 0 lines dropped;
    rows with a null site form a site. All columns stay; one named like
    ``dropped_col`` is replaced.
    """
    names = [c for c in docs.columns if c != dropped_col]
    found = stored(boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages), "boilerplate")
    # The names of the added columns can't clash with those of the documents.
    site, boilerplate, kept = ("_".join([n, *names]) for n in ("site", "boilerplate", "kept"))
    found = found.select(F.col("site").alias(site), F.col("boilerplate").alias(boilerplate))
    marked = docs.select(*names).join(found, F.coalesce(F.col(f"`{site_col}`").cast("string"), F.lit("")) == F.col(f"`{site}`"), "left")
    lines = F.split(F.col(f"`{text_col}`"), "\n")
    clean = F.filter(lines, lambda line: ~F.array_contains(F.col(f"`{boilerplate}`"), _line_hash(line)) | (F.trim(line) == ""))
    marked = marked.withColumn(kept, F.when(F.col(f"`{boilerplate}`").isNotNull(), clean))
    kept_text = F.array_join(F.col(f"`{kept}`"), "\n")
    changed = F.coalesce(F.size(f"`{kept}`") < F.size(lines), F.lit(False))
    columns = [F.when(changed, kept_text).otherwise(F.col(f"`{c}`")).alias(c) if c == text_col else F.col(f"`{c}`") for c in names]
    return marked.select(*columns, F.when(changed, F.size(lines) - F.size(f"`{kept}`")).otherwise(0).alias(dropped_col))
