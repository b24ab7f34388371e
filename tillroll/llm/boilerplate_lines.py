"""Drops lines that a site repeats on many of its pages.

How common a line is only says something within its site: a footer is on every
page of one site and nowhere else. So pages are grouped by site, the pages
containing a line are divided by the site's pages, and lines above a ratio go.
Near copies of one article share its lines too. Such a line stays: most pages
that contain it are alike as a whole, not just in that line.

Everything here is a built-in DataFrame expression. Lines are counted by their
64-bit hashes, each once per page, after partial aggregation. A site has at most
(lines per page / ratio) lines above the ratio, so they fit in one array per
site, which is joined to the pages; a page's text is never taken apart into
rows that would have to be put together again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _marks(text: Column) -> Column:
    """Six of the text's word pairs, chosen by hash (the least and the greatest
    of three hashes). Near copies agree in nearly all of them; pages that share
    only some lines differ in at least one."""
    def ends(pairs: Column) -> Column:
        second, third = (F.transform(pairs, f) for f in (lambda p: F.xxhash64(p), lambda p: F.xxhash64(p, F.lit(1))))
        return F.concat(*[_once(h, lambda x: F.array(F.array_min(x), F.array_max(x))) for h in (pairs, second, third)])

    words = F.split(F.translate(text, "\n\t\r", "   "), " ")
    pairs = _once(words, lambda w: F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))))
    return _once(pairs, ends)


def boilerplate_lines(docs: DataFrame, ratio: float = 0.01, min_pages: int = 5,
                      site_col: str = "source", text_col: str = "text") -> DataFrame:
    """``site`` and ``lines``, the hashes of its boilerplate lines.

    A line is boilerplate if at least ``min_pages`` pages of the site and more
    than ``ratio`` of them contain it. Pages with exactly the same text count as
    one, so that a page copied many times doesn't turn into boilerplate. Nor does
    a line if more than half of the pages containing it are near copies of one
    another. White space around a line is ignored, and blank lines are never boilerplate.
    """
    pages = docs.filter(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"),
        F.array_distinct(F.transform(F.split(text_col, "\n"), _hash)).alias("lines"))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    lines = pages.select("site", "page", F.explode("lines").alias("line")).filter(F.col("line") != _hash(F.lit("")))
    counts = lines.groupBy("site", "line").agg(F.count_distinct("page").alias("containing"))
    common = counts.filter(F.col("containing") >= min_pages).alias("c").join(
        totals.alias("t"), F.expr("c.site <=> t.site")).filter(F.col("containing") > ratio * F.col("pages"))
    common = materialize(common.groupBy(F.col("c.site").alias("on_site")).agg(F.collect_set("line").alias("common")),
                         "common-lines")

    # How many of the pages with a common line share each mark.
    shared = pages.join(common, F.expr("site <=> on_site")).withColumn(
        "lines", F.array_intersect("lines", "common")).filter(F.size("lines") > 0)
    marked = shared.select("site", "page", "lines", F.posexplode(_marks(F.col("text"))).alias("kind", "mark"))
    alike = marked.select("site", "page", "kind", "mark", F.explode("lines").alias("line")).groupBy(
        "site", "line", "kind", "mark").agg(F.count_distinct("page").alias("n"))
    shares = alike.groupBy("site", "line", "kind").agg((F.max("n") / F.sum("n")).alias("share"))
    varied = shares.groupBy("site", "line").agg(F.min("share").alias("share")).filter("share <= 0.5")
    return varied.groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate_lines(docs: DataFrame, ratio: float = 0.01, min_pages: int = 5, site_col: str = "source",
                           text_col: str = "text", dropped_col: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of the texts.

    Every row and column is kept; only ``text_col`` changes, and a text of
    nothing but boilerplate becomes empty. Null texts stay null, and rows
    without a site form a site of their own. ``dropped_col`` may name a new
    column for the number of lines dropped.
    """
    common = materialize(boilerplate_lines(docs, ratio, min_pages, site_col, text_col), "boilerplate-lines")
    # Written first, so that Spark knows its size when it chooses the join.
    joined = docs.join(common, docs[site_col].eqNullSafe(common["site"]), "left")
    lines = F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(common["lines"], _hash(line)))
    text = F.when(common["lines"].isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    if dropped_col:
        columns.append(F.when(common["lines"].isNull() | docs[text_col].isNull(), 0)
                       .otherwise(F.size(lines) - F.size(kept)).alias(dropped_col))
    return joined.select(*columns)
