"""Removal of boilerplate lines, judged by how much of a site repeats them.

A line counts as boilerplate of a site when more than ``ratio`` of the site's pages
contain it. Copies of a page and near copies, which differ in a word or a date, count as one
page, so that they cannot turn their own lines into boilerplate.

A page with a line of its own counts by itself, however much menu it shares with others. To
tell such lines from edited copies, each line is marked by the ``_MARKS`` pairs of
neighbouring words that come first in a random order. A line is a page's own if fewer than
half of its marks stand on more than ``ratio`` of the site's pages. An edited word touches
two pairs, so it leaves half of the marks as they were. Lines of fewer than ``_OWN_WORDS``
words are taken for edits.

Near copies among the other pages are found by keys. A key is made of the ``_KEY_WORDS`` words that come first in a
random order, and each page has one key for each of ``_KEYS`` orders. An edit of a few words
leaves some keys as they are, while pages that share less than about three quarters of their
words hardly ever have a key in common. Pages of ``_KEY_WORDS`` different words or fewer are
near copies only if they have the same words.

* Lines are compared without the spaces around them; blank lines always stay.
* Rows without a site or without a text pass unchanged.
* A line must also stand on ``min_pages`` different pages of its site, or on two thirds of
  its pages and at least two. So a small site, where every line has a high share, loses only
  what most of its pages repeat.
* A page whose lines all go keeps an empty text. Repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import HAS_WORD, free_name, stored, words

_KEYS = 24
_KEY_WORDS = 16
_SAMPLE = 64
_MARKS = 4
_OWN_WORDS = 4


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _word_sample(hashed: Column) -> Column:
    """The page's words that come first in one random order; equal words count once. ``hashed`` has an array for each line."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(hashed))), 1, _SAMPLE)


def _line_marks(found: Column) -> Column:
    """Marks that an edited copy of a line, given by its words' hashes, shares with it; none for a short line."""
    pairs = F.zip_with(F.slice(found, 1, F.size(found) - 1), F.slice(found, 2, F.size(found)), lambda a, b: F.xxhash64(a, b))
    none = F.array().cast("array<bigint>")
    return F.when(F.size(found) >= _OWN_WORDS, F.slice(F.sort_array(pairs), 1, _MARKS)).otherwise(none)


def _near_keys(sample: Column) -> Column:
    """The keys that a page shares with its near copies. All orders draw from the same sample of the page's words."""
    orders = F.array(*[F.lit(i) for i in range(_KEYS)])

    def keys(sample: Column) -> Column:
        return F.transform(
            orders,
            lambda i: F.xxhash64(F.slice(F.sort_array(F.transform(sample, lambda h: F.xxhash64(h, i))), 1, _KEY_WORDS)),
        )

    return F.flatten(F.transform(F.array(sample), keys))


def near_copies(pages: DataFrame) -> DataFrame:
    """``(site, page, original)`` for pages with near copies on their site; ``pages`` has ``site, page, near``.

    The first turn takes every page to the smallest one that it shares a key with. Near copies
    have many keys in common, so the second turn brings all of them to the same page.
    """
    keyed = pages.select("site", "page", F.explode("near").alias("key")).distinct()
    shared = keyed.groupBy("site", "key").agg(F.min("page").alias("low"), F.max("page").alias("high"))
    keyed = stored(keyed.join(shared.where("low < high").drop("high"), ["site", "key"]), "near-pages")
    first = keyed.groupBy("site", "page").agg(F.min("low").alias("low"))
    moved = stored(keyed.drop("low").join(first, ["site", "page"]), "near-pages")
    lowest = moved.groupBy("site", "key").agg(F.min("low").alias("original"))
    return moved.join(lowest, ["site", "key"]).groupBy("site", "page").agg(F.min("original").alias("original"))


def pages_without_own_lines(pages: DataFrame, ratio: float) -> DataFrame:
    """The ``pages`` that consist of lines, or edits of lines, which more than ``ratio`` of their site's pages have."""
    every_page = F.array(F.lit(None).cast("long"))
    marked = pages.select("site", F.explode(F.concat(every_page, F.array_distinct(F.flatten("marks")))).alias("mark"))
    counts = marked.groupBy("site", "mark").agg(F.count(F.lit(1)).alias("pages"))
    counts = stored(counts.where(F.col("mark").isNull() | (F.col("pages") >= 2)), "mark-counts")
    totals = counts.where(F.col("mark").isNull()).select("site", F.col("pages").alias("site_pages"))
    common = counts.where(F.col("mark").isNotNull()).join(totals, "site").where(F.col("pages") > ratio * F.col("site_pages"))
    common = stored(common.groupBy("site").agg(F.collect_set("mark").alias("common")), "common-marks")

    def is_own(marks: Column) -> Column:
        return 2 * F.size(F.filter(marks, lambda m: F.array_contains("common", m))) < F.size(marks)

    known = pages.join(common, "site", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
    return known.where(~F.exists("marks", is_own)).drop("common")


def line_page_counts(docs: DataFrame, site: str, text: str, ratio: float) -> DataFrame:
    """``(site, line, pages)``: the different pages that contain a line; a null line counts all pages of the site."""
    filled = F.filter(_lines(F.col(text)), lambda line: line.rlike(HAS_WORD))
    every_page = F.array(F.lit(None).cast("long"))
    pages = docs.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).alias("site"),
        F.xxhash64(text).alias("page"),
        filled.alias("filled"),
    )
    hashed = F.transform("filled", lambda line: F.transform(words(line), lambda w: F.xxhash64(w)))
    pages = pages.select("site", "page", F.concat(every_page, F.transform("filled", _line_key)).alias("lines"), hashed.alias("hashed"))
    marks = F.filter(F.transform("hashed", _line_marks), lambda marks: F.size(marks) > 0)
    pages = pages.select("site", "page", "lines", marks.alias("marks"), _word_sample(F.col("hashed")).alias("sample"))
    pages = stored(pages.distinct(), "pages")
    alike = pages_without_own_lines(pages.select("site", "page", "marks", "sample"), ratio)
    originals = near_copies(stored(alike.select("site", "page", _near_keys(F.col("sample")).alias("near")), "alike-pages"))
    on_page = pages.select("site", "page", "lines").join(originals, ["site", "page"], "left")
    on_page = on_page.select("site", F.coalesce("original", "page").alias("page"), F.explode("lines").alias("line"))
    return on_page.distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """``(site, lines)``: the keys of each site's boilerplate lines.

    A site has at most (mean lines of a page) / ``ratio`` of them, whatever its size.
    """
    counts = line_page_counts(docs, site, text, ratio)
    counts = stored(counts.where(F.col("line").isNull() | (F.col("pages") >= min(min_pages, 2))), "line-counts")
    totals = counts.where(F.col("line").isNull()).select("site", F.col("pages").alias("site_pages"))
    frequent = counts.where(F.col("line").isNotNull()).join(totals, "site")
    on_most = 3 * F.col("pages") >= 2 * F.col("site_pages")
    frequent = frequent.where((F.col("pages") > ratio * F.col("site_pages")) & ((F.col("pages") >= min_pages) | on_most))
    return stored(frequent.groupBy("site").agg(F.collect_set("line").alias("lines")), "boilerplate")


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = 0.05,
    min_pages: int = 5,
    dropped: str | None = None,
) -> DataFrame:
    """``docs`` with its site's boilerplate lines taken out of every text; other columns stay as they are.

    ``dropped`` names an optional column for the number of lines taken out; it replaces one of that name.
    An empty table stays empty.
    """
    found = boilerplate_lines(docs, site, text, ratio, min_pages)
    key, lines = free_name("boilerplate_site", docs), free_name("boilerplate_lines", docs)
    found = found.select(F.col("site").alias(key), F.col("lines").alias(lines))
    joined = docs.join(found, F.col(site) == F.col(key), "left")

    def is_boilerplate(line: Column) -> Column:
        return line.rlike(HAS_WORD) & F.array_contains(F.col(lines), _line_key(line))

    every = _lines(F.col(text))
    rest = F.array_join(F.filter(every, lambda line: ~is_boilerplate(line)), "\n")
    cleaned = F.when(F.col(lines).isNull() | F.col(text).isNull(), F.col(text)).otherwise(rest)
    columns = [cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != dropped]
    if dropped:
        columns.append(F.coalesce(F.size(F.filter(every, is_boilerplate)), F.lit(0)).alias(dropped))
    return joined.select(*columns)
