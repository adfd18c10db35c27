"""Drop the lines that a site repeats on many of its pages.

A line's share is the number of pages of a host that contain it, divided by
all pages of that host.  Menus, banners and footers have a high share on their
own site, however rare they are elsewhere.  Pages with the same lines count as
one, so that copies of a text don't make its lines look like a menu.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlink.llm.words import BLANKS
from spanlink.session import broadcast_if_small, ensure_checkpoint_dir

#: A line goes if more than this share of its host's pages have it ...
MAX_SHARE = 0.1
#: ... and at least so many, counting pages with the same lines once: fewer may only quote each other.
MIN_PAGES = 3


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without user and port; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """The visible text of a web page with a line for each block element."""
    visible = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>|[\r\n\t ]+", " ")
    broken = F.regexp_replace(visible, r"(?i)</?(?:p|div|br|li|ul|ol|tr|td|th|table|h[1-6]|nav|footer|header|article|section|aside|main|form|blockquote|pre)\b[^>]*>", "\n")
    text = F.regexp_replace(F.regexp_replace(broken, r"<[A-Za-z/!?][^>]*>", ""), r" *\n[ \n]*", "\n")  # other < are part of the text
    for name, character in {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return text


def hardly_any_words(line: Column) -> Column:
    """Whether a line says too little to tell a banner from code, a table, a short answer or a one-word heading.

    That is so if it has no two neighbouring words of letters, if it has signs that only code and tables are full of,
    or if it is a sentence of up to four words.
    """
    return ~line.rlike(r"\p{L}{2,}[,&|]? +\p{L}{2,}") | line.rlike(r"[{}();=\[\]\\#_]|--|[|].*[|]") | line.rlike(r"^\s*\S+( +\S+){0,3}[.!?…]\S{0,2}\s*$")


def _key(line: Column, spare: Callable[[Column], Column] | None = None) -> Column:
    """Stands for a line without the white space around it; null if nothing is left or the line is spared."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when((bare != "") & ~(spare(bare) if spare else F.lit(False)), F.xxhash64(bare))


def frequent_lines(docs: DataFrame, host_col: str, text_col: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                   spare: Callable[[Column], Column] | None = None, times_elsewhere: float = 0) -> DataFrame:
    """``host, keys``: the keys of the lines that each host repeats too often.

    Pages of a host with the same lines count once, both for their lines and in
    the host's total.  Pages are counted by host and line before the shuffle.  A
    host has no more such lines than its pages have lines on average, divided by
    ``max_share``.  With ``times_elsewhere``, a line must also be so many times as frequent as on all other hosts together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = F.split(text_col, "\n")
    keys = lambda spared: F.array_distinct(F.array_compact(F.transform(lines, lambda line: _key(line, spared))))
    docs = docs.select(F.col(host_col).alias("host"), keys(spare).alias("keys"), *([F.xxhash64(keys(None)).alias("page")] if spare else []))
    docs = docs.distinct().checkpoint()  # read twice
    pages = docs.select("host", F.explode("keys").alias("key"))
    frequent = pages.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    totals = docs.groupBy("host").agg(F.count("*").alias("pages"))
    frequent = (frequent.alias("f").join(broadcast_if_small(totals).alias("t"), F.col("f.host").eqNullSafe(F.col("t.host")))
                .where(F.col("n") > max_share * F.col("pages")).select("f.host", "key", "n", "pages"))
    if times_elsewhere:
        frequent = frequent.checkpoint()  # read twice
        everywhere = pages.join(broadcast_if_small(frequent.select("key").distinct()), "key", "left_semi").groupBy("key").agg(F.count("*").alias("all"))
        others = F.lit(docs.count()) - F.col("pages")
        frequent = frequent.join(broadcast_if_small(everywhere), "key").where(F.col("n") * others >= times_elsewhere * (F.col("all") - F.col("n")) * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_list("key").alias("keys"))


def drop_frequent_lines(docs: DataFrame, host_col: str, text_col: str = "text", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES, count_col: str | None = None, counted: DataFrame | None = None,
                        spare: Callable[[Column], Column] | None = None, times_elsewhere: float = 0) -> DataFrame:
    """``docs`` with the lines cut from ``text_col`` that their host repeats on too many pages.

    All rows stay, also where no line is left.  Rows without a host form a
    host of their own; a line that a page repeats counts once for it.  Blank
    lines, null and empty texts stay as they are.  ``count_col`` names a column
    to add with the number of lines cut.  ``counted`` has the rows in which
    lines are counted, if not in ``docs`` itself.  Lines for which ``spare`` is true always stay, and
    ``times_elsewhere`` is as in ``frequent_lines``.  Hosts with fewer than ``min_pages`` different pages lose no line.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = frequent_lines(docs if counted is None else counted, host_col, text_col, max_share, min_pages, spare, times_elsewhere).checkpoint()  # small, and read twice
    frequent = broadcast_if_small(found.select(F.struct(F.col("host").alias("host")).alias("_site"), F.col("keys").alias("_keys")))
    joined = docs.join(frequent, F.struct(F.col(host_col).alias("host")).eqNullSafe(F.col("_site")), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_keys", _key(line, spare)), F.lit(False)))
    text = F.when(F.col("_keys").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    if count_col:
        cut = F.when(F.col("_keys").isNull() | F.col(text_col).isNull(), 0).otherwise(F.size(lines) - F.size(kept))
        joined = joined.withColumn(count_col, cut.cast("bigint"))
    return joined.withColumn(text_col, text).drop("_site", "_keys")
