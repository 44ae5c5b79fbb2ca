"""Traverse the "next" pagination links of logged pages for all scans at once.

Traversal uses only page URLs. Typical scans are traversed within a single row. Longer scans use
pointer doubling, which takes O(log n) joins for n pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.functions.sqltext import let
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage
from featurequery.sources.pages import PAGE_KEY

MAX_PAGES_PER_ROW = 2000


def follow_page_links(
    starts: DataFrame, pages: DataFrame, max_pages_per_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Return the pages reachable from each scan's ``start_href``, with their ``page_no``.

    ``pages`` must be staged and have one row per ``scan_id`` and ``href``, with ``next_href`` and ``reason``.
    Traversal stops before a page that is missing, unreadable or already visited.
    """
    readable_pages = pages.filter("reason IS NULL")
    starts = starts.select("scan_id", "start_href")
    long_scans = stage(
        readable_pages.groupBy("scan_id")
        .count()
        .filter(F.col("count") > max_pages_per_row)
    )
    if not long_scans.count:
        return _follow_links_in_rows(starts, readable_pages)
    short, long = (
        lookup_join(readable_pages, long_scans, ["scan_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _follow_links_in_rows(starts, short).unionByName(
        _follow_links_by_doubling(starts, checkpoint(long))
    )


def endings(starts: DataFrame, pages: DataFrame, visited_pages: DataFrame) -> DataFrame:
    """Summarize each scan with the ``n_pages`` and ``n_features`` read, the next ``href`` and the ``outcome``.

    The outcome is ``complete`` if there is no next page. Otherwise it says why traversal stopped:
    ``missing``, ``unreadable`` or ``loop``.
    """
    totals = visited_pages.groupBy("scan_id").agg(
        F.count("*").alias("n_pages"),
        F.sum("n_features").alias("n_features"),
        F.max_by("next_href", "page_no").alias("href"),
    )
    summaries = starts.join(totals, "scan_id", "left").selectExpr(
        "scan_id",
        "coalesce(n_pages, 0) AS n_pages",
        "coalesce(n_features, 0) AS n_features",
        "IF(n_pages IS NULL, start_href, href) AS href",
    )
    page_outcomes = pages.selectExpr(
        *PAGE_KEY, "IF(reason IS NULL, 'loop', 'unreadable') AS outcome", "reason"
    )
    outcome = F.expr("IF(href IS NULL, 'complete', coalesce(outcome, 'missing'))")
    return summaries.join(page_outcomes, list(PAGE_KEY), "left").withColumn(
        "outcome", outcome
    )


def _follow_links_in_rows(starts: DataFrame, pages: DataFrame) -> DataFrame:
    columns = [name for name in pages.columns if name != "scan_id"]
    scans = (
        pages.groupBy("scan_id")
        .agg(F.collect_list(F.struct(*columns)).alias("pages"))
        .join(starts, "scan_id")
    )
    next_href_sql = "IF(size(trail) = 0, start_href, element_at(pages, element_at(trail, -1)).next_href)"
    step_sql = let(
        "found",
        f"int(array_position(hrefs, {next_href_sql}))",
        "IF(found > 0 AND NOT array_contains(trail, found), array_append(trail, found), trail)",
    )
    path_sql = let(
        "hrefs",
        "pages.href",
        f"aggregate(hrefs, CAST(array() AS ARRAY<INT>), (trail, href) -> {step_sql})",
    )
    ordered_pages = scans.selectExpr(
        "scan_id",
        f"posexplode(transform({path_sql}, n -> element_at(pages, n))) AS (page_no, page)",
    )
    return ordered_pages.select("scan_id", "page_no", "page.*")


def _follow_links_by_doubling(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Traverse links by pointer doubling: each iteration advances by the current stride, then doubles it."""
    visited = stage(
        starts.selectExpr("scan_id", "start_href AS href", "0 AS page_no").join(
            pages, list(PAGE_KEY), "left_semi"
        )
    )
    pointers = pages.filter("next_href IS NOT NULL").selectExpr(
        *PAGE_KEY, "next_href AS landing"
    )
    stride = 1
    while True:
        staged = stage(pointers)
        successors = visited.rows.join(staged.rows, list(PAGE_KEY)).selectExpr(
            "scan_id", "landing", f"page_no + {stride}"
        )
        extended = stage(
            visited.rows.union(successors)
            .groupBy(*PAGE_KEY)
            .agg(F.min("page_no").alias("page_no"))
        )
        if extended.count == visited.count:
            return visited.rows.join(pages, list(PAGE_KEY))
        first_hops = staged.rows.selectExpr(
            "scan_id", "href AS origin", "landing AS href"
        )
        pointers = lookup_join(first_hops, staged, PAGE_KEY).selectExpr(
            "scan_id", "origin AS href", "landing"
        )
        visited, stride = extended, 2 * stride
