"""Extract the main text of web pages by removing template content that recurs across a host's pages.

The first pass hashes every DOM subtree and counts the pages it appears on per host. The second pass removes the
recurring subtrees. Boilerplate that varies from page to page, such as ads and user comments, cannot be detected by
frequency and is identified by its tags and class names instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from trackwatch.llm.html_blocks import (
    ARTICLE,
    MAIN,
    UNMARKED,
    Block,
    Page,
    Subtree,
    digest,
)
from trackwatch.llm.texts import sanitize_text
from trackwatch.operators.keys import salted_join
from trackwatch.session import checkpoint

# Minimum (count, fraction) of a host's pages that must contain a subtree for it to be site-wide, common, or one of
# several in rotation. A fraction of 1/n caps the matches at n times the average number of subtrees per page.
_SITE_WIDE_THRESHOLDS = (5, 0.8)
_COMMON_THRESHOLDS = (3, 0.5)
_ROTATING_THRESHOLDS = (20, 0.01)
# Minimum paragraph length in words, or in bytes to cover any script. Excludes dates, counters and bylines.
_MIN_PARAGRAPH_WORDS = 12
_MIN_PARAGRAPH_BYTES = 100


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname, or null if the URL has none."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)",
        1,
    )
    return nullif(host, lit(""))


def find_templates(pages: DataFrame) -> DataFrame:
    """Find recurring subtrees from ``url`` and ``html``. Return ``host``, ``subtree``, ``pages`` and ``site_wide``.

    Pages that differ only in boilerplate are deduplicated, so copies of an article are not mistaken for a template.
    """

    def meets_thresholds(min_pages: int, min_fraction: float) -> Column:
        return col("pages") >= greatest(
            lit(min_pages), min_fraction * col("host_pages")
        )

    with_host = pages.select(
        extract_host(col("url")).alias("host"),
        sanitize_text(pages, "html").alias("html"),
    )
    hashed = with_host.filter("host IS NOT NULL").mapInArrow(
        _hash_pages, "host string, content long, subtrees array<long>"
    )
    unique_pages = checkpoint(
        hashed.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    occurrences = unique_pages.select("host", explode("subtrees").alias("subtree"))
    repeated_subtrees = (
        occurrences.groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter("pages > 1")
    )
    host_counts = checkpoint(
        unique_pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    subtree_stats = salted_join(
        repeated_subtrees, host_counts, ["host"], "subtree", "inner", host_counts
    )
    templates = subtree_stats.filter(
        meets_thresholds(*_COMMON_THRESHOLDS) | meets_thresholds(*_ROTATING_THRESHOLDS)
    )
    return templates.select(
        "host",
        "subtree",
        "pages",
        meets_thresholds(*_SITE_WIDE_THRESHOLDS).alias("site_wide"),
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, broadcast_bytes: int = 32 * 2**20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page, with blocks separated by a blank line.

    If the markup has an article or main zone, only that zone is used, and only site-wide subtrees and recurring
    link-heavy ones are removed, so a paragraph quoted by several articles is kept. Recurring text that looks like
    the body of a revised article is also kept. An article that is site-wide in its entirety is treated as a teaser:
    any other article or any longer text takes precedence.

    Null pages and pages without text yield an empty string. Pages without a host are extracted using markup alone.

    Templates totalling at most ``broadcast_bytes`` are broadcast. Otherwise a salted join shuffles the pages once,
    spreading large hosts across many tasks.
    """
    digest_aggs = [
        sort_array(
            collect_list(when(col("site_wide") == is_site_wide, col("subtree")))
        ).alias(name)
        for name, is_site_wide in (("site_wide", True), ("recurring", False))
    ]
    host_templates = checkpoint(templates.groupBy("host").agg(*digest_aggs))
    estimated_bytes = host_templates.selectExpr(
        "sum(64L + octet_length(host) + 8L * (size(site_wide) + size(recurring)))"
    ).first()[0]
    host = extract_host(col("url")).alias("host")
    html = sanitize_text(pages, "html").alias("html")
    with_host = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), host, html
    )
    if (estimated_bytes or 0) <= broadcast_bytes:
        joined = with_host.join(broadcast(host_templates), "host", "left")
    else:
        joined = salted_join(
            with_host, host_templates, ["host"], struct("page_id", "url")
        )
    return joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def _candidates(page: Page) -> list[int]:
    """Return the indices of blocks that could be main text based on their markup."""
    return [
        index
        for index, (_, zone, is_menu, _) in enumerate(page.blocks)
        if zone in (ARTICLE, MAIN) or (zone == UNMARKED and not is_menu)
    ]


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_digests, subtree_digests = [], []
        for page in (Page(html.as_py()) for html in batch["html"]):
            content_digests.append(
                digest([page.blocks[index].text for index in _candidates(page)])
            )
            subtree_digests.append(
                sorted({subtree.digest for subtree in page.subtrees})
            )
        columns = [
            batch["host"],
            pa.array(content_digests, pa.int64()),
            pa.array(subtree_digests, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["host", "content", "subtrees"])


def _exclude_template_blocks(
    block_indices: list[int], subtrees: list[Subtree], digests: pa.ListScalar
) -> list[int]:
    """Filter out block indices that fall inside a subtree matching ``digests``, which must be sorted."""
    if not (block_indices and subtrees and digests.is_valid and len(digests)):
        return block_indices
    template_digests, (subtree_digests, starts, ends) = (
        digests.values.to_numpy(),
        np.array(subtrees).T,
    )
    is_template = (
        template_digests[
            np.searchsorted(template_digests, subtree_digests) % len(template_digests)
        ]
        == subtree_digests
    )
    size = max(block_indices[-1], ends.max()) + 1
    coverage = np.cumsum(
        np.bincount(starts[is_template], minlength=size)
        - np.bincount(ends[is_template], minlength=size)
    ).tolist()
    return [index for index in block_indices if not coverage[index]]


def _find_navigation_subtrees(page: Page) -> list[Subtree]:
    """Return subtrees in which at least half of the blocks are menus and none are paragraphs."""
    cumulative_menus = [0, *accumulate(block.is_menu for block in page.blocks)]
    cumulative_paragraphs = [0, *accumulate(map(_is_paragraph, page.blocks))]
    return [
        subtree
        for subtree in page.subtrees
        if 2 * (cumulative_menus[subtree.end] - cumulative_menus[subtree.first])
        >= subtree.end - subtree.first
        and cumulative_paragraphs[subtree.end] == cumulative_paragraphs[subtree.first]
    ]


def _is_paragraph(block: Block) -> bool:
    if block.is_menu or block.is_heading:
        return False
    return (
        len(block.text.encode()) >= _MIN_PARAGRAPH_BYTES
        or len(block.text.split()) >= _MIN_PARAGRAPH_WORDS
    )


def _is_revision(
    page: Page, block_indices: list[int], unique_indices: list[int]
) -> bool:
    """Return whether the shared blocks (those not in ``unique_indices``) look like the body of a revised article.

    They must make up most of the text. To rule out a long notice next to a short story, they must also contain every
    paragraph, or both the headline and the lead, or most paragraphs unless the headline and lead are both unique.
    """
    shared_indices = {*block_indices} - {*unique_indices}
    if sum(len(page.blocks[index].text) for index in shared_indices) <= sum(
        len(page.blocks[index].text) for index in unique_indices
    ):
        return False
    paragraph_is_shared = [
        index in shared_indices
        for index in block_indices
        if _is_paragraph(page.blocks[index])
    ]
    if all(paragraph_is_shared):
        return True
    if page.blocks[block_indices[0]].is_heading:
        if block_indices[0] in shared_indices and paragraph_is_shared[0]:
            return True
        if block_indices[0] not in shared_indices and not paragraph_is_shared[0]:
            return False
    return 2 * sum(paragraph_is_shared) > len(paragraph_is_shared)


def _extract_best_zone(
    page: Page,
    block_indices: list[int],
    site_wide: pa.ListScalar,
    recurring: pa.ListScalar,
) -> tuple[str, str]:
    """Return the highest-priority zone among the given blocks, and its text with templates removed."""
    zones = {page.blocks[index].zone for index in block_indices}
    zone = next(
        (preferred for preferred in (ARTICLE, MAIN) if preferred in zones), UNMARKED
    )
    zone_indices = [index for index in block_indices if page.blocks[index].zone == zone]
    if any(page.blocks[index].is_menu for index in zone_indices):
        nav_subtrees = _find_navigation_subtrees(page)
        zone_indices = _exclude_template_blocks(
            _exclude_template_blocks(zone_indices, nav_subtrees, site_wide),
            nav_subtrees,
            recurring,
        )
    filtered_indices = _exclude_template_blocks(zone_indices, page.subtrees, site_wide)
    if zone == UNMARKED:
        zone_indices, filtered_indices = filtered_indices, _exclude_template_blocks(
            filtered_indices, page.subtrees, recurring
        )
    content_indices = (
        zone_indices
        if _is_revision(page, zone_indices, filtered_indices)
        else filtered_indices
    )
    return zone, "\n\n".join(page.blocks[index].text for index in content_indices)


def _extract_page_text(
    page: Page, site_wide: pa.ListScalar, recurring: pa.ListScalar
) -> str:
    candidates = _candidates(page)
    without_teasers = _exclude_template_blocks(candidates, page.articles, site_wide)
    zone, text = _extract_best_zone(page, without_teasers, site_wide, recurring)
    if zone == ARTICLE or without_teasers == candidates:
        return text
    return max(
        text, _extract_best_zone(page, candidates, site_wide, recurring)[1], key=len
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["html"], batch["site_wide"], batch["recurring"])
        texts = [
            _extract_page_text(Page(html.as_py()), site_wide, recurring)
            for html, site_wide, recurring in rows
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
