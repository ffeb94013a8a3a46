"""Main text extraction from web pages by removing each site's template.

The first pass hashes every page's subtrees and counts, per host, the pages that contain each one. The
second pass removes recurring subtrees. Frequency cannot detect boilerplate that varies between pages,
such as ads and comments, so the remaining blocks are filtered by their markup. Only hashes are
counted, using partial aggregation, so skewed hosts are not a problem.
"""

from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    size,
    struct,
)

from sunloom.llm.frames import null_to_empty, unique_column_name
from sunloom.llm.html_outline import FURNITURE, UNMARKED, Block, Outline, Subtree
from sunloom.llm.words import map_in_chunks
from sunloom.operators.skew import join_lookup
from sunloom.storage.workspace import checkpoint

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class TemplateRule:
    """Template detection thresholds: a subtree must occur on at least ``min_pages`` and ``min_share`` of a host's pages.

    Inside an ``article`` or ``main`` element, ``marked_share`` applies because articles can quote the same text.
    Outside the element containing a page's unique text, ``section_share`` applies because large hosts have
    section-specific templates.
    """

    min_pages: int = 5
    min_share: float = 0.3
    marked_share: float = 0.8
    section_share: float = 0.01


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def find_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return recurring subtrees as ``host``, ``digest``, ``n_pages`` and their ``share`` of the host's pages.

    Pages are deduplicated by content within each host, so copies of an article are not mistaken for a template.
    """
    digests_type = pa.struct({"content": pa.int64(), "digests": pa.list_(pa.int64())})

    def compute_digests(chunk: pa.Array) -> pa.Array:
        outlines = map(Outline, chunk.to_pylist())
        return pa.array(
            (
                (outline.content_digest, sorted({s.digest for s in outline.subtrees}))
                for outline in outlines
            ),
            digests_type,
        )

    @arrow_udf("content long, digests array<long>")
    def hash_subtrees(html: pa.Array) -> pa.Array:
        return map_in_chunks(compute_digests, html)

    with_host = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    content_groups = with_host.select(
        "host", hash_subtrees("html").alias("page")
    ).groupBy("host", "page.content")
    unique_pages = checkpoint(
        content_groups.agg(F.min("page.digests").alias("digests"))
    )
    host_counts = (
        unique_pages.filter(size("digests") > 0)
        .groupBy("host")
        .agg(count("*").alias("n_all"))
    )
    subtrees = unique_pages.select("host", explode("digests").alias("digest"))
    subtree_counts = subtrees.groupBy("host", "digest").agg(count("*").alias("n_pages"))
    recurring = join_lookup(
        subtree_counts.filter(col("n_pages") >= rule.min_pages),
        host_counts.filter(col("n_all") >= rule.min_pages),
        ["host"],
    )
    shares = recurring.select(
        "host", "digest", "n_pages", (col("n_pages") / col("n_all")).alias("share")
    )
    return shares.filter(
        col("share") >= min(rule.min_share, rule.marked_share, rule.section_share)
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each (``url``, ``html``) row.

    Removes the host's template and anything marked up as a menu, header, footer, sidebar, notice,
    ad, form, script or comment. If a page marks up its article, only the article is kept; otherwise
    link-only blocks are dropped too. HTML entities are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines.

    Null or empty HTML yields empty text. There is no limit on page length or depth. Pages without a
    host have no template. Duplicate rows are processed independently, and empty input yields empty output.
    """

    def extract_texts(chunk: pa.Array, templates: pa.Array) -> pa.Array:
        texts = (
            _select_main_text(Outline(page), _template_shares_to_dict(template), rule)
            for page, template in zip(chunk.to_pylist(), templates)
        )
        return pa.array(texts, pa.string())

    @arrow_udf("string")
    def main_text(html: pa.Array, templates: pa.Array) -> pa.Array:
        return map_in_chunks(extract_texts, html, templates)

    host_col = unique_column_name(pages, "_host")
    template_col = unique_column_name(pages, "_template")
    # Template size is bounded by the average subtrees per page divided by the minimum share, regardless of page count.
    share_map = map_from_entries(collect_list(struct("digest", "share")))
    templates = (
        find_site_templates(pages, rule)
        .groupBy(col("host").alias(host_col))
        .agg(share_map.alias(template_col))
    )
    joined = join_lookup(
        pages.withColumn(host_col, extract_host(null_to_empty("url"))),
        templates,
        [host_col],
        "left",
    )
    return joined.withColumn("text", main_text("html", template_col)).drop(
        host_col, template_col
    )


def _template_shares_to_dict(template: pa.MapScalar) -> dict[int, float]:
    """Convert an Arrow map to a dict, column-wise because a large host has hundreds of entries."""
    return (
        dict(zip(*(column.to_numpy().tolist() for column in template.values.flatten())))
        if template.is_valid
        else {}
    )


def _select_main_text(
    outline: Outline, shares: dict[int, float], rule: TemplateRule
) -> str:
    blocks = _remove_template_blocks(outline, shares, rule)
    best_marking = max([UNMARKED, *(block.marking for block in blocks)])
    content_blocks = (block for block in blocks if block.marking == best_marking)
    return "\n".join(
        block.text
        for block in content_blocks
        if best_marking != UNMARKED or not block.is_links
    )


def _remove_template_blocks(
    outline: Outline, shares: dict[int, float], rule: TemplateRule
) -> list[Block]:
    blocks = outline.blocks
    recurring = [subtree for subtree in outline.subtrees if subtree.digest in shares]
    body = _find_body_range(outline, recurring)

    def get_share_threshold(subtree: Subtree) -> float:
        if any(
            block.marking > UNMARKED for block in blocks[subtree.start : subtree.end]
        ):
            return rule.marked_share
        return (
            rule.min_share
            if subtree.start < body.stop and body.start < subtree.end
            else rule.section_share
        )

    template_subtrees = [
        subtree
        for subtree in recurring
        if shares[subtree.digest] >= get_share_threshold(subtree)
    ]
    return [blocks[i] for i in _block_indices_outside(template_subtrees, len(blocks))]


def _find_body_range(outline: Outline, recurring: list[Subtree]) -> range:
    """Return the block range of the smallest multi-block element that contains all non-recurring prose."""
    blocks = outline.blocks
    prose_indices = [
        i
        for i in _block_indices_outside(recurring, len(blocks))
        if blocks[i].marking != FURNITURE and not blocks[i].is_links
    ]
    spans = (
        range(start, end)
        for _, start, end in outline.subtrees
        if prose_indices and end - start > 1
    )
    return min(
        (
            span
            for span in spans
            if prose_indices[0] in span and prose_indices[-1] in span
        ),
        key=len,
        default=range(len(blocks)),
    )


def _block_indices_outside(subtrees: list[Subtree], n_blocks: int) -> list[int]:
    """Return the indices of the blocks not covered by any of the subtrees."""
    is_outside = [True] * n_blocks
    for _, start, end in subtrees:
        is_outside[start:end] = [False] * (end - start)
    return list(compress(range(n_blocks), is_outside))
