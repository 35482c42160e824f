"""Extract the main text of a web page using the text and punctuation ratios of its tag paths.

Based on Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013): an article's blocks share a few tag paths
with a lot of text and punctuation, while the rest of the page is spread over many paths with little of either.

1. *Aggregate* text length and punctuation per path, both in total and per element of the path's region. The ratios
   distinguish one long article from a thread of many comments.
2. *Smooth* these statistics over the region tree, so headings, lists and captions inherit from the surrounding prose,
   and in page order, so a lead or a separately wrapped paragraph inherits from the adjacent body.
3. *Fuse* the four statistics with a geometric mean, weighted by the path's own tags, names and links.
4. Keep the blocks whose paths reach a *threshold*, defined as a fraction of the page's highest score.

Pages are processed independently, so this runs as a single scan with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from feltwork.llm.arrays import make_batched_udf
from feltwork.llm.columns import restore_columns, set_aside
from feltwork.llm.html_blocks import CONTAINER_TAGS, Block, TagPath, parse_blocks
from feltwork.llm.page_furniture import ARTICLE_NAMES, ContentStats, find_boilerplate

_BYLINE_CHARS = 80
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")


@dataclass(frozen=True)
class ExtractionConfig:
    """Scoring parameters for main text extraction.

    A path is content if its score is at least ``threshold`` times the highest score on its page. ``inward`` and
    ``outward`` are the fractions of a region's statistics propagated to its child regions and its parent region.
    An ``article`` element, a ``main`` element and the headline each multiply a region's weight by ``emphasis``.
    """

    threshold: float = 0.45
    inward: float = 0.8
    outward: float = 0.2
    emphasis: float = 4.0


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its length in code points, to ``pages``.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    joined with newlines in page order. Paths with tied scores are kept or dropped together. A null or empty page, or
    one without an article, produces an empty string. There is no limit on page length or nesting depth. Each input row
    produces one output row, so duplicate rows, null ids and empty input need no special handling. Other columns pass
    through unless their names collide with the new ones.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", config) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extracted = set_aside(pages, "html").withColumn(
        "text", make_batched_udf(extract_batch, "string", 1 << 22)(col("html"))
    )
    return restore_columns(
        extracted.withColumn("n_chars", length("text").cast("long")),
        pages.columns,
        "text",
        "n_chars",
    )


def extract_page_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Return the content blocks of a single page, one per line."""
    paths, blocks = parse_blocks(html)
    scores = score_paths(paths, blocks, config)
    min_score = config.threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in blocks if 0 < scores.get(block.path, 0) >= min_score
    )


def score_paths(
    paths: Sequence[TagPath], blocks: Sequence[Block], config: ExtractionConfig
) -> dict[TagPath, float]:
    """Return the fused score of each non-boilerplate path that contains text."""
    total_chars = Counter()
    non_link_chars = Counter()
    punctuation = Counter()
    for path, text, link_chars in blocks:
        total_chars[path] += len(text)
        non_link_chars[path] += len(text) - link_chars
        punctuation[path] += (1 + len(_PUNCTUATION.findall(text))) * (
            1 - link_chars / len(text)
        )
    boilerplate, subtree_stats = find_boilerplate(paths, blocks)
    regions, weights = _assign_regions(
        paths, boilerplate, subtree_stats, config.emphasis
    )
    text_paths = [path for path in total_chars if path in regions]

    region_stats = {region: np.zeros(4) for region in weights}
    for path in text_paths:
        region = regions[path]
        totals = (
            non_link_chars[path] * weights[region],
            punctuation[path] * weights[region],
        )
        region_stats[region] += (
            *totals,
            *(total / region.n_elements for total in totals),
        )
    smoothed_stats = _smooth_region_stats(
        region_stats, regions, config.inward, config.outward
    )
    # A headline is often a level or two above its article body, so use the inward factor in both directions.
    headline_stats = _smooth_region_stats(
        region_stats, regions, config.inward, config.inward
    )
    fused = {
        path: (headline_stats if path.tag == "h1" else smoothed_stats)[
            regions[path]
        ].prod()
        ** 0.25
        for path in text_paths
    }

    def score(path: TagPath) -> float:
        return (
            fused[path]
            if path.tag == "h1"
            else fused[path]
            * min(1.0, 2 * non_link_chars[path] / total_chars[path]) ** 2
        )

    if non_headline_paths := [path for path in text_paths if path.tag != "h1"]:
        best_region = regions[max(non_headline_paths, key=score)]
        body = max(
            (path for path in non_headline_paths if regions[path] is best_region),
            key=non_link_chars.get,
        )
        for path in _find_paths_within_body(body, blocks, regions, subtree_stats):
            fused[path] = max(fused[path], config.inward * fused[body])
    return {path: score(path) for path in text_paths}


def _find_paths_within_body(
    body: TagPath,
    blocks: Sequence[Block],
    regions: dict[TagPath, TagPath],
    stats: dict[TagPath, ContentStats],
) -> set[TagPath]:
    """Return the paths fully within the block range of ``body``, the path with the most text in the best region.

    If the lowest common ancestor of the headline and the body is marked as an article, or ends before the page does,
    the range starts at the headline instead and extends through that ancestor's prose-only wrappers.
    """
    start, end = stats[body].first, stats[body].last
    headlines = [
        path for path in regions if path.tag == "h1" and stats[path].first < start
    ]
    if headlines:
        headline = max(headlines, key=lambda path: stats[path].first)
        ancestors = set(_iter_ancestors(body))
        container = next(
            path for path in _iter_ancestors(headline) if path in ancestors
        )
        if (
            stats[container].last < len(blocks) - 1
            or container.tag in ("article", "main")
            or container.names & ARTICLE_NAMES
        ):
            start, wrappers = stats[headline].first, {}
            for path in (
                path
                for path in regions
                if path not in ancestors
                and start < stats[path].first <= stats[container].last
            ):
                wrapper = stats[
                    wrappers.setdefault(path, wrappers.get(path.parent, path))
                ]
                is_prose_only = not (
                    wrapper.n_links
                    or wrapper.n_headings
                    or wrapper.n_labels
                    or wrapper.holds_box
                )
                if (
                    is_prose_only
                    and not path.children
                    and regions[path].n_elements == 1
                ):
                    end = max(end, stats[path].last)
    candidates = {
        block.path for block in blocks[start : end + 1] if block.path in regions
    }
    return {
        path
        for path in candidates
        if start <= stats[path].first and stats[path].last <= end
    }


def _iter_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _assign_regions(
    paths: Sequence[TagPath],
    boilerplate: set[TagPath],
    stats: dict[TagPath, ContentStats],
    emphasis: float,
) -> tuple[dict[TagPath, TagPath], dict[TagPath, float]]:
    """Return the region of each non-boilerplate path and the weight of each region, with parents before children.

    A region is the path of a container element. An article is a single region, and sections do not split a region.
    """
    root = paths[0]
    regions, weights = {root: root}, {root: 1.0}
    for path in (
        path for path in paths[1:] if path.parent in regions and path not in boilerplate
    ):
        parent_region = regions[path.parent]
        is_section = parent_region is not root and "section" in (path.tag, *path.names)
        starts_region = (
            path.tag in CONTAINER_TAGS
            and parent_region.tag != "article"
            and not is_section
        )
        regions[path] = path if starts_region else parent_region
        if starts_region:
            weights[path] = min(
                weights[parent_region]
                * (emphasis if path.tag in ("article", "main") else 1),
                emphasis**2,
            )
    headline_regions = {
        regions[_find_headline_container(path, stats)]
        for path in regions
        if path.tag == "h1" and stats[path].plain
    } - {root}
    for region in weights:
        if region in headline_regions or regions.get(region.parent) in headline_regions:
            headline_regions.add(region)
            weights[region] *= emphasis
    return regions, weights


def _find_headline_container(
    headline: TagPath, stats: dict[TagPath, ContentStats]
) -> TagPath:
    """Return the nearest ancestor of ``headline`` that contains more text than the headline plus a byline."""
    path = headline
    while path.parent and stats[path].plain <= stats[headline].plain + _BYLINE_CHARS:
        path = path.parent
    return path


def _smooth_region_stats(
    region_stats: dict[TagPath, np.ndarray],
    regions: dict[TagPath, TagPath],
    inward: float,
    outward: float,
) -> dict[TagPath, np.ndarray]:
    """Propagate region statistics up and down the tree, decaying at each edge and keeping the element-wise maximum."""
    smoothed = dict(region_stats)
    non_root_regions = list(region_stats)[1:]
    for region in reversed(non_root_regions):
        parent_region = regions[region.parent]
        smoothed[parent_region] = np.maximum(
            smoothed[parent_region], outward * smoothed[region]
        )
    for region in non_root_regions:
        smoothed[region] = np.maximum(
            smoothed[region], inward * smoothed[regions[region.parent]]
        )
    return smoothed
