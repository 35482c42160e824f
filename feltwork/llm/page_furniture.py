"""Detect boilerplate tag paths (menus, notices, forms and comments), independently of their text ratios.

Most pages identify boilerplate by tag or class name. When the names are uninformative, it is detected from the blocks
under a path: a list of links, a short notice with a button, or a comment thread after the start of the article.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from feltwork.llm.html_blocks import (
    ADVERT_NAMES,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    TagPath,
)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    disclaimer discussion footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related replies reply share sharing sidebar signup social sponsor subscribe toolbar topbar
    widget""".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
_HEADER_NAMES = {"header"}

# A label (e.g. a name or date) is short, has no sentence-ending punctuation, and is not in a naturally short element.
_MAX_LABEL_CHARS = 60
_SENTENCE_ENDS = tuple('.!?…。！？؟।"”»')
_SHORT_TEXT_TAGS = frozenset("caption dd dt figcaption pre td th".split())
_MAX_NOTE_CHARS = 400
_MIN_MENU_LINKS = 3


@dataclass(slots=True)
class ContentStats:
    """Non-link character count (``plain``) and block counts by type under a path, excluding boilerplate.

    ``n_signs`` counts controls and copyright symbols, and ``n_replies`` counts prose blocks in comment-like entries.
    ``first`` and ``last`` are the indices of the path's first and last block in the page, including boilerplate.
    ``headed`` is true if the path contains the headline.
    """

    plain: int = 0
    n_links: int = 0
    n_headings: int = 0
    n_labels: int = 0
    n_prose: int = 0
    n_terse: int = 0
    n_signs: int = 0
    n_replies: int = 0
    first: float = math.inf
    last: float = -math.inf
    headed: bool = False
    holds_box: bool = False

    def include(self, child: ContentStats) -> None:
        """Add the counts of a child path to these stats."""
        for name in (
            "plain",
            "n_links",
            "n_headings",
            "n_labels",
            "n_prose",
            "n_terse",
            "n_signs",
            "n_replies",
        ):
            setattr(self, name, getattr(self, name) + getattr(child, name))
        self.headed |= child.headed


def find_boilerplate(
    paths: Sequence[TagPath], blocks: Sequence[Block]
) -> tuple[set[TagPath], dict[TagPath, ContentStats]]:
    """Return the set of boilerplate paths and the content stats of every path.

    A wrapper that contains the headline and most of the text, such as ``with-sidebar`` or a page-wide form, is not
    boilerplate regardless of its name. Neither is a path that has no boilerplate name and contains the first prose
    block after the headline.
    """
    stats_by_path, prose_indices = _direct_content_stats(paths, blocks)
    in_article = set()
    flagged_by_name = set()
    flagged_by_content = set()
    for path in paths[1:]:
        if path.parent.tag == "article" or path.parent in in_article:
            in_article.add(path)
    total_plain_chars = sum(path_stats.plain for path_stats in stats_by_path.values())
    for path in reversed(paths[1:]):
        stats = stats_by_path[path]
        parent_stats = stats_by_path[path.parent]
        parent_stats.first, parent_stats.last = min(
            parent_stats.first, stats.first
        ), max(parent_stats.last, stats.last)
        may_be_body = (
            stats.first <= prose_indices[0] <= stats.last
            if prose_indices
            else 2 * stats.plain > total_plain_chars
        )
        if _has_boilerplate_name(path):
            flagged_by_name.add(path)
            stats.headed &= (
                path.tag not in BOILERPLATE_TAGS and path.names != _HEADER_NAMES
            )
            if not stats.headed:
                continue
        elif not may_be_body and _is_boilerplate_container(
            path, stats, path in in_article, prose_indices
        ):
            flagged_by_content.add(path)
            parent_stats.holds_box = True
            continue
        stats.n_replies = (
            stats.n_prose if _looks_like_comments(path, stats) else stats.n_replies
        )
        parent_stats.include(stats)
    wrappers = {
        path
        for path in flagged_by_name
        if stats_by_path[path].headed
        and 2 * stats_by_path[path].plain > stats_by_path[paths[0]].plain
    }
    return (flagged_by_name - wrappers) | flagged_by_content, stats_by_path


def _classify_block(block: Block) -> str:
    """Return the name of the ``ContentStats`` field that counts this block."""
    if block.path.tag in HEADING_TAGS:
        return "n_headings"
    if block.n_linked == len(block.text):
        return "n_links"
    if block.path.tag in _SHORT_TEXT_TAGS:
        return "n_terse"
    return (
        "n_labels"
        if len(block.text) <= _MAX_LABEL_CHARS
        and not block.text.endswith(_SENTENCE_ENDS)
        else "n_prose"
    )


def _direct_content_stats(
    paths: Sequence[TagPath], blocks: Sequence[Block]
) -> tuple[dict[TagPath, ContentStats], list[int]]:
    """Return stats for each path's direct blocks, and the indices of the prose blocks after the first headline."""
    stats_by_path = {
        path: ContentStats(n_signs=path.n_controls, headed=path.tag in ("h1", "main"))
        for path in paths
    }
    prose_indices, seen_headline = [], False
    for index, block in enumerate(blocks):
        stats = stats_by_path[block.path]
        field_name = _classify_block(block)
        setattr(stats, field_name, getattr(stats, field_name) + 1)
        stats.plain += len(block.text) - block.n_linked
        stats.n_signs += "©" in block.text
        stats.first, stats.last = min(stats.first, index), index
        seen_headline |= block.path.tag == "h1"
        if seen_headline and field_name == "n_prose":
            prose_indices.append(index)
    return stats_by_path, prose_indices


def _has_boilerplate_name(path: TagPath) -> bool:
    """Return whether a path's tag or names mark it as boilerplate.

    An article's header is exempt because it contains the headline. A nested article is treated as a comment.
    """
    belongs_to_article = (
        path.part in ("article", "main", "section")
        or (path.names | path.parent.names) & ARTICLE_NAMES
    )
    allowed = _HEADER_NAMES if belongs_to_article else set()
    is_marked = path.tag in BOILERPLATE_TAGS - allowed or bool(
        path.names & BOILERPLATE_NAMES - allowed
    )
    return is_marked or path.tag == "form" or path.tag == path.part == "article"


def _looks_like_comments(path: TagPath, stats: ContentStats) -> bool:
    """Return whether a path has several elements that each contain prose and a byline.

    Labels are common in lists, so only links count as bylines there.
    """
    n_bylines = (
        stats.n_links
        if path.tag == "li"
        else stats.n_links + stats.n_labels if path.tag in CONTAINER_TAGS else 0
    )
    return not stats.n_headings and 2 <= path.n_elements <= min(
        n_bylines, stats.n_prose
    )


def _is_boilerplate_container(
    path: TagPath, stats: ContentStats, in_article: bool, prose_indices: Sequence[int]
) -> bool:
    """Return whether a container holds only a comment thread, a menu, a notice, or the title of one of these."""
    if (
        path.tag not in CONTAINER_TAGS
        or path.tag == "article"
        or stats.headed
        or stats.n_terse
        or stats.first > stats.last
    ):
        return False
    if stats.n_prose and stats.n_replies == stats.n_prose:
        # Entries with no heading directly after the lead paragraph are more likely an interview than comments.
        min_preceding = 1 if stats.n_headings else 2
        return (
            len(prose_indices) >= min_preceding
            and prose_indices[min_preceding - 1] < stats.first
        )
    is_menu = stats.n_links >= max(
        _MIN_MENU_LINKS, 2 * stats.n_prose + stats.n_labels
    ) and not (in_article and stats.n_prose)
    is_title = (
        stats.holds_box and not stats.n_prose and stats.n_headings + stats.n_labels <= 2
    )
    return stats.plain <= _MAX_NOTE_CHARS and (is_menu or is_title or stats.n_signs > 0)
