"""Node importance scoring and branch pruning for a site style tree (Yi, Liu and Li 2003).

A node is important if its presentation or its text varies across the site's pages. Both are measured as entropies,
normalised by the maximum entropy for the node's page count.
"""

import math
from dataclasses import dataclass, field

from queuetide.llm.page_outline import FURNITURE, MAIN, PROSE_TAGS

# Decay factor, applied once per style, for the fraction of a node's importance that comes from its content.
ATTENUATION = 0.9

# Minimum page count used to normalise entropies, so that a few duplicates aren't mistaken for a template.
MIN_PAGES = 8

# Weight bonus, in informative characters, for an element marked as the article or the main content.
ARTICLE_WEIGHT = 2000


@dataclass(frozen=True)
class PruningThresholds:
    """A branch is pruned if its peak importance is below ``noise`` times that of the main content, or if it has
    less than ``margin`` times the informative text of the sibling branch that leads to the main content.
    """

    noise: float = 0.35
    margin: float = 0.2


@dataclass(eq=False)
class StyleNode:
    """A style tree node with statistics aggregated over all pages of the site.

    ``style_repeats`` is the sum of n log n over its styles, each seen on n pages. ``text_repeats`` is the sum of log n
    over its non-link characters, where n is the number of pages with the same text block.
    """

    parent: int
    tag: str
    names: str
    role: str
    pages: int
    styles: int
    style_repeats: float
    chars: int
    plain_chars: int
    text_repeats: float
    children: list["StyleNode"] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    kept: bool = True
    size: float = 0.0
    weight: float = 0.0
    importance: float = 0.0
    peak: float = 0.0
    title: float = 0.0

    def rate(self) -> None:
        """Compute the subtree's characters per page (``size``), informative characters per page (``weight``), composite
        ``importance``, maximum importance (``peak``) and ``title`` weight. Children must be scored first.
        """
        max_entropy = math.log(max(self.pages, MIN_PAGES))
        style_entropy = (
            math.log(self.pages) - self.style_repeats / self.pages
        ) / max_entropy
        informative = (
            max(0.0, self.plain_chars - self.text_repeats / max_entropy) / self.pages
        )
        children = [child for child in self.children if child.kept]
        self.size = self.chars / self.pages + sum(child.size for child in children)
        self.weight = round(informative, 6) + sum(child.weight for child in children)
        content_score = (
            informative + sum(child.size * child.importance for child in children)
        ) / max(self.size, 1e-9)
        content_ratio = ATTENUATION**self.styles if children else 1
        self.importance = round(
            (1 - content_ratio) * style_entropy + content_ratio * content_score, 6
        )
        self.peak = max([self.importance, *(child.peak for child in children)])
        self.title = max(
            [
                self.weight if self.tag == "h1" else 0,
                *(child.title for child in children),
            ]
        )


def main_content_mask(
    nodes: list[StyleNode], thresholds: PruningThresholds
) -> list[bool]:
    """Return whether each node of a page belongs to the main content. Parents must precede their children."""
    for node in reversed(nodes[1:]):
        node.holds |= {node.tag, node.role} & {"h1", "article", MAIN}
        nodes[node.parent].holds |= node.holds
        nodes[node.parent].children.append(node)
    _drop_boilerplate(nodes)
    for node in reversed(nodes):
        node.rate()
    content_root = _descend_to_main_content(nodes, thresholds.margin)
    for node in nodes[1:]:
        # Plain paragraphs and table cells are body text, not layout branches.
        is_branch = node.names or node.tag in ("div", "section")
        is_noise = is_branch and node.peak < thresholds.noise * content_root.peak
        node.kept = node.kept and nodes[node.parent].kept and not is_noise
    return [node.kept for node in nodes]


def _drop_boilerplate(nodes: list[StyleNode]) -> None:
    """Drop boilerplate based on its markup. Ads and comments differ on every page, so entropy alone would keep them.

    Whole-page wrappers and the header containing an article's title are exempt.
    """
    in_article = [False]
    for node in nodes[1:]:
        in_article.append(
            in_article[node.parent] or node.tag == "article" or node.role == MAIN
        )
        has_title = "h1" in node.holds and (
            "article" in node.holds or node.tag == "form" or in_article[-1]
        )
        node.kept = nodes[node.parent].kept and (
            node.role != FURNITURE or has_title or MAIN in node.holds
        )


def _descend_to_main_content(nodes: list[StyleNode], margin: float) -> StyleNode:
    """Follow the highest-weight containers to the main content, pruning siblings with much lower weight."""
    candidates = [
        node
        for node in nodes
        if node.kept and (node.tag == "article" or node.role == MAIN)
    ]
    article = max(
        candidates, key=lambda node: (node.tag == "article", node.weight), default=None
    )
    article_path, node = set(), article
    while node:
        article_path.add(node)
        node.weight += ARTICLE_WEIGHT
        node = nodes[node.parent] if node.parent >= 0 else None

    current = nodes[0]
    while current is not article:
        containers = [
            child
            for child in current.children
            if child.kept and child.tag not in PROSE_TAGS
        ]
        # A branch with the page title and enough of the text is a complete article, regardless of its siblings.
        full_articles = [
            child
            for child in containers
            if 0 < 3 * child.title <= child.weight >= current.weight / 4
        ]
        best = max(
            full_articles or containers, key=lambda child: child.weight, default=None
        )
        if not full_articles and (not best or best.weight <= current.weight / 2):
            break
        is_repeatable = best.names or best.tag in ("section", "article")
        for sibling in current.children:
            matches_best = sibling is best or (
                is_repeatable and (sibling.tag, sibling.names) == (best.tag, best.names)
            )
            is_text = sibling.title or (sibling.weight and sibling.tag in PROSE_TAGS)
            if not matches_best and (not is_text or best in article_path):
                sibling.kept = (
                    sibling.kept
                    and not full_articles
                    and sibling.weight >= margin * best.weight
                )
        current = best
    return current
