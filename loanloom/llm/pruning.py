"""Score the DOM subtrees of a page layout for boilerplate removal, using importances from the host's style tree.

The main node is the one with the most important text. The path from the root to it (the main path) is always kept. The
article root (`story`) is the article element on that path, or the main node if there is none. Every other subtree gets
a composite importance: a blend of its presentation importance and the content importance of all its text, relative to
the main text, multiplied by a weight derived from its markup (`credit`).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from loanloom.llm.dom import ARTICLE_TAGS, UNTITLED_RANK
from loanloom.llm.markup import BOILERPLATE_WEIGHT

LOW_IMPORTANCE = 0.5

# A block is template text if its self-information is under 0.25 bits, i.e. it is on more than this fraction of pages.
TEMPLATE_SHARE = 2**-0.25

# Weight of a subtree's content importance when blended with its presentation importance.
ATTENUATION = 0.9

# Markup weight for a list of links or records.
LIST_WEIGHT = 0.3

# Weight of repeated text relative to unique text, so that a duplicated article is still selected as the main text.
REPEATED_BLOCK_WEIGHT = 0.02


@dataclass(eq=False, repr=False)
class Node:
    """A container element in the page layout, with its style tree statistics. Lengths are in characters per page."""

    parent: "Node | None"
    tag: str
    credit: float
    title: int
    mould: int
    pages: int
    length: float
    links: float
    records: float
    presentation: float
    content: float
    repeated: Sequence[dict]

    def __post_init__(self):
        parent = self.parent
        if self.content < REPEATED_BLOCK_WEIGHT and self.credit > BOILERPLATE_WEIGHT:
            self.title = UNTITLED_RANK
        # A node's region is its nearest suspected boilerplate ancestor (including itself), or else the root.
        self.region = (
            parent.region if parent and self.credit > BOILERPLATE_WEIGHT else self
        )
        self.path_credit = self.credit * (parent.path_credit if parent else 1)
        self.marked_by = {*(parent.marked_by if parent else ()), self.tag}.intersection(
            ARTICLE_TAGS
        )
        self.all_length, self.all_links, self.all_content = (
            self.length,
            self.links,
            self.length * self.content,
        )
        self.best_title = self.title

    @property
    def composite(self) -> float:
        """The subtree's composite importance, based on entropy only."""
        return (
            1 - ATTENUATION
        ) * self.presentation + ATTENUATION * self.all_content / (self.all_length or 1)

    @property
    def listing(self) -> float:
        """How strongly the subtree resembles a link list or an item in a list of records, from 0 to 1."""
        return max(min(self.all_links / (self.all_length or 1), 1), self.records)

    def add_to_parent(self) -> None:
        """Roll this subtree's totals up into its parent."""
        self.parent.all_length += self.all_length
        self.parent.all_links += self.all_links
        self.parent.all_content += self.all_content
        if self.region is self.parent.region:
            self.parent.best_title = min(self.parent.best_title, self.best_title)


class NodeScore(NamedTuple):
    """The `importance` of a node's own blocks, their entropy-only importance, and its `template` block hashes."""

    importance: float
    by_entropy: float
    template: list[int]


def _find_main_node(nodes: Sequence[Node]) -> Node:
    """Return the node with the most important text.

    A suspected boilerplate region is eligible only if it contains the page title and no article outside such regions
    has text.
    """
    root = nodes[0]
    has_article = any(
        node.length and node.region is root and "article" in node.marked_by
        for node in nodes
    )

    def score_candidate(node: Node) -> float:
        region = node.region
        has_title = region.tag != "header" and region.best_title <= min(
            root.best_title, UNTITLED_RANK - 1
        )
        weight = node.path_credit * (1 if node.marked_by else BOILERPLATE_WEIGHT)
        is_eligible = region is root or (has_title and not has_article)
        return (
            is_eligible
            * weight
            * node.length
            * max(node.content, REPEATED_BLOCK_WEIGHT)
        )

    return max(nodes, key=score_candidate)


class _MainPath:
    """The path from the root to the main node, used as the baseline for scoring other subtrees."""

    def __init__(self, main_node: Node):
        path = [main_node]
        while path[-1].parent:
            path.append(path[-1].parent)
        self.main, self.nodes = main_node, set(path)
        self.story = next(
            (node for node in reversed(path) if node.marked_by), main_node
        )
        # Avoid penalizing lists when the main text is itself a list, as in a directory or a forum.
        self.usual_listing = max(
            main_node.links / (main_node.length or 1), main_node.records
        )

    def credit(self, node: Node, in_article: bool) -> float:
        """Return the markup weight of a node that is not on the main path."""
        has_page_title = node.best_title < UNTITLED_RANK == self.story.best_title
        weight = (
            1
            if node.tag == "header"
            and node.credit
            and node.parent.parent
            and has_page_title
            else node.credit
        )
        if weight < 1 or not in_article:
            weight *= (
                1 - (1 - LIST_WEIGHT) * max(node.listing - self.usual_listing, 0) ** 2
            )
        if (
            node.parent in self.nodes
            and not in_article
            and (node.tag, node.parent) != ("article", self.story.parent)
        ):
            weight *= self.credit_outside(node.best_title)
        return weight

    def credit_outside(self, title_rank: int) -> float:
        """Return the weight of content outside the article.

        If the page marks up its article, such content is down-weighted unless it has a better-ranked title.
        """
        return (
            BOILERPLATE_WEIGHT
            if self.story.marked_by and title_rank >= self.story.best_title
            else 1
        )

    def relative(self, node: Node) -> float:
        """Return a subtree's composite importance relative to the main text, capped at 1.

        The score is normalized because near-duplicate pages lower the entropy of all their text equally.
        """
        return (
            node.composite / self.main.content
            if node.composite < self.main.content
            else 1
        )

    def template(self, node: Node, is_prose: bool) -> list[int]:
        """Return the hashes of the node's template blocks.

        A block in the article must appear on nearly all of the article's pages. A block in the main node or in a
        marked-up article must also appear on several pages.
        """
        is_protected = node is self.main or bool(is_prose and node.marked_by)
        if is_protected and self.main.content < (
            LOW_IMPORTANCE if node.marked_by else REPEATED_BLOCK_WEIGHT
        ):
            return []
        # Add a pseudocount of one page without the block, so that a line a few articles happen to share is kept.
        page_count = max(node.pages, self.story.pages * is_prose) + is_protected
        return [
            block["block"]
            for block in node.repeated
            if block["pages"] > TEMPLATE_SHARE * page_count
        ]


def score_nodes(node_records: Sequence[dict]) -> list[NodeScore]:
    """Score each node. Records hold the fields of `Node`, ordered parents first, with `parent` given as an index."""
    nodes = []
    for fields in node_records:
        nodes.append(
            Node(**fields | {"parent": nodes[fields["parent"]] if nodes else None})
        )
    for node in reversed(nodes[1:]):
        node.add_to_parent()
    main_path = _MainPath(_find_main_node(nodes))
    scores = []
    article_nodes = set()
    prose_nodes = set()
    subtree_scores = {}
    for node in nodes:
        if node.parent in article_nodes or (node is main_path.story and node.parent):
            article_nodes.add(node)
        # In the article and in main node siblings with the same structure, entropy alone can remove individual blocks
        # but never a whole subtree.
        if (
            node in article_nodes
            or node.parent in prose_nodes
            or (node.parent and _is_matching_sibling(node, main_path.main))
        ):
            prose_nodes.add(node)
        if node in main_path.nodes:
            subtree_scores[node] = 1.0, 1.0
            own_scores = (
                1.0 if node in article_nodes else main_path.credit_outside(node.title)
            ), 1.0
        else:
            weight = main_path.credit(node, node in article_nodes)
            relative_importance = main_path.relative(node)
            entropy_importance = 1.0 if node in prose_nodes else relative_importance
            importance = (
                weight * relative_importance if weight < 1 else entropy_importance
            )
            own_scores = subtree_scores[node] = tuple(
                map(min, (importance, entropy_importance), subtree_scores[node.parent])
            )
        scores.append(
            NodeScore(
                *map(float, own_scores), main_path.template(node, node in prose_nodes)
            )
        )
    return scores


def _is_matching_sibling(node: Node, other: Node) -> bool:
    return node.parent is other.parent and node.mould == other.mould
