"""Wrapper induction: infer union-free regular expressions that describe a host's pages.

A wrapper is built from one page and aligned with each of the others (Crescenzi, Mecca and Merialdo,
"RoadRunner", 2001). A text mismatch turns a constant into a data field. On a tag mismatch, the
unmatched node becomes a repeated group if it resembles its neighbour, or an optional group if not.
All traversals are iterative, so page depth is not bounded by the recursion limit.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

from emberline.llm.kernels.markup import (
    CLOSE,
    ITEM_TAGS,
    LINK,
    OPEN,
    PROSE_TAGS,
    TEXT,
    tokens,
)

# An optional group on fewer than 1 / RARITY_FACTOR of the pages is not part of the template.
RARITY_FACTOR = 32

# How a node occurs among its siblings: once, once but inside a repeated group, or several times.
ONCE, IN_GROUP, REPEATED = range(3)

_VARIES = -1
# Alignment band: search this many same-label siblings on either side of a node's relative position.
_REACH = 12
_RUN_LABELS = PROSE_TAGS | {TEXT, LINK}


class Node:
    """An element or text node with its occurrence statistics.

    ``pages`` counts the pages containing the node, which is optional if its parent's count is
    higher. For text, ``chars`` is the total length across those pages, and the node is constant if
    its ``checksum`` is the same on each. In a single-page expression, ``blocks`` holds the node's
    (position, text) pairs.
    """

    __slots__ = (
        "label",
        "tag",
        "occurs",
        "pages",
        "chars",
        "checksum",
        "children",
        "blocks",
    )

    def __init__(self, label, occurs=ONCE, pages=1, chars=0, checksum=0) -> None:
        self.label = label
        self.tag = label.partition(".")[0]
        self.occurs = occurs
        self.pages = pages
        self.chars = chars
        self.checksum = checksum
        self.children: list[Node] = []
        self.blocks: list[tuple[int, str]] = []

    def to_rows(self) -> list[list]:
        """Serialize the tree breadth-first to JSON-compatible rows that include child counts."""
        return [
            [
                node.label,
                node.occurs,
                node.pages,
                node.chars,
                node.checksum,
                len(node.children),
            ]
            for node in self.walk()
        ]

    @classmethod
    def from_rows(cls, rows: list[list]) -> Node:
        nodes = [cls(*row[:-1]) for row in rows]
        offset = 1
        for node, row in zip(nodes, rows):
            node.children, offset = nodes[offset : offset + row[-1]], offset + row[-1]
        return nodes[0]

    def shape(self) -> str:
        """Return a string signature of the tree's labels and nesting."""
        return " ".join([f"{node.label} {len(node.children)}" for node in self.walk()])

    def inner_labels(self) -> frozenset[str]:
        return frozenset(
            descendant.label for child in self.children for descendant in child.walk()
        )

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
            yield node

    def is_constant(self) -> bool:
        """Return whether this subtree has text, all of it seen on multiple pages and unchanged."""
        text_nodes = [node for node in self.walk() if node.chars]
        return bool(text_nodes) and all(
            node.pages > 1 and node.checksum != _VARIES for node in text_nodes
        )

    def expression(self) -> str:
        """Return the regular expression for this node's contents."""
        contents: dict[Node, str] = {}
        for node in reversed(list(self.walk())):
            contents[node] = _format_children(node, contents)
        return contents[self]


def page_expression(html: str) -> Node:
    """Parse one page into an expression tree, collapsing similar siblings into repeated groups."""
    stack = [Node("page")]
    for position, (token_type, value) in enumerate(tokens(html)):
        if token_type == CLOSE:
            _merge_repeated_children(stack.pop())
            continue
        node = Node(value if token_type == OPEN else token_type)
        stack[-1].children.append(node)
        if token_type == OPEN:
            stack.append(node)
        else:
            node.chars, node.checksum = len(value), zlib.crc32(value.encode())
            node.blocks.append((position, value))
    _merge_repeated_children(stack[0])
    return stack[0]


def generalise(target: Node, source: Node, same_pages: bool = False) -> None:
    """Generalise ``target`` in place so that it also matches ``source``.

    ``source`` comes from other pages or, with ``same_pages``, is another repetition of a group.
    """
    pending = [(target, source, same_pages)]
    while pending:
        pending += reversed(_generalise_node(*pending.pop()))


def _generalise_node(
    target: Node, source: Node, same_pages: bool
) -> list[tuple[Node, Node, bool]]:
    """Generalise one node and return the child pairs to generalise next, in order."""
    target.chars += source.chars
    if same_pages:
        target.pages, target.occurs = max(target.pages, source.pages), max(
            target.occurs, source.occurs
        )
        target.blocks += source.blocks
        varies = _VARIES in (target.checksum, source.checksum)
        target.checksum = (
            _VARIES if varies else (target.checksum + source.checksum) % 2**32
        )
    else:
        _count_pages(target, source)
    if not source.children:
        return []

    matches = align(target.children, source.children)
    pending = []
    merged = _collapse_unmatched_repeats(
        target.children, set(matches.values()), pending
    )
    cursor = 0
    for child in _collapse_unmatched_repeats(source.children, set(matches), pending):
        if child not in matches:
            merged.insert(cursor, child)
            cursor += 1
            continue
        pending.append((matches[child], child, same_pages))
        match_index = (
            cursor
            if merged[cursor : cursor + 1] == [matches[child]]
            else merged.index(matches[child])
        )
        # Siblings that appear in either order must belong to the same repeated group.
        _mark_grouped(merged[match_index:cursor])
        cursor = max(cursor, match_index + 1)
    target.children = merged
    return pending


def merge_same_shape(target: Node, source: Node) -> None:
    """Merge like ``generalise`` for two expressions of the same shape, which need no alignment."""
    for target_node, source_node in zip(target.walk(), source.walk()):
        target_node.chars += source_node.chars
        _count_pages(target_node, source_node)


def prune(wrapper: Node) -> Node:
    """Drop rare groups once they dominate a wrapper, as happens with page-specific ids.

    The result has at most ``RARITY_FACTOR`` times the nodes of an average page, whatever its size.
    """
    nodes = list(wrapper.walk())
    if len(nodes) * wrapper.pages > 2 * RARITY_FACTOR * sum(
        node.pages for node in nodes
    ):
        for node in nodes:
            node.children = [
                child
                for child in node.children
                if RARITY_FACTOR * child.pages >= wrapper.pages
            ]
    return wrapper


def align(targets: list[Node], sources: list[Node]) -> dict[Node, Node]:
    """Map each source node to its matching target node, omitting unmatched nodes."""
    if [node.label for node in targets] == [node.label for node in sources]:
        if len({node.label for node in targets}) == len(targets):
            return dict(zip(sources, targets))
    by_label: defaultdict[str, tuple[list, list]] = defaultdict(lambda: ([], []))
    for side, nodes in enumerate((targets, sources)):
        for node in nodes:
            by_label[node.label][side].append(node)
    return dict(pair for sides in by_label.values() for pair in _best_pairs(*sides))


def label_similarity(a: Node, b: Node) -> float:
    """Return the Jaccard similarity of descendant labels, or 0 if the nodes' own labels differ."""
    return (
        _jaccard_similarity(a.inner_labels(), b.inner_labels())
        if a.label == b.label
        else 0.0
    )


def _jaccard_similarity(left: frozenset[str], right: frozenset[str]) -> float:
    # A page has one main heading, so its container cannot be a repetition of a node without one.
    if "h1" in {label.partition(".")[0] for label in left ^ right}:
        return 0.0
    return len(left & right) / len(left | right) if left or right else 1.0


def _best_pairs(
    targets: list[Node], sources: list[Node]
) -> Iterator[tuple[Node, Node]]:
    """Align same-label nodes in order, maximising similarity of structure, text and length."""
    if len(targets) * len(sources) <= 1:
        yield from zip(sources, targets)
        return

    def extract_features(node: Node) -> tuple[frozenset[str], set[int], float]:
        text_nodes = [descendant for descendant in node.walk() if descendant.chars]
        avg_chars = sum(text_node.chars for text_node in text_nodes) / node.pages
        return (
            node.inner_labels(),
            {text_node.checksum for text_node in text_nodes} - {_VARIES},
            avg_chars,
        )

    # best[j] holds the top score for the first j sources and its pairs as a linked list, last first.
    best = [(0.0, None)]
    source_features = list(map(extract_features, sources))
    for i, (target, (labels, checksums, size)) in enumerate(
        zip(targets, map(extract_features, targets))
    ):
        low = max(i * len(sources) // len(targets) - _REACH, 0)
        high = min((i + 1) * len(sources) // len(targets) + _REACH, len(sources))
        best += best[-1:] * (high + 1 - len(best))
        for j, (score, path) in enumerate(best[low:high], low):
            source_labels, source_checksums, source_size = source_features[j]
            score += _jaccard_similarity(labels, source_labels) + 2 * bool(
                checksums & source_checksums
            )
            score += (min(size, source_size) + 1) / (max(size, source_size) + 1)
            candidates = (score, (sources[j], target, path)), best[j + 1], best[j]
            best[j + 1] = max(candidates, key=lambda candidate: candidate[0])
    path = best[-1][1]
    while path:
        *pair, path = path
        yield pair


def _format_children(parent: Node, contents: dict[Node, str]) -> str:
    """Format the expression for a node's children, given the ``contents`` of each."""

    def format_term(node: Node) -> str:
        term = f"<{node.label}>{contents.pop(node)}</{node.tag}>"
        if node.chars:
            term = "#constant" if node.is_constant() else node.label
        return f"({term})?" if node.pages < parent.pages else term

    def format_group(nodes: list[Node]) -> str:
        terms = [
            t if t[-1] == "?" or len(nodes) == 1 else f"({t})?"
            for t in map(format_term, nodes)
        ]
        return f"({''.join(terms)})+"

    runs = groupby(parent.children, lambda node: node.occurs != ONCE)
    return "".join(
        format_group(list(run)) if is_repeated else "".join(map(format_term, run))
        for is_repeated, run in runs
    )


def _count_pages(target: Node, source: Node) -> None:
    target.pages += source.pages
    target.occurs = max(target.occurs, source.occurs)
    if target.checksum != source.checksum:
        target.checksum = _VARIES


def _mark_grouped(nodes: list[Node]) -> None:
    for node in nodes:
        node.occurs = max(node.occurs, IN_GROUP)


def _merge_repeated_children(parent: Node) -> None:
    """Merge each child into a similar earlier sibling, marking that span as one repeated group.

    Containers with no class, id or role may just as well be distinct page regions. They are merged
    only if the parent is a plain list: an element whose containers all have the same signature.
    """
    labels = [child.label for child in parent.children]
    if len(set(labels)) == len(labels):
        return
    label_counts = Counter(labels)
    containers = [child for child in parent.children if child.tag not in _RUN_LABELS]
    inner_labels = {
        node: node.inner_labels() for node in containers if label_counts[node.label] > 1
    }
    is_list = (
        parent.tag != "page"
        and len({(node.label, inner_labels.get(node)) for node in containers}) == 1
    )
    merged = []
    index_by_signature = {}
    last_signatures = {}
    group_ends = {}
    for child in parent.children:
        signature = child.label, inner_labels.get(child)
        index = index_by_signature.get(signature)
        if (
            child in inner_labels
            and child.label == child.tag not in ITEM_TAGS
            and not is_list
        ):
            index = None
        elif index is None and (previous := last_signatures.get(child.label)):
            index = (
                index_by_signature[previous]
                if _jaccard_similarity(previous[1], signature[1]) >= 0.5
                else None
            )
        if index is None:
            index_by_signature[signature], last_signatures[child.label] = (
                len(merged),
                signature,
            )
            merged.append(child)
        else:
            generalise(merged[index], child, same_pages=True)
            merged[index].occurs, group_ends[index] = REPEATED, len(merged)
    marked_end = 0
    for start, end in sorted(group_ends.items()):
        _mark_grouped(merged[max(start, marked_end) : end])
        marked_end = max(marked_end, end)
    parent.children = merged


def _collapse_unmatched_repeats(
    nodes: list[Node], matched: set[Node], pending: list
) -> list[Node]:
    """Remove unmatched nodes that repeat a neighbour, and queue their merges in ``pending``."""
    if len(matched) == len(nodes):
        return nodes
    collapsed: list[Node] = []
    for i, node in enumerate(nodes):
        neighbours = () if node in matched else (*collapsed[-1:], *nodes[i + 1 : i + 2])
        similar_nodes = [
            other for other in neighbours if label_similarity(other, node) == 1
        ]
        if (
            similar_nodes
            and not node.is_constant()
            and not similar_nodes[0].is_constant()
        ):
            similar_nodes[0].occurs = REPEATED
            pending.append((similar_nodes[0], node, True))
        else:
            collapsed.append(node)
    return collapsed
