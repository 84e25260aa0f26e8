"""Extract a page's article text using its host's wrapper."""

from __future__ import annotations

import re
from collections.abc import Iterator

from emberline.llm.kernels.markup import HEADING_TAGS, LINK, PROSE_TAGS, TEXT
from emberline.llm.kernels.wrappers import (
    REPEATED,
    Node,
    align,
    page_expression,
    label_similarity,
)

# Keywords in tags, classes, ids and roles that mark non-article content. The first set is
# trusted even when it excludes most of a host's text.
_NON_ARTICLE_KEYWORDS = {
    "hidden",
    "comment",
    "comments",
    "reply",
    "replies",
    "respond",
    "disqus",
}
_BOILERPLATE_KEYWORDS = _NON_ARTICLE_KEYWORDS | {
    "nav",
    "navbar",
    "navigation",
    "menu",
    "breadcrumb",
    "breadcrumbs",
    "pagination",
    "pager",
    "masthead",
    "banner",
    "topbar",
    "toolbar",
    "footer",
    "contentinfo",
    "copyright",
    "aside",
    "sidebar",
    "complementary",
    "widget",
    "related",
    "recommended",
    "tags",
    "notice",
    "cookie",
    "cookies",
    "consent",
    "gdpr",
    "alert",
    "dialog",
    "modal",
    "popup",
    "ad",
    "ads",
    "advert",
    "adverts",
    "advertisement",
    "sponsor",
    "sponsored",
    "promo",
    "form",
    "search",
    "login",
    "signup",
    "subscribe",
    "newsletter",
    "share",
    "sharing",
    "social",
}
# Modifier classes such as "has-sidebar" or "comments-open" do not describe the element's role.
_MODIFIER_PATTERN = re.compile(
    r"\.(?:[\w-]*-)?(?:has|with|no|layout|tag|category)-[\w-]*|\.comments-(?:open|closed)\b"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Weight of constant text, links, listings and headers relative to plain-text slots.
_NEGLIGIBLE_SHARE = 0.02
# A sibling above this fraction of the top sibling's weight is too large to discard.
_SUBSTANTIAL_SHARE = 0.25
# Weight multiplier for prose with a main heading, which comment sections lack.
_TITLE_FACTOR = 4
# Text in these tags is kept even if it repeats on every page, e.g. an "Ingredients" heading.
_STRUCTURAL_TAGS = HEADING_TAGS - {"h1"} | {"table", "dl"}


class _Region:
    """A page node paired with its matching wrapper node (``peer``), or with itself if unmatched.

    ``weight`` is the average amount of variable text at this node across the host's pages. Using
    the host average lets a short article outrank long comments. Boilerplate (``is_furniture``) has
    zero weight and no ``children``; ``full_weight`` and ``parts`` ignore unreliable boilerplate
    markers.
    """

    def __init__(self, node: Node, peer: Node) -> None:
        self.node, self.peer = node, peer
        words = {node.tag}
        # Skip heading labels, since a heading's id is derived from its text.
        if node.label != node.tag and node.tag not in HEADING_TAGS:
            words = set(
                map(
                    str.lower,
                    _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", node.label)),
                )
            )
        self.is_header = "header" in words
        self.is_furniture = not _BOILERPLATE_KEYWORDS.isdisjoint(
            words
        ) and not _wraps_page(node)
        has_trusted_marker = (
            node.tag in _BOILERPLATE_KEYWORDS
            or not _NON_ARTICLE_KEYWORDS.isdisjoint(words)
        )
        self.is_barred = self.is_furniture and has_trusted_marker
        self.parts: list[_Region] = []
        self.children: list[_Region] = []
        self.titles: list[_Region] = []
        self.weight = self.full_weight = 0.0
        self.is_listing = self.is_landmark = self.has_heading = self.shows_heading = (
            False
        )
        if node.chars:
            num_penalties = (node.tag == LINK) + peer.is_constant()
            self.weight = self.full_weight = (
                peer.chars / peer.pages * _NEGLIGIBLE_SHARE**num_penalties
            )

    def sum_up(self) -> None:
        """Aggregate weights, flags and titles from ``parts``, which must already be aggregated.

        A landmark is, or contains, a non-repeated ``article`` or ``main`` element. ``titles`` holds
        the ``h1`` headings, except those in a top-level header seen on only one page, which name
        the site.
        """
        tag, peer = self.node.tag, self.peer
        self.children = [] if self.is_furniture else self.parts
        self.is_listing = not self.is_barred and (_is_listing(peer) or _is_widget(peer))
        scale = _NEGLIGIBLE_SHARE if self.is_listing or self.is_header else 1
        self.weight = scale * sum([child.weight for child in self.children])
        self.full_weight = scale * sum([part.full_weight for part in self.parts])
        is_heading = tag in HEADING_TAGS and not peer.is_constant()
        self.has_heading = is_heading or any([part.has_heading for part in self.parts])
        self.shows_heading = is_heading or any(
            [child.shows_heading for child in self.children]
        )
        if self.is_furniture:
            self.is_listing = False
            return
        has_landmark = tag in ("article", "main") or any(
            [c.is_landmark for c in self.children]
        )
        self.is_landmark = has_landmark and peer.occurs != REPEATED
        self.titles = [self] if tag == "h1" else []
        for child in self.children:
            if not (child.is_header and child.peer.pages == 1 and tag == "page"):
                self.titles += child.titles

    def is_prose(self) -> bool:
        return self.node.tag in (TEXT, LINK) or self.node.tag in PROSE_TAGS

    def is_titled(self) -> bool:
        """Return whether the region has a variable main heading and other text that outweighs it."""
        title_weight = sum(title.weight for title in self.titles if title.shows_heading)
        return 0 < title_weight < self.weight / 2

    def positions(self) -> list[int]:
        return [
            position for text, _ in self.texts() for position, _ in text.node.blocks
        ]

    def texts(self) -> Iterator[tuple[_Region, bool]]:
        """Yield each text region with a flag indicating whether to keep it even if it is constant.

        Boilerplate and link lists are skipped. A header contributes only its headings and, unless
        it is the page header, its paragraphs.
        """
        allowed_header_tags = (
            HEADING_TAGS if self.node.tag == "page" else HEADING_TAGS | {"p"}
        )
        keep_tags = _STRUCTURAL_TAGS | (
            PROSE_TAGS if self.node.tag == "article" else set()
        )
        stack = [(self, False, False)]
        while stack:
            region, is_suppressed, always_keep = stack.pop()
            tag = region.node.tag
            if region.node.chars and not is_suppressed:
                yield region, always_keep
            is_suppressed = (
                is_suppressed or region.is_header
            ) and tag not in allowed_header_tags
            always_keep = always_keep or tag in keep_tags
            text_chars = sum(
                peer_child.chars
                for peer_child in region.peer.children
                if peer_child.tag == TEXT
            )
            keep_links = tag in HEADING_TAGS or always_keep and tag in ("td", "th")
            for child in region.children:
                if (
                    child.node.tag != LINK
                    or child.peer.chars < text_chars
                    or keep_links
                ):
                    stack.append((child, is_suppressed, always_keep))


def main_text(html: str, wrapper: Node | None) -> str:
    """Return the article text, one block per line. If ``wrapper`` is None, use the page itself."""
    page = page_expression(html)
    regions = _find_article_regions(_build_region_tree(page, wrapper or page))
    texts = dict(pair for region in regions for pair in region.texts())

    min_pages = max((text.peer.pages for text in texts), default=0) / 2
    template = {
        text
        for text in texts
        if text.peer.pages >= min_pages and text.peer.is_constant()
    }
    # A mostly constant article indicates duplicate pages rather than template text, so keep it all.
    if 2 * sum(text.peer.chars for text in template) < sum(
        text.peer.chars for text in texts
    ):
        texts = [
            text
            for text, always_keep in texts.items()
            if always_keep or text not in template
        ]
    return "\n".join(
        block for _, block in sorted(b for text in texts for b in text.node.blocks)
    )


def _build_region_tree(page: Node, wrapper: Node) -> _Region:
    regions = [_Region(page, wrapper)]
    for region in regions:
        node, peer = region.node, region.peer
        if node.children and not region.is_barred:
            alignment = align(peer.children, node.children) if peer is not node else {}
            region.parts = [
                _Region(child, alignment.get(child, child)) for child in node.children
            ]
            regions += [part for part in region.parts if not part.node.chars]
    for region in reversed(regions):
        region.sum_up()
    for region in reversed(_find_main_slot_path(regions[0])):
        region.is_furniture = False
        region.sum_up()
    return regions[0]


def _find_main_slot_path(page: _Region) -> list[_Region]:
    """Return the path to the highest-weight slots, stopping at a non-boilerplate article candidate.

    This keeps a class such as "widget" from excluding the only variable text that has a variable
    heading.
    """
    path = [page]
    while path[-1].parts and not path[-1].is_titled():
        heaviest = max(path[-1].parts, key=lambda part: part.full_weight)
        candidate_weights = (
            part.weight
            for part in path[-1].parts
            if part.shows_heading or part.is_landmark
        )
        if (
            not heaviest.has_heading
            or max(candidate_weights, default=0)
            > _NEGLIGIBLE_SHARE * heaviest.full_weight
        ):
            break
        path.append(heaviest)
    return path


def _find_article_regions(page: _Region) -> list[_Region]:
    """Descend to the innermost container of the article and return it with its title and lead."""
    region, lead, titles = page, [], page.titles
    while region.node.tag != "article":
        containers = [
            c for c in region.children if not c.is_prose() and not c.is_furniture
        ]
        if not containers:
            break
        landmarks = [container for container in containers if container.is_landmark]
        best = max(
            landmarks or containers,
            key=lambda c: c.weight * (_TITLE_FACTOR if c.is_titled() else 1),
        )
        core = [best] if landmarks else _select_core_regions(region, containers, best)
        lead = _find_lead_regions(region, best) or lead
        if core != [best]:
            region.parts = _expand_core_span(region.children, core)
            region.sum_up()
            break
        region = best
    if region.node.tag == "article" or region.titles:
        return [region]
    start = min(region.positions(), default=0)
    preceding_titles = [
        title for title in titles if any(pos < start for pos in title.positions())
    ]
    return [*_filter_variable_headings(preceding_titles, region)[-1:], *lead, region]


def _select_core_regions(
    parent: _Region, containers: list[_Region], best: _Region
) -> list[_Region]:
    """Select the children holding the article: ``best`` alone, or several containers plus prose."""
    prose = [c for c in parent.children if c.is_prose()]
    min_weight = _SUBSTANTIAL_SHARE * best.weight
    prose_weight = sum(block.weight for block in prose if block.node.tag != "h1")
    non_listings = [
        r
        for r in containers
        if not r.is_listing and not any(c.is_listing for c in r.children)
    ]
    if prose_weight > min_weight and not best.is_titled():
        is_article = parent.node.tag != "page" and any(
            b.node.tag in HEADING_TAGS for b in prose
        )
        return prose + [
            container
            for container in non_listings
            if container.weight > prose_weight
            or container.node.tag in ("section", "table")
            or is_article
            and any(child.node.tag in PROSE_TAGS for child in container.children)
        ]
    similar = [
        container
        for container in non_listings
        if container.node.tag == best.node.tag == "section"
        or container is not best
        and container.weight > min_weight
        and label_similarity(container.node, best.node) == 1
    ]
    is_unique = set(similar) <= {best} and best.peer.occurs != REPEATED
    return [best] if is_unique else [best, *similar, *prose]


def _find_lead_regions(parent: _Region, body: _Region) -> list[_Region]:
    """Return the prose siblings of ``body``, starting at the first heading before it, if any."""
    preceding = parent.children[: parent.children.index(body)]
    for heading in _filter_variable_headings(
        [child for child in preceding if child.node.tag in HEADING_TAGS], body
    ):
        return [
            child
            for child in parent.children[preceding.index(heading) :]
            if child.is_prose()
        ]
    return []


def _filter_variable_headings(headings: list[_Region], body: _Region) -> list[_Region]:
    """Drop constant headings as site boilerplate, unless ``body`` is also constant."""
    return [
        heading
        for heading in headings
        if not heading.peer.is_constant() or body.peer.is_constant()
    ]


def _expand_core_span(siblings: list[_Region], core: list[_Region]) -> list[_Region]:
    """Return the ``core`` regions plus any siblings with text between their first and last block."""
    core_positions = [position for region in core for position in region.positions()]
    first = min(core_positions, default=0)
    last = max(core_positions, default=0)
    core_set = set(core)
    return [
        s
        for s in siblings
        if s in core_set or any(first < pos < last for pos in s.positions())
    ]


def _wraps_page(node: Node) -> bool:
    """Return whether ``node`` wraps the page's main content.

    Some sites put the whole page in a form, or in a container named after one of its parts.
    """
    if node.tag in _BOILERPLATE_KEYWORDS and node.tag != "form":
        return False
    tags = {descendant.tag for descendant in node.walk()}
    return (
        "main" in tags or "h1" in tags and not tags.isdisjoint(("article", "form", "p"))
    )


def _is_listing(node: Node) -> bool:
    """Return whether ``node`` is a repeated multi-field record, such as a comment or teaser."""
    if node.occurs != REPEATED or node.tag not in ("div", "li", "article"):
        return False
    text_parents = (n for n in node.walk() if any(child.chars for child in n.children))
    num_fields = sum(n is node or n.tag in ("div", "p", "footer") for n in text_parents)
    return (
        num_fields > 1
        or node.tag == "article"
        and any(n.tag == LINK for n in node.walk())
    )


def _is_widget(node: Node) -> bool:
    """Return whether ``node`` is a div with a constant subheading followed by repeated divs."""
    if node.tag != "div" or len(node.children) != 2:
        return False
    heading, item = node.children
    is_list = item.tag == "div" and item.occurs == REPEATED
    return is_list and heading.tag in HEADING_TAGS - {"h1"} and heading.is_constant()
