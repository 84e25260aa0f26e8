"""Tokenize HTML into a well-nested stream of block elements and the text between them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT, LINK = "<", ">", "#text", "#link"

# HTML elements that start a new text block, grouped by role.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
    "hgroup",
    "details",
}
ITEM_TAGS = {"li", "dt", "dd", "tr", "th", "section", "article"}
_BLOCK_TAGS = (
    PROSE_TAGS
    | ITEM_TAGS
    | {
        "address",
        "aside",
        "caption",
        "center",
        "dialog",
        "div",
        "fieldset",
        "figcaption",
        "footer",
        "form",
        "header",
        "main",
        "menu",
        "nav",
        "summary",
        "table",
        "td",
    }
)
_BREAK_TAGS = {"br", "hr"}

# Open elements that each start tag closes implicitly, since their end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_AUTO_CLOSED_TAGS = HEADING_TAGS | {"p"}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style|title|textarea)(?=[\s/>]) [^<]*(?:<(?!/\1[\s>])[^<]*)*
      | (button|iframe|noscript|object|select|svg|template|video)(?=[\s>])
        [^<]*(?:<(?!/?\2[\s>])[^<]*)* (?=</\2[\s>])
      | (/?[a-z][^\s/>]*) ({_ATTRIBUTE_LIST_PATTERN}) >?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]* >?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_DISPLAY_NONE_PATTERN = re.compile(r"(?i)display\s*:\s*none")


def tokens(html: str) -> Iterator[tuple[str, str]]:
    """Yield ``(OPEN, label)``, ``(CLOSE, tag)``, ``(TEXT, text)`` and ``(LINK, text)`` tokens.

    Comments, scripts, styles and controls are skipped, inline tags are stripped, and missing end
    tags are inserted. Text has its character references decoded and its whitespace collapsed. It
    is emitted as ``LINK`` if most of it is inside anchors.
    """
    parts = _MARKUP_PATTERN.split(html)
    stack = _OpenElementStack()
    fragments = [parts[0]]
    link_chars = 0
    in_link = False
    tags = zip(parts[3::5], parts[4::5], parts[5::5])
    for name, attributes, tail_text in (*tags, ("br", "", "")):
        name = name.lower() if name else ""
        tag = name.lstrip("/")
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if text := " ".join("".join(map(_decode_entities, fragments)).split()):
                yield LINK if 3 * link_chars > 2 * len(text) else TEXT, text
            fragments, link_chars = [], 0
            if name != tag:
                in_link = False
                yield from stack.end(tag)
            elif tag in _BLOCK_TAGS:
                yield from stack.start(tag, attributes)
        elif tag == "a":
            in_link = "href" in attributes.lower()
        if tail_text:
            fragments.append(tail_text)
            link_chars += len(tail_text.strip()) if in_link else 0
    while stack.open:
        yield from stack.end(stack.open[-1])


class _OpenElementStack:
    """Stack of open elements, outermost first."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self._counts: Counter[str] = Counter()

    def start(self, tag: str, attributes: str) -> Iterator[tuple[str, str]]:
        while self.open and self.open[-1] in _IMPLIED_END_TAGS.get(
            tag, _AUTO_CLOSED_TAGS
        ):
            yield from self.end(self.open[-1])
        yield OPEN, _label(tag, attributes) if attributes else tag
        self.open.append(tag)
        self._counts[tag] += 1

    def end(self, tag: str) -> Iterator[tuple[str, str]]:
        """Close the innermost open ``tag`` element, if any, and all elements open inside it."""
        closed_tag = None
        while self._counts[tag] and closed_tag != tag:
            closed_tag = self.open.pop()
            self._counts[closed_tag] -= 1
            yield CLOSE, closed_tag


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, which are invalid code points anyway.
    return unescape(re.sub(r"&#\d{99,};?", "\ufffd", text)) if "&" in text else text


def _label(tag: str, attributes: str) -> str:
    """Join the tag, classes, id and role, as in ``div.post.wide``, stripping serial numbers."""
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        re.sub(r"\d.*" if name == "id" else r"(?<=[-_])\d{3,}\b", "", value)
        for name, value in attrs.items()
        if name in ("class", "id", "role")
    )
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden", "").lower() == "true"
    hidden = (
        ["hidden"]
        if is_hidden or _DISPLAY_NONE_PATTERN.search(attrs.get("style", ""))
        else []
    )
    return ".".join([tag, *hidden, *re.findall(r"[A-Za-z][\w-]*", names, re.ASCII)])
