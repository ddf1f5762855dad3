"""Split an HTML page into leaf blocks: the runs of text between block-level tags, in document order.

The parser tolerates unclosed tags as a browser does, and runs in time linear in the page size.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Inline elements do not break a block, void elements have no content, and skipped elements contain no page text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
# A start tag implicitly closes the elements listed for it; every block-level tag also closes <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_SKIPPED_TAG_END_RES = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", re.IGNORECASE
)
_NAME_PARTS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(
    r"""display\s*:\s*none|\shidden(?:=|\s|$)|aria-hidden=["']?true""", re.IGNORECASE
)
# These character references are outside the Unicode range and may exceed Python's digit limit for int parsing.
_LONG_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")
# Stop extending a path at this size to bound the cost of deep nesting. No text is dropped.
_MAX_PATH_SIZE = 128


class Block(NamedTuple):
    """A block's text, link density (the fraction of text inside links) and tag path.

    The path contains the ancestor tags, their class, id and role tokens prefixed with ``.``, and the
    innermost tag prefixed with ``>``.
    """

    text: str
    linked: float
    path: frozenset[str]


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks, with character references decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_RE.search(page, pos):
        parser.add_text(page[pos : markup.start()])
        pos, (closing, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _SKIPPED_TAG_END_RES:
            if not closing and not attributes.endswith("/"):
                end_match = _SKIPPED_TAG_END_RES[tag].search(page, pos)
                pos = end_match.end() if end_match else len(page)
        elif tag == "a":
            parser.in_link = not closing
        elif tag == "br":
            parser.add_text(" ")
        elif tag and tag not in _INLINE_TAGS:
            parser.end_block()
            if closing:
                parser.close(tag)
            elif tag not in _VOID_TAGS:
                parser.open(tag, attributes)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks, self.in_link = [], False
        self._open = [("", frozenset())]
        self._open_tags = Counter()
        self._texts, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if text:
            self._texts.append(
                html.unescape(_LONG_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._linked += self.in_link * len(self._texts[-1])

    def end_block(self) -> None:
        if self._texts:
            raw_text, (tag, path) = "".join(self._texts), self._open[-1]
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    Block(text, self._linked / len(raw_text), path | {f">{tag}"})
                )
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while (current_tag := self._open[-1][0]) in (
            "p",
            "head",
        ) or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(current_tag)
        path = self._open[-1][1]
        if len(path) < _MAX_PATH_SIZE:
            # Ignore page-level classes such as has-sidebar, which carry no signal about individual blocks.
            use_attributes = attributes and tag not in ("html", "body")
            path = path.union(
                [tag], _names(attributes)[:_MAX_PATH_SIZE] if use_attributes else ()
            )
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1


def _names(attributes: str) -> list[str]:
    names = [
        f".{part.lower()}"
        for value in _NAME_ATTRIBUTE_RE.findall(attributes)
        for part in _NAME_PARTS_RE.findall(value)
    ]
    return [".hidden"] * bool(_HIDDEN_RE.search(attributes)) + names
