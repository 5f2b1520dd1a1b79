"""Parse possibly malformed HTML into a balanced stream of block tags and text."""

import html
import re
import zlib
from collections import Counter
from itertools import groupby
from typing import NamedTuple

from sensorlake.llm.wrappers import TEXT, Node, make_parent_node, make_prose_group

PAGE = "page"
# Text content elements, as opposed to layout elements.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote figure figcaption address".split()
)
# Elements that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form button select label dialog noscript template svg".split()
)
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header hidden masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe""".split()
)

# Tags that neither start nor end a block. The contents of <head> are skipped separately.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp
    small span strike strong sub sup time tt u var html head body""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_MAX_DEPTH = 48

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        |[!?][^>]*+>?
        |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" and "tag-cookies" describe an element's context or topic, not its role.
_QUALIFIER = re.compile(r"""(?<![^\s"'])(?:has|no|with|without|tag|category)[-_]\S*""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A short numeric suffix distinguishes "col2" from "col3", whereas "post-17" and "post4711" are page-specific.
_CLASS_NUMBER = re.compile(r"(?<=[A-Za-z])[0-9]{1,2}(?![0-9])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numeric references too long to be a code point, which ``html.unescape`` may fail to convert.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def is_boilerplate(label: str) -> bool:
    tag, *words = label.split(".")
    return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)


def parse_page(source: str, keep_blocks: bool = True) -> tuple[Node, list[str]]:
    """Parse a page into a wrapper expression and its decoded, whitespace-normalized text blocks."""
    builder = _PageBuilder()
    position = 0
    for token in _TOKEN.finditer(source):
        if token.start() > position:
            builder.write(source[position : token.start()])
        position = token.end()
        _, closing, tag, attributes = token.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.write(source[position:])
    return (
        _assign_slot_literals(builder.finish(), builder.texts, keep_blocks),
        builder.texts,
    )


def layout_of(source: str) -> str:
    """Return a page's distinct block labels, sorted and space-separated. Cheaper than a full parse."""
    labels = set()
    for _, closing, tag, attributes in set(_TOKEN.findall(source)):
        tag = tag.lower()
        if tag and not closing and tag not in _VOID_TAGS and tag not in _BREAK_TAGS:
            label = _label(tag, attributes) if attributes else tag
            if tag not in _INLINE_TAGS or is_boilerplate(label):
                labels.add(label)
    return " ".join(sorted(labels))


def _assign_slot_literals(node: Node, texts: list[str], keep_blocks: bool) -> Node:
    """Set each slot's literal to a checksum of all its blocks, so multi-paragraph notices can count as static."""
    if node.label != TEXT:
        return node._replace(
            children=tuple(
                [
                    _assign_slot_literals(child, texts, keep_blocks)
                    for child in node.children
                ]
            )
        )
    checksums = tuple([zlib.crc32(texts[block].encode()) for block in node.blocks])
    literal = zlib.crc32(repr(checksums).encode())
    blocks = node.blocks if keep_blocks else ()
    return node._replace(
        seen=1,
        literal=literal,
        opening=checksums[0],
        closing=checksums[-1],
        blocks=blocks,
    )


def _label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the words in its class, id and role, omitting page-specific numbers."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # The id of a heading or link is derived from its text and does not indicate its role.
        if (
            name in ("class", "role")
            or name == "id"
            and tag not in PROSE_TAGS
            and tag not in _INLINE_TAGS
        ):
            names = _QUALIFIER.sub("", value)
            words.update(
                map(str.lower, _WORD.findall(names)),
                _CLASS_NUMBER.findall(names) if name == "class" else (),
            )
        elif name == "hidden" or name == "style" and _INVISIBLE.search(value):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])


class _OpenElement(NamedTuple):
    """An element that is not closed yet. A flattened element has no label and shares its parent's children."""

    tag: str
    label: str | None
    children: list[Node]


class _PageBuilder:
    """Builds a page's wrapper expression. Like a browser, it infers missing end tags and flattens deep nesting."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self._open = [_OpenElement("", PAGE, [])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def write(self, raw: str) -> None:
        text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._pieces.append(" ")
            return
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        self._in_link |= tag == "a"
        label = _label(tag, attributes) if attributes else tag
        if tag in _INLINE_TAGS and not (
            label != tag and is_boilerplate(label) or self._open_tags[tag]
        ):
            return
        self._end_block()
        if tag not in _INLINE_TAGS:
            while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        siblings = self._open[-1].children
        should_flatten = len(self._open) > _MAX_DEPTH and (
            not is_boilerplate(label) or self._deep_in_furniture()
        )
        self._open.append(
            _OpenElement(tag, None, siblings)
            if should_flatten
            else _OpenElement(tag, label, [])
        )
        self._open_tags[tag] += 1
        if attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            self._close()

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_block()

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return _build_element(PAGE, self._open[0].children)

    def _deep_in_furniture(self) -> bool:
        """Return whether a boilerplate element is open beyond the depth limit, where only the outermost is kept."""
        return self._open[-1].children is not self._open[_MAX_DEPTH].children

    def _close(self) -> str:
        tag, label, children = self._open.pop()
        self._open_tags[tag] -= 1
        if label and children:
            self._open[-1].children.append(_build_element(label, children))
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            node = Node(
                TEXT,
                chars=len(text),
                link_chars=min(self._link_chars, len(text)),
                blocks=(len(self.texts),),
            )
            self._open[-1].children.append(node)
            self.texts.append(text)
        self._pieces, self._link_chars = [], 0


def _build_element(label: str, children: list[Node]) -> Node:
    """Build an element, collapsing each run of paragraphs, headings and lists of any length into one group."""
    if len(children) == 1 and children[0].label == TEXT:
        return make_parent_node(label, children)
    grouped: list[Node] = []
    for is_prose, run in groupby(
        children, lambda child: child.label == TEXT or child.tag in PROSE_TAGS
    ):
        grouped += [make_prose_group(run)] if is_prose else run
    return make_parent_node(label, grouped)
