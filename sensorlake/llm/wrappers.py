"""Wrapper induction: infers union-free regular expressions over web page tokens by alignment.

Each page starts as an expression that matches only itself. Aligning two expressions produces one that
matches everything either did (based on Crescenzi, Mecca and Merialdo, 2001). Text mismatches become
slots. On tag mismatches, a pattern that occurs twice in a row becomes a repeated group, and anything
still unmatched becomes optional. Start and end tags are balanced, so expressions are stored as trees.
"""

import json
from collections.abc import Callable, Hashable, Iterable, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

TEXT = "#text"
# A group that matches its members in order, one or more times.
REPEATED = "#repeated"
# Running text: a repeated group whose members are all optional, so they can appear in any order.
PROSE = "#prose"

_MAX_PERIOD = 4


class Node(NamedTuple):
    """An element, text or group node, with statistics from the aligned pages.

    Attributes:
        label: ``tag.name.name`` for an element and its classes, or one of the constants above.
        seen: Number of times the node was matched.
        size: Number of nodes in the subtree.
        literal: Checksum of the text if it was identical in every match, or None for a slot.
        chars: Total character count of the matched texts, of which ``link_chars`` were inside links.
        opening, closing: Like ``literal``, for each page's first and last text at this node.
        blocks: Indices of the text blocks matched here in the page being extracted.
    """

    label: str
    children: tuple["Node", ...] = ()
    optional: bool = False
    seen: int = 1
    size: int = 1
    literal: int | None = None
    chars: int = 0
    link_chars: int = 0
    opening: int | None = None
    closing: int | None = None
    blocks: tuple[int, ...] = ()

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.label == TEXT:
            rendered = "#slot" if self.literal is None else "#fixed"
        elif self.label in (REPEATED, PROSE):
            rendered = f"({inner})+"
        else:
            rendered = f"<{self.label}>{inner}</{self.tag}>"
        return f"({rendered})?" if self.optional else rendered


def make_parent_node(
    label: str, children: Sequence[Node], optional: bool = False, match_count: int = 1
) -> Node:
    return Node(
        label,
        tuple(children),
        optional,
        match_count,
        1 + sum([child.size for child in children]),
    )


def make_prose_group(members: Iterable[Node]) -> Node:
    """Build a group that matches ``members`` and similar nodes in any order."""
    return make_parent_node(PROSE, _merge_by_label(members))


def align(one: Node, other: Node) -> Node:
    """Merge two expressions with the same label into one that generalises both."""
    optional = one.optional or other.optional
    match_count = one.seen + other.seen
    if one.label == TEXT:
        literal = one.literal if one.literal == other.literal else None
        boundary_checksums = (
            one.opening if one.opening == other.opening else None,
            one.closing if one.closing == other.closing else None,
        )
        chars = one.chars + other.chars
        link_chars = one.link_chars + other.link_chars
        return Node(
            TEXT,
            (),
            optional,
            match_count,
            1,
            literal,
            chars,
            link_chars,
            *boundary_checksums,
            one.blocks + other.blocks,
        )
    if one.label == PROSE:
        children = _merge_by_label(one.children + other.children)
    elif list(map(_node_key, one.children)) == list(map(_node_key, other.children)):
        children = list(map(align, one.children, other.children))
    else:
        patterns = _find_repeat_patterns(one.children) | _find_repeat_patterns(
            other.children
        )
        children = _align_sequences(
            _group_repeats(one.children, patterns),
            _group_repeats(other.children, patterns),
            [looks, _node_key],
        )
    return make_parent_node(one.label, children, optional, match_count)


def generalise(nodes: Iterable[Node]) -> Node:
    """Align one or more expressions with a streaming tree reduction, so large results are rarely traversed."""
    stack: list[Node] = []
    for count, node in enumerate(nodes, 1):
        while count % 2 == 0:
            node, count = align(stack.pop(), node), count // 2
        stack.append(node)
    return _align_all(stack)


class WrapperPruner:
    """Prunes an expression to the parts a page with the given labels can match, without traversing the rest."""

    def __init__(self, node: Node):
        self._node = node
        self._children = list(map(WrapperPruner, node.children))
        self._places: dict[str, list[int]] = {}
        for index, child in enumerate(self._children):
            for label in (
                child._places if child._node.label == REPEATED else [child._node.label]
            ):
                self._places.setdefault(label, []).append(index)

    def within(self, labels: set[str]) -> Node:
        node = self._node
        if node.label == TEXT:
            return node
        selected_labels = (TEXT, PROSE, *(self._places.keys() & labels))
        indices = sorted(
            {
                index
                for label in selected_labels
                for index in self._places.get(label, ())
            }
        )
        pruned_children = (self._children[index].within(labels) for index in indices)
        non_empty_children = [
            child for child in pruned_children if child.children or child.label == TEXT
        ]
        return make_parent_node(
            node.label, non_empty_children, node.optional, node.seen
        )


def to_json(wrapper: Node) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Node:
    def build_node(fields: list) -> Node:
        return Node(fields[0], tuple(map(build_node, fields[1])), *fields[2:-1])

    return build_node(json.loads(text))


def _align_all(nodes: Sequence[Node]) -> Node:
    mid = len(nodes) // 2
    return align(_align_all(nodes[:mid]), _align_all(nodes[mid:])) if mid else nodes[0]


def _merge_by_label(members: Iterable[Node]) -> list[Node]:
    nodes_by_label: dict[str, list[Node]] = {}
    for member in members:
        nodes_by_label.setdefault(member.label, []).append(member)
    return [
        _make_optional(_align_all(nodes)) for _, nodes in sorted(nodes_by_label.items())
    ]


def _make_optional(node: Node) -> Node:
    return node if node.optional else node._replace(optional=True)


def _node_key(node: Node) -> Hashable:
    return (
        tuple(map(_node_key, node.children)) if node.label == REPEATED else node.label
    )


def looks(node: Node) -> Hashable:
    """Return a node's signature for matching: its label, plus its child labels for elements without classes."""
    if node.label == REPEATED:
        return tuple(map(looks, node.children))
    if "." in node.label or node.label == PROSE:
        return node.label
    flat_children = (
        member
        for child in node.children
        for member in (child.children if child.label == REPEATED else [child])
    )
    return node.label, frozenset(member.label for member in flat_children)


def _find_repeat_patterns(nodes: Sequence[Node]) -> set[tuple]:
    """Return the signatures of existing repeated groups and of consecutively repeating patterns in ``nodes``."""
    signatures = tuple(map(looks, nodes))
    patterns = {
        signature
        for node, signature in zip(nodes, signatures)
        if node.label == REPEATED
    }
    start = 0
    while start < len(signatures):
        for length in range(1, _MAX_PERIOD + 1):
            pattern = signatures[start : start + length]
            if pattern == signatures[start + length : start + 2 * length]:
                patterns.add(pattern)
                start += length - 1
                break
        start += 1
    return patterns


def _group_repeats(nodes: Sequence[Node], patterns: set[tuple]) -> list[Node]:
    """Collapse each run of one of ``patterns``, even a single occurrence, into a repeated group."""
    signatures, result, start = tuple(map(looks, nodes)), [], 0
    while start < len(nodes):
        lengths = range(1, min(_MAX_PERIOD, len(nodes) - start) + 1)
        length = next(
            (n for n in lengths if signatures[start : start + n] in patterns), 0
        )
        end = start + max(length, 1)
        while (
            length
            and signatures[end : end + length] == signatures[start : start + length]
        ):
            end += length
        members = [
            _align_all(nodes[start + offset : end : length]) for offset in range(length)
        ]
        optional = all(member.optional for member in members)
        result.append(
            make_parent_node(REPEATED, members, optional) if members else nodes[start]
        )
        start = end
    return result


def _align_sequences(
    one: Sequence[Node], other: Sequence[Node], key_funcs: list[Callable]
) -> list[Node]:
    """Align nodes by the first key function and the gaps by the next. Unmatched nodes become optional."""
    if not (one and other and key_funcs):
        return [_make_optional(node) for node in (*one, *other)]
    result = []
    opcodes = SequenceMatcher(
        None, list(map(key_funcs[0], one)), list(map(key_funcs[0], other))
    ).get_opcodes()
    for opcode, start, end, other_start, other_end in opcodes:
        left = one[start:end]
        right = other[other_start:other_end]
        result += (
            map(align, left, right)
            if opcode == "equal"
            else _align_sequences(left, right, key_funcs[1:])
        )
    return result
