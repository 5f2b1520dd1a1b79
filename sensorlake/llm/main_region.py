"""Select the wrapper slots that contain the article.

The wrapper records which texts are static across a host's pages, and how much text and link text
each slot typically holds. The article is the region with the most varying prose. Elements marked up
as menus, ads or comments are removed first, which also works for hosts with a single page.
"""

from collections.abc import Iterator

from sensorlake.llm.markup import BOILERPLATE_TAGS, PAGE, PROSE_TAGS, is_boilerplate
from sensorlake.llm.wrappers import PROSE, REPEATED, TEXT, Node, looks, make_parent_node

_STATIC_TEXT_MIN_PAGES = 2
# Articles can legitimately share a paragraph, so treating one as boilerplate needs more evidence.
_BOILERPLATE_MIN_PAGES = 8
_BYLINE_MAX_CHARS = 60
_STATIC_TEXT_WEIGHT = 0.05
_NESTED_WEIGHT = 0.5
_RECORDS_WEIGHT = 0.2
_MENU_LINK_DENSITY = 0.7
_SIBLING_SHARE = 0.25
# Boilerplate that often contains its own headline.
_HEADER_WORDS = {"banner", "header", "masthead"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_HEADING_TAGS = ("h1", "h2", "h3", "h4")
_TABLE_TAGS = ("table", "thead", "tbody", "tr", "th", "td")

Path = tuple[Node, ...]


def find_main_blocks(aligned: Node) -> list[int]:
    """Return the indices of the article's blocks, given a wrapper aligned with the page."""
    page = _extract_content(aligned, _count_chars(aligned))
    if page is None:
        return []
    candidates: list[tuple[tuple, Path]] = []
    _score_containers((page,), candidates)
    path = max(candidates, key=lambda candidate: candidate[0])[1]
    headlines = _find_headlines(page)
    region = _expand_to_article(path, headlines)
    has_varying_text = not all(map(_is_static_text, _iter_text_nodes(region)))
    article_blocks: set[int] = set()
    comment_blocks: set[int] = set()

    def collect_blocks(node: Node, target: set[int]) -> None:
        target.update(node.blocks)
        for child in node.children:
            if any(child is path_node for path_node in path):
                collect_blocks(child, target)
            elif not (
                _is_embedded_boilerplate(child, has_varying_text)
                or region.tag != "article"
                and _is_link_list(child)
            ):
                collect_blocks(
                    child,
                    (
                        comment_blocks
                        if target is comment_blocks or _is_comment_section(child)
                        else article_blocks
                    ),
                )

    collect_blocks(region, article_blocks)
    article_blocks = (
        article_blocks - _find_boilerplate_paragraphs(path[-1]) or article_blocks
    )
    start = min(article_blocks, default=0)
    end = max(article_blocks, default=0)
    if article_blocks.isdisjoint(headlines) and region.tag not in ("article", "main"):
        article_blocks.update(
            sorted(block for block in headlines if block < start)[-1:]
        )
    # Reader comments follow the article. Keep comment-like blocks inside it, such as interview answers.
    return sorted(
        article_blocks
        | {block for block in comment_blocks if block < end or not article_blocks}
    )


def _extract_content(
    node: Node, page_chars: int, in_article: bool = False
) -> Node | None:
    """Prune a wrapper to the non-boilerplate nodes that the page filled, keeping an article header's headline."""
    if node.label == TEXT:
        return node if node.blocks else None
    if is_boilerplate(node.label) and not _is_page_container(node, page_chars):
        label_parts = set(node.label.split("."))
        if "header" not in label_parts or not (
            in_article or label_parts & _ARTICLE_WORDS
        ):
            return None
        node = make_parent_node(PROSE, list(_find_elements(node, ("h1",))))
    in_article |= node.tag in ("article", "main")
    children = tuple(
        filter(
            None,
            (
                _extract_content(child, page_chars, in_article)
                for child in node.children
            ),
        )
    )
    return node._replace(children=children) if children else None


def _is_page_container(node: Node, page_chars: int) -> bool:
    """Return whether a form, or a container named after its sidebar, holds the article and most of the page."""
    if node.tag == "form":
        content_tags = ("main", "h1", "article")
    elif node.tag in BOILERPLATE_TAGS:
        return False
    else:
        content_tags = (
            ("main",)
            if set(node.label.split(".")[1:]) & _HEADER_WORDS
            else ("main", "h1")
        )
    return _contains_tag(node, content_tags) and 2 * _count_chars(node) > page_chars


def _score_containers(
    path: Path, candidates: list[tuple[tuple, Path]], in_records: bool = False
) -> float:
    """Score ``path[-1]`` by depth-discounted varying text, adding each container's rank and path to ``candidates``."""
    node = path[-1]
    if node.label == TEXT:
        return _count_varying_chars(node)
    in_records = in_records or _is_teaser(node) or _is_comment_section(node)
    score = sum(
        [
            _score_containers((*path, child), candidates, in_records)
            for child in node.children
        ]
    )
    if not _is_container(node):
        return score * (_RECORDS_WEIGHT if node.label == REPEATED else 1)
    tags = [path_node.tag for path_node in path]
    mean_score = score / node.seen * (_RECORDS_WEIGHT if in_records else 1)
    candidates.append(
        (
            ("main" in tags, tags.count("article") == 1 and not in_records, mean_score),
            path,
        )
    )
    return score * _NESTED_WEIGHT


def _find_headlines(page: Node) -> set[int]:
    """Return the ``h1`` block indices, excluding static headings (the site name) when other text varies."""
    has_varying_text = not all(map(_is_static_text, _iter_text_nodes(page)))
    texts = (
        text
        for heading in _find_elements(page, ("h1",))
        for text in _iter_text_nodes(heading)
    )
    return {
        block
        for text in texts
        if not (has_varying_text and _is_static_text(text))
        for block in text.blocks
    }


def _expand_to_article(path: Path, headlines: set[int]) -> Node:
    """Expand the top-scoring container to the article element, to its headline, or as far as its text continues."""
    if article := next((node for node in path if node.tag == "article"), None):
        return article
    for node in reversed(path):
        has_headline = any(
            not headlines.isdisjoint(text.blocks) for text in _iter_text_nodes(node)
        )
        if (
            node.tag == "main"
            or node.label != PAGE
            and _is_container(node)
            and has_headline
        ):
            return node
    *ancestors, container = path
    while ancestors and _continues(container, ancestors[-1]):
        container = ancestors.pop()
    return container


def _continues(node: Node, parent: Node) -> bool:
    """Return whether the text of ``node`` continues in ``parent``, as prose or in similar siblings."""
    min_chars = _SIBLING_SHARE * _count_varying_chars(node)
    prose_groups = (child for child in parent.children if child.label == PROSE)
    # An isolated top-level line, such as a copyright notice, does not make the whole page an article.
    if any(
        parent.label != PAGE
        or _contains_tag(group, ("h1",))
        or _count_varying_chars(group) >= min_chars
        for group in prose_groups
    ):
        return True
    if REPEATED in (node.label, parent.label):
        return True
    matching_siblings = [
        child
        for child in parent.children
        if child.label == node.label and child is not node
    ]
    if "." in node.label or node.tag == "section":
        return bool(matching_siblings)
    return any(
        looks(sibling) == looks(node) and _count_varying_chars(sibling) >= min_chars
        for sibling in matching_siblings
    )


def _is_embedded_boilerplate(node: Node, article_varies: bool) -> bool:
    """Return whether a node inside the article is a comment, a link-dense container or a static notice."""
    if not (_is_container(node) or "." in node.label) or node.tag in _TABLE_TAGS:
        return False
    if node.tag == "article":
        return True
    return (
        _is_link_dense(node)
        or article_varies
        and all(map(_is_static_text, _iter_text_nodes(node)))
    ) and not _contains_tag(node, ("h1",))


def _find_boilerplate_paragraphs(container: Node) -> set[int]:
    """Return the block indices of the container's first and last paragraphs, each only if identical on all pages."""
    paragraphs = (
        member
        for group in container.children
        if group.label == PROSE
        for member in group.children
    )
    texts = (
        text
        for member in paragraphs
        if member.tag == "p"
        for text in _iter_text_nodes(member)
    )
    return {
        block
        for text in texts
        if text.seen > _BOILERPLATE_MIN_PAGES and text.literal is None
        for block, literal in (
            (min(text.blocks), text.opening),
            (max(text.blocks), text.closing),
        )
        if literal is not None
    }


def _is_comment_section(node: Node) -> bool:
    """Return whether a node holds similar posts with bylines, and otherwise only headings, links and static text."""
    if not (_is_container(node) or node.label == REPEATED) or node.tag in (
        "article",
        "main",
        PAGE,
        *_TABLE_TAGS,
    ):
        return False
    posts, other_children = [], []
    for child in node.children:
        is_heading = child.label == PROSE and all(
            member.tag in _HEADING_TAGS[1:] for member in child.children
        )
        if not (
            is_heading
            or _is_link_dense(child)
            or all(map(_is_static_text, _iter_text_nodes(child)))
        ):
            (posts if _has_byline(child) else other_children).append(child)
    if not posts:
        return bool(other_children) and all(map(_is_comment_section, other_children))
    return (
        not other_children
        and (node.label == REPEATED or len(posts) > 1)
        and len(set(map(looks, posts))) == 1
    )


def _has_byline(node: Node) -> bool:
    """Return whether a container starts with short non-heading text, such as a name, followed by longer text."""
    if (
        not _is_container(node)
        or node.tag in _TABLE_TAGS
        or _contains_tag(node, (*_HEADING_TAGS, "pre"))
    ):
        return False
    byline = _first_text_node(node)
    return (
        byline.chars <= _BYLINE_MAX_CHARS * node.seen
        and 2 * byline.chars < _count_chars(node)
    )


def _is_teaser(node: Node) -> bool:
    """Return whether a node is a teaser: an article element that starts with a link and has no headline."""
    return (
        node.tag == "article"
        and not _contains_tag(node, ("h1",))
        and _is_link_dense(_first_text_node(node))
    )


def _is_link_list(node: Node) -> bool:
    return node.tag in ("ul", "ol") and _is_link_dense(node)


def _is_link_dense(node: Node) -> bool:
    return sum(
        text.link_chars for text in _iter_text_nodes(node)
    ) > _MENU_LINK_DENSITY * _count_chars(node)


def _is_container(node: Node) -> bool:
    return node.label not in (TEXT, PROSE, REPEATED) and node.tag not in PROSE_TAGS


def _is_static_text(text: Node) -> bool:
    """Return whether a text is identical across pages. The current page counts twice, as the wrapper includes it."""
    return text.literal is not None and text.seen > _STATIC_TEXT_MIN_PAGES


def _count_chars(node: Node) -> int:
    return sum(text.chars for text in _iter_text_nodes(node))


def _count_varying_chars(node: Node) -> float:
    return sum(
        (t.chars - t.link_chars) * (_STATIC_TEXT_WEIGHT if _is_static_text(t) else 1)
        for t in _iter_text_nodes(node)
    )


def _iter_text_nodes(node: Node) -> Iterator[Node]:
    if node.label == TEXT:
        yield node
    for child in node.children:
        yield from _iter_text_nodes(child)


def _first_text_node(node: Node) -> Node:
    return min(_iter_text_nodes(node), key=lambda text: min(text.blocks))


def _find_elements(node: Node, tags: tuple[str, ...]) -> Iterator[Node]:
    """Yield the outermost elements whose tag is in ``tags``."""
    if node.tag in tags:
        yield node
    else:
        for child in node.children:
            yield from _find_elements(child, tags)


def _contains_tag(node: Node, tags: tuple[str, ...]) -> bool:
    return any(_find_elements(node, tags))
