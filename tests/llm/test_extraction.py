"""Tests for main text extraction. The sites, articles and reader comments are synthetic."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.extraction import extract_main_text, infer_wrappers, main_text
from sensorlake.llm.markup import parse_page
from sensorlake.llm.queries import page_texts
from sensorlake.llm.wrappers import Node, align, from_json, to_json
from tests.llm.support import PAGES_SCHEMA, create_df, read_stored_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def build_wrapper(*sources: str) -> Node:
    return reduce(
        align, (parse_page(source, keep_blocks=False)[0] for source in sources)
    )


def unnamed_site_page(n: int) -> tuple[str, str]:
    """Return a page with no semantic markup and its article text. The boilerplate is longer than the article."""
    paragraphs = [generate_text(25, 100 * n + p) for p in range(1 + n % 4)]
    comments = "".join(
        f"<div><div>reader{c}</div><div>{generate_text(20, 7 * n + c)}</div></div>"
        for c in range(n % 5)
    )
    source = f"""<body><div><a href=/>Home</a> <a href=/{n}>{generate_text(3, n)}</a></div>
        <div class=x><p>{generate_text(100, 0)}<p>{generate_text(100, -1)}</div>{"<table><tr><td>Sale today</table>" * (n % 3 == 0)}
        <div class=y><h1>Title {n}</h1><div class=z>Please support our work</div>
        {"".join(f"<p>{paragraph}" for paragraph in paragraphs)}</div>
        <div class=w>{comments}</div><div>Page {n} of many</div>"""
    return source, " ".join([f"Title {n}", *paragraphs])


@pytest.mark.parametrize(
    ("sources", "expected"),
    [
        (
            ["<div>a</div><nav>m</nav>", "<div>b</div><nav>m</nav>"],
            "<div>#slot</div><nav>#fixed</nav>",
        ),
        (
            ["<div>a</div>", "<nav>m</nav><div>a</div>"],
            "(<nav>#fixed</nav>)?<div>#fixed</div>",
        ),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>", ""],
            "((<div>#slot</div>)+)?",
        ),
        (
            ["<th>k</th><td>1</td>", "<th>k<td>2<th>k<td>3", "<th>k<td>4"],
            "(<th>#fixed</th><td>#slot</td>)+",
        ),
    ],
    ids=["slot", "optional", "repeated", "repeated pair"],
)
def test_alignment_generalizes_mismatches_to_slots_optionals_and_repeats(
    sources, expected
):
    wrapper = build_wrapper(*sources)
    assert str(wrapper) == f"<page>{expected}</page>"
    assert from_json(to_json(wrapper)) == wrapper


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <td> <li> <section> </section> <b> <br> x y <".split()
    )
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY.map(" ".join), min_size=2, max_size=5))
def test_alignment_assigns_each_text_block_exactly_once(sources):
    def collect_blocks(node: Node) -> list[int]:
        return [
            *node.blocks,
            *(block for child in node.children for block in collect_blocks(child)),
        ]

    page, texts = parse_page(sources[0])
    assert sorted(collect_blocks(align(build_wrapper(*sources[1:]), page))) == list(
        range(len(texts))
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>un<b>broken</b> &amp;lt; &eacute;&#x41;\n\tword<br>next<p>last",
            "unbroken &lt; éA word next last",
        ),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<header>Site</header><nav>Menu</nav><div id=cookieNotice>We use cookies all the time</div>"
            "<article><h1>Head</h1><p>One<span class=ad>Buy</span><div class='ad slot-3'>Buy now</div>"
            "<ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table><form>Sign up</form>"
            "<p hidden>unseen</p><h2 id=comments>Two</h2><article>First!</article></article>"
            "<aside>More to read elsewhere</aside><section class=comments><p>Nice</section><footer>End",
            "Head One a b c d Two",
        ),
        (
            "<body class=has-sidebar><form><main><section>a</section><section>b c</section></main></form>",
            "a b c",
        ),
        ("<div>" * 5000 + "deep <nav>menu</nav> text", "deep text"),
        (
            "<div class=content-sidebar><h1>Head</h1><p>Some text<div class=sidebar>more</div></div>",
            "Head Some text",
        ),
        (
            "<div id=page><div id=header><h1>The name of the site</h1></div><div id=body><p>Text</div></div>",
            "Text",
        ),
        (
            "<div><div>The first paragraph</div><div>The second</div></div>",
            "The first paragraph The second",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut <a href='off", "cut"),
    ],
    ids=lambda text: text[:24],
)
def test_single_page_extraction_uses_markup_heuristics(source, expected):
    assert main_text(source) == expected
    assert main_text(source, to_json(build_wrapper(source, source, source))) == expected


def test_wrapper_extracts_article_without_semantic_markup(spark):
    site_pages = [unnamed_site_page(n) for n in range(1, 31)]
    assert main_text(site_pages[0][0]) != site_pages[0][1]
    pages_df = create_df(
        spark,
        [
            (n, f"http://a.example/{n}", source)
            for n, (source, _) in enumerate(site_pages)
        ],
        PAGES_SCHEMA,
    )
    assert_same_rows(
        collect_rows(extract_main_text(pages_df), "page_id", "text"),
        enumerate(text for _, text in site_pages),
    )


def test_extracts_full_text_of_page_unseen_during_wrapper_inference(spark):
    sources = [
        "<p>small",
        "<main><section><p>one</section><table><tr><td>two</table></main>",
    ]
    pages_df = create_df(
        spark,
        [(n, "http://a.example/", source) for n, source in enumerate(sources)],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(
        pages_df, infer_wrappers(pages_df.filter("page_id = 0"))
    )
    assert_same_rows(
        collect_rows(result_df, "page_id", "text"), [(0, "small"), (1, "one two")]
    )
    assert main_text(sources[1], to_json(build_wrapper(sources[0]))) == "one two"


def assert_site_is_extracted(spark, site_pages: list[tuple[str, str]]) -> list[Node]:
    pages_df = create_df(
        spark,
        [
            (n, f"http://a.example/{n}", source)
            for n, (source, _) in enumerate(site_pages)
        ],
        PAGES_SCHEMA,
    )
    assert_same_rows(
        collect_rows(extract_main_text(pages_df), "page_id", "text"),
        enumerate(text for _, text in site_pages),
    )
    return [
        from_json(wrapper)
        for (wrapper,) in collect_rows(infer_wrappers(pages_df), "wrapper")
    ]


def test_infers_wrapper_for_host_with_only_large_pages(spark):
    large_footer = f"<footer><table>{'<tr><td>a<td>b<td>c' * 400}</table></footer>"
    site_pages = [
        (source + large_footer, text)
        for source, text in map(unnamed_site_page, range(1, 13))
    ]
    assert {
        wrapper.seen for wrapper in assert_site_is_extracted(spark, site_pages)
    } == {len(site_pages)}


def test_inference_uses_all_pages_of_host_with_many_layouts(spark):
    site_pages = [
        (f"<div class={class_name}>{source}</div>", text)
        for source, text in map(unnamed_site_page, range(1, 5))
        for class_name in generate_text(150, 1).replace(" ", "x ").split()
    ]
    wrappers = assert_site_is_extracted(spark, site_pages)
    assert {wrapper.seen for wrapper in wrappers} == {len(site_pages)}
    assert max(wrapper.size for wrapper in wrappers) < 100


def test_single_page_layout_learns_from_other_pages_of_same_host(spark):
    pages_with_classes = zip(
        map(unnamed_site_page, range(1, 13)), generate_text(12, 1).split()
    )
    assert_site_is_extracted(
        spark,
        [
            (f"{source}<nav class={class_name}>Up</nav>", text)
            for (source, text), class_name in pages_with_classes
        ],
    )


def test_returns_text_for_every_edge_case_row(spark):
    paragraphs = [generate_text(5, n) for n in range(20_000)]
    cases = [
        (1, None, "<p>no address", "no address"),
        (2, "http://a.example/", None, ""),
        (3, "http://a.example/", "", ""),
        (
            None,
            "http://b.example/",
            "<p>" + "<p>".join(paragraphs),
            " ".join(paragraphs),
        ),
        *[
            (
                5,
                "http://c.example/",
                "<div><div class=q>the same</div><p>row</div>",
                "the same row",
            )
        ]
        * 4,
    ]
    result_df = extract_main_text(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert collect_rows(extract_main_text(create_df(spark, [], PAGES_SCHEMA))) == []


def test_extracts_article_element_text_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, source in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
