"""Tests for HTML main-content extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import html_text, queries
from pricelake.llm.html_blocks import parse_page
from pricelake.llm.html_outline import build_outline
from pricelake.llm.html_text import extract_main_text, classify_page_blocks
from tests.llm.corpus import sort_rows, prose, with_conflicting_columns

FIRST, SECOND, THIRD, REMARK = (" ".join(prose(n, 60).split()) for n in range(4))
LEAD = " ".join(prose(4, 20).split())
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<h2>Part</h2><p>{SECOND}</p><ul><li>Eggs<li>Tea</ul><p>No.</p>"
ARTICLE_LINES = ["Title", FIRST, "Part", SECOND, "Eggs", "Tea", "No."]
HTML_FRAGMENTS = """<p> </p> <div> </div> <a> </a> <h1> </h1> <li> <td> <tr> <br> <b> </b> <article> <nav>
    </article> <form> <body> </body> <svg> </svg> <script> <p/> <![ <!-- --> < &# <span hidden>
    </span> Words, more. and, more.""".split()


def extract_content_lines(page):
    return [text for text, _, _, is_content in classify_page_blocks(page) if is_content]


def test_extracts_article_from_semantic_markup():
    page = f"""<html><head><title>Site</title><style>p {{}}</style><script>"<p>x"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <div id="cookieNotice"><p>{THIRD}</p></div>
        <main><article>{ARTICLE_HTML}<div class="ad-slot">Buy, now!</div><p hidden>Unseen.</p>
        <form><label>Mail</label><button>Send</button></form><footer>Filed under x.</footer>
        <section class="comments"><article><p>{REMARK} {REMARK}</p></article></section></article>
        <aside><article><p>{THIRD} {THIRD}</p></article></aside></main><footer>Legal.</footer>"""

    assert extract_content_lines(page) == ARTICLE_LINES


def test_extracts_article_from_generic_divs_using_ratios():
    comments = '<div class="k"><a href="/u">someone</a><p>Nice, thanks.</p></div>' * 6
    page = f"""<body><div class="a"><ul>{LINKS}</ul></div><div class="b">We use biscuits.</div>
        <div class="c"><div class="d">{ARTICLE_HTML}</div><div class="e"><h3>More</h3><ul>{LINKS}</div>
        <div class="f">{comments}</div></div><div class="g"><p>All rights reserved.</p></div>"""

    assert extract_content_lines(page) == ARTICLE_LINES


def test_handles_table_layout_inside_form_with_line_breaks():
    page = f"""<body><form><table><tr><td><ul>{LINKS}</ul><td class="x"><h1>Title</h1>{FIRST}
        <br><br>{SECOND}<tr><td>Imprint</table></form>"""

    assert extract_content_lines(page) == ["Title", FIRST, SECOND]


def test_keeps_headline_when_body_is_in_separate_container():
    generic_page = f"<body><div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}</div></div><div>Legal.</div>"
    semantic_page = f"<article><header><h1>Title</h1><p>By us</header><div><p>{FIRST}<p>{SECOND}</article>"

    assert (
        extract_content_lines(generic_page)
        == extract_content_lines(semantic_page)
        == ["Title", FIRST, SECOND]
    )


def test_long_comments_and_teasers_do_not_outscore_article_body():
    comments = (
        f'<div class="e"><a href="/u">someone</a><p>{REMARK} {THIRD}</p></div>' * 5
    )
    teaser = f'<article><h3><a href="/t">Other</a></h3><p>{THIRD[:150]}</p></article>'

    page = f'<body><div><div class="c">{ARTICLE_HTML}</div><div>{comments}</div>{teaser}</div>'

    assert extract_content_lines(page) == ARTICLE_LINES


def test_article_can_span_multiple_tag_paths():
    parts = f'<div class="lead"><p>{FIRST}</div><div class="rest"><p>{SECOND}<p>{THIRD}</div>'
    advert = '<span class="advert">Buy, now!</span>'

    assert extract_content_lines(
        f"<body><div>{parts}{advert}</div><div>Bye.</div>"
    ) == [FIRST, SECOND, THIRD]
    assert extract_content_lines(
        f"<main><div><p>Short.</div><div class=a><p>{FIRST}"
    ) == ["Short.", FIRST]


@pytest.mark.parametrize("frame", ["article", "div"])
@pytest.mark.parametrize(
    "part, lines",
    [
        (
            f'<section id="side-effects"><h2>Effects</h2><p>{LEAD}</section>',
            ["Effects", LEAD],
        ),
        (f'<h2 id="related-work">Related work</h2><p>{LEAD}', ["Related work", LEAD]),
        (f'<h2 id="comments">Comments</h2><p>{LEAD}', ["Comments", LEAD]),
        ("<div><div><pre>x = 1</pre></div></div>", ["x = 1"]),
        ("<div><table><tr><th>Year<td>1999</table></div>", ["Year", "1999"]),
        ("<figure><img><figcaption>A cat</figcaption></figure>", ["A cat"]),
        ("<div>Buy now</div>", []),
        ("<div><p>Buy now!</p></div>", []),
        ("<div>Buy now! Only today, and only while stocks last.</div>", []),
        (f'<p class="advert">{THIRD}</p><span class="ad">Buy, now!</span>', []),
        (f"<ul>{LINKS}</ul>", []),
        (f"<div>{f'<div><b>someone</b><p>{REMARK}</p></div>' * 3}</div>", []),
        (f"<section><h3>2 comments</h3><p>{REMARK}<p>{THIRD}</section>", []),
    ],
    ids=range(13),
)
def test_elements_inside_article_are_filtered_by_score(frame, part, lines):
    prefix = f"<body><{frame}><h1>Title</h1><p>{FIRST}</p>"

    in_middle = extract_content_lines(f"{prefix}{part}<p>{SECOND}</p></{frame}>")
    at_end = extract_content_lines(f"{prefix}<p>{SECOND}</p>{part}</{frame}>")

    assert in_middle == ["Title", FIRST, *lines, SECOND]
    assert at_end == ["Title", FIRST, SECOND, *lines]


@pytest.mark.parametrize(
    "page",
    [
        "<article><header><h1>Title</h1><p>{lead}</p></header>{body}</article>",
        '<h1>Title</h1><article class="post tag-social-media"><p>{lead}</p>{body}</article>',
        '<div class="layout has-sidebar"><article><h2>Title</h2><p>{lead}</p>{body}</article>'
        '<div class="sidebar"><p>{lead}</p></div></div>',
        "<div><header><h1>Title</h1></header><div><p>{lead}</div><div class=b>{body}</div></div>",
        "<article><h1>Title</h1><p>{lead}</p>{body}<div><p>Great post!<p>I disagree, sorry.</div>",
        '<div class="sidebar"><h2>Title</h2><p>{lead}</p>{body}</div>',
    ],
    ids=range(6),
)
def test_keeps_content_despite_misleading_class_names_or_unusual_wrappers(page):
    template = (
        f"<body><nav><ul>{LINKS}</ul></nav>{page}<footer>Legal, and so on.</footer>"
    )

    actual = extract_content_lines(
        template.format(lead=LEAD, body=f"<p>{FIRST}</p><p>{SECOND}</p>" * 8)
    )

    assert actual == ["Title", LEAD, *[FIRST, SECOND] * 8]


@pytest.mark.parametrize("head", ["header", "div"])
def test_keeps_short_body_and_last_section_after_long_lead(head):
    first_section = f"<section id=a><h2>One</h2><p>{SECOND}<p>{THIRD}</section>"
    last_section = '<section id="side-effects"><h2>Two</h2><p>Mild nausea.</section>'

    actual = extract_content_lines(
        f"<article><{head}><h1>Title</h1><p>{FIRST}</{head}>{first_section}{last_section}</article>"
    )

    assert actual == ["Title", FIRST, "One", SECOND, THIRD, "Two", "Mild nausea."]


def test_classification_depends_only_on_path_score_threshold():
    page = f"<nav><ul>{LINKS}</ul></nav><article>{ARTICLE_HTML}</article><footer>Legal.</footer>"

    content_counts = [
        sum(row[3] for row in classify_page_blocks(page, threshold))
        for threshold in (0, 1 / 3, 1, 1.01)
    ]

    assert content_counts == [8 + 7 + 1, 7, 3, 0]


def test_fused_ratios_match_per_path_reference():
    paths = [[[FIRST, "No."], [SECOND]], [["Eggs", "Tea, hot"]]]
    containers = [
        (tag, texts)
        for tag, text_groups in zip(("p", "li"), paths)
        for texts in text_groups
    ]
    page = parse_page(
        "".join(
            f"<div><{tag}>{f'<{tag}>'.join(texts)}</div>" for tag, texts in containers
        )
    )

    expected = []
    for text_groups in paths:
        text = "".join(sum(text_groups, []))
        block_count = sum(map(len, text_groups))
        product = (
            len(text)
            / block_count
            * ((text.count(".") + text.count(",")) / block_count + 0.25)
        )
        expected += [
            product**0.5 * (block_count / len(text_groups)) ** 0.25
        ] * block_count
    assert html_text.compute_fused_ratios(
        page.blocks, build_outline(page)
    ) == pytest.approx(expected)


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b &lt;i&gt; &#233;&eacute;\n\t x<b>y</b> <a href=z>link</a>, 1 < 2 <!-- c -->"

    assert extract_content_lines(page) == ["a&b <i> éé xy link, 1 < 2"]


@pytest.mark.parametrize(
    "page, lines",
    [
        ("", []),
        ("Just text, no tags.", ["Just text, no tags."]),
        (f"<nav><ul>{LINKS}</ul></nav><footer>Legal.</footer>", []),
        (
            "<article><p><b>One.<br><p>Two.</b></i></div> Three.</article>",
            ["One.", "Two. Three."],
        ),
        ("<p>Before. <![weird]> After.<p class='cut", ["Before. After."]),
        ("<p>Seen.</p><!-- never closed <p>Unseen.", ["Seen."]),
        ("<div>" * 20_000 + "Deep." + "</span>" * 20_000, ["Deep."]),
        ("<nav>" * 500 + "Deep.", []),
    ],
    ids=range(8),
)
def test_handles_minimal_and_malformed_pages(page, lines):
    assert extract_content_lines(page) == lines


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=12))
def test_arbitrary_tag_soup_yields_normalized_nonempty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_content_lines(" ".join(fragments))
    )


def test_returns_one_row_per_edge_case_input_row(spark):
    long_text = prose(9, 50_000)
    long_page = "<article><p>" + long_text.replace("\n", "<p>")
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, "v", long_page),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    actual = extract_main_text(pages.selectExpr("*", "'extra' AS text")).collect()

    article_row = (2, "u", "\n".join(ARTICLE_LINES))
    expected = [
        (1, None, ""),
        (None, "u", ""),
        article_row,
        article_row,
        (3, "v", long_text),
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).count() == 0


def extract_reference_article(page):
    """Extract the article text with a regex, relying on the generated pages' shared template."""
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    ]
    return "\n".join(filter(None, lines))


def test_page_texts_query_matches_reference_unless_scores_are_constant(
    spark, sample_corpus
):
    pages = queries.read_table(spark, sample_corpus, "pages").collect()
    texts = [
        (page.page_id, page.url, extract_reference_article(page.html)) for page in pages
    ]
    expected = sort_rows((*row, len(row[2])) for row in texts)

    assert sort_rows(queries.page_texts(spark, sample_corpus).collect()) == expected
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            html_text, "path_scores", lambda blocks, outline: [1.0] * len(blocks)
        )
        assert set(expected).isdisjoint(
            queries.page_texts(spark, sample_corpus).collect()
        )


@pytest.mark.parametrize(
    "unnamed, share", [("article", 1), ('article|nav|footer|div class="ad"', 0.97)]
)
def test_extracts_articles_without_semantic_tags(large_corpus, unnamed, share):
    pages = pq.read_table(f"{large_corpus}/pages.parquet")["html"].to_pylist()

    actual = [
        extract_content_lines(re.sub(f"<(/?)(?:{unnamed})>", r"<\1div>", page))
        for page in pages
    ]

    matches = [
        "\n".join(lines) == extract_reference_article(page)
        for lines, page in zip(actual, pages)
    ]
    assert sum(matches) >= share * len(pages)
