import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import queries
from spanloom.llm.main_text import main_text
from spanloom.sources.dataset import table_path

FIRST_PARAGRAPH = "The river rose overnight, covering the lower fields, the old road and two of the bridges."
SECOND_PARAGRAPH = "By noon, helpers had come from the towns nearby, bringing pumps, sand and dry clothes."
ASIDE = "This is not part of the story, though it is long, has commas, and reads much like one."
STORY = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <svg> </svg> <a/href> <article> < > x, &#".split()
LINKS = "".join(
    f'<li><a href="/{number}">Another story, with a long title, number {number}</a>'
    for number in range(9)
)


@pytest.mark.parametrize(
    "html",
    [
        f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>Imprint</div>",
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div><ul>{LINKS}</ul></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<header><h1>Site</h1></header><main>{BODY}</main><aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
        f"<article>{BODY}</article><section id='readerComments'>{f'<article><p>{ASIDE}</article>' * 9}</section>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{ASIDE}</div><form><p>{ASIDE}</form><p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul>",
        f"<div class=cookie-notice><p>{ASIDE}</div><div hidden>{ASIDE}</div><p style='display: none'>{ASIDE}</p>{BODY}",
        f"<form><div class='has-sidebar'><main>{BODY}</main><div class='sidebar'>{ASIDE}</div></div></form>",
        f"<title>T</title><script>'</p><p>{ASIDE}'</script><STYLE>p{{}}</STYLE><!-- <p>{ASIDE}</p> -->{BODY}<!-- cut",
        f"<table><tr><td><a href=/>Home</a><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<p title='a > b'>{FIRST_PARAGRAPH}<button><span>Share</span></button><svg><text>1</text></svg><p>{SECOND_PARAGRAPH}<button>x",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><div><div>{SECOND_PARAGRAPH}</div></div></section></article>",
        f"<article class='post category-social tag-ads'>{BODY}</article>",
        f"<p>{ASIDE}</p><article>{BODY}</article><div><p>{ASIDE}</div><article>Read on</article>",
        "<div>" * 20_000 + BODY + "</span></td>" * 20_000,
    ],
    ids=range(14),
)
def test_extracts_only_main_content(html):
    assert main_text(html) == STORY


@pytest.mark.parametrize(
    "html",
    [
        f"<nav>{LINKS}</nav><div class='layout sidebar-right'><div class=post>{BODY * 3}</div></div>",
        f"<form id=page><div class=post>{BODY * 3}</div><div class=sidebar>{ASIDE}</div></form>",
        f"<article class='post comments-open'>{BODY * 3}</article>",
        f"<div class='content has-sidebar'>{BODY * 3}</div>",
        f"<div style='display:none'><main>{BODY * 3}</main></div>",
    ],
    ids=["layout", "form", "state", "neighbour", "not yet shown"],
)
def test_preserves_content_inside_boilerplate_like_wrapper(html):
    assert main_text(html) == " ".join([STORY] * 3)


@pytest.mark.parametrize(
    "clutter",
    [
        f"<a class=ad href=/>{ASIDE}</a><p><a hidden href=/>{ASIDE}</a></p>",
        f"<div role=alert>{ASIDE}</div><div role='dialog'>{ASIDE}</div><div role=search>{ASIDE}</div>",
        f"<div aria-hidden='true'><p>{ASIDE}</div>",
        f"<div hidden><h1>Draft</h1>{f'<p>{ASIDE}' * 9}</div>",
        f"<section><h2>Comments</h2>{f'<article><p>{ASIDE}</article>' * 9}</section>",
        f"<div><h3>9 Kommentare</h3>{f'<h4>Ann</h4><p>{ASIDE}</p>' * 9}</div>",
        f"<div itemprop=comment>{ASIDE}</div><ol class=commentlist><li>{ASIDE}</ol><div class=reply>{ASIDE}</div>",
        f"<video>{ASIDE}</video><!-->",
        "<p><a href=/>Home</a> | <a href=/a>News</a> | <a href=/b>Sport</a></p>",
    ],
    ids=[
        "links",
        "roles",
        "aria",
        "hidden title",
        "heading",
        "counted heading",
        "comments",
        "fallback",
        "link bar",
    ],
)
def test_removes_boilerplate_inside_main_content(clutter):
    assert (
        main_text(
            f"<div><p>{FIRST_PARAGRAPH}</p>{clutter}<p>{SECOND_PARAGRAPH}</p></div>"
        )
        == STORY
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<div><h1>Flood</h1><div>{BODY}</div><p>End.</div>", f"Flood {STORY} End."),
        (
            f"<article><header><h1>Flood</h1></header>{BODY}<ul><li>One<li>Two</ul>",
            f"Flood {STORY} One Two",
        ),
        (
            f"<div><h1>Site</h1></div><div><div class=post-header><h1>Flood</h1></div>{BODY}</div>",
            f"Flood {STORY}",
        ),
        (f"<article>{BODY}<p><a href=x>The report</a></p>", f"{STORY} The report"),
        (
            "<p>a&amp;lt;b &#x1F600;&eacute; un<b>believ</b>able\n\t 1 < 2&nbsp;</p>",
            "a&lt;b 😀é unbelievable 1 < 2",
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2 id=related-work>Related work</h2><p>{SECOND_PARAGRAPH}",
            f"{FIRST_PARAGRAPH} Related work {SECOND_PARAGRAPH}",
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}",
            f"{FIRST_PARAGRAPH} Comments {SECOND_PARAGRAPH}",
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2>1 comment</h2><p>{ASIDE}<h2>Later</h2><p>{SECOND_PARAGRAPH}",
            f"{FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH}",
        ),
        (f"<p aria-hidden=false>{FIRST_PARAGRAPH}</br>{SECOND_PARAGRAPH}", STORY),
        (
            f"<article></article><div class=sidebar><div class=post>{ASIDE}</div></div>",
            "",
        ),
        (f"<div class=comments><article>{ASIDE}</article></div>", ""),
        ("just text", "just text"),
        (f"<nav><ul>{LINKS}</ul></nav><div class='ad'>{ASIDE}</div>", ""),
        ("", ""),
    ],
)
def test_handles_headings_lists_and_html_entities(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", '<a b="x', "<!--", "<script>", "</", "&", "<p a= ", "<b>"],
)
def test_terminates_on_long_malformed_markup(unit):
    assert isinstance(main_text(unit * 50_000), str)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments) + "&#" + "9" * 5_000)
    assert text == " ".join(text.split())


def test_extracts_article_from_every_page(spark, data_dir):
    expected = []
    for page in pq.read_table(table_path(data_dir, "pages")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        map(tuple, queries.page_articles(spark, data_dir).collect())
    ) == sorted(expected)
