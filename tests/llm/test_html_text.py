"""Tests for HTML text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import queries
from isotherm.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    smooth,
)
from tests.llm.support import assert_extra_columns_survive, documents, generate_text

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 30),
    "End.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + "<li><a href='/'>Some section</a></li>" * 8 + "</ul>"
BOILERPLATE_TEXT = generate_text(4, 12)
COMMENTS = f"<div><b>Reader</b><p>{generate_text(5, 200)}</p></div>" * 3

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}
        <p>By someone</p></header>{PARAGRAPHS}<aside>{BOILERPLATE_TEXT}</aside><footer>Tags</footer></article>
        <section><h2>Replies</h2>{COMMENTS}</section></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "named blocks": f"""<div id=header><h1>Site</h1></div><div class=cookieNotice>{BOILERPLATE_TEXT}</div>
        <div class='page has-sidebar'><div class=post>{TITLE}<div class=ad-slot>{BOILERPLATE_TEXT}</div>
        {PARAGRAPHS}</div><div class=sidebar>{BOILERPLATE_TEXT}</div>
        <div id=comments>{COMMENTS}</div></div>""",
    "unnamed blocks": f"""<div>{LINKS}</div><div>{BOILERPLATE_TEXT}</div><div><div>{TITLE}{PARAGRAPHS}</div>
        <div>{LINKS}<p>{BOILERPLATE_TEXT}</p></div></div><div>{BOILERPLATE_TEXT} <a href='/'>Terms</a></div>""",
    "unnamed comments": f"""<div>{LINKS}</div><div><div>{TITLE}{PARAGRAPHS}</div>
        <div>{COMMENTS}</div></div><div>{BOILERPLATE_TEXT}</div>""",
    "unsigned comments": f"""<div><div class=x1>{TITLE}{PARAGRAPHS}</div>
        {f"<div class=x2><p>{generate_text(6, 90)}</p></div>" * 4}</div>""",
    "minor title": f"""<div>{LINKS}</div><div><div>{TITLE.replace("h1", "h2")}{PARAGRAPHS}</div>
        <div>{COMMENTS}</div></div>""",
    "in parts": f"""<div><div class=part>{TITLE}<p>{"<p>".join(BLOCKS[1:4])}</div><div>{BOILERPLATE_TEXT}</div>
        <div class=part><p>{"<p>".join(BLOCKS[4:])}</div></div><div>{BOILERPLATE_TEXT}</div>""",
    "misleading classes": f"""<div class=layout-with-sidebar><article class='post comments-open'>
        <div class=entry-header>{TITLE}<p>Today</p></div>{PARAGRAPHS}</article>
        <div class=post-comments>{COMMENTS}</div></div>""",
    "title apart": f"<div>{LINKS}</div><div>{TITLE}<div>{PARAGRAPHS}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "table": f"""<table><tr><td>{LINKS}<td>{TITLE}{"<br><br>".join(BLOCKS[1:])}
        <tr><td colspan=2>{BOILERPLATE_TEXT}</table>""",
    "flat": f"{LINKS}{TITLE}{PARAGRAPHS.replace('</p>', '')}{LINKS}<div>Imprint</div>",
    "inside a form": f"""<form>{LINKS}<div>{TITLE}{PARAGRAPHS}</div></form>
        <form><label>{BOILERPLATE_TEXT}</label><input><button>Send</button></form>""",
    "sections": f"""<nav>{LINKS}</nav><article>{TITLE}
        {"".join(f"<section><div>{block}</div></section>" for block in BLOCKS[1:])}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    head = "<head><title>Site</title><style>p{}</style><script>a='</p><p>x'</script></head>"
    assert (
        extract_article_text(
            f"<html>{head}<body>{LAYOUTS[layout]}</body></html>"
        ).split("\n\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;\n\tb&#233; &lt;i&gt; <b>c</b>d<br>e&nbsp;f</p>",
            "a & bé <i> cd e f",
        ),
        ("no markup", "no markup"),
        (
            f"<nav>{LINKS}</nav><div class=ad>{BOILERPLATE_TEXT}</div><article></article>",
            "",
        ),
        (
            "<p>seen<span hidden>no</span><!-- no --><i style='display: none'>no</i>",
            "seen",
        ),
        ("<article><p><b>one<p>two</b> more<p>three<a hre", "one\n\ntwo more\n\nthree"),
        ("<![bad]><p>text", "text"),
    ],
)
def test_cleans_extracted_text(page, text):
    assert extract_article_text(page) == text


def test_malformed_html_does_not_raise():
    rng = random.Random(0)
    tags = "a article b body br div form h1 header html li nav p script svg table td tr".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} href class=ad>")
    ]
    fragments += ["text", "more text here", "<", "&#x;", "<!--", "-->", "<![", "<?"] * 4
    for _ in range(3000):
        assert isinstance(
            extract_article_text("".join(rng.choices(fragments, k=25))), str
        )


def test_smoothing_and_clustering():
    assert smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    assert smooth(np.array([0, 0, 6.0, 0, 6, 6]), 1.0)[3] > 3
    assert 1 < cluster_threshold(np.array([0, 1, 0.5, 5, 6, 4])) < 4


def test_handles_null_empty_duplicate_and_deeply_nested_pages(spark):
    schema = pa.schema({"page_id": pa.int64(), "html": pa.string(), "text": pa.int64()})
    nested_html = "<div>" * 5000 + "<p>A sentence.</p>" * 20_000
    rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "<p>x", 0),
        (None, "<p>x", 0),
        (3, nested_html, 0),
    ]
    pages_df = extract_main_text(documents(spark, rows, schema))
    expected = ["", "", "\n\n".join(["A sentence."] * 20_000), "x", "x"]
    assert sorted(row.text for row in pages_df.collect()) == expected
    assert_extra_columns_survive(pages_df)
    assert extract_main_text(documents(spark, [], schema)).collect() == []


def test_report_extracts_article_from_each_sample_page(sample):
    expected = []
    for page in sample.spark.read.parquet(sample.location("pages")).collect():
        article = re.search("<article>(.*?)(</article>|$)", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(sample.spark, sample.folder).collect()) == sorted(
        expected
    )
