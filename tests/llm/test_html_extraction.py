"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_extraction import (
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
    upper_cluster_mask,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import collect_by_doc_id, make_df, make_prose

BLOCKS = [
    "A headline",
    make_prose(1, 80),
    "Yes.",
    make_prose(2, 60),
    make_prose(3, 90),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{block}</p>" for block in section)
    for section in (BLOCKS[1:3], BLOCKS[3:])
)
ARTICLE_HTML = HEADLINE + FIRST + SECOND
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_prose(n, 3)}</a>" for n in range(8))
    + "</ul>"
)
NOTE = make_prose(9, 25)
COMMENTS_HTML = "".join(
    f"<div class=c7><div><a href=/u>reader</a> wrote</div><p>{make_prose(n, 110)}</p></div>"
    for n in range(10, 16)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        {HEADLINE}</header>{FIRST}<aside>{NOTE}</aside>{SECOND}<footer>{NOTE}</footer></article>
        <section id=comments><article>{make_prose(4, 900)}</article></section></main>""",
    "named": f"""<body class=has-sidebar><div class=cookieBar>{NOTE}</div><div class=with-sidebar>
        <div class=post>{HEADLINE}{FIRST}<div class='ad-slot'>{NOTE}</div>{SECOND}
        <form><p>{NOTE}<button>Go</button></form></div><div id=sidebar>{NOTE}</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div class=a1>{NOTE}</div><div class=b2><div class=c3>{ARTICLE_HTML}
        </div><div class=d4>{LINKS}</div></div><div class=e5>{COMMENTS_HTML}</div><div>{NOTE}</div>""",
    "bare": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}</div><div>{make_prose(9, 8)}</div>",
    "table": f"""<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>{"<br>".join(BLOCKS)}
        <tr><td colspan=2><a href=/>Home</a> (c) Site</table>""",
    "in a form": f"<form><div class=menu>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "headline apart": f"{LINKS}<div><div>{HEADLINE}</div><div id=x>{FIRST}{SECOND}</div></div>",
    "in parts": f"""{LINKS}<div>{HEADLINE}<div class=part>{FIRST}</div><div class=z>{LINKS}</div>
        <div class=part>{SECOND}</div></div><div>(c) Site</div>""",
    "div paragraphs": f"{LINKS}<div id=x><div>{'</div><div>'.join(BLOCKS)}</div></div>{LINKS}",
    "unclosed": f"<nav>{LINKS}</nav><article>{HEADLINE}<p><b>{'<br><p><i>'.join(BLOCKS[1:])}",
    "flat": f"{LINKS}{ARTICLE_HTML}{LINKS}",
    "flat with a masthead": f"<header><h1>Site</h1>{NOTE}</header>{ARTICLE_HTML}<footer>{NOTE}</footer>",
    "flat with notes": f"<p>Site{LINKS}{ARTICLE_HTML}{LINKS}<p>(c) Site",
    "own header": f"""<div class=header><h1>Site</h1>{NOTE}</div><div><header class=entry-header>
        {HEADLINE}</header><div class=entry>{FIRST}{SECOND}</div></div>""",
    "header inside": f"{LINKS}<div><header><h2>{BLOCKS[0]}</h2></header>{FIRST}{SECOND}</div>",
    "wrapped": f"""<div id=page><div>{NOTE}</div>{LINKS}<div>{ARTICLE_HTML}</div>{LINKS}<div>{COMMENTS_HTML}
        </div><p>{NOTE}</p></div>""",
    "remarks inside": f"<article>{ARTICLE_HTML}<section><h3>6 Comments</h3>{COMMENTS_HTML}</section></article>",
    "nested remarks": f"<article>{ARTICLE_HTML}<div><article><p>{NOTE}</article></div></article>",
    "teasers": f"""<main><article>{ARTICLE_HTML}</article><article><h1><a href=/>Next</a></h1><p>{NOTE}
        </article></main>""",
    "sections": f"""<main>{HEADLINE}<section>{FIRST}</section><section><p>{BLOCKS[3]}<p>{BLOCKS[4]}
        </section><section><p>{BLOCKS[5]}</section></main><div>{NOTE}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<title>No</title><style>p{}</style><script>a="</p><p>no"</script><article>
        <p> Fish&nbsp;&amp;\n\t<b>ch</b>ips &#x1F642; <a href=x>&lt;here&gt;</a><!-- no -->!
        <p hidden>no<p style="display: none">no</p><ul><li>one<li>two</ul></article>"""
    assert extract_article_text(page) == "Fish & chips 🙂 <here>!\none\ntwo"


def test_keeps_article_text_with_boilerplate_like_classes_and_ids():
    page = """<article class="post tag-social"><h2 id=related-work>Related work</h2>
        <pre>x = 1 <span class=comment># one</span></pre><p>Plain text.</article>"""
    assert extract_article_text(page) == "Related work\nx = 1 # one\nPlain text."


def test_prefers_short_article_over_longer_trailing_comments():
    page = f"{LINKS}<div>{HEADLINE}<p>{NOTE}</div><div class=e5>{COMMENTS_HTML}</div>"
    assert extract_article_text(page) == f"{BLOCKS[0]}\n{NOTE}"


@pytest.mark.parametrize("markup", ["<a ", "<!-- x", "</p", "<?x", "<![x"])
def test_ignores_truncated_markup(markup):
    assert extract_article_text("<p>One < two" + markup * 100_000) == "One < two"


def test_returns_empty_string_for_page_without_article():
    page = f"<nav>Menu</nav>{LINKS}<div class=ad>{NOTE}</div><footer>{NOTE}</footer>"
    assert extract_article_text(page) == ""


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0)) == pytest.approx([3, 3])
    peak = gaussian_smooth(np.eye(15)[7])
    assert peak.sum() == pytest.approx(1) and peak[8] / peak[7] == pytest.approx(
        np.exp(-0.5)
    )
    assert upper_cluster_mask(np.array([1.0, 9, 0, 8, 2])).tolist() == [
        False,
        True,
        False,
        True,
        False,
    ]


_FUZZ_FRAGMENTS = "< > </ <![ <!-- --> <? & &# ; = ' x p div a nav article h1 td li script svg form".split()
_TAGS = [f"<{end}{tag}>" for tag in _FUZZ_FRAGMENTS[12:] for end in ("", "/")]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*_FUZZ_FRAGMENTS, *_TAGS, " ", "9" * 5_000]), min_size=5
    ).map("".join)
)
def test_fuzzed_markup_yields_trimmed_non_empty_blocks(page):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_article_text(page).splitlines()
    )


def test_handles_edge_case_rows_and_large_pages(spark):
    blocks = [make_prose(seed, 12) for seed in range(20_000)]
    pages = [
        None,
        "",
        "plain",
        "plain",
        "<p>".join(blocks),
        "<div><b>" * 20_000 + "deep",
    ]
    df = make_df(
        spark, zip(range(6), pages, "abcdef"), "doc_id long, html string, text string"
    )
    expected = ["", "", "plain", "plain", "\n".join(blocks), "deep"]
    assert collect_by_doc_id(extract_main_text(df), "text") == expected
    assert extract_main_text(make_df(spark, [], "html string")).collect() == []


def test_page_texts_query_extracts_article_per_page(spark, tables):
    expected = []
    for page in queries.read_corpus_table(spark, tables, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, tables), expected)
