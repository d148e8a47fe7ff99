"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depthline.llm.dom import align_trees, parse_page
from depthline.llm.html_extraction import extract_main_text
from depthline.llm.page_regions import extract_content_blocks, find_regions
from depthline.llm.queries import page_texts
from tests.llm.support import (
    sort_rows,
    random_text,
    collect_tuples,
    read_shared_table,
    table,
)
from tests.support import data_dir


def make_pages(spark, rows):
    pages_df = table(spark, rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["text", "host", "model"], F.lit("extra"))
    )


def extract_text_without_template(source):
    page = parse_page(source)
    return " ".join(
        extract_content_blocks(page, find_regions(page.tree), [False] * len(page.tree))
    )


def reference_tree_matching(tree, model, tree_root=0, model_root=0):
    """Return the simple tree matching size, using the standard dynamic programming algorithm."""
    if tree[tree_root][1:] != model[model_root][1:]:
        return 0
    model_children = [j for j, node in enumerate(model) if node.parent == model_root]
    row = [0] * (len(model_children) + 1)
    for i in (i for i, node in enumerate(tree) if node.parent == tree_root):
        prev_row, row = row, [0]
        for k, j in enumerate(model_children):
            row.append(
                max(
                    row[k],
                    prev_row[k + 1],
                    prev_row[k] + reference_tree_matching(tree, model, i, j),
                )
            )
    return row[-1] + 1


def test_alignment_size_matches_reference():
    rng = random.Random(5)
    fragments = [
        "<div class=a>",
        "<div class=b>",
        "<div class=c>",
        "<div>",
        *["</div>"] * 5,
    ]
    for _ in range(300):
        tree, model = (
            parse_page("".join(rng.choices(fragments, k=50))).tree for _ in range(2)
        )
        alignment = align_trees(tree, model)
        assert sum(
            match_index >= 0 for match_index in alignment
        ) == reference_tree_matching(tree, model)


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<P>a &amp;amp; b&#33;\n\t c<p>d<br>e<b>f</b>g", "a &amp; b! c d efg"),
        ("&lt;i&gt; 1 < 2", "<i> 1 < 2"),
        (
            '<title>t</title><script>"</p>"</SCRIPT><style>p{}</style><!-- <p>x -->y',
            "y",
        ),
        ("<p title='a>b' class=it's>x</p></div></p>y<script>cut", "x y"),
        ("<nav>m</nav><article><header><h1>h</h1></header><p>a</article><p>b", "h a"),
        ("<article>a<div class='ad-slot'>x</div>b</article>", "a b"),
        ("<article>a<section id=comments><p>c</section></article>", "a"),
        (
            "<header><h1>site</h1><p>motto</header><main><h1>h</h1><p>a<form>f</form></main>",
            "h a",
        ),
        (
            "<form><div class=has-sidebar><h1>h</h1><p>a</p><aside>s</aside></div></form>",
            "h a",
        ),
        ("<div><p>a</div><div class=comments><article><p>c</article></div>", "a"),
        (
            "<ul><li><a href=x>1</a><li><a href=y>2</a></ul><p>see <a href=z>it</a>",
            "see it",
        ),
        ("<p hidden>x<p style='display: none'>y<p>z", "z"),
        ("<div>" * 5000 + "deep&#" + "1" * 5000 + ";", "deep�"),
    ],
    ids=range(13),
)
def test_extracts_text_without_template(source, expected):
    assert extract_text_without_template(source) == expected


@given(
    st.lists(st.sampled_from([*"<> p", "</", "li", "body", "svg/", '="', "&#", "!--"]))
)
def test_parses_arbitrary_input(fragments):
    text = extract_text_without_template("".join(fragments))
    assert text == " ".join(text.split())


def test_removes_template_nodes_repeated_within_host(spark):
    def make_html(n):
        story = "".join(
            f"<p>{random_text(100 * n + k, 8)}</p>" for k in range(1 + n % 3)
        )
        extra = "<div class=x9>only here</div>" * (n == 2)
        return (
            f"<div class=k>Welcome</div>{extra}<div id=post{n}><h2>Story {n}</h2>{story}"
            "<p class=z>Tell a friend</p></div><div class=q><p>Since 1999</div>"
        )

    def make_main_text(n):
        story = " ".join(random_text(100 * n + k, 8) for k in range(1 + n % 3))
        return "only here " * (n == 2) + f"Story {n} {story}"

    def make_full_text(n):
        return f"Welcome {make_main_text(n)} Tell a friend Since 1999"

    cases = [
        (n, f"https://Site.test/{n}", make_html(n), make_main_text(n)) for n in range(5)
    ]
    cases += [(7, "https://copies.test/", make_html(7), make_full_text(7))] * 4
    cases += [(None, None, make_html(n), make_full_text(n)) for n in range(3)]
    cases += [(8, "https://site.test/8", None, ""), (9, "https://site.test/9", "", "")]
    cases += [(10, "https://long.test/", "<p>a</p>" * 300_000, " ".join("a" * 300_000))]
    extracted_df = extract_main_text(make_pages(spark, [case[:3] for case in cases]))
    expected = sort_rows((page_id, url, text) for page_id, url, _, text in cases)
    assert collect_tuples(extracted_df, "page_id", "url", "text") == expected


def test_extracts_article_text_from_shared_pages(spark):
    html_by_page_id = read_shared_table("sf0.1", "pages").set_index("page_id").html
    rows = page_texts(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[row.page_id], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_empty_table(spark):
    assert extract_main_text(make_pages(spark, [])).count() == 0
