"""Main text of pages that the tree was not trained on. All pages are made up for the tests."""

import random

import pytest

from rowtide.llm import extraction
from rowtide.llm.html_blocks import extract_text_blocks
from tests.llm.support import make_df, generate_text
from tests.support import collect_sorted_rows

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
LAYOUTS = [
    "<nav>{links}</nav><div class=ad>{other}</div><article>{main}</article><footer>{other}",
    "<div id=topMenu>{links}</div><div class='entry-content'>{main}</div>"
    "<div class='comment-list'><article><p>{other}</article></div>",
    "<form><header>{other}</header><main>{main}<aside>{other}</aside></main><p>{other}</form>",
    "<div><ul>{links}</ul></div><div>{main}</div><div><ul>{links}</ul></div><div>&copy; Us</div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    rng = random.Random(0)
    tree = extraction.train(extraction.load_bundled_examples())
    for _ in range(30):
        title, *paragraphs = lines = [
            generate_text(rng, n) for n in (4, 60, rng.randint(1, 80), 2)
        ]
        main_html = f"<h1>{title}</h1>" + "".join(f"<p>{line}" for line in paragraphs)
        page = layout.format(
            links=LINKS, main=main_html, other=generate_text(rng, rng.randint(1, 90))
        )
        assert extraction.extract_page_texts([page], tree) == ["\n".join(lines)]


def test_drops_ad_and_keeps_single_paragraph_regardless_of_adjacent_blocks():
    rng = random.Random(0)
    tree = extraction.train(extraction.load_bundled_examples())
    for num_words in range(1, 60):
        text = generate_text(rng, num_words)
        pages = [
            f"<article><div class=ad>{generate_text(rng, 9)}</div><p>{text}</article>",
            f"<nav>{LINKS}</nav><article><p>{text}</article><footer>{LINKS}",
        ]
        assert extraction.extract_page_texts(pages, tree) == [text, text]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b>\n c<br>d&nbsp;&amp;lt; &#x41;<P>e", ["ab c d &lt; A", "e"]),
        ("<script>x='</p>'</script><!-- <p>no --><p title='a>b'>1 < 2", ["1 < 2"]),
        ("<p hidden>no<p>yes<svg><text>no</text></svg></div></b><style>open", ["yes"]),
        pytest.param(
            "<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"], id="unclosed"
        ),
    ],
)
def test_parses_markup_into_normalized_text_blocks(markup, texts):
    assert [block.text for block in extract_text_blocks(markup)] == texts


def test_edge_case_pages_return_full_or_empty_text(spark):
    long_text = "word " * 500_000
    pages = [None, "", "<nav>menu</nav>", f"<article><p>{long_text}"]
    pages_df = make_df(
        spark, [*enumerate(pages), (0, None)], "page_id long, html string"
    )
    texts_df = pages_df.select("page_id", extraction.extract_main_text(spark, "html"))
    assert collect_sorted_rows(texts_df) == [
        (0, ""),
        (0, ""),
        (1, ""),
        (2, ""),
        (3, long_text.strip()),
    ]
    assert texts_df.limit(0).collect() == []
