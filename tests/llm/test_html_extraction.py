"""Tests for HTML main-text extraction. All pages are synthetic."""

import random

import pytest

from tallygrid.llm.html_blocks import parse_blocks
from tallygrid.llm.html_extraction import extract_main_text, train_extractor
from tests.llm.support import make_df, generate_text, with_clashing_columns
from tests.support import collect_rows

BOILERPLATE_TAGS = [
    "nav",
    "aside",
    "footer",
    "form",
    'div class="ad"',
    'section id="userComments"',
]


def make_labelled_pages(spark, seeds):
    pages = []
    for rng in map(random.Random, seeds):
        texts = [
            generate_text(rng.random(), rng.choice([1, 4, 20, 70])) for _ in range(10)
        ]
        boilerplate = [
            f"<{tag}><p>{texts.pop()}</{tag.split()[0]}>"
            for tag in rng.choices(BOILERPLATE_TAGS, k=3)
        ]
        main_texts = texts[: rng.randint(2, 7)]
        blocks = [
            f"<h1>{main_texts[0]}</h1>",
            *(f"<p>{text}" for text in main_texts[1:]),
        ]
        blocks.insert(rng.randint(1, len(blocks)), boilerplate[1])
        html = f"{boilerplate[0]}<article>{''.join(blocks)}</article>{boilerplate[2]}"
        pages.append((html, "\n\n".join(main_texts)))
    return make_df(spark, pages, "html string, main_text string")


@pytest.fixture(scope="module")
def extractor(spark):
    return train_extractor(make_labelled_pages(spark, range(150)))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;</p>f", ["a bc d e", "f"]),
        ("<P><b>one<br><p>two</b> more</P>", ["one", "two more"]),
        ('<script>var t="</p>";</script><style>p{}</style><!-- <p>x -->y', ["y"]),
        (
            "<!DOCTYPE html><title>t</title>&lt;p&gt; &amp;amp; &#233;&#x1F600;",
            ["<p> &amp; é😀"],
        ),
        ("<p title='a > b'>1 < 2</div></p>", ["1 < 2"]),
        (
            "<div hidden>x</div><p style='display: none'>y<p title='not hidden here'>z",
            ["z"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ("a<svg/>b<select><option>c</select><p>d<a href=", ["ab", "d"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(9),
)
def test_parses_text_blocks(html, blocks):
    assert [block.text for block in parse_blocks(html)[0]] == blocks


def test_extracts_exact_text_from_held_out_pages(spark, extractor):
    actual = collect_rows(
        extract_main_text(make_labelled_pages(spark, range(200, 400)), extractor)
    )
    assert all(text == main_text for _, main_text, text in actual)


def test_edge_case_pages(spark, extractor):
    paragraphs = [generate_text(seed, 10) for seed in range(12_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<nav><p>only a menu</nav>", ""),
        ("<a " * 100_000, ""),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        ("<div>" * 20_000 + "<article><h1>deep</h1><p>down", "deep\n\ndown"),
    ]
    pages_df = with_clashing_columns(make_df(spark, cases, "html string, text string"))
    assert (
        collect_rows(extract_main_text(pages_df, extractor).select("html", "text"))
        == cases
    )
    assert collect_rows(
        extract_main_text(pages_df.limit(1), extractor).select("text")
    ) == [("",)]
    assert collect_rows(extract_main_text(pages_df.limit(0), extractor)) == []


def test_training_without_text_raises(spark):
    with pytest.raises(ValueError, match="no text"):
        train_extractor(make_labelled_pages(spark, []))
