import html
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import queries
from shoplake.llm.html_blocks import extract_leaf_blocks
from shoplake.llm.html_examples import SyntheticPageGenerator, fit_starter_labeller
from shoplake.llm.html_text import extract_main_text, fit_block_labeller
from shoplake.llm.lstm import init_weights, lstm
from shoplake.session import create_literal_df
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)

# Two synthetic page layouts that wrap the same article and include synthetic reader comments.
ARTICLE = f"<h1>A  title</h1><p>{generate_text(0)} &amp; <a href=x>more</a><p>Short.<h2>Next</h2><ul><li>One<li>Two</ul>"
MAIN_TEXT = (
    f"A title\n{generate_text(0)} & more\nShort.\nNext\nOne\nTwo\n{generate_text(1)}"
)
SEMANTIC_HTML = f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
<header><h1>The site</h1><nav><a href=/>Home</a> <a href=/a>About</a></nav></header>
<div class="cookie-banner">{generate_text(2, 20)}<button>Accept</button></div>
<main><article>{ARTICLE}<div class="ad">{generate_text(3, 12)}</div><script>x = "<p>no</p>"</script><p>{generate_text(1)}</p>
<section id="comments"><h3>3 replies</h3><article class="comment"><p>{generate_text(4)}</p></article></section></article>
<aside><p>{generate_text(5)}</p></aside></main><form><label>Email</label><input></form><footer>&copy; Site</footer>"""
DIV_LAYOUT_HTML = f"""<body><div id="topMenu"><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></div>
<div class="wrap"><div class="post-content">{ARTICLE}<p>{generate_text(1)}</p></div>
<div class="sidebar"><p>{generate_text(5)}</p></div><div class="comments"><div><p>{generate_text(4)}</p></div></div></div>
<div id="footer">{generate_text(6, 9)}</div></body>"""


def pages(spark, html_pages):
    return create_literal_df(spark, enumerate(html_pages), "page_id long, html string")


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_starter_labeller(pages(spark, [None, f"<p>{generate_text(9, 500)}"]))


@pytest.mark.parametrize("reverse", [False, True])
def test_lstm_gradients_match_finite_differences(reverse):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    inputs = rng.normal(size=(8, 3))
    grad_output = rng.normal(size=(8, 2))
    weights = init_weights(3, 2, rng)
    deltas = [1e-6 * rng.normal(size=values.shape) for values in (inputs, weights)]
    states, backward = lstm(inputs, offsets, weights, reverse)
    perturbed_states, _ = lstm(
        inputs + deltas[0], offsets, weights + deltas[1], reverse
    )
    predicted_change = sum(
        (gradient * delta).sum()
        for gradient, delta in zip(backward(grad_output), deltas)
    )
    assert ((perturbed_states - states) * grad_output).sum() == pytest.approx(
        predicted_change, rel=1e-4
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("a<b>b</b>c<br>d\n e<P>f</p>g", ["abc d e", "f", "g"]),
        ("<p title='a>b'>1 < 2 &lt;p&gt; &#233;&#xE9;&nbsp;&am", ["1 < 2 <p> éé &am"]),
        ("<!-- <p>no --><SCRIPT>'</p>'</Script>yes<style>never closed<p>", ["yes"]),
        ("</div></p>kept<a href='cut off", ["kept"]),
        (
            "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "&#" + "9" * 5000,
            ["deep\ufffd"],
        ),
    ],
    ids=["inline tags", "references", "not text", "broken", "endless"],
)
def test_extract_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:h1|p)>",
            "".join(re.findall(r"(?s)<article>(.*)</article>", page or "")),
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_table(data_dir, "pages")
    }
    assert (
        collect_by_id(queries.page_texts(spark, data_dir), "text", "page_id")
        == expected
    )


def test_labeller_generalizes_to_unseen_layouts(labeller):
    generator = SyntheticPageGenerator(generate_text(8, 500).split(), seed=77)
    html_pages, expected_texts = zip(*(generator.page() for _ in range(300)))
    actual_texts = labeller.main_texts(pa.array(html_pages))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(actual_texts, expected_texts)
            ]
        )
        > 0.85
    )


def test_extracts_main_text_from_handwritten_and_edge_case_pages(spark, labeller):
    large_page = "<article>" + f"<p>{generate_text(7, 20)}" * 20_000
    pages_df = with_clashing_columns(
        pages(
            spark,
            [
                SEMANTIC_HTML,
                DIV_LAYOUT_HTML,
                DIV_LAYOUT_HTML,
                None,
                "",
                "<nav></nav>",
                large_page,
            ],
        ),
        "text",
    )
    expected = [MAIN_TEXT] * 3 + [""] * 3 + ["\n".join([generate_text(7, 20)] * 20_000)]
    assert collect_by_id(
        extract_main_text(pages_df, labeller), "text", "page_id"
    ) == dict(enumerate(expected))
    assert extract_main_text(pages_df.limit(0), labeller).isEmpty()


def test_labeller_keeps_all_blocks_without_training_data(spark):
    labeller = fit_block_labeller(
        create_literal_df(spark, [], "html string, text string")
    )
    assert labeller.main_texts(pa.array(["<nav>a</nav>b"])) == ["a\nb"]
