"""Tests for malformed HTML parsing, the linear-chain CRF against brute force, and extraction on unseen layouts."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import prose
from tests.support.tables import create_df
from tillhouse.llm.crf import ChainModel
from tillhouse.llm.html_blocks import parse_page
from tillhouse.llm.html_extraction import extract_main_text, train_extractor
from tillhouse.llm.page_labels import bootstrap_labels
from tillhouse.llm.queries import read_table

# Hand-written synthetic pages. {0} is the headline, {1} to {4} the article body, and {side} boilerplate.
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/c">Contact us</a></ul>'
LAYOUTS = [
    '<header><h1>Site</h1><nav>{menu}</nav></header><div id="cookie-bar"><p>{side}</div><main><article>'
    "<header><h1>{0}</h1></header><p>{1}<aside><p>{side}</aside><h2>{2}</h2><ul><li>{3}</ul><p>{4}</article>"
    '<section id="comments"><article><p>{side}</article><form><p>{side}</form></section></main><footer>{side}',
    '<body class="has-sidebar"><div class="topMenu">{menu}</div><div id="content"><h1>{0}</h1>'
    '<div class="entry-content"><p>{1}</p><div class="ad-slot">{side}</div><p>{2}</p><blockquote><p>{3}</p>'
    '</blockquote><p>{4}</p></div><div class="comment"><p>{side}</div></div><div class="sidebar"><p>{side}</div>',
    '<form id="page"><div>{menu}</div><div><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div><div>&copy; Site</div></form>',
    "<table><tr><td>{menu}<td><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<tr><td>&copy; Site</table>",
    '<div role="navigation">{menu}</div><div role="main"><h1>{0}</h1><div>{1}</div><div>{2}</div><div>{3}</div>'
    '<p style="display: none">{side}</p><div>{4}</div></div><div role="contentinfo">{side}</div>',
    '<div class="x1">{side}</div><article><h1>{0}</h1><section><p>{1}<p>{2}</section><section><pre>{3}</pre>{4}'
    '</section></article><div class="x2"><p>{side}<p>{side}<p>{side}<p>{side}<p>{side}</div>',
    '<article class="post topic-social"><h1>{0}</h1><p>{1}</p><p><a href="/x">{2}</a></p><figure><figcaption>{3}'
    '</figure><div aria-label="Advertisement">{side}</div><p>{4}</p><footer>{side}</footer><div id="comments">'
    "<h3>Comments</h3><p>{side}<p>{side}</div></article><aside><p>{side}<p>{side}<p>{side}<p>{side}<p>{side}"
    "<p>{side}<p>{side}<p>{side}<p>{side}</aside>",
    "<div>{menu}</div><div><div><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</div><div><h3>More</h3>{menu}</div></div>",
    '<article><h1>{0}</h1><p>{1} <span hidden>{side}</span><p>{2}</p><span class="ad">{side}</span><p>{3}</p>'
    '<div aria-hidden="true">{side}</div><p>{4}<label>Your mail <input></label></article>',
    "<main><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</article><section><h2>3 Comments</h2>"
    "<article><p>{side}</article><article><p>{side}</article></section></main>",
    "<article><header><h2>{0}</h2></header><p>{1}<p>{2}<p>{3}<p>{4}</article><footer>{side}</footer>",
    '<div class="page with-sidebar"><div class="post"><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</div>'
    '<div class="sidebar"><p>{side}</div></div>',
    '<main><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</main><article><h3><a href="/x">Other</a></h3><p>Read it.</article>',
    '<div class="navmenu">{menu}</div><div class="maincontent"><h1>{0}</h1><p>{1}<p>{2}<div class="adbox">{side}</div>'
    '<p>{3}<p>{4}<div class="commentlist"><p>{side}<p>{side}</div></div><div class="sitefooter">{side}</div>',
    '<div class="layout-sidebar"><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</article></div><div id="comments">'
    + "<p>{side}" * 30,
    '<div><h1>Site</h1></div><article><h1>{0}</h1><p>{1}<h2 id="feedback" class="section-header">{2}</h2><p>{3}'
    "<form><p>{side}<button>Go</button></form><p>{4}</article>",
    "<div>{menu}</div><div><h1>{0}</h1><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div><div><p>{4}</div></div>",
    "<div>{menu}</div><h1>{0}</h1><article><p>{1}<p>{2}<p>{3}<p>{4}</article><div>{side}</div>",
]


@pytest.fixture(scope="module")
def pages(spark, sample_source):
    return read_table(spark, sample_source, "pages")


@pytest.fixture(scope="module")
def model(pages):
    return train_extractor(bootstrap_labels(pages.filter("page_id % 2 = 0")))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "a<p>b <b>c</b>d<p> e\n\tf&nbsp;g<br>h </div>i",
            ["a", "b cd", "e f g h", "i"],
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9; 1 < 2", ["<p> &amp; éé 1 < 2"]),
        (
            '<title>t</title><SCRIPT>"</p>"</script><!-- <p>x --><a title="a>b" href=x\'y>c</a>',
            ["c"],
        ),
        ("a<style>never closed", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
        ("<button>word " * 50_000, [" ".join(["word"] * 50_000)]),
        (
            "a<svg><svg/><svg>x</svg>y</svg>b<span hidden><span>x</span>y</span>c<span hidden>d",
            ["abcd"],
        ),
    ],
    ids=range(9),
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [text for text, _, _ in parse_page(html).blocks] == blocks


def test_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    model = ChainModel(np.zeros(0), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=n) for n in (6, 1, 4)]
    marginals, _, log_partition = model.expectations(
        np.concatenate(chains), np.array([6, 1, 4])
    )

    partition_sums = []
    for scores, chain_marginals in zip(chains, np.split(marginals, [6, 7])):
        paths = np.array(list(product([0, 1], repeat=len(scores))))
        path_weights = np.exp(
            paths @ scores + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        assert model.decode(scores.tolist()) == paths[path_weights.argmax()].tolist()
        assert chain_marginals == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )
        partition_sums.append(path_weights.sum() * np.exp(-scores.sum() / 2))
    assert log_partition == pytest.approx(np.log(partition_sums).sum())


def test_training_recovers_true_model_marginals():
    rng = np.random.default_rng(2)
    true_model = ChainModel(
        np.array([2.0, -1.5, 0.5]), np.array([[0.8, -0.4], [-0.4, 0.3]])
    )
    features, lengths = rng.integers(0, 2, (4000, 5, 3)), np.full(4000, 5)
    paths = np.array(list(product([0, 1], repeat=5)))
    path_scores = features @ true_model.weights @ paths.T + true_model.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    labels = paths[(path_scores + rng.gumbel(size=path_scores.shape)).argmax(axis=1)]
    features = features.reshape(-1, 3)

    fitted_model = ChainModel.fit(features, labels.ravel(), lengths)

    actual, expected = (
        model.expectations(features @ model.weights, lengths)[0]
        for model in (fitted_model, true_model)
    )
    assert np.abs(actual - expected).max() < 0.03


def test_extracts_articles_from_held_out_pages(pages, model):
    held_out = pages.filter("page_id % 2 = 1").withColumn("source", pages.html)
    for page in extract_main_text(held_out, model).collect():
        fragments = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page.source)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        assert page.text == "\n".join(filter(None, lines))


def test_extracts_articles_from_hand_written_layouts(spark, model):
    rng = random.Random(12)
    lines = ["A headline", prose(rng, 60), "In short", prose(rng, 10), prose(rng, 40)]
    rows = [
        (layout.format(*lines, menu=MENU, side=prose(rng, 30)),) for layout in LAYOUTS
    ]

    result = extract_main_text(create_df(spark, "html string", rows), model).collect()

    assert [row.text.split("\n") for row in result] == [lines] * len(LAYOUTS)


def test_handles_edge_case_pages_and_extra_columns(spark, model):
    lines = [f"Paragraph {i} of a very long page." for i in range(20_000)]
    html_pages = [None, "", f"<nav>{MENU}</nav>", "<article><p>" + "<p>".join(lines)]
    rows = [(html, "old", 7) for html in html_pages * 2]

    result = extract_main_text(
        create_df(spark, "html string, text string, `odd.name` int", rows), model
    ).collect()

    assert [tuple(row) for row in result] == [
        (7, text) for text in ["", "", "", "\n".join(lines)] * 2
    ]


def test_handles_empty_input(spark):
    empty_df = create_df(spark, "html string", [])
    assert extract_main_text(
        empty_df, train_extractor(bootstrap_labels(empty_df))
    ).isEmpty()
