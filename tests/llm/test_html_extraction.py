import html
import itertools
import re

import numpy as np
import pytest

from farebox.llm import html_extraction, plans
from farebox.llm.dom import DomForest
from farebox.llm.html_extraction import (
    extract_text,
    extract_main_texts,
    train_extractor,
)
from farebox.llm.starter_pages import generate_seed_pages
from farebox.llm.tree_crf import TreeCRF
from tests.llm.site_layouts import generate_site_pages
from tests.llm.support import PAGE_SCHEMA, collect_by_id, table
from tests.support import connect_duckdb, data_dir

# Synthetic test pages, written independently of the seed page layouts.
LONG_PARAGRAPH = "The council met on Monday and, after a long debate about costs, agreed to mend the old bridge this year."
STORY = f"<h1>Bridge &amp; road</h1><p>{LONG_PARAGRAPH}</p><p>Why?</p><p>{LONG_PARAGRAPH} See <a href='/p'>the plan</a>.</p>"
ARTICLE_TEXT = f"Bridge & road {LONG_PARAGRAPH} Why? {LONG_PARAGRAPH} See the plan."
COMMENT_TEXT = "I have crossed that bridge every day for twenty years, and nobody ever asked me what should be done with it. "
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>"
    for name in ("Home", "Local news", "Sport", "About us")
)
LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Daily</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}"
    f"</article><aside><p>{COMMENT_TEXT}</p></aside></main><footer>All rights reserved.</footer>",
    "classes": f"<div id=cookieBar>We use cookies. {COMMENT_TEXT}<button>OK</button></div><div class='wrap has-sidebar'>"
    f"<div class=entry-content>{STORY}</div><div class=sidebar><p>{COMMENT_TEXT}</p></div></div>"
    f"<div id=comments><h2>Comments</h2>{f'<div class=c><p>{COMMENT_TEXT * 4}</p></div>' * 5}</div>",
    "nameless": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div><ul>{LINKS}</ul></div></div>"
    "<div>© Daily</div>",
    "nameless comments": f"<div><div>{STORY}</div><div>{f'<div><a href=/u>ann</a><p>{COMMENT_TEXT}</p></div>' * 4}</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td colspan=2>© Daily</table>",
    "interrupted": "<article>"
    + STORY.replace(
        "<p>Why",
        f"<div class=ad-slot>{COMMENT_TEXT}</div><p hidden>{COMMENT_TEXT}</p><form>Join us <input></form><p>Why",
    )
    + f"<div class=share-links><a href=/s>Share</a></div><section class=comments><p>{COMMENT_TEXT}</p></section></article>",
    "flat": f"<body><nav>{LINKS}</nav>{STORY}<footer>{COMMENT_TEXT}</footer>",
    "bare": STORY,
    "beside a sidebar": f"<div class='layout sidebar-right'><article>{STORY}</article><aside>{COMMENT_TEXT}</aside></div>",
    "in a grid for navigation": f"<div class=wy-grid-for-nav><nav>{LINKS}</nav><article>{STORY}</article></div>",
    "about the law": f"<nav>{LINKS}</nav><article class=legal>{STORY}</article><div class=legal>{COMMENT_TEXT}</div>",
}


@pytest.fixture(scope="module")
def model():
    return train_extractor()


def test_edge_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    crf = TreeCRF(rng.normal(size=(5, 3, 3)))
    features = rng.integers(5, size=(2, 7))
    potentials = crf.weights[features].sum(0)
    expected = np.zeros((7, 3, 3))
    for states in itertools.product(range(3), repeat=7):
        edges = np.arange(7), np.array([*states, 0])[parent], states
        expected[edges] += np.exp(potentials[edges].sum())
    assert np.allclose(
        crf.edge_marginals(parent, depth, features), expected / expected[0].sum()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d</p>e<div>f\n\t g</div>", "abc d e f g"),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        (
            "<a title='1 > 0' href=x>1 < 2 &lt;p&gt; &#233;&eacute;&nbsp;&amp;amp;</a>",
            "1 < 2 <p> éé &amp;",
        ),
        ("<ul><li>a<li>b</ul></div></p><td>c<svg/>d<script>never closed", "a b cd"),
        ("<b><p>a</b>b</p><p", "ab"),
        pytest.param(
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;{'<iframe>' * 50_000}b",
            "\ufffdAb",
            id="hostile",
        ),
    ],
)
def test_parses_html_leniently(page, text):
    forest = DomForest([page])
    assert forest.texts(np.ones(len(forest.kind), bool)) == [text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert extract_main_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            f"<section id=discussion><h2>Discussion</h2><p>{LONG_PARAGRAPH}</p></section>",
            f"Discussion {LONG_PARAGRAPH}",
        ),
        (f"<section id=related-work><p>{LONG_PARAGRAPH}</p></section>", LONG_PARAGRAPH),
        ("<h2 id=side-effects>Side effects</h2>", "Side effects"),
        ("<h2 id=social-impact>Social impact</h2>", "Social impact"),
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<p>It is un<x-em>believ</x-em>able.</p>", "It is unbelievable."),
        (f"<div class=werbung>{COMMENT_TEXT}</div>", ""),
        (f"<section id=comments><p>{COMMENT_TEXT}</p></section>", ""),
        (f"<div id=related><ul>{LINKS}</ul></div>", ""),
    ],
    ids=range(9),
)
def test_class_and_id_names_inside_article_are_soft_signals(model, part, text):
    page = f"<nav>{LINKS}</nav><article>{STORY}{part}<p>{LONG_PARAGRAPH}</p></article><footer>{COMMENT_TEXT}</footer>"
    assert extract_main_texts([page], model) == [
        " ".join(filter(None, (ARTICLE_TEXT, text, LONG_PARAGRAPH)))
    ]


def test_generalizes_to_layouts_not_in_seed_pages(model):
    pages, articles = zip(*generate_site_pages(400))
    assert (
        np.mean(np.array(extract_main_texts(pages, model)) == np.array(articles)) > 0.95
    )


def test_article_candidate_tie_breaks_by_document_order(model):
    page = (
        f"<div><p>{LONG_PARAGRAPH}</p></div><div><p>{LONG_PARAGRAPH.upper()}</p></div>"
    )
    forest = DomForest([page])
    assert html_extraction._find_landmarks(forest, forest.chars, forest.chars < 0)[
        1
    ] == [1]
    assert extract_main_texts([page], model)[0].startswith(LONG_PARAGRAPH)


def test_small_page_extraction_matches_brute_force_marginals(model):
    page = (
        f"<nav>Home</nav><article>{LONG_PARAGRAPH}<div class=ad>Buy</div></article>Bye"
    )
    forest = DomForest([page], model.lexicon)
    features, _ = html_extraction._build_features(forest, model.believed)
    nodes = np.arange(len(forest.kind))
    potentials = model.crf.weights[features]
    states = np.array(list(itertools.product(range(3), repeat=len(nodes))))
    scores = potentials.sum(0)[
        nodes, np.where(forest.parent < 0, 0, states[:, forest.parent]), states
    ].sum(1)
    content_probs = np.average(
        states == html_extraction.CONTENT, 0, np.exp(scores - scores.max())
    )
    assert (
        extract_main_texts([page], model)
        == forest.texts(content_probs > 0.5)
        == [LONG_PARAGRAPH]
    )


def test_learns_new_class_name_from_labelled_pages(spark, model):
    template = f"<article{{}}>{STORY}<div class=mainos{{}}><p>{COMMENT_TEXT}</p></div></article>"
    labelled_df = table(
        spark,
        [
            (n, None, template.format(' data-content="1"', ' data-content="0"'))
            for n in range(3)
        ],
        PAGE_SCHEMA,
    )
    custom_model = train_extractor(labelled_df, n_starter_pages=150)
    assert (
        extract_main_texts([template.format("", "")], custom_model)
        == [ARTICLE_TEXT]
        != extract_main_texts([template.format("", "")], model)
    )


def test_accuracy_on_held_out_pages(model):
    pages = generate_seed_pages(300, seed=99)
    forest = DomForest(pages)
    assert (
        np.mean(
            [
                a == b
                for a, b in zip(
                    extract_main_texts(pages, model), forest.texts(forest.label == 1)
                )
            ]
        )
        > 0.9
    )


def test_learns_site_specific_layout_from_labelled_pages(spark, model):
    template = f"<nav>{LINKS}</nav><aside{{}}>{STORY}</aside><div>{COMMENT_TEXT}</div>"
    labelled_df = table(
        spark,
        [(n, None, template.format(' data-content="1"') + " " * n) for n in range(60)],
        PAGE_SCHEMA,
    )
    custom_model = train_extractor(labelled_df, n_starter_pages=20)
    assert (
        extract_main_texts([template.format("")], custom_model)
        == [ARTICLE_TEXT]
        != extract_main_texts([template.format("")], model)
    )


def test_handles_edge_case_and_very_long_pages(spark, model):
    expected_by_page = {
        None: "",
        "": "",
        "<html><body></body></html>": "",
        f"<nav>{LINKS}</nav>": "",
        "<div>" * 3_000 + STORY: ARTICLE_TEXT,
        f"<nav>{LINKS}</nav><article>{STORY}{f'<p>{LONG_PARAGRAPH}' * 20_000}</article>": ARTICLE_TEXT
        + f" {LONG_PARAGRAPH}" * 20_000,
    }
    pages_df = table(
        spark, [(n, None, page) for n, page in enumerate(expected_by_page)], PAGE_SCHEMA
    )
    extracted = collect_by_id(extract_text(pages_df, model))
    assert [
        extracted[n].text == text for n, text in enumerate(expected_by_page.values())
    ] == [True] * len(expected_by_page)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    df = table(spark, [(STORY, 1)] * 2, "html string, text int")
    assert [tuple(row) for row in extract_text(df, model).collect()] == [
        (STORY, ARTICLE_TEXT)
    ] * 2
    assert extract_text(df.limit(0), model).collect() == []


def test_plan_extracts_article_from_each_sample_page(spark):
    extracted = collect_by_id(plans.main_text(spark, data_dir("sf0.1")))
    for page_id, page in (
        connect_duckdb(data_dir("sf0.1"))
        .sql("SELECT page_id, html FROM pages")
        .fetchall()
    ):
        article = re.sub(
            "</?b>", "", page[page.index("<article>") : page.index("</article>")]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert extracted[page_id][2:] == (text, len(text))
