"""Tests for main-text extraction. The hand-written pages, including their comments and notices, are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from casaflow.llm import queries
from casaflow.llm.corpus import TABLE_SCHEMAS
from casaflow.llm.crf import ChainModel
from casaflow.llm.main_text import (
    TrainingConfig,
    extract_main_text,
    label_by_markup,
    predict_main_texts,
    train_extractor,
)
from casaflow.llm.page_layouts import generate_labelled_pages
from tests.support import create_dataframe, collect_sorted_tuples

_LABELLED_SCHEMA = "html string, main_text string"
FIRST_PARAGRAPH = "The council met on Monday to discuss the new bridge, which has been under construction for three years."
SECOND_PARAGRAPH = "Engineers said that the remaining work would take until spring, provided that the river stays low."
READER_COMMENT = "I have crossed that river every day for twenty years and never seen a single worker there. Unbelievable."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Contact us")
)
STORY_HTML = f"<h1>Bridge delayed</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p>"
STORY_TEXT = f"Bridge delayed\n\n{FIRST_PARAGRAPH}\n\nWhat next\n\n{SECOND_PARAGRAPH}"

PAGES = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{STORY_HTML}
        <footer>Filed under bridges.</footer></article><section id=comments><h2>2 comments</h2>
        <article><p>{READER_COMMENT * 5}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>
        <footer>© The Daily</footer>""",
    "named": f"""<body class="single has-sidebar"><div id=cookieBar><p>{READER_COMMENT}</p></div><ul class=mainMenu>{NAV_LINKS_HTML}</ul>
        <div class="layout sidebar-right"><div class="post-body">{STORY_HTML}<div class="ad-slot"><p>{READER_COMMENT}</p></div></div>
        <div class="user-comments"><div class="content"><p>{READER_COMMENT * 3}</p></div></div></div></body>""",
    "unnamed": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{STORY_HTML}</div><div><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div>
        <div>© 2021 The Daily. All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{STORY_HTML}<tr><td><a href=/a>About</a> | <a href=/b>Jobs</a></table>",
    "in a form": f"<form><nav><ul>{NAV_LINKS_HTML}</ul></nav><div>{STORY_HTML}</div><footer>{READER_COMMENT}</footer></form>",
    "interrupted": f"""<article><header><h1>Bridge delayed</h1><p class=byline>By A. Writer</p></header><p>{FIRST_PARAGRAPH}
        <aside><p>{READER_COMMENT}</aside><form><p>Get our newsletter every morning.<button>Join</button></form>
        <h2>What next</h2>
        <script>document.write("<p>no</p>")</script><p hidden>{READER_COMMENT}<p>{SECOND_PARAGRAPH}<!-- <p>no</p> --><div class="sh""",
    "flat": f"<div><ul>{NAV_LINKS_HTML}</ul></div>{STORY_HTML}<div>&copy; The Daily, all rights reserved.</div>",
    "line breaks": f"<article><h1>Bridge delayed</h1>{FIRST_PARAGRAPH}<br> <br><b>What<br>next</b><br><br>{SECOND_PARAGRAPH}</article>",
    "teasers": f"<article>{STORY_HTML}</article>"
    + f"<article><h3><a href=/x>Also read</a></h3>{READER_COMMENT * 3}</article>" * 2,
    "bare": STORY_HTML,
}


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    return train_extractor(create_dataframe(spark, _LABELLED_SCHEMA, []))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    crf = ChainModel(
        dict(zip("abcd", range(4))), rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    )
    sequences = [
        [["abcd"[i], "unseen"] for i in rng.permutation(4)[:length]]
        for length in (3, 0, 1, 4, 2, 4)
    ]

    def score(sequence, labels) -> float:
        emission_score = sum(
            crf.weights[crf.feature_numbers[features[0]], label]
            for features, label in zip(sequence, labels)
        )
        return emission_score + sum(crf.transitions[pair] for pair in pairwise(labels))

    best_paths = [
        max(
            product(range(3), repeat=len(sequence)),
            key=lambda labels: score(sequence, labels),
        )
        for sequence in sequences
    ]
    assert crf.decode(sequences) == list(map(list, best_paths))


def test_training_learns_label_transitions():
    sequences = [
        [[f"starts with {first_label}"], *[["plain"]] * length]
        for first_label in (0, 1)
        for length in range(1, 6)
    ]
    labels = [
        [(first_label + position) % 2 for position in range(length + 1)]
        for first_label in (0, 1)
        for length in range(1, 6)
    ]
    assert ChainModel.train(sequences, labels).decode(
        [[["starts with 1"], *[["plain"]] * 9]]
    ) == [[1, 0] * 5]


def test_high_precision_and_recall_on_held_out_layouts(model):
    pages, expected_texts = zip(*generate_labelled_pages(400, seed=99))
    n_correct = n_predicted = n_expected = 0
    for predicted, expected in zip(
        predict_main_texts(model, list(pages)), expected_texts
    ):
        n_correct += sum(
            map(len, set(predicted.split("\n\n")) & set(expected.split("\n\n")))
        )
        n_predicted = n_predicted + len(predicted.replace("\n", ""))
        n_expected = n_expected + len(expected.replace("\n", ""))
    assert min(n_correct / n_predicted, n_correct / n_expected) > 0.96


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_hand_written_pages(model, layout):
    assert predict_main_texts(model, [PAGES[layout]]) == [STORY_TEXT]


def test_decodes_html_entities_once_and_collapses_whitespace(model):
    page = "<article><p> Caf&eacute;&nbsp;&#x41;<b>B</b>\n\t<i>c</i><br>&amp;lt; 1 < 2 &dollar;.<ul><li>One<li>Two</ul>"
    assert predict_main_texts(model, [page]) == [
        "Café AB c &lt; 1 < 2 $.\n\nOne\n\nTwo"
    ]


def test_training_labels_determine_main_text(spark):
    def make_page(index: int) -> str:
        return f"<article><h1>Title {index}</h1><p>{FIRST_PARAGRAPH}</p></article><aside><p>{READER_COMMENT}</p></aside>"

    labelled_df = create_dataframe(
        spark,
        _LABELLED_SCHEMA,
        [
            {"html": make_page(index), "main_text": READER_COMMENT}
            for index in range(60)
        ],
    )
    assert predict_main_texts(
        train_extractor(labelled_df, TrainingConfig(max_pages=10, n_layouts=0)),
        [make_page(99)],
    ) == [READER_COMMENT]


def test_extraction_handles_edge_case_rows(spark, model):
    long_page = "<div>" * 5000 + "<article>" + f"<p>{FIRST_PARAGRAPH}" * 8000
    rows = [
        *[{"page_id": 1, "url": "u", "html": STORY_HTML}] * 2,
        {"html": STORY_HTML},
        {"page_id": 2},
        {"page_id": 3, "html": ""},
        {
            "page_id": 4,
            "html": f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><footer>{READER_COMMENT}</footer>",
        },
        {"page_id": 5, "html": long_page},
    ]
    pages = create_dataframe(spark, TABLE_SCHEMAS["pages"], rows).selectExpr(
        "*", "0 text", "'x' n_chars", "1 main_text", "2 draw"
    )
    texts = {
        None: STORY_TEXT,
        1: STORY_TEXT,
        2: "",
        3: "",
        4: "",
        5: "\n\n".join([FIRST_PARAGRAPH] * 8000),
    }
    expected = [
        (page_id, texts[page_id], len(texts[page_id]))
        for page_id in (None, 1, 1, 2, 3, 4, 5)
    ]
    assert (
        collect_sorted_tuples(
            extract_main_text(pages, model), "page_id", "text", "n_chars"
        )
        == expected
    )
    assert (
        label_by_markup(pages).isEmpty()
        and extract_main_text(pages.limit(0), model).isEmpty()
    )


def test_extracts_article_from_sample_pages(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        fragments = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", fragment)).split())
            for fragment in fragments
        )
        expected.append((page["page_id"], "\n\n".join(filter(None, blocks))))
    assert (
        collect_sorted_tuples(
            queries.page_main_texts(spark, sample_dir), "page_id", "text"
        )
        == expected
    )
