"""All pages here, including their comments and ads, are synthetic test data."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from moundwork.llm.main_text import composed_pages, extract_main_text, train_extractor
from moundwork.llm.main_text.dom import Forest
from moundwork.llm.main_text.nodes import NodeTable
from tests.llm.corpus import (
    keeps_clashes,
    generate_text,
    records,
    with_conflicting_columns,
)

ONE, TWO, THREE, OTHER = (
    " ".join(generate_text(45, seed).split()) for seed in range(4)
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About</a></ul>"

PAGES = {
    f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{margin: 0}}</style>
    <script>var end = "</p>";</script><body class="has-sidebar">
    <div id="cookieNotice">We use cookies to make this site work. <button>Accept</button></div>
    <header><div>The Daily Test</div><nav>{MENU}</nav></header>
    <main><article><h1>Fish &amp; chips&#33;</h1><!-- <p>unseen</p> -->
    <p>{ONE} <a href="/x">a <i>li</i>nk</a>\n\t caf&eacute;<br>&lt;p&gt;
    <div class="ad-slot">Buy our wonderful soap today and save money</div>
    <h2>More</h2><p><b>{TWO}<p hidden>unseen<p>Short.</p>
    <ul><li>First point<li>Second point</ul>
    <form><label>Your address</label><input><select><option>One</select></form></article>
    <section id="comments"><h3>2 comments</h3><article><p>{OTHER}</p></article></section></main>
    <aside><p>{OTHER}</p>{MENU}</aside><footer>&copy; Nobody""": [
        "Fish & chips!",
        f"{ONE} a link café <p>",
        "More",
        TWO,
        "Short.",
        "First point",
        "Second point",
    ],
    f"""<div class="topMenu">{MENU}</div><div class="post"><h1>Named parts</h1>
    <div class="entry-content"><p>{ONE}</p><p>{TWO}</p></div></div>
    <div class="comment-list"><div><p>{OTHER}</p></div></div>
    <div class="site-footer"><p>{OTHER}</p></div>""": [
        "Named parts",
        ONE,
        TWO,
    ],
    f"""<div class="x1">{MENU}</div><div class="x2"><h1>No names</h1><p>{ONE}</p><p>{TWO}</p>
    <p>{THREE}</p></span></div><div class="x3">{MENU}</div><div>Made by nobody</div>""": [
        "No names",
        ONE,
        TWO,
        THREE,
    ],
    f"<nav>{MENU}</nav><footer>Only furniture here</footer>": [],
    f"<article><h1>Long</h1>{f'<p>{ONE}' * 5000}</article>": ["Long", *[ONE] * 5000],
    f"{'<div>' * 3000}<article><h1>Deep</h1><p>{ONE} &#{'0' * 5000}65;": [
        "Deep",
        f"{ONE} A",
    ],
    "<![broken <a href='": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(composed_pages(spark))


def build_node_table(*pages):
    forest = Forest()
    for page in pages:
        forest.add_page(page)
    return NodeTable(forest)


def test_extracts_main_text_from_handwritten_pages(spark, model):
    rows = [(page, "stale") for page in PAGES] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "html string, text string")
    )
    extracted_rows = records(extract_main_text(pages_df, model))
    assert Counter(row["html"] for row in extracted_rows) == dict.fromkeys(PAGES, 2)
    for row in extracted_rows:
        assert row["text"] == "\n\n".join(PAGES[row["html"]])
        assert keeps_clashes(row)
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_precision_and_recall_on_held_out_layouts(spark, model):
    node_table = build_node_table(
        *(row.html for row in composed_pages(spark, 300, seed=1).collect())
    )
    predicted = node_table.decode(model.log_odds(node_table.features()))
    char_counts = node_table.columns.chars
    labels = node_table.labels()
    assert char_counts[predicted & labels].sum() / char_counts[labels].sum() > 0.98
    assert char_counts[predicted & labels].sum() / char_counts[predicted].sum() > 0.98


def test_features_are_independent_of_labels_and_other_pages(spark):
    first_page, second_page = (row.html for row in composed_pages(spark, 2).collect())
    expected = build_node_table(
        second_page.replace("data-label", "data-other")
    ).features()
    assert np.array_equal(
        build_node_table(first_page, "", second_page).features()[-len(expected) :],
        expected,
    )


def test_decoding_finds_optimal_consistent_labeling():
    node_table = build_node_table(
        "<div><p>a</p><p>b</p></div><div>c<p>d</p></div><p></p>"
    )
    num_nodes = len(node_table.parent)
    is_text = node_table.columns.chars > 0
    valid_labelings = []
    for labeling in map(np.array, product([False, True], repeat=num_nodes)):
        has_selected_child = np.isin(
            np.arange(num_nodes), node_table.parent[1:][labeling[1:]]
        )
        if np.array_equal(labeling[~is_text], has_selected_child[~is_text]):
            valid_labelings.append(labeling)
    for scores in np.random.default_rng(7).normal(size=(200, num_nodes)):
        assert (
            node_table.decode(scores).tolist()
            == max(valid_labelings, key=scores.dot).tolist()
        )


def test_training_requires_both_node_classes(spark):
    with pytest.raises(ValueError, match="both"):
        train_extractor(
            spark.createDataFrame([("<p>unlabelled</p>",), (None,)], "html string")
        )
