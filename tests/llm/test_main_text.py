import html
import re

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import lstm, main_text, queries
from gridspark.llm.html_blocks import parse_page
from gridspark.llm.tag_paths import Leaves, marks_of, element_tokens
from tests.llm.site_layouts import (
    HELD_OUT_LAYOUTS,
    LINKS,
    MISLEADING_LAYOUTS,
    UNCONVENTIONAL_LAYOUTS,
    PAGE_WRAPPERS,
    THEME_LAYOUTS,
    UNSEEN_LAYOUTS,
)
from tests.llm.support import (
    collect_by_id,
    create_df,
    prose,
    records,
    read_sample_table,
)

PAGE_SCHEMA = "page_id long, html string"
FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 50)
TEXTS = {"a": FIRST, "b": SECOND, "title": prose(4, 6), "other": OTHER}


@pytest.fixture(scope="module")
def model(spark):
    return main_text.train(create_df(spark, [], PAGE_SCHEMA))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>un<b>bro</b>ken &amp; &#233;&lt;p&gt;\n\t x<br>y<p>z",
            ["unbroken & é<p> x", "y", "z"],
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>no</p> --><title>t</title>a',
            ["a"],
        ),
        ("a <![odd]> b <![ c>d &amp", ["a b d &"]),
        (
            '<div title="a>b">1 < 2</div></span></div><p hidden>no<p>yes',
            ["1 < 2", "yes"],
        ),
        (
            '<div style="display: none"><p>no</div><ul><li>a<li>b</ul><p>cut off <a hre',
            ["a", "b", "cut off"],
        ),
        (
            '<p>a<span class="x"><span>b</span>c</span><i hidden>no</i>d<img/>e',
            ["a", "bc", "de"],
        ),
    ],
)
def test_parse_page_extracts_leaf_blocks(page, blocks):
    assert [leaf.text for leaf in parse_page(page).leaves] == blocks


def test_joining_leaves_preserves_spacing_within_block():
    page = parse_page(
        '<p>un<b class="x">bro</b>ken <i id="y">and</i> <i id="z">so</i>.</p><p>on</p>'
    )
    assert page.text([True] * 7) == "unbroken and so. on"
    assert page.text([False, True, True, False, False, True, False]) == "broken ."


def reference_logits(model, page):
    """Compute logits with an unbatched forward pass, looping over elements, leaves and time steps."""
    weights = model.parameters
    leaves = Leaves.of([page], model.marks)
    element_vectors = []
    embeddings = dict(zip(model.marks.tolist(), weights["marks"]))
    zeros = np.zeros(len(weights["names"]))
    for element, features in zip(page.elements, leaves.element_measures):
        token_vectors = [
            sum(embeddings.get(m, zeros) for m in marks_of(token))
            for token in element_tokens(element.tag, element.names)
        ]
        vector = np.maximum(
            np.maximum(token_vectors, 0).sum(axis=0) @ weights["names"]
            + features @ weights["measures"],
            0,
        )
        element_vectors.append(
            (
                (
                    np.maximum(vector, element_vectors[element.parent][0])
                    if element_vectors
                    else vector
                ),
                vector,
            )
        )
    rows = [
        np.hstack([*element_vectors[leaf.holder], leaf_features])
        for leaf, leaf_features in zip(page.leaves, leaves.leaf_measures)
    ]
    inputs = [np.tanh(row @ weights["projection"]) for row in rows]

    def run_lstm(sequence, direction):
        hidden = cell = zeros
        for x in sequence:
            gates = (
                x @ weights[f"{direction}_input"]
                + hidden @ weights[f"{direction}_state"]
                + weights[f"{direction}_bias"]
            )
            input_gate, forget_gate, output_gate, _ = np.split(
                1 / (1 + np.exp(-gates)), 4
            )
            cell = forget_gate * cell + input_gate * np.tanh(np.split(gates, 4)[3])
            yield (hidden := output_gate * np.tanh(cell))

    layers = [
        inputs,
        [*run_lstm(inputs, "forward")],
        [*run_lstm(inputs[::-1], "backward")][::-1],
    ]
    return np.hstack(layers) @ weights["read_out"]


def test_batched_logits_match_reference_forward_pass(model):
    pages = [parse_page(layout.format(**TEXTS)) for layout in UNSEEN_LAYOUTS.values()]
    leaves = Leaves.of([parse_page(""), *pages], model.marks)
    batched_logits = lstm.logits(
        model.parameters, leaves.vectors(model.parameters)[0], leaves.lengths
    )
    np.testing.assert_allclose(
        batched_logits,
        np.concatenate([reference_logits(model, page) for page in pages]),
        atol=1e-3,
    )


def test_backpropagation_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in model.parameters.items()
    }
    leaves = Leaves.of(
        [
            parse_page(layout.format(**TEXTS))
            for layout in ["", *UNSEEN_LAYOUTS.values()]
        ],
        model.marks,
    )
    labels = rng.integers(2, size=leaves.lengths.sum())

    def compute_loss(weights):
        logits = lstm.logits(weights, leaves.vectors(weights)[0], leaves.lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = main_text.gradient(parameters, leaves, labels)
    assert gradients.keys() == parameters.keys()
    for name, gradient in gradients.items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(parameters | {name: parameters[name] + sign * perturbation})
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_input_change_affects_all_logits_in_its_sequence_only():
    rng = np.random.default_rng(1)
    parameters = lstm.initial_parameters(4, 3, rng)
    features = rng.normal(size=(8, 4))
    perturbed = features + (np.arange(8) == 4)[:, None]
    before, after = (
        lstm.logits(parameters, inputs, np.array([2, 5, 1]))
        for inputs in (features, perturbed)
    )
    assert (before != after).tolist() == [False] * 2 + [True] * 5 + [False]


@pytest.mark.parametrize(
    "layout",
    [
        f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="cookie-notice">{OTHER}</div>
        <main><article><p>{FIRST}</p><div class="advert">Buy now</div><p>Yes.</p><p>{SECOND}</p>
        <section id="comments"><article><p>{OTHER}</p></article></section></article>
        <aside><p>{OTHER}</p></aside></main><form><label>Mail</label></form><footer>{OTHER}</footer>""",
        f"""<body class="has-sidebar"><div id="topMenu">{LINKS}</div><div class="entry-content">{FIRST}<br>Yes.
        <br>{SECOND}</div><div class="sidebar"><p>{OTHER}</p></div><div class="copyright">2025</div>""",
        f"""<div>{LINKS}</div><div><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div>
        <div>{LINKS}</div><div>Imprint 2025</div>""",
    ],
    ids=["semantic elements", "named divs", "bare divs"],
)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert main_text.articles(model, pa.array([layout])).to_pylist() == [
        f"{FIRST} Yes. {SECOND}"
    ]


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_only_article_from_misleading_markup(model, layout):
    pages = [
        wrapper % MISLEADING_LAYOUTS[layout].format(**TEXTS)
        for wrapper in PAGE_WRAPPERS
    ]
    assert main_text.articles(model, pa.array(pages)).to_pylist() == [
        f"{FIRST} {SECOND}"
    ] * len(pages)


@pytest.mark.parametrize(
    "layout",
    ["regions and fields", "hosted blog", "custom elements", "recipe", "page builder"],
)
def test_extracts_article_despite_unconventional_element_names(model, layout):
    page = (UNCONVENTIONAL_LAYOUTS | THEME_LAYOUTS)[layout].format(**TEXTS)
    assert main_text.articles(model, pa.array([page])).to_pylist() == [
        f"{TEXTS['title']} {FIRST} {SECOND}"
    ]


@pytest.mark.parametrize(
    "families",
    [UNSEEN_LAYOUTS, UNCONVENTIONAL_LAYOUTS, THEME_LAYOUTS, HELD_OUT_LAYOUTS],
    ids=["unseen", "oddly named", "themes", "held out"],
)
def test_block_precision_and_recall_across_layout_families(model, families):
    pages = [parse_page(layout.format(**TEXTS)) for layout in families.values()]
    expected = np.array(
        [
            leaf.text in (FIRST, SECOND, TEXTS["title"])
            for page in pages
            for leaf in page.leaves
        ]
    )
    predicted = np.concatenate(model.choose(pages))
    assert expected[predicted].mean() >= 0.9 and predicted[expected].mean() >= 0.9


def test_handles_edge_case_pages(spark, model):
    deeply_nested = "<article>" + "<div><b>" * 3000 + "<p>é😀 x</p>" * 3000
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        deeply_nested,
        deeply_nested,
        f"<main>{'word ' * 300_000}",
    ]
    actual = records(
        main_text.extract_main_text(
            create_df(spark, [(None, page) for page in pages], PAGE_SCHEMA), model
        )
    )
    expected = [
        "",
        "",
        "",
        *[" ".join(["é😀 x"] * 3000)] * 2,
        " ".join(["word"] * 300_000),
    ]
    assert [row["n_chars"] for row in actual] == [len(text) for text in expected]
    assert [row["text"] for row in actual] == expected
    assert (
        records(main_text.extract_main_text(create_df(spark, [], PAGE_SCHEMA), model))
        == []
    )


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    actual = collect_by_id(queries.page_texts(spark, sample_dir), "page_id")
    for page in read_sample_table(sample_dir, "pages"):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        assert actual[page["page_id"]]["text"] == " ".join(
            html.unescape(article).split()
        )
