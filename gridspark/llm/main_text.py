"""Main text extraction from web pages, using a bidirectional LSTM to classify DOM leaves.

The network processes a page's leaves in both directions, encoding each as its tag path, hashed words and a few
numeric features, so every prediction has full-page context (Leonhardt, Anand and Khosla, 2020). It needs no manual
labels or heuristics: it is trained on thousands of synthetic layouts filled with text from the corpus itself.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, cycle
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from gridspark.llm import lstm
from gridspark.llm.batches import map_texts, lengths_to_offsets
from gridspark.llm.html_blocks import Page, parse_page
from gridspark.llm.optimise import Parameters, adam
from gridspark.llm.page_layouts import generate_synthetic_page
from gridspark.llm.sampling import sample_balanced_by_label
from gridspark.llm.tag_paths import Leaves, marks_of, element_tokens

PAGES_PER_STEP, PAGES_PER_TASK = 16, 256
# Only embed features seen in at least this many elements of the first synthetic pages, which excludes random class names.
MIN_MARK_USES, SURVEYED_PAGES = 2, 250
SEED = 42
# Fallback text for samples with no paragraphs, so that even an empty table produces a working model.
FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt. "
    * 8
)


@dataclass(frozen=True)
class LeafClassifier:
    """Network parameters and their embedding vocabulary (``marks``) of hashed tags and class tokens."""

    marks: np.ndarray
    parameters: Parameters

    def choose(self, pages: list[Page]) -> list[np.ndarray]:
        """Return a boolean mask for each page, selecting the leaves that belong to the article."""
        leaves = Leaves.of(pages, self.marks)
        logits = lstm.logits(
            self.parameters, leaves.vectors(self.parameters)[0], leaves.lengths
        )
        return np.split(logits > 0, lengths_to_offsets(leaves.lengths)[1:-1])


def train(
    pages: DataFrame,
    id_column: str = "page_id",
    html_column: str = "html",
    *,
    max_pages: int = 400,
    max_chars: int = 8_000_000,
) -> LeafClassifier:
    """Run ``fit`` on a possibly empty sample of at most ``max_pages`` pages and ``max_chars`` characters."""
    texts_df = pages.select(col(id_column).alias("id"), col(html_column).alias("text"))
    sample_df = sample_balanced_by_label(
        texts_df, texts_df.select("id", lit(0).alias("label")), max_pages, max_chars
    )
    parsed_pages = (
        parse_page(html)
        for _, html in sorted(sample_df.select("draw", "text").collect())
    )

    def distributed_map(func: Callable, seeds: Sequence[int]) -> list:
        return (
            pages.sparkSession.sparkContext.parallelize(seeds, len(seeds))
            .map(func)
            .collect()
        )

    return fit(
        [
            leaf.text
            for page in parsed_pages
            for leaf in page.leaves
            if len(leaf.text) > 60
        ],
        distributed_map,
    )


def fit(
    paragraphs: list[str],
    map_fn: Callable = map,
    *,
    layouts: int = 3072,
    width: int = 24,
    steps: int = 1536,
    seed: int = SEED,
) -> LeafClassifier:
    """Train on ``layouts`` synthetic pages built from the paragraphs, using ``map_fn`` to run the tasks."""
    paragraphs = paragraphs or [
        FILLER_TEXT[:end] for end in range(100, len(FILLER_TEXT), 7)
    ]
    sampled_elements = (
        element
        for page, _ in _generate_synthetic_pages(paragraphs, SURVEYED_PAGES, seed)
        for element in page.elements
    )
    token_counts = Counter(
        token
        for element in sampled_elements
        for token in element_tokens(element.tag, element.names)
    )
    feature_counts = Counter(
        feature
        for token, count in token_counts.items()
        for feature in marks_of(token) * min(count, MIN_MARK_USES)
    )
    vocabulary = np.array(
        sorted(
            feature
            for feature, count in feature_counts.items()
            if count >= MIN_MARK_USES
        )
    )

    task_batches = map_fn(
        partial(_batch_by_length, paragraphs, vocabulary),
        range(seed, seed + max(layouts // PAGES_PER_TASK, 1)),
    )
    # Train inside a task, where matrix products are single-threaded. On matrices this small, extra threads only busy-wait.
    (parameters,) = map_fn(
        partial(
            _fit_parameters,
            [*chain.from_iterable(task_batches)],
            len(vocabulary),
            width,
            steps,
        ),
        [seed],
    )
    return LeafClassifier(vocabulary, parameters)


def gradient(parameters: Parameters, leaves: Leaves, labels: np.ndarray) -> Parameters:
    """Compute the gradient of the mean cross-entropy by backpropagating through the LSTM and the tag paths."""
    vectors, activations = leaves.vectors(parameters)
    lstm_grads, d_vectors = lstm.gradient(parameters, vectors, leaves.lengths, labels)
    return lstm_grads | leaves.gradient(parameters, activations, d_vectors)


def extract_main_text(
    pages: DataFrame, model: LeafClassifier, html_column: str = "html"
) -> DataFrame:
    """Add or overwrite the ``text`` and ``n_chars`` columns with the article and its length, without a shuffle.

    The whole page is parsed, regardless of length or malformed nesting, and the selected blocks are joined
    with single spaces. Null or empty pages, and pages without an article, produce an empty string. Duplicate
    rows get identical results, and an empty input returns no rows.
    """
    extracted_df = pages.withColumn(
        "text",
        map_texts(html_column, partial(articles, model), "string", max_bytes=1 << 20),
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def articles(model: LeafClassifier, pages: pa.Array) -> pa.StringArray:
    parsed_pages = [parse_page(html) for html in pages.to_pylist()]
    return pa.array(
        map(Page.text, parsed_pages, model.choose(parsed_pages)), pa.string()
    )


def _generate_synthetic_pages(
    paragraphs: list[str], num_pages: int, seed: int
) -> list[tuple[Page, list[bool]]]:
    tokenized_paragraphs = [text.split() for text in paragraphs]
    rng = Random(seed)
    return [
        generate_synthetic_page(tokenized_paragraphs, rng) for _ in range(num_pages)
    ]


def _batch_by_length(
    paragraphs: list[str], marks: np.ndarray, seed: int
) -> list[tuple[Leaves, np.ndarray]]:
    """Generate pages and batch them by length, since the longest page determines the cost of a training step."""
    examples = sorted(
        _generate_synthetic_pages(paragraphs, PAGES_PER_TASK, seed),
        key=lambda example: len(example[1]),
    )
    batches = (zip(*batch, strict=True) for batch in batched(examples, PAGES_PER_STEP))
    return [
        (Leaves.of(pages, marks), np.concatenate(labels, dtype=np.float32))
        for pages, labels in batches
    ]


def _fit_parameters(
    examples: list[tuple[Leaves, np.ndarray]],
    marks: int,
    width: int,
    steps: int,
    seed: int,
) -> Parameters:
    rng = np.random.default_rng(seed)
    batches = cycle(sorted(examples, key=lambda _: rng.random()))
    leaves, _ = next(batches)
    initial_parameters = leaves.initial_parameters(marks, width, rng)
    initial_parameters |= lstm.initial_parameters(
        leaves.vectors(initial_parameters)[0].shape[1], width, rng
    )
    return adam(
        initial_parameters,
        lambda parameters: gradient(parameters, *next(batches)),
        steps,
        rate=0.01,
    )
