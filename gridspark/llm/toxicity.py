"""Toxicity classification by multiple-instance learning: a sentence model trained on document labels.

Each sentence is scored by logistic regression on its words and word stems, and a document is toxic
if any of its sentences is (noisy-or). Fitting this to document labels needs no sentence labels,
does not dilute a single insult in a long text, and locates the toxic sentences. A sentence without
evidence contributes nothing, so length alone cannot make a text toxic. A leak term, applied once
per document, accounts for toxicity that the sentences do not explain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log, when

from gridspark.llm.batches import (
    make_list_array,
    map_texts,
    run_start_mask,
    make_struct_array,
    iter_text_slices,
)
from gridspark.llm.frames import with_struct_fields
from gridspark.llm.optimise import Parameters, adam, sigmoid
from gridspark.llm.sampling import sample_balanced_by_label
from gridspark.llm.words import Words, find

SENTENCE_ENDS = [ord(mark) for mark in ".!?\n。！？"]
STEM_LENGTHS = (None, 3, 5, 7)
# The sentence model's intercept and the initial document leak, both in log odds.
BIAS, START_LEAK = -7.0, -5.0
# Sentences below this probability are ignored, so that weak signals cannot accumulate.
MIN_SENTENCE_SCORE = 0.05
# The G statistic a stem needs to be selected as a feature; one in two thousand reaches it by chance.
MIN_LIKELIHOOD_RATIO = 10.8
# The L1 penalty on the log likelihood for a feature at that threshold; it keeps spurious weights at zero.
WEIGHT_PENALTY = 0.8
# The fraction of features dropped in each step, so that insults that only occur with others are also learned.
DROPOUT_RATE = 0.15
TRAINING_STEPS = 400
SEED = 42
SCORES_SCHEMA = """struct<score: double, predicted: int,
    sentences: array<struct<start: long, end: long, score: double>>>"""


@dataclass(frozen=True)
class Bags:
    """Texts as bags of sentences, with a sparse index of the features present in each sentence."""

    texts: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hit_sentence: np.ndarray
    hit_feature: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: np.ndarray) -> "Bags":
        words = Words.of(texts)
        is_sentence_start = run_start_mask(
            np.cumsum(np.isin(words.codes, SENTENCE_ENDS), dtype=np.int32)[words.start]
        )
        feature_indices = find(features, _hash_stems(words).ravel()).reshape(
            len(STEM_LENGTHS), -1
        )
        stem_indices, word_indices = np.nonzero(feature_indices >= 0)
        hits = np.unique(
            (np.cumsum(is_sentence_start)[word_indices] - 1) << 32
            | feature_indices[stem_indices, word_indices]
        )
        row = words.row[is_sentence_start]
        start = words.start[is_sentence_start]
        end = words.end[np.roll(is_sentence_start, -1)]
        text_offset = words.offsets[row]
        return cls(
            len(texts),
            row,
            start - text_offset,
            end - text_offset,
            hits >> 32,
            hits & 0xFFFFFFFF,
        )

    @classmethod
    def joined(cls, parts: list["Bags"]) -> "Bags":
        num_texts, num_sentences, columns = 0, 0, []
        for part in parts:
            hits = part.hit_sentence + num_sentences, part.hit_feature
            columns.append((part.row + num_texts, part.start, part.end, *hits))
            num_texts = num_texts + part.texts
            num_sentences = num_sentences + len(part.row)
        return cls(num_texts, *map(np.concatenate, zip(*columns, strict=True)))

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.hit_sentence, weights[self.hit_feature], len(self.row)
        )

    def hazards(self, logits: np.ndarray) -> np.ndarray:
        """Return, for each text, the negative log probability that none of its sentences is toxic."""
        return np.bincount(self.row, np.logaddexp(0, logits), self.texts).astype(
            np.float64
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float = BIAS
    leak: float = 0.0

    def score(self, texts: pa.Array) -> pa.StructArray:
        bags = Bags.of(texts, self.features)
        logits = bags.logits(self.weights, self.bias)
        logits[sigmoid(logits) < MIN_SENTENCE_SCORE] = -np.inf
        leak = self.leak * (np.bincount(bags.row, minlength=len(texts)) > 0)
        score = leak - (1 - leak) * np.expm1(-bags.hazards(logits))
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, bags.row, logits)
        is_flagged = (
            (score[bags.row] >= 0.5)
            & (logits >= np.minimum(max_logits, 0)[bags.row])
            & np.isfinite(logits)
        )
        spans = make_struct_array(
            start=bags.start[is_flagged],
            end=bags.end[is_flagged],
            score=sigmoid(logits[is_flagged]),
        )
        sentences = make_list_array(
            spans, np.bincount(bags.row[is_flagged], minlength=len(texts))
        )
        return make_struct_array(
            score=score, predicted=(score >= 0.5).astype(np.int32), sentences=sentences
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    *,
    max_rows: int = 8000,
    max_chars: int = 24_000_000,
) -> ToxicityModel:
    """Fit a model on a class-balanced sample of at most ``max_rows`` documents and ``max_chars`` characters.

    Labels other than 0 and 1 are ignored. The features are all stems in the sample that are significantly more
    common in toxic documents. Unless both classes are present, no features are selected and all texts score
    low, except when every example was toxic.
    """
    join_key = col(id_column).alias("id")
    labels = labels.select(join_key, col(label).cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    sample = sample_balanced_by_label(
        docs.select(join_key, col(text).alias("text")), labels, max_rows, max_chars
    )
    table = sample.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "label", "text")]
    )
    if not len(table):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    is_toxic = table["label"].to_numpy() == 1
    sample_weight = table["weight"].to_numpy()
    features, g_statistics = _select_toxic_stems(
        sample, int(is_toxic.sum()), int((~is_toxic).sum())
    )
    bags = Bags.joined(
        [
            Bags.of(texts, features)
            for texts in iter_text_slices(table["text"].combine_chunks())
        ]
    )
    fitted = _fit_noisy_or(
        bags, g_statistics, is_toxic, sample_weight / sample_weight.min()
    )
    is_nonzero = fitted["weights"] > 0
    return ToxicityModel(
        features[is_nonzero],
        fitted["weights"][is_nonzero],
        leak=float(sigmoid(fitted["leak"][0])),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, ``predicted`` and the toxic ``sentences``, replacing existing columns with those names.

    The whole text is scored, and ``predicted`` is 1 when the score is at least 0.5. Sentences are code point
    spans with an exclusive end. A toxic text lists those with a probability of at least 0.5 or, if there are
    none, its highest-scoring ones, including ties. A null or wordless text scores 0. Duplicate rows get the
    same score, and an empty table gives no rows.
    """
    return with_struct_fields(docs, map_texts(text, model.score, SCORES_SCHEMA))


def _hash_stems(words: Words) -> np.ndarray:
    return np.stack([words.hashes(length) for length in STEM_LENGTHS])


def _distinct_stems(texts: pa.Array) -> pa.ListArray:
    words = Words.of(texts)
    stems_per_text = np.split(
        _hash_stems(words), np.searchsorted(words.row, np.arange(1, len(texts))), axis=1
    )
    distinct = [np.unique(stems).view(np.int64) for stems in stems_per_text]
    return make_list_array(np.concatenate(distinct), [len(stems) for stems in distinct])


def _select_toxic_stems(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems associated with toxic documents and their G statistics (likelihood-ratio test)."""
    if not num_toxic or not num_clean:
        return np.empty(0, np.uint64), np.empty(0)
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    stems = repartitioned.select(
        "label",
        explode(map_texts("text", _distinct_stems, "array<long>")).alias("stem"),
    )
    counts = stems.groupBy("stem").agg(
        F.sum("label").alias("toxic"), count("*").alias("all")
    )
    toxic_rate = num_toxic / (num_toxic + num_clean)
    toxic_freq = col("toxic")
    doc_freq = col("all")
    docs_without_stem = num_toxic + num_clean - doc_freq
    contingency_cells = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (num_toxic - toxic_freq, docs_without_stem * toxic_rate),
        (
            docs_without_stem - num_toxic + toxic_freq,
            docs_without_stem * (1 - toxic_rate),
        ),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    # Rare stems cannot reach the threshold, so also keep those found in several toxic documents and no clean ones.
    selected = counts.filter(
        (toxic_freq > doc_freq * toxic_rate) & (g_statistic >= MIN_LIKELIHOOD_RATIO)
        | (toxic_freq == doc_freq) & (toxic_freq > 1)
    )
    scored_stems = selected.select("stem", g_statistic.alias("evidence"))
    stems, g_statistics = (
        column.to_numpy() for column in scored_stems.toArrow().sort_by("stem").columns
    )
    return stems.view(np.uint64), g_statistics


def _fit_noisy_or(
    bags: Bags,
    g_statistics: np.ndarray,
    is_toxic: np.ndarray,
    sample_weight: np.ndarray,
) -> Parameters:
    """Maximise the noisy-or likelihood. Weights are non-negative, so no word can offset a toxic one."""
    num_features = len(g_statistics)
    rng = np.random.default_rng(SEED)
    penalties = WEIGHT_PENALTY / np.maximum(g_statistics / MIN_LIKELIHOOD_RATIO, 1) ** 3
    baseline_hazards = bags.hazards(np.full(len(bags.row), BIAS))

    def compute_gradient(parameters: Parameters) -> Parameters:
        keep_mask = rng.random(num_features) >= DROPOUT_RATE
        logits = bags.logits(parameters["weights"] * keep_mask, BIAS)
        hazards = np.clip(
            bags.hazards(logits)
            - baseline_hazards
            + np.logaddexp(0, parameters["leak"]),
            1e-12,
            50,
        )
        d_hazards = sample_weight * np.where(is_toxic, -1 / np.expm1(hazards), 1)
        d_logits = d_hazards[bags.row] * sigmoid(logits)
        return {
            "weights": np.bincount(
                bags.hit_feature, d_logits[bags.hit_sentence], num_features
            )
            * keep_mask
            + penalties,
            "leak": d_hazards.sum() * sigmoid(parameters["leak"])
            + parameters["leak"]
            - START_LEAK,
        }

    initial_parameters = {
        "weights": np.zeros(num_features),
        "leak": np.array([START_LEAK]),
    }
    return adam(
        initial_parameters,
        compute_gradient,
        TRAINING_STEPS,
        rate=0.2,
        non_negative=("weights",),
    )
