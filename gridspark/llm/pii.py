"""Weakly supervised PII detection using only built-in Spark expressions.

Regexes extract candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts
each vote pattern across the corpus. From those counts, expectation-maximisation estimates each
labeler's precision per span source, and the resulting soft labels train a logistic classifier on the
votes and shape features. The classifier weights are embedded in the query plan as a literal, so
detection and redaction run per row, with no shuffle and no Python UDF.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    format_string,
    from_json,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from gridspark.llm.frames import with_struct_fields
from gridspark.llm.gazetteer import Gazetteer
from gridspark.llm.pii_candidates import (
    SPAN_SOURCES,
    Labeler,
    extract_candidates,
    build_labelers,
    get_source_attribute,
)
from gridspark.llm.spans import replace_spans
from gridspark.llm.weak_labels import LabelModel, fit_logistic

PII_KINDS = list(dict.fromkeys(source.kind for source in SPAN_SOURCES))
# Classifier features in addition to the labeler votes, as (match field, regex) pairs.
SHAPE_FEATURES = (
    ("value", ".{24}"),
    ("value", " "),
    ("before", r"""[:=][\s"']*$"""),
    ("before", r"(^|[.!?\n])\s*$"),
)
# Pseudo-count of each synthetic training example that encodes a decision by the strong labelers.
MIN_STRONG_EXAMPLES = 30
# Minimum soft label for a span with a strong positive vote and no strong negative vote.
STRONG_PROBABILITY = 0.8


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler precisions and classifier weights for each span source."""

    reliabilities: tuple[dict[str, float], ...]
    weights: np.ndarray
    gazetteer: Gazetteer


def train(
    docs: DataFrame, text_col: str = "text", gazetteer: Gazetteer | None = None
) -> SpanModel:
    """Train a model on all candidate spans in the corpus. No labels are required.

    Names are detected from context or from the ``gazetteer``, whose built-in lists are short.
    Only one count per source and feature combination is collected to the driver. A source with no
    matches keeps the prior that its labelers are mostly correct.
    """
    candidate = col("candidate")
    gazetteer = gazetteer or Gazetteer()
    labelers = build_labelers(gazetteer)
    candidates_df = docs.select(
        explode(extract_candidates(col(text_col))).alias("candidate")
    )
    counts = sorted(
        candidates_df.groupBy(
            candidate.source, _candidate_features(candidate, labelers)
        )
        .count()
        .collect()
    )
    fitted = [
        _fit_source(
            source.kind,
            labelers,
            [(features, count) for idx, features, count in counts if idx == source_idx],
        )
        for source_idx, source in enumerate(SPAN_SOURCES)
    ]
    reliabilities, weights = zip(*fitted, strict=True)
    return SpanModel(reliabilities, np.stack(weights), gazetteer)


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``spans`` column with the PII spans in the full text, sorted by kind and start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the classifier's
    ``score``. Valid emails, IP addresses, card numbers and international phone numbers are ``certain``
    and kept regardless of score; all others need at least 0.5. Spans of different kinds may overlap. A null
    or empty text has no spans, duplicate rows get the same spans, and empty input returns no rows.
    """
    weights = from_json(lit(json.dumps(model.weights.tolist())), "array<array<double>>")

    def score_candidate(candidate: Column) -> Column:
        features = _candidate_features(candidate, build_labelers(model.gazetteer))
        terms = zip_with(
            features,
            weights[candidate.source],
            lambda feature, weight: feature * weight,
        )
        score = 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x)))
        span = struct(
            get_source_attribute(candidate, lambda source: source.kind).alias("kind"),
            candidate.match.start.alias("start"),
            candidate.match.end.alias("end"),
            (
                get_source_attribute(candidate, lambda source: source.certain)
                & candidate.valid
            ).alias("certain"),
            score.alias("score"),
        )
        return struct(
            get_source_attribute(
                candidate, lambda source: PII_KINDS.index(source.kind)
            ),
            span.alias("span"),
        )

    sorted_spans = sort_array(
        transform(extract_candidates(col(text_col)), score_candidate)
    ).span
    spans = F.filter(sorted_spans, lambda span: span.certain | (span.score >= 0.5))
    return with_struct_fields(docs, struct(spans.alias("spans")))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Like ``find_personal_data``, but also replace each span in the text with a tag such as ``[EMAIL]``.

    Overlapping spans are merged into one tag, and a null text stays null. Span offsets refer to the original text.
    """
    redacted = replace_spans(
        col(text_col),
        col("spans"),
        lambda span: format_string("[%s]", upper(span.kind)),
    )
    return find_personal_data(docs, model, text_col).withColumn(text_col, redacted)


def _candidate_features(candidate: Column, labelers: tuple[Labeler, ...]) -> Column:
    conditions = [labeler.test(candidate) for labeler in labelers]
    conditions += [
        candidate.match[field].rlike(pattern) for field, pattern in SHAPE_FEATURES
    ]
    return array(lit(1), *(when(condition, 1).otherwise(0) for condition in conditions))


def _fit_source(
    kind: str,
    labelers: tuple[Labeler, ...],
    feature_counts: list[tuple[list[int], int]],
) -> tuple[dict[str, float], np.ndarray]:
    n_features = 1 + len(labelers) + len(SHAPE_FEATURES)
    features = np.array([features for features, _ in feature_counts], float).reshape(
        -1, n_features
    )
    counts = np.array([count for _, count in feature_counts], float)
    kind_labelers = {
        1 + i: labeler for i, labeler in enumerate(labelers) if kind in labeler.kinds
    }
    votes = features[:, [*kind_labelers]]
    label_model = LabelModel.fit(
        votes, np.array([labeler.sign for labeler in kind_labelers.values()]), counts
    )

    # With few examples, the classifier is regularised towards a shrunken copy of the label model's log-odds.
    prior = np.zeros(n_features)
    prior[0], prior[[*kind_labelers]] = label_model.log_odds()
    pos_cols, neg_cols = (
        [i for i, lf in kind_labelers.items() if lf.strong and lf.sign == sign]
        for sign in (1, -1)
    )
    is_strong_positive = features[:, pos_cols].any(axis=1) & ~features[:, neg_cols].any(
        axis=1
    )
    synthetic = [
        case
        for pos in pos_cols
        for case in [([0], 0), ([0, pos], 1), *(([0, pos, neg], 0) for neg in neg_cols)]
    ]
    examples = np.vstack(
        [
            features,
            *(np.isin(range(n_features), active_cols) for active_cols, _ in synthetic),
        ]
    )
    targets = np.append(
        np.maximum(
            label_model.posterior(votes), is_strong_positive * STRONG_PROBABILITY
        ),
        [y for _, y in synthetic],
    )
    weights = fit_logistic(
        examples,
        targets,
        np.append(counts, [MIN_STRONG_EXAMPLES] * len(synthetic)),
        prior / 2,
    )
    precisions = (label_model.right / (label_model.right + label_model.wrong)).tolist()
    return (
        dict(
            zip(
                (labeler.name for labeler in kind_labelers.values()),
                precisions,
                strict=True,
            )
        ),
        weights,
    )
