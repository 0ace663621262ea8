"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets and counted in the corpus and in the target. A document's weight
is the mean log ratio of the two frequencies over its features. Adding Gumbel noise and taking the
top scores samples documents without replacement, in proportion to the exponential of their weight.
Logarithms are stored as fixed-point thousandths, so the sample does not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    shiftright,
    substring,
    when,
)

from gridspark.llm.batches import (
    get_string_buffers,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    make_struct_array,
    iter_text_slices,
)
from gridspark.llm.crc import crc32
from gridspark.llm.frames import broadcast_if_small, checkpoint_df, with_struct_fields
from gridspark.session import create_report_df

FIXED_POINT_SCALE = 1000
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 14
# monotonically_increasing_id() numbers the rows of partition p starting at p * 2**33.
PARTITION_SHIFT = 33


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length ``min_words`` to ``max_words``, space-joined and hashed with CRC-32.

    A word is a sequence of lowercased ASCII letters, digits and non-ASCII characters.
    """

    min_words: int = 1
    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if not (1 <= self.min_words <= self.max_words and self.buckets > 0):
            raise ValueError(
                "A feature needs at least one word, and there must be a bucket for it."
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bucket of every n-gram. Each distinct n-gram is hashed once."""
        words, word_rows = _split_words(texts)
        separator = pa.scalar(b" ", words.type)
        row_indices = []
        buckets = []
        for n in range(self.min_words, self.max_words + 1):
            num_ngrams = max(len(words) - n + 1, 0)
            ngrams = words
            same_row = word_rows[:num_ngrams] == word_rows[n - 1 :]
            if n > 1:
                shifted = (words[shift : shift + num_ngrams] for shift in range(n))
                ngrams = pc.binary_join_element_wise(*shifted, separator).filter(
                    same_row
                )
            encoded = ngrams.dictionary_encode()
            buckets.append(
                (crc32(encoded.dictionary) % self.buckets)[encoded.indices.to_numpy()]
            )
            row_indices.append(word_rows[:num_ngrams][same_row])
        return np.concatenate(row_indices), np.concatenate(buckets)

    def counts(self, docs: DataFrame, text: str = "text") -> np.ndarray:
        """Count features per bucket over all texts, untruncated. Each task emits one partial count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for texts in iter_text_slices(batch["text"], SLICE_BYTES, SLICE_ROWS):
                    counts += np.bincount(self.of(texts)[1], minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = docs.select(sanitize_text(text).alias("text")).mapInArrow(
            count_partition, "bucket long, count long"
        )
        buckets, totals = (
            partial_counts.groupBy("bucket").sum("count").toArrow().columns
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = totals.to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """A fitted model. ``gains`` holds each bucket's log ratio of target to corpus frequency, in thousandths."""

    features: HashedNgramFeatures
    gains: np.ndarray


def train(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    target_text: str = "text",
    features: HashedNgramFeatures | None = None,
) -> ImportanceModel:
    """Fit an importance model from the feature counts of both DataFrames, with add-one smoothing.

    Null texts have no features, duplicate rows are counted each time they occur, and an empty DataFrame
    gives a uniform distribution over the buckets.
    """
    features = features or HashedNgramFeatures()
    target_counts = features.counts(target, target_text) + 1.0
    corpus_counts = features.counts(docs, text) + 1.0
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_features`` and ``weight`` (the floored mean log ratio), overwriting columns with those names.

    Texts are not truncated. A text that is null or contains no words has no features and a weight of 0.
    """
    return_type = "struct<n_features: long, weight: long>"
    return with_struct_fields(
        docs,
        map_texts(
            text, partial(_compute_weights, model), return_type, SLICE_BYTES, SLICE_ROWS
        ),
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, noisy ``score`` and ``rank`` (null unless sampled).

    Among rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are sampled
    and ranked from 1. Ties are broken by the smaller id. The noise depends only on the seed and the id,
    so duplicate rows get the same score and consecutive ranks. Rows with a null id have a null score and
    are excluded from sampling. Other columns are ignored, and empty input returns no rows.
    """
    features = model.features
    if not 0 <= percent <= 100:
        raise ValueError("Draw from 0 to 100 percent.")
    if 0 < min_words < features.min_words:
        raise ValueError(
            "A text that is long enough to be drawn must be long enough for a feature."
        )
    # A text has at least min_words words if and only if it has at least min_features features.
    min_features = sum(
        max(min_words - n + 1, 0)
        for n in range(features.min_words, features.max_words + 1)
    )
    weighted_df = add_importance_weights(
        docs.select(col(id_column).alias("id"), col(text).alias("text")), model
    ).drop("text")
    score = col("weight") + _gumbel_noise(seed, col("id"))
    scored_df = checkpoint_df(
        weighted_df.withColumns({"score": score, "row": monotonically_increasing_id()})
    )

    is_eligible = col("score").isNotNull() & (col("n_features") >= min_features)
    sample_size, min_score = _compute_score_cutoff(
        scored_df.filter(is_eligible), percent
    )
    is_candidate = is_eligible & (col("score") >= min_score)
    ranked_df = _with_global_rank(
        scored_df.filter(is_candidate), desc("score"), "id", "row"
    )
    ranked_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    result_df = ranked_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )
    return result_df.select(
        col("id").alias(id_column), "n_features", "weight", "score", "rank"
    )


def select_sampled_documents(
    docs: DataFrame, ranked_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose id has a rank in ``ranked_df``, the output of ``resample``.

    All columns and all rows of a sampled id are kept; rows with a null id are dropped. Text is not shuffled
    as long as the sampled ids are small enough to broadcast. If either input is empty, so is the result.
    """
    sampled_ids = checkpoint_df(
        ranked_df.filter(isnotnull("rank")).select(id_column).distinct()
    )
    return docs.join(broadcast_if_small(sampled_ids), id_column, "semi").select(
        *docs.columns
    )


def kl_divergence(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    target_text: str = "text",
    features: HashedNgramFeatures | None = None,
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) of the bucket distributions, in nats.

    The reduction from a corpus to its ``select_sampled_documents`` output measures the benefit of resampling
    before any model is trained on the sample. Features are counted and smoothed as in ``train``.
    """
    features = features or HashedNgramFeatures()
    target_counts = features.counts(target, target_text) + 1.0
    corpus_counts = features.counts(docs, text) + 1.0
    return float(
        np.average(
            np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            ),
            weights=target_counts,
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    data, offsets = get_string_buffers(pc.ascii_lower(texts))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), row_indices


def _compute_weights(model: ImportanceModel, texts: pa.Array) -> pa.StructArray:
    row_indices, buckets = model.features.of(texts)
    counts = np.bincount(row_indices, minlength=len(texts))
    totals = np.bincount(row_indices, model.gains[buckets], len(texts)).astype(np.int64)
    return make_struct_array(n_features=counts, weight=totals // np.maximum(counts, 1))


def _gumbel_noise(seed: int, key: Column) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


def _compute_score_cutoff(eligible_df: DataFrame, percent: float) -> tuple[int, int]:
    """Return the sample size and the minimum score in the sample.

    The histogram is safe to collect: scores are logarithms of 64-bit counts plus bounded noise, so there
    are fewer than 120,000 distinct values.
    """
    histogram = sorted(eligible_df.groupBy("score").count().collect(), reverse=True)
    sample_size = int(percent * sum(count for _, count in histogram) // 100)
    cumulative_counts = accumulate(count for _, count in histogram)
    return sample_size, next(
        (
            score
            for (score, _), total in zip(histogram, cumulative_counts, strict=True)
            if total >= sample_size
        ),
        0,
    )


def _with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a global ``rank`` using a range-partitioned sort. Only one row count per partition is collected."""
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("range", shiftright("place", PARTITION_SHIFT))
    partition_sizes = dict(sorted(sorted_df.groupBy("range").count().collect()))
    start_ranks = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    joined_df = sorted_df.join(
        broadcast(
            create_report_df(df.sparkSession, start_ranks, "range long, first long")
        ),
        "range",
    )
    return joined_df.select(
        *df.columns,
        (col("first") + col("place") % (1 << PARTITION_SHIFT)).alias("rank"),
    )
