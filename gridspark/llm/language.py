"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share (Ionescu, Popescu and Cahill, 2014). Each language is fitted one-vs-rest in the span of a
small set of landmark texts (the Nyström method), so the linear system has one row per landmark
regardless of the training set size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract,
    row_number,
    substring,
    when,
    xxhash64,
)

from gridspark.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
    run_start_mask,
    make_struct_array,
    unique_with_counts,
    iter_text_slices,
)
from gridspark.llm.frames import checkpoint_df, let, with_struct_fields
from gridspark.llm.sampling import sample_balanced_by_label
from gridspark.llm.words import code_points, text_offsets

UNDETERMINED = "und"
# The low bits of a 32-bit key hold the n-gram hash; the remaining bits hold the row index within a slice.
NGRAM_HASH_BITS = 22
SLICE_ROWS = 1 << (32 - NGRAM_HASH_BITS)
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")
BLOCK_CELLS = 1 << 21
# The linear system takes 128 MB at this limit.
MAX_LANDMARKS = 4096
# Each training text is augmented with an excerpt of one of these lengths so the model also learns short texts.
EXCERPT_CHARS = (8, 16, 32, 64, 128, 256, 512, 1024)


@dataclass(frozen=True)
class Spectra:
    """A sparse binary matrix with one row per text and one column per hashed n-gram, sorted by row."""

    texts: int
    row: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_n: int) -> "Spectra":
        """Extract lowercase character n-grams within words, with a space marking each word boundary."""
        codes = code_points(pc.utf8_lower(texts))
        alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32)
        char_map = np.where(np.strings.isalpha(alphabet.view("U1")), alphabet, SPACE)
        chars = np.pad(char_map[codes], (1, max_n), constant_values=SPACE)
        is_letter = chars != SPACE
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << NGRAM_HASH_BITS,
            np.diff(text_offsets(texts)),
        )

        size, keys = len(codes), []
        hashes = np.ones(size, np.uint32)
        in_word = is_letter[:size]
        for offset in range(max_n):
            hashes = (
                (hashes ^ hashes >> 15) + chars[offset : offset + size]
            ) * HASH_MULTIPLIER
            if offset == 1:
                in_word = in_word | is_letter[1 : 1 + size]
            elif offset > 1:
                in_word = in_word & is_letter[offset - 1 : offset - 1 + size]
            keys.append((row_bits | hashes >> (32 - NGRAM_HASH_BITS))[in_word])
        keys = np.sort(np.concatenate(keys))
        keys = keys[run_start_mask(keys)]
        return cls(
            len(texts),
            (keys >> NGRAM_HASH_BITS).astype(np.intp),
            keys & ((1 << NGRAM_HASH_BITS) - 1),
        )

    def norms(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.bincount(self.row, minlength=self.texts), 1))

    def times(self, slots: np.ndarray, matrix: "np.ndarray | SparseRows") -> np.ndarray:
        """Multiply the L2-normalized rows by ``matrix``, where ``slots`` maps each n-gram to its matrix row.

        The n-grams present in both operands are processed in dense blocks.
        """
        gram_slots = slots[self.gram]
        is_used = np.zeros(matrix.shape[0], bool)
        is_used[gram_slots] = True
        used_slots = np.flatnonzero(is_used)
        columns = (np.cumsum(is_used, dtype=np.int32) - 1)[gram_slots]
        presence = np.zeros((self.texts, len(used_slots)), bool)
        presence[self.row, columns] = True
        product = np.zeros((self.texts, matrix.shape[1]))
        block_size = BLOCK_CELLS // max(self.texts, matrix.shape[1])
        for start in range(0, len(used_slots), block_size):
            product += (
                presence[:, start : start + block_size].astype(np.float32)
                @ matrix[used_slots[start : start + block_size]]
            )
        return product / self.norms()[:, None]


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix with one ``value`` per column. Row ``i`` is nonzero at ``columns[pointers[i] : pointers[i + 1]]``."""

    pointers: np.ndarray
    columns: np.ndarray
    value: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.pointers) - 1, len(self.value)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        counts = self.pointers[rows + 1] - self.pointers[rows]
        columns = self.columns[concat_ranges(self.pointers[rows], counts)]
        dense = np.zeros((len(rows), len(self.value)), np.float32)
        dense[np.repeat(np.arange(len(rows)), counts), columns] = self.value[columns]
        return dense


@dataclass(frozen=True)
class Landmarks:
    """N-gram features of the landmark texts.

    ``matrix`` has one unit-norm column per landmark. Row 0 is reserved for out-of-vocabulary n-grams,
    followed by one row per entry in ``grams``.
    """

    max_n: int
    grams: np.ndarray
    matrix: np.ndarray | SparseRows

    @classmethod
    def of(cls, texts: pa.Array, max_n: int) -> "Landmarks":
        chunks = [
            Spectra.of(texts[start : start + SLICE_ROWS], max_n)
            for start in range(0, len(texts), SLICE_ROWS)
        ]
        landmark_ids = np.concatenate(
            [chunk.row + i * SLICE_ROWS for i, chunk in enumerate(chunks)]
        )
        all_grams = np.concatenate([chunk.gram for chunk in chunks])
        norms = np.concatenate([chunk.norms() for chunk in chunks])
        grams, counts = unique_with_counts(all_grams)
        return cls(
            max_n,
            grams,
            SparseRows(
                lengths_to_offsets([0, *counts]),
                landmark_ids[np.argsort(all_grams)],
                1 / norms,
            ),
        )

    def products(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each slice of texts along with the product of its n-gram features and ``matrix``."""
        slots = np.zeros(1 << NGRAM_HASH_BITS, np.int32)
        slots[self.grams] = np.arange(1, len(self.grams) + 1)
        for batch in batches:
            for texts in iter_text_slices(batch, max_rows=SLICE_ROWS):
                yield texts, Spectra.of(texts, self.max_n).times(slots, self.matrix)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the normalized kernel matrix, with one row per text and one column per landmark."""
        return np.concatenate([product for _, product in self.products([texts])])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Multiplying a text's kernel row by ``coefficients`` gives one score per language."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    coefficients: np.ndarray

    def folded(self) -> "LanguageModel":
        """Fold the coefficients into the landmark matrix, giving one column per language, if the result is small enough."""
        matrix = self.landmarks.matrix
        num_languages = len(self.languages)
        if matrix.shape[0] * num_languages > BLOCK_CELLS:
            return self
        blocks = np.array_split(
            np.arange(matrix.shape[0]),
            1 + matrix.shape[0] * matrix.shape[1] // BLOCK_CELLS,
        )
        weights = np.concatenate(
            [matrix[rows] @ self.coefficients for rows in blocks], dtype=np.float32
        )
        return LanguageModel(
            self.languages,
            replace(self.landmarks, matrix=weights),
            np.eye(num_languages),
        )


def train(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    language_column: str = "lang",
    *,
    max_n: int = 4,
    num_landmarks: int = 384,
    min_landmarks: int = 4,
    ridge: float = 0.05,
    max_rows: int = 6000,
    max_chars: int = 24_000_000,
) -> LanguageModel:
    """Fit a model on a language-balanced sample of at most ``max_rows`` documents and ``max_chars`` characters.

    Documents with no language label or no letters are ignored. Every sampled language is included in the
    model and gets an equal share of ``num_landmarks``, but at least ``min_landmarks``, drawn as excerpts
    of its texts. Raises ``ValueError`` if the total exceeds ``MAX_LANDMARKS``. The sample's kernel rows
    are computed on the executors.
    """
    doc_id = col(id_column).alias("id")
    texts_df = docs.select(doc_id, col(text).alias("text"))
    labels_df = docs.select(doc_id, col(language_column).alias("label"))
    sample_df = sample_balanced_by_label(
        texts_df, labels_df, max_rows, max_chars
    ).filter(has_letter(col("text")))
    sample_df = checkpoint_df(
        sample_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    languages = tuple(
        sorted(label for (label,) in sample_df.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel((), Landmarks.of(pa.array([""]), max_n), np.zeros((1, 0)))
    if (per_language := max(num_landmarks // len(languages), min_landmarks, 1)) * len(
        languages
    ) > MAX_LANDMARKS:
        raise ValueError(
            f"{per_language} landmarks for each of {len(languages)} languages are more than {MAX_LANDMARKS}."
        )

    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    selected = sample_df.withColumn("turn", rank).filter(col("turn") <= per_language)
    # Negate the rank so that each language's first landmarks use the longest excerpt lengths.
    selected = selected.select(
        "label", "turn", _sample_excerpt(-col("turn")).alias("excerpt")
    ).toArrow()
    excerpts = selected.sort_by([("label", "ascending"), ("turn", "ascending")])[
        "excerpt"
    ].combine_chunks()
    basis = Landmarks.of(excerpts, max_n)

    examples_df = sample_df.select(
        "label", explode(array("text", _sample_excerpt(col("draw")))).alias("example")
    )
    gram_matrix, rhs = _normal_equations(examples_df, basis, languages)
    # Diagonal jitter keeps the system nonsingular if two landmarks are identical.
    lhs = gram_matrix + ridge * basis.kernel(excerpts) + 1e-6 * np.eye(len(excerpts))
    return LanguageModel(languages, basis, np.linalg.solve(lhs, rhs)).folded()


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], replacing any existing columns with those names.

    Prediction uses the full text. The score is the top language's regression output: near 1 for a typical
    text and near 0 for one unlike the training data. Ties are broken alphabetically. Texts that are null
    or have no letters get ``und`` with score 0, as do all texts if the model had no training data.
    Duplicate rows get the same prediction, and empty input returns no rows.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for texts, kernel in model.landmarks.products(batches):
            contains_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            class_scores = np.column_stack(
                [
                    kernel @ model.coefficients,
                    np.where(contains_letter, -np.inf, np.inf),
                ]
            )
            score = np.where(
                contains_letter, np.clip(class_scores.max(axis=1), 0, 1), 0
            )
            yield make_struct_array(
                lang_pred=labels.take(class_scores.argmax(axis=1)), score=score
            )

    return with_struct_fields(
        docs,
        arrow_udf(predict, "struct<lang_pred: string, score: double>")(
            sanitize_text(text)
        ),
    )


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpt(length_index: Column) -> Column:
    length = lit(list(EXCERPT_CHARS))[pmod(length_index, len(EXCERPT_CHARS))]
    start = 1 + pmod(xxhash64("draw"), greatest(F.length("text") - length + 1, lit(1)))
    excerpt = substring("text", start.cast("int"), length)
    from_first_letter = regexp_extract(
        "text", rf"(?s)\p{{L}}.{{0,{max(EXCERPT_CHARS)}}}", 0
    )
    return let(
        excerpt,
        lambda candidate: when(has_letter(candidate), candidate).otherwise(
            from_first_letter
        ),
    )


def _normal_equations(
    examples_df: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute ``K'K`` and ``K'Y``, where ``K`` holds the examples' kernel rows and ``Y`` their one-vs-rest targets."""
    num_landmarks = basis.matrix.shape[1]

    def compute_kernel_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, kernel in basis.products(batches):
            yield make_list_array(
                kernel.astype(np.float32).ravel(), np.full(len(texts), num_landmarks)
            )

    kernel_df = examples_df.select(
        "label",
        arrow_udf(compute_kernel_rows, "array<float>")("example").alias("kernel"),
    )
    sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
    for batch in kernel_df.toArrow().to_batches(SLICE_ROWS):
        kernel = (
            batch["kernel"]
            .flatten()
            .to_numpy()
            .reshape(-1, num_landmarks)
            .astype(np.float64)
        )
        targets = batch["label"].to_numpy(zero_copy_only=False)[:, None] == np.array(
            languages, object
        )
        sums += kernel.T @ np.hstack([kernel, targets])
    return np.hsplit(sums, [num_landmarks])
