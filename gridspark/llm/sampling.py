"""Deterministic, size-limited sampling of training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    pmod,
    row_number,
    xxhash64,
)

from gridspark.llm.batches import sanitize_text
from gridspark.llm.frames import checkpoint_df

RANDOM_RANGE = 1 << 53
# Oversample so that random variation rarely leaves a label below its row quota.
OVERSAMPLING_FACTOR = 1.25


def sample_balanced_by_label(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> DataFrame:
    """Sample at most ``max_rows`` untruncated texts and ``max_chars`` characters, split evenly across labels.

    ``texts`` has ``id`` and ``text``; ``labels`` has ``id`` and ``label``. Rows are sampled by a hash of
    their id before any text is read, so only the sampled texts are shuffled. The result has ``text``,
    ``label``, a random sort key ``draw``, and a ``weight`` that restores each label's original frequency.
    Null ids and labels are dropped. Duplicate ids are deduplicated to the text that sorts last.
    """
    labeled_df = labels.dropna().join(texts.select("id"), "id", "semi")
    labeled_df = checkpoint_df(
        labeled_df.select(
            "id", "label", pmod(xxhash64("id"), RANDOM_RANGE).alias("draw")
        ).distinct()
    )
    label_counts = checkpoint_df(
        labeled_df.groupBy("label").agg(count("*").alias("population"))
    )
    num_labels = max(label_counts.count(), 1)
    if num_labels > max_rows:
        raise ValueError(
            f"{num_labels} labels do not fit into a sample of {max_rows} rows."
        )
    rows_per_label = max_rows // num_labels
    chars_per_label = max_chars // num_labels

    label_window = Window.partitionBy("label")
    sampled_ids = (
        labeled_df.join(broadcast(label_counts), "label")
        .filter(
            col("draw") / RANDOM_RANGE
            < (OVERSAMPLING_FACTOR * rows_per_label + 10) / col("population")
        )
        .withColumn("place", row_number().over(label_window.orderBy("draw")))
        .filter(col("place") <= rows_per_label)
    )
    cumulative_window = label_window.orderBy("draw").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample_df = (
        texts.join(broadcast(sampled_ids), "id")
        .groupBy("label", "draw", "population")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .filter(length("text") <= chars_per_label)
        .withColumns(
            {
                "rows": count("*").over(cumulative_window),
                "chars": F.sum(length("text")).over(cumulative_window),
            }
        )
        .filter((col("rows") <= rows_per_label) & (col("chars") <= chars_per_label))
    )
    weight = col("population") / count("*").over(label_window)
    return checkpoint_df(
        sample_df.select("text", "label", "draw", weight.alias("weight"))
    )
