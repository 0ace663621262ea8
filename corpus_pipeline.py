"""Corpus preprocessing pipeline: language ID, deduplication, decontamination, PII redaction and tokenisation.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return only the columns of ``documents``. Empty input produces empty output. Stages that drop rows
register an audit builder through ``explain``, and ``run`` writes the resulting audit records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from gridspark.llm import decontamination, language, pieces, pii, simhash
from gridspark.llm.frames import checkpoint_df
from gridspark.llm.tables import read_table
from gridspark.session import new_scratch_path

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Texts in a trained language score near 1, and even mixed or very short ones exceed this. Others score near 0.
MIN_LANGUAGE_SCORE = 0.2
# Audit schema: dropped row count per document, the reason, and the documents or benchmark items that caused it.
DROPS_SCHEMA = (
    "doc_id long, rows long, reason string, caused_by array<long>, stage string"
)

# Registers a function that builds a stage's ``DROPS_SCHEMA`` records once the stage's output is written.
ExplainCallback = Callable[[Callable[[DataFrame], DataFrame]], None]


def _noop_explain(_) -> None:
    pass


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    explain: ExplainCallback = _noop_explain,
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in the ``lang`` column.

    A null ``lang`` is filled with the prediction. A text containing a letter is kept if the model was not
    trained on its ``lang``, or has no trained languages at all.
    """
    model = language.train(docs)
    has_letter = language.has_letter(col("text"))

    def build_drops(kept_df: DataFrame) -> DataFrame:
        reason = when(has_letter, "unknown_language").otherwise("no_letter")
        input_df = docs.select("doc_id", reason.alias("reason"), lit(1).alias("rows"))
        output_df = kept_df.select("doc_id", lit("unknown_language"), lit(-1))
        return (
            input_df.union(output_df)
            .groupBy("doc_id", "reason")
            .agg(F.sum("rows").alias("rows"))
            .filter("rows > 0")
        )

    explain(build_drops)
    if not model.languages:
        return docs.filter(has_letter).select(*OUTPUT_COLUMNS)
    is_untrained = ~col("lang").isin(*model.languages) & has_letter
    valid_df = language.identify_language(docs, model).filter(
        (col("score") >= MIN_LANGUAGE_SCORE) | is_untrained
    )
    return valid_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *OUTPUT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    explain: ExplainCallback = _noop_explain,
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each near-duplicate group.

    Null texts and texts with no words form one group. Rows with a null id cannot represent a group and are dropped.
    """
    to_drop_df = simhash.find_rows_to_drop(docs, shingle_words=3, max_distance=3)
    reason = (
        when(isnull("id"), "no_id")
        .when(col("repeats"), "repeated_row")
        .otherwise("near_duplicate")
    )
    audit_columns = {
        "doc_id": col("id"),
        "reason": reason,
        "caused_by": array_compact(array("kept_id")),
    }
    explain(lambda _: to_drop_df.withColumns(audit_columns))
    return simhash.drop_listed_rows(docs.select(*OUTPUT_COLUMNS), to_drop_df)


def drop_contaminated(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    explain: ExplainCallback = _noop_explain,
) -> DataFrame:
    """Drop all rows of documents that contain a ``benchmark`` item. Null texts and ids never match."""
    matches_df = checkpoint_df(
        decontamination.find_benchmark_matches(
            docs, read_table(spark, sf_dir, "benchmark")
        )
    )
    reason = when(col("reparameterised"), "benchmark_variant").otherwise(
        "benchmark_passage"
    )
    contaminated_df = decontamination.flag_contamination(docs, matches_df).filter(
        "contaminated"
    )
    by_cause = contaminated_df.groupBy(
        "doc_id", reason.alias("reason"), col("item_ids").alias("caused_by")
    )
    explain(lambda _: by_cause.agg(count("*").alias("rows")))
    return decontamination.drop_matched_documents(
        docs.select(*OUTPUT_COLUMNS), matches_df
    )


def redact_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    _: ExplainCallback = _noop_explain,
) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    redacted_df = pii.redact(docs, pii.train(docs))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*OUTPUT_COLUMNS)


def tokenise(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    _: ExplainCallback = _noop_explain,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row and replace ``text`` with the decoded tokens."""
    encoded_df = pieces.round_trip(
        docs.select(*OUTPUT_COLUMNS), pieces.Vocabulary.load()
    )
    return encoded_df.withColumn("text", col("decoded")).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under a new directory (in shared storage by default)."""
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        audit_builders = []
        stage(spark, docs, sf_dir, audit_builders.append).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
        docs = read_table(spark, output_dir, name)
        for build_drops in audit_builders:
            drops_df = build_drops(docs).to(StructType.fromDDL(DROPS_SCHEMA))
            drops_df.drop("stage").write.parquet(
                f"{output_dir}/drops.parquet/stage={name}"
            )
    return docs


def read_drops(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a run's dropped-row audit records. The sum of ``rows`` plus the output count equals the input count."""
    return spark.read.schema(DROPS_SCHEMA).parquet(f"{output_dir}/drops.parquet")
