"""Queries that run each corpus operator with its production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from gridspark.llm import (
    decontamination,
    embeddings,
    filter_audit,
    language,
    main_text,
    perplexity,
    pieces,
    pii,
    resampling,
    simhash,
    toxicity,
    urls,
    warc,
    warc_files,
)
from gridspark.llm.tables import read_table
from gridspark.session import new_scratch_path

URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def _is_held_out(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. Labels for one in five documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "sentences"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One in four documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions_df = language.identify_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.train(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded_df = pieces.round_trip(
        read_table(spark, data_dir, "documents"), pieces.Vocabulary.load(model_path)
    )
    is_lossless = col("decoded").eqNullSafe(col("text"))
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", is_lossless.alias("round_trip")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity. One in seven documents is held out of training."""
    held_out = _is_held_out(7, 2)
    scores_df = perplexity.score_documents(
        read_table(spark, data_dir, "documents"), trains=~held_out
    )
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL and the matching rule from ``URL_RULES``."""
    verdicts_df = urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a SHA-256 digest of the ``certain`` spans, plus a list of all spans."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = pii.find_personal_data(docs, pii.train(docs))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate embeddings within each label, at a cosine similarity threshold of 0.98."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate cluster (Hamming distance <= 3)."""
    clusters_df = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with substituted values, and report the matches."""
    docs = read_table(spark, data_dir, "documents")
    matches_df = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contamination(docs, matches_df)


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a content-addressed archive, rebuild WARC files from it, and index their records."""
    output_dir = archive_dir or new_scratch_path(spark)
    archive = warc.archive_pages(
        read_table(spark, data_dir, "pages"), f"{output_dir}/archive"
    )
    warc_files.write_files(archive.records(), f"{output_dir}/warc")
    index_df = warc.index(warc_files.read_files(spark, f"{output_dir}/warc"))
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def importance_sample(
    spark: SparkSession, data_dir: str, *, percent: int = 10
) -> DataFrame:
    """Return each document's importance weight under the benchmark's word distribution, and its rank if sampled."""
    docs = read_table(spark, data_dir, "documents")
    model = resampling.train(docs, read_table(spark, data_dir, "benchmark"))
    return resampling.resample(docs, model, percent=percent)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each of five quality filters removes per source, at each step of every ordering."""
    label_flags = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    filter_results_df = filter_audit.evaluate_filters(
        read_table(spark, data_dir, "documents")
    )
    flagged_df = filter_audit.with_label_flags(
        filter_results_df, read_table(spark, data_dir, "labels"), label_flags
    )
    return filter_audit.audit_filter_orders(flagged_df, marks=list(label_flags))
