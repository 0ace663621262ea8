"""Tests for the corpus pipeline. All email addresses are synthetic."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from gridspark.llm import pieces
from tests.llm.support import collect_by_id, create_df, prose, records
from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(900, 30)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set."
)


def write_corpus(spark, data_dir, rows):
    docs = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    create_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean = [(doc_id, prose(doc_id, 120), "aa") for doc_id in range(30)]
    clean += [
        (doc_id, prose(doc_id, 120, "äöüwzyxqjv"), "bb") for doc_id in range(30, 60)
    ]
    clean += [(60, prose(60, 100_000), None)]
    rejected = [
        (70, None, "aa"),
        (71, "", "aa"),
        (72, "12 34", "bb"),
        (73, "漢字かな", None),
    ]
    duplicates = [
        clean[0],
        (80, clean[1][1].upper(), "aa"),
        (81, f"{clean[60][1]} end", "aa"),
        (None, BENCHMARK_ITEM, "aa"),
    ]
    contaminated_doc = (90, f"{prose(90, 80)} {BENCHMARK_ITEM}", "aa")
    pii_doc = (91, f"{prose(91, 80)} me@example.org", "aa")
    data_dir = write_corpus(
        spark, tmp_path, [*clean, *rejected, *duplicates, contaminated_doc, pii_doc]
    )

    result_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/run")
    assert result_df.columns == [
        *corpus_pipeline.OUTPUT_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
    expected = {doc_id: text for doc_id, text, _ in clean} | {
        91: f"{prose(91, 80)} [EMAIL]"
    }
    actual = collect_by_id(
        result_df.withColumn(
            "decoded", pieces.decode("token_ids", pieces.Vocabulary.load())
        )
    )
    assert (sorted(actual), result_df.count()) == (sorted(expected), len(expected))
    for doc_id, row in actual.items():
        assert (row["text"], row["decoded"], row["n_chars"]) == (
            expected[doc_id],
            expected[doc_id],
            len(expected[doc_id]),
        )
    assert actual[60]["lang"] == "aa"
    assert collect_rows(corpus_pipeline.read_drops(spark, f"{data_dir}/run")) == [
        (None, 1, "no_id", [], "simhash_near_dedup"),
        (0, 1, "repeated_row", [0], "simhash_near_dedup"),
        *((doc_id, 1, "no_letter", None, "language_id") for doc_id in (70, 71, 72)),
        (73, 1, "unknown_language", None, "language_id"),
        (80, 1, "near_duplicate", [1], "simhash_near_dedup"),
        (81, 1, "near_duplicate", [60], "simhash_near_dedup"),
        (90, 1, "benchmark_passage", [1], "decontamination"),
    ]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("language_id", [1, 2]),
        ("simhash_near_dedup", [2, 3, 4, None]),
        ("decontamination", [6]),
        ("pii", []),
        ("sentencepiece", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, dropped
):
    long_text = prose(5, 100_000)
    texts = {
        1: None,
        2: "",
        3: prose(3, 90),
        4: prose(3, 90),
        None: prose(4, 90),
        5: f"{long_text} a@b.org",
        6: BENCHMARK_ITEM,
    }
    rows = [
        (doc_id, texts[doc_id], None if doc_id == 4 else "aa", None, None)
        for doc_id in [*texts, 3]
    ]
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark,
        create_df(spark, rows, DOCUMENT_SCHEMA),
        write_corpus(spark, tmp_path, []),
    )
    if stage == "pii":
        texts[5] = f"{long_text} [EMAIL]"
    actual = records(result_df)
    assert tuple(result_df.columns[:5]) == corpus_pipeline.OUTPUT_COLUMNS
    assert Counter(row["doc_id"] for row in actual) == Counter([*texts, 3]) - Counter(
        dropped
    )
    assert all(row["text"] == texts[row["doc_id"]] for row in actual)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []


def test_keeps_texts_containing_letters_when_no_language_is_known(spark):
    docs_df = create_df(
        spark, [(1, "word", None, None, 4), (2, "42", None, None, 2)], DOCUMENT_SCHEMA
    )
    assert list(
        collect_by_id(corpus_pipeline.keep_known_languages(spark, docs_df, ""))
    ) == [1]
