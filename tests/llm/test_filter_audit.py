import re
from collections import Counter

import pytest

from gridspark.llm import filter_audit, queries, queries_sql
from gridspark.llm.term_matrix import TermMatrix
from tests.llm.support import (
    create_df,
    get_query_plan,
    prose,
    records,
    run_sql,
    write_tables,
)
from tests.support import assert_same_table, collect_rows

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def make_distinct_words(count, start=0):
    return " ".join(f"w{i:03d}" for i in range(start, start + count))


FILTER_CASES = [
    (1, make_distinct_words(50), ""),
    (2, make_distinct_words(49), "A"),
    (3, f"{make_distinct_words(65)}\t\n{make_distinct_words(35)}", ""),
    (4, f"{make_distinct_words(64)}\x0b{make_distinct_words(36)}", "B"),
    (5, f"{make_distinct_words(64)} {make_distinct_words(36).upper()}", "C"),
    (6, f"{make_distinct_words(57)} {'X' * 15}", ""),
    (7, f"{make_distinct_words(56)} 😀😀😀😀{'X' * 16}", "C"),
    (8, f"{make_distinct_words(60)} a|b", "D"),
    (9, make_distinct_words(50), "E"),
    (10, None, "A"),
    (11, "", "AE"),
    (12, " \r\n", "A"),
    (13, make_distinct_words(60).replace(" ", " "), "A"),
    (14, "GO GO GO #", "ABCD"),
    (14, "GO GO GO #", "ABCD"),
    (None, "GO GO GO #", "ABCD"),
    (15, prose(1, 300_000), "B"),
    *((doc_id, "GO GO GO #", "ABCDE") for doc_id in range(20, 30)),
]
EDGE_CASE_DOCS = [
    (doc_id, text, [None, "", "web"][i % 3])
    for i, (doc_id, text, _) in enumerate(FILTER_CASES)
]
EDGE_CASE_LABELS = [
    (2, 1, 0),
    (2, 1, 0),
    (4, 0, 1),
    (4, 1, None),
    (14, 1, 1),
    (None, 1, 1),
    (9, None, 2),
    (99, 1, 1),
]


def test_shards_share_dictionary_and_preserve_term_counts(spark):
    texts = [
        *(prose(doc_id, doc_id % 70, vocabulary=900) for doc_id in range(150)),
        None,
        "É é É a b",
        prose(1, 50_000),
    ]
    matrix = TermMatrix.of(create_df(spark, enumerate(texts)), shard_bytes=2000)
    assert matrix.shards.count() > 10
    entries = records(matrix.dictionary)
    term_to_word = {entry["term"]: entry["word"] for entry in entries}
    expected = [Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    assert (
        sorted(term_to_word.values())
        == sorted(entry["word"] for entry in entries)
        == sorted(set().union(*expected))
    )
    actual = {
        row["row"]["doc_id"]: dict(
            zip(map(term_to_word.get, row["terms"]), row["counts"], strict=True)
        )
        for row in records(matrix.vectors())
    }
    assert actual == dict(enumerate(expected))
    totals = collect_rows(matrix.row_totals(), "row.doc_id", "words", "distinct_words")
    assert totals == [
        (doc_id, counts.total(), len(counts)) for doc_id, counts in enumerate(expected)
    ]


def test_filters_handle_boundary_values_and_edge_cases(spark):
    actual = records(
        filter_audit.evaluate_filters(
            create_df(spark, EDGE_CASE_DOCS, DOCUMENTS), shard_bytes=1000
        )
    )
    failures = Counter(
        (row["doc_id"], "".join(name for name in "ABCDE" if row[name]))
        for row in actual
    )
    assert failures == Counter(
        (doc_id, failed_filters) for doc_id, _, failed_filters in FILTER_CASES
    )


def test_two_filter_audit_matches_expected_values(spark):
    rows = [
        ("p", True, True, True),
        ("p", True, False, False),
        ("p", True, None, None),
        ("p", False, False, True),
    ]
    failures_df = create_df(
        spark, rows, "part string, short boolean, spam boolean, good boolean"
    )
    report_df = filter_audit.audit_filter_orders(
        failures_df, ["short", "spam"], ["good"]
    )
    assert report_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "shapley",
    ]
    assert collect_rows(report_df.drop("part")) == [
        ("short>spam", 1, 1, 3, 0, 2, 1, 5),
        ("short>spam", 2, 1, 0, 1, 0, 0, 1),
        ("spam>short", 1, 3, 1, 0, 0, 1, 1),
        ("spam>short", 2, 1, 2, 1, 2, 0, 5),
    ]
    assert not re.search("Cartesian|NestedLoop", get_query_plan(report_df))
    with pytest.raises(ValueError):
        filter_audit.audit_filter_orders(failures_df, ["short"] * 8)


@pytest.mark.parametrize(
    "tables, parts", [("sample", 20), ("odd", 2), ("unlabelled", 2), ("empty", 0)]
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, tables, parts):
    docs = EDGE_CASE_DOCS * (tables != "empty")
    labels = EDGE_CASE_LABELS * (tables == "odd")
    data_dir = write_tables(
        tmp_path,
        documents=create_df(spark, docs, DOCUMENTS),
        labels=create_df(spark, labels, LABELS),
    )
    data_dir = small_dir if tables == "sample" else data_dir
    report = queries.filter_interactions(spark, data_dir).toArrow()
    assert len(report) == parts * 600
    assert_same_table(
        report,
        run_sql(data_dir, "documents labels", queries_sql.FILTER_INTERACTIONS_SQL),
    )
