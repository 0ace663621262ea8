import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gridspark.llm import queries, queries_sql, resampling
from gridspark.llm.crc import crc32
from gridspark.llm.resampling import HashedNgramFeatures
from tests.llm.support import (
    create_df,
    get_query_plan,
    prose,
    records,
    run_sql,
    get_shuffled_columns,
    write_tables,
)
from tests.support import assert_same_table

ITEM_SCHEMA = "item_id long, text string"
TARGET = [
    (1, prose(1, 300, "xyzqw")),
    (1, prose(1, 300, "xyzqw")),
    (None, "É 漢字"),
    (2, None),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "?! _",
    "A-b_C É漢字😀 é 42",
    prose(2, 19),
    prose(3, 20),
    prose(4, 200_000),
    "é" * 70_000,
]
DOCS = [
    *(
        (
            doc_id,
            prose(doc_id, 15 + doc_id % 30, "xyzqw" if doc_id % 5 == 0 else "abcde"),
        )
        for doc_id in range(200)
    ),
    *enumerate(EDGE_CASE_TEXTS, 200),
    *[(-5, prose(5, 40, "xyzqw"))] * 12,
    (None, prose(6, 40, "xyzqw")),
]


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_buckets(text, features):
    words = reference_tokenize(text)
    lengths = range(features.min_words, features.max_words + 1)
    ngrams = (
        " ".join(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def reference_resample(docs, target, features, percent):
    def count_buckets(rows):
        return Counter(
            bucket for _, text in rows for bucket in reference_buckets(text, features)
        )

    source_counts = count_buckets(docs)
    target_counts = count_buckets(target)
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    rows = []
    for doc_id, text in docs:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in reference_buckets(text, features)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        uniform = (
            int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        rows.append([doc_id, len(ratios), weight, score, None])
    eligible = [
        row
        for row, (doc_id, text) in zip(rows, docs)
        if doc_id is not None and len(reference_tokenize(text)) >= 20
    ]
    for rank, row in enumerate(
        sorted(eligible, key=lambda row: (-row[3], row[0]))[
            : percent * len(eligible) // 100
        ]
    ):
        row[4] = rank + 1
    return Counter(map(tuple, rows))


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=300), max_size=20))
@example(
    [
        b"skipped",
        b"",
        b"a" * 63,
        b"b" * 64,
        b"c" * 65,
        b"d" * 128,
        bytes(range(256)) * 40,
    ]
)
def test_crc32_matches_zlib(values):
    assert crc32(pa.array(values, pa.binary())[1:]).tolist() == [
        zlib.crc32(value) for value in values[1:]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aZ09 -`{\x7f\x80é😀", max_size=12), max_size=6),
    st.integers(1, 3),
    st.integers(0, 2),
)
def test_ngrams_do_not_cross_text_boundaries(texts, min_words, extra_words):
    features = HashedNgramFeatures(min_words, min_words + extra_words, 97)
    expected = [
        (row, bucket)
        for row, text in enumerate(texts)
        for bucket in reference_buckets(text, features)
    ]
    assert sorted(zip(*features.of(pa.array(texts, pa.string())))) == sorted(expected)


@pytest.mark.parametrize(
    "features, percent",
    [
        (HashedNgramFeatures(), 10),
        (HashedNgramFeatures(1, 2, 500), 100),
        (HashedNgramFeatures(2, 3), 0),
    ],
)
def test_resample_matches_reference_on_edge_cases(spark, features, percent):
    docs = create_df(spark, DOCS)
    model = resampling.train(
        docs, create_df(spark, TARGET, ITEM_SCHEMA), features=features
    )
    actual = records(resampling.resample(docs, model, percent=percent))
    assert Counter(tuple(row.values()) for row in actual) == reference_resample(
        DOCS, TARGET, features, percent
    )


def test_resample_favours_texts_similar_to_target(spark):
    docs = create_df(spark, DOCS[:200])
    target = create_df(spark, [(1, prose(1, 50_000, "xyzqw"))], ITEM_SCHEMA)
    sampled = records(
        resampling.resample(docs, resampling.train(docs, target)).dropna()
    )
    assert sum(row["doc_id"] % 5 == 0 for row in sampled) > 0.7 * len(sampled) > 0


def test_sampled_documents_keep_all_columns_and_reduce_kl_divergence(spark):
    rows = [*DOCS[:200], (200, None), (None, prose(6, 40, "xyzqw"))]
    target_rows = [(1, prose(1, 50_000, "xyzqw"))]
    docs = create_df(spark, rows)
    target = create_df(spark, target_rows, ITEM_SCHEMA)
    features = HashedNgramFeatures(buckets=500)
    ranked_df = resampling.resample(
        docs, resampling.train(docs, target, features=features)
    )
    sampled_df = resampling.select_sampled_documents(docs, ranked_df)
    sampled_ids = {row["doc_id"] for row in records(ranked_df.dropna())}
    assert records(sampled_df) == [
        row for row in records(docs) if row["doc_id"] in sampled_ids
    ]
    assert not get_shuffled_columns(sampled_df)

    def bucket_distribution(table):
        counts = Counter(
            [
                *range(features.buckets),
                *(b for _, text in table for b in reference_buckets(text, features)),
            ]
        )
        return [counts[bucket] / counts.total() for bucket in range(features.buckets)]

    before, after = (
        resampling.kl_divergence(df, target, features=features)
        for df in (docs, sampled_df)
    )
    assert before == pytest.approx(
        sum(
            p * math.log(p / q)
            for p, q in zip(bucket_distribution(target_rows), bucket_distribution(rows))
        )
    )
    assert 0 < after < before / 2


def test_cutoff_ties_prefer_smaller_id_without_single_partition(spark):
    rows = [(doc_id, "word " * 20) for doc_id in [*range(6000), *[1] * 3000]]
    docs = create_df(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = resampling.resample(docs, resampling.train(docs, docs), percent=60)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(
        tuple(row.values()) for row in records(ranked_df)
    ) == reference_resample(rows, rows, HashedNgramFeatures(), 60)
    assert not re.search("SinglePartition|Window", get_query_plan(ranked_df))


def test_empty_tables(spark):
    empty_df = create_df(spark, [])
    docs = create_df(spark, DOCS[:50])
    assert (
        records(resampling.resample(empty_df, resampling.train(empty_df, empty_df)))
        == []
    )
    assert (
        records(
            resampling.select_sampled_documents(
                docs, create_df(spark, [], "doc_id long, rank long")
            )
        )
        == []
    )
    assert resampling.kl_divergence(empty_df, empty_df) == 0
    actual = records(resampling.resample(docs, resampling.train(docs, empty_df)))
    assert Counter(tuple(row.values()) for row in actual) == reference_resample(
        DOCS[:50], [], HashedNgramFeatures(), 10
    )


def test_query_matches_sql(spark, small_dir, tmp_path):
    short_docs = [row for row in DOCS if len(row[1] or "") < 1000]
    edge_case_dir = write_tables(
        tmp_path,
        documents=create_df(spark, short_docs),
        benchmark=create_df(spark, TARGET, ITEM_SCHEMA),
    )
    for data_dir in (small_dir, edge_case_dir):
        expected = run_sql(
            data_dir, "documents benchmark", queries_sql.IMPORTANCE_SAMPLE_SQL
        )
        assert_same_table(
            queries.importance_sample(spark, data_dir).toArrow(), expected
        )
