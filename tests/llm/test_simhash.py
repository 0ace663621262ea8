import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gridspark.llm import queries, simhash
from gridspark.llm.components import connected_components
from gridspark.llm.tiles import link_within_buckets
from tests.llm.support import (
    collect_by_id,
    create_df,
    get_query_plan,
    prose,
    records,
    read_sample_table,
    get_shuffled_columns,
    reference_connected_components,
)
from tests.support import collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_table(small_dir, "documents")
    }
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component,
        }
        for doc_id, component in reference_components(fingerprints).items()
    }
    assert collect_by_id(queries.simhash_duplicates(spark, small_dir)) == expected


def test_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É b",
        "é b",
        "a b",
        "a b",
        "A\x0bB",
        long_text,
        f"{long_text} end",
    ]
    fingerprints = {-i: reference_fingerprint(text) for i, text in enumerate(texts)}
    components = reference_components(fingerprints)
    rows = [
        *zip(fingerprints, texts, strict=True),
        (-3, "One"),
        (None, "one"),
        (None, "alone"),
    ]
    actual = records(simhash.near_duplicates(create_df(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        if (doc_id := row["doc_id"]) is not None:
            assert (row["fingerprint"] % 2**64, row["component_id"]) == (
                fingerprints[doc_id],
                components[doc_id],
            )
    assert (components[0], components[-10]) == (-2, -11)
    assert {row["component_id"] for row in actual if row["doc_id"] is None} == {
        -4,
        None,
    }


def test_duplicate_id_does_not_merge_components(spark):
    text_a, text_b = prose(2, 500), prose(3, 500)
    candidates = (f"{text_a} {prose(seed, 2)}" for seed in range(100))
    near_duplicate = next(
        text
        for text in candidates
        if (reference_fingerprint(text) ^ reference_fingerprint(text_a)).bit_count()
        == 2
    )
    docs = create_df(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (5, near_duplicate),
            (5, text_b),
            (7, text_b),
            (8, None),
            (8, ""),
            (None, "alone"),
        ],
    )
    actual = records(simhash.near_duplicates(docs).dropna())
    assert len({row["fingerprint"] for row in actual}) == 4
    pairs = sorted((row["doc_id"], row["component_id"]) for row in actual)
    assert pairs == [(1, 1), (1, 1), (5, 1), (5, 5), (7, 5), (8, 8), (8, 8)]

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row["doc_id"], row["text"] or "") for row in records(deduplicated_df)
    ) == [(1, text_a), (5, text_b), (8, "")]


def test_dropping_few_rows_shuffles_only_repeated_rows(spark, tmp_path):
    create_df(
        spark, [(doc_id, prose(doc_id % 40, 30)) for doc_id in [*range(44), 7]]
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    to_drop_df = simhash.find_rows_to_drop(docs)
    assert collect_rows(to_drop_df.drop("digest")) == [
        (7, 1, 7, True),
        *((doc_id, 1, doc_id - 40, False) for doc_id in range(40, 44)),
    ]
    assert (
        get_shuffled_columns(
            simhash.drop_listed_rows(docs, to_drop_df.filter("NOT repeats"))
        )
        == []
    )
    deduplicated_df = simhash.drop_listed_rows(docs, to_drop_df)
    _, plan_below_shuffle = re.split(
        r"- Exchange \(", get_query_plan(deduplicated_df).partition("\n\n")[0]
    )
    assert "LeftSemi" in plan_below_shuffle and "LeftAnti" not in plan_below_shuffle
    assert collect_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(40)
    ]


def test_pivot_family_distinguishes_nearly_all_block_values():
    pivots = simhash.Pivots.draw(3, 2)
    bits = np.arange(0, 64, 5, dtype=np.uint64)
    blocks = (
        (np.arange(1 << len(bits), dtype=np.uint64)[:, None] >> bits // 5 & 1) << bits
    ).sum(axis=1)
    base, *family = pivots.table(blocks)[: 1 + simhash.FAMILY_PIVOTS]
    _, collision_counts = np.unique(family - base, axis=1, return_counts=True)
    assert -np.log2(((collision_counts / len(blocks)) ** 2).sum()) > len(bits) - 0.3


def test_empty_table(spark):
    assert records(simhash.near_duplicates(create_df(spark, []))) == []


@pytest.mark.parametrize("max_distance, agreeing_families", [(3, 2), (3, 4), (5, 1)])
def test_pivot_bucketing_and_tiling_preserve_components(
    spark, max_distance, agreeing_families
):
    rng = np.random.default_rng(5)

    def flip_bits(value, num_bits):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(64, num_bits, replace=False)
        )

    centres = rng.integers(2**64, size=150, dtype=np.uint64).tolist()
    boundary_cases = [
        flip_bits(centre, max_distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [flip_bits(centres[0], rng.integers(2, 9)) for _ in range(300)]
    fingerprints = dict(enumerate({*centres, *boundary_cases, *dense_cluster}))
    signed_fingerprints = (
        np.array([*fingerprints.values()], np.uint64).view(np.int64).tolist()
    )
    members_df = spark.createDataFrame(
        [(*row, 1) for row in enumerate(signed_fingerprints)],
        "id long, fingerprint long, copies long",
    )
    pivots = simhash.Pivots.draw(max_distance, agreeing_families)
    edges = records(
        link_within_buckets(
            pivots.cells(members_df), members_df, pivots.comparison, tile_rows=70
        )
    )
    actual = reference_connected_components(
        fingerprints, [(edge["id"], edge["root"]) for edge in edges]
    )
    assert actual == reference_components(fingerprints, max_distance)


def test_agreeing_families_increase_with_corpus_size():
    assert [
        simhash.choose_agreeing_families(count, 3)
        for count in (0, 10**7, 10**9, 5 * 10**10)
    ] == [2, 2, 3, 4]


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 150)),
    ]
    edges += [(201, 202), (202, 200), (200, 201), (201, 200), (300, 300)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(1)
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
