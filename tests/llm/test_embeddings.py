from itertools import product

import numpy as np
import pytest

from gridspark.llm import embeddings, queries
from gridspark.llm.caps import CapFilters, assign_caps
from gridspark.llm.frames import checkpoint_df
from gridspark.llm.product_codes import ProductCode, normalize_rows
from tests.llm.support import (
    collect_by_id,
    create_df,
    records,
    read_sample_table,
    reference_connected_components,
    write_tables,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_list_decoding_finds_all_filters_above_threshold():
    code = ProductCode.draw(dimension=10, blocks=3, words=12, list_size=6)
    directions = np.array(
        [sum(codewords) for codewords in product(*code.codewords.transpose(0, 2, 1))]
    )
    np.testing.assert_allclose(np.linalg.norm(directions, axis=1), 1)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 10)))
    scores = unit_vectors @ directions.T
    expected = np.nonzero(scores >= np.minimum(code.height, np.sort(scores)[:, [-6]]))
    np.testing.assert_array_equal(code.decode(unit_vectors), expected)
    assert (scores >= code.height).sum() / len(unit_vectors) == pytest.approx(
        6, rel=0.25
    )


def test_near_duplicates_match_brute_force_within_tolerance(spark):
    rng = np.random.default_rng(2)
    centroids = normalize_rows(rng.standard_normal((200, 64)))
    # A third of the rows are near-duplicates of one vector; about half of their pairs meet the threshold.
    cluster_ids = np.concatenate([np.repeat(np.arange(200), 2), np.zeros(200, int)])
    vectors = centroids[cluster_ids] + rng.normal(0, 0.0175, (600, 64))
    vectors[-20:] = vectors[0]
    labels = cluster_ids % 3 + (np.arange(600) % 50 == 1)
    rows = [
        (vec_id, vector.tolist(), int(label))
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    actual = collect_by_id(
        embeddings.find_near_duplicates(create_df(spark, rows, SCHEMA), tile_rows=70),
        "vec_id",
    )

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    link_counts = np.array([actual[vec_id]["n_links"] for vec_id in range(600)])
    assert (link_counts <= adjacency.sum(axis=1) - 1).all()
    assert link_counts.sum() >= 0.99 * (adjacency.sum() - 600)
    components = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    assert (
        sum(
            actual[vec_id]["component_id"] != root
            for vec_id, root in components.items()
        )
        <= 3
    )
    assert all(
        row["kept"] == (row["component_id"] == vec_id) for vec_id, row in actual.items()
    )


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [
        (100 + 2 * i + copy, vector, 1)
        for i, vector in enumerate(invalid_vectors)
        for copy in (0, 1)
    ]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [3e300, 4e300], 1),
        (3, [3e-300, 4e-300], 1),
    ]
    rows += [
        (4, [3.0, 4.0], 2),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0, 0.0], 1),
    ]
    rows += [
        (8, [-3.0, -4.0], 1),
        (9, [2.0], 1),
        (10, [5.0], 1),
        (11, [-5.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    actual = records(embeddings.find_near_duplicates(create_df(spark, rows, SCHEMA)))
    assert len(actual) == len(rows)
    assert sorted(
        tuple(row.values()) for row in actual if row["n_links"] or not row["kept"]
    ) == [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (9, 1, 9, True),
        (10, 1, 9, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        records(
            embeddings.find_near_duplicates(create_df(spark, [], SCHEMA), label=None)
        )
        == []
    )


def vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_query_matches_brute_force_on_injected_duplicates(spark, small_dir, tmp_path):
    rows = read_sample_table(small_dir, "embeddings")
    rng = np.random.default_rng(1)
    unit_vectors, labels = normalize_rows(
        np.array([row["embedding"] for row in rows])
    ), [row["label"] for row in rows]
    unit_vectors = np.vstack(
        [
            unit_vectors,
            vectors_at_cosine(unit_vectors[:40], 0.995, rng),
            vectors_at_cosine(unit_vectors[:40], 0.975, rng),
        ]
    )
    labels = np.array([*labels, *labels[:35], *[-1] * 5, *labels[:40]])
    embeddings_df = create_df(
        spark,
        zip(range(len(unit_vectors)), unit_vectors.tolist(), labels.tolist()),
        SCHEMA,
    )
    actual = collect_by_id(
        queries.embedding_duplicates(
            spark, write_tables(tmp_path, embeddings=embeddings_df)
        ),
        "vec_id",
    )
    expected = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    assert [
        actual[vec_id]["n_links"] for vec_id in range(len(unit_vectors))
    ] == expected.tolist()
    assert expected.sum() >= 70


@pytest.mark.parametrize("topics", [1, 5])
def test_candidate_pairs_scale_linearly_for_clustered_vectors(spark, topics):
    rng, rows = np.random.default_rng(3), []
    for size in (2000, 8000):
        # Cosine similarity within a topic is about 0.75. The first 500 vectors get a near-duplicate at the threshold.
        centroids = normalize_rows(rng.standard_normal((topics, 64)))[
            np.arange(size) % topics
        ]
        unit_vectors = normalize_rows(
            0.75**0.5 * centroids + rng.normal(0, 0.5 / 8, (size, 64))
        )
        rows += [
            (size + i, vector, size) for i, vector in enumerate(unit_vectors.tolist())
        ]
        rows += [
            (-size - i, vector, size)
            for i, vector in enumerate(
                vectors_at_cosine(unit_vectors[:500], 0.98, rng).tolist()
            )
        ]
    vectors_df = create_df(
        spark, rows, "id long, vector array<double>, crowd long"
    ).select("id", "vector", "crowd")
    assignments = (
        assign_caps(checkpoint_df(vectors_df), CapFilters()).toArrow().to_pandas()
    )

    recalled_pairs = (
        assignments.assign(id=assignments.id.abs())
        .value_counts()
        .reset_index()
        .query("count > 1")
        .id.nunique()
    )
    cap_sizes = [
        assignments[assignments.id.between(size, 2 * size)].cap.value_counts()
        for size in (2000, 8000)
    ]
    small_pair_count, large_pair_count = (
        (sizes * (sizes - 1) // 2).sum() for sizes in cap_sizes
    )
    assert recalled_pairs >= 0.95 * 1000
    assert large_pair_count < 5 * small_pair_count and large_pair_count < 100 * 8000


def test_distinct_vectors_with_same_id_are_linked_independently(spark):
    x_axis, y_axis = [1.0, 0.0], [0.0, 1.0]
    rows = [
        (1, [1.0, 0.01], 1),
        (5, x_axis, 1),
        (5, y_axis, 1),
        (7, [0.01, 1.0], 1),
        (5, x_axis, 2),
        (5, [*x_axis, 0.0], 1),
    ]
    actual = records(embeddings.find_near_duplicates(create_df(spark, rows, SCHEMA)))
    assert sorted(tuple(row.values()) for row in actual) == [
        (1, 1, 1, True),
        (5, 0, 5, True),
        (5, 0, 5, True),
        (5, 1, 1, False),
        (5, 1, 5, True),
        (7, 1, 5, False),
    ]
