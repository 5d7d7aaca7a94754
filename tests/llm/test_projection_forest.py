import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import components, collect_sorted
from tests.support import values
from txnlake.llm import queries
from txnlake.llm.projection_forest import ProjectionForest, find_near_duplicate_vectors


def embeddings(spark, vectors, labels, ids=None, **extra_columns):
    data = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(data | extra_columns)).repartition(3)


def brute_force_near_duplicates(vectors, labels):
    vectors, labels = np.array(vectors, np.float32).astype(float), np.array(labels)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return [
        {
            "vec_id": n,
            "n_links": adjacency[n].sum(),
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in enumerate(
            components(len(vectors), np.argwhere(adjacency))
        )
    ]


def rotate_vectors(vectors, cosine, rng):
    """For each vector, return a random unit vector with the given cosine similarity to it."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_brute_force(spark, medium_dir):
    data = (
        pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    actual = collect_sorted(queries.embedding_duplicates(spark, medium_dir), "vec_id")
    assert actual == brute_force_near_duplicates(data["embedding"], data["label"])


def test_deep_trees_find_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    above = rng.normal(size=(1500, 48))
    below = rng.normal(size=(500, 48))
    vectors = np.vstack(
        [
            above,
            rotate_vectors(above, 0.931, rng),
            below,
            rotate_vectors(below, 0.929, rng),
        ]
    )
    df = embeddings(spark, vectors.tolist(), [1] * len(vectors))
    result_df = find_near_duplicate_vectors(df, ProjectionForest(leaf_size=64))
    link_counts = [row["n_links"] for row in collect_sorted(result_df, "vec_id")]
    assert set(link_counts[:3000]) <= {0, 1} and sum(link_counts[:3000]) >= 0.99 * 3000
    assert not any(link_counts[3000:])


def test_dense_cluster_links_are_counted_once_across_trees_and_tiles(
    spark, at_any_size
):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(1, 16))
    cluster = rotate_vectors(np.repeat(centre, 150, axis=0), 0.99, rng)
    duplicates = np.repeat(centre, 40, axis=0)
    vectors = np.vstack([rng.normal(size=(60, 16)), cluster, duplicates]).tolist()
    labels = [int(n % 10 == 0) for n in range(len(vectors))]
    forest = ProjectionForest(leaf_size=48, block_vectors=40)
    result_df = find_near_duplicate_vectors(embeddings(spark, vectors, labels), forest)
    assert collect_sorted(result_df, "vec_id") == brute_force_near_duplicates(
        vectors, labels
    )


def test_invalid_vectors_are_not_duplicates(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    valid = [[1.0, 2.0], [1e-40, 2e-40], [1e38, 2e38], [1.0, 2.0, 0.0]]
    vectors = [
        *invalid,
        *invalid,
        [1.0, 2.0],
        [1.0, 2.0],
        *valid,
        [1.0, 2.0],
        [1.0, 2.0],
    ]
    labels = [1] * 12 + [None] * 2 + [1] * 6
    ids = [*range(18), 14, None]
    df = embeddings(spark, vectors, labels, ids, point=["x"] * 20, n_links=["y"] * 20)
    assert values(
        find_near_duplicate_vectors(df), "vec_id", "n_links", "component_id"
    ) == [
        *((n, 0, n) for n in range(14)),
        *((n, 2, 14) for n in (14, 15, 16)),
        (17, 0, 17),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [], [])).count() == 0


def test_tree_count_grows_with_input_size():
    tree_counts = [
        ProjectionForest().trees_for(size) for size in (0, 10**4, 10**8, 10**11)
    ]
    assert (
        tree_counts == sorted(tree_counts)
        and tree_counts[0] == 8
        and tree_counts[-1] > 30
    )
