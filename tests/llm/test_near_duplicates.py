import random
import string
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa

from kithgraph.llm import definitions, queries
from kithgraph.llm.embeddings import cluster_by_cosine
from kithgraph.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from kithgraph.llm.linking import compute_link_tallies
from kithgraph.llm.multi_index import MultiIndex, unit_rows
from tests.llm.corpora import (
    conflicting_columns_preserved,
    brute_force_clusters,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, stored_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def exact_clusters(rows, shingle_size, threshold):
    def extract_shingles(text):
        words = split_words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        )
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    min_similarity = Fraction(str(threshold))

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    clusters = brute_force_clusters([row[0] for row in rows], is_linked)
    return Counter(
        (doc_id, len(shingles), component_id, n_links)
        for (doc_id, component_id, n_links), shingles in zip(clusters, shingle_sets)
    )


def make_near_duplicates(seed):
    """Build rows covering exact and near duplicates, chained edits, a shared prefix, threshold ties and short texts."""
    rng = random.Random(seed)
    base = random_text(rng, 150)
    shared_prefix = random_text(rng, 60)
    edit_chain = [random_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    numbered_words = [f"w{i}" for i in range(24)]
    texts = [
        *[base] * 30,
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(90)),
        *edit_chain,
        *(f"{shared_prefix} {random_text(rng, rng.randint(0, 25))}" for _ in range(60)),
        *(random_text(rng, rng.randint(1, 200)) for _ in range(40)),
        *(" ".join(numbered_words[:length]) for length in (19, 20, 23, 24)),
        *(
            "One  TWO\nthree",
            "one two three",
            "one two",
            "É",
            "é",
            "a a a a a a a",
            "a a a a a",
        ),
    ]
    return [
        (doc_id, text, None, None)
        for doc_id, text in zip(rng.sample(range(5000), len(texts)), texts)
    ]


def test_jaccard_clusters_match_brute_force_on_edge_cases(spark):
    rows = make_near_duplicates(1) + edge_case_rows()
    assert to_multiset(
        cluster_by_jaccard(documents(spark, rows), 4, 0.85)
    ) == exact_clusters(rows, 4, 0.85)


def test_finds_all_links_across_small_groups_and_tiles(spark, as_if_large):
    rows = make_near_duplicates(2)
    clusters_df = cluster_by_jaccard(
        documents(spark, rows).repartition(5), 3, 0.7, group_tokens=1024
    )
    assert to_multiset(clusters_df) == exact_clusters(rows, 3, 0.7)


def test_deduplication_keeps_one_row_per_cluster(spark):
    input_rows = make_near_duplicates(3) + edge_case_rows()[:-4]
    rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, input_rows)), group_tokens=1024
    ).collect()
    representative_ids = [
        member[0]
        for member in exact_clusters(input_rows, 5, 0.8)
        if member[0] == member[2]
    ]
    assert Counter(row.doc_id for row in rows) == Counter(representative_ids)
    assert {row[:4] for row in rows} <= set(
        input_rows
    ) and conflicting_columns_preserved(rows)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
    assert cluster_by_cosine(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []


def test_text_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(definitions.NEAR_DUPLICATE_TEXTS_SQL).to_arrow_table()
    assert to_multiset(queries.near_duplicate_texts(spark, sample_dir)) == to_multiset(
        expected
    )


def test_link_tallies_match_brute_force_clusters():
    rng = np.random.default_rng(0)
    adjacency = np.triu(rng.random((120, 120)) < 0.012, 1)
    tallies = compute_link_tallies(
        pa.table({"node": range(120), "copies": [1] * 120}), adjacency
    )
    expected = brute_force_clusters(
        list(range(120)), lambda a, b: adjacency[a, b] or adjacency[b, a]
    )
    assert list(zip(*tallies.to_pydict().values())) == expected


def test_multi_index_visits_cells_in_distance_order():
    rng = np.random.default_rng(1)
    points = unit_rows(rng.normal(size=(300, 9)))
    index = MultiIndex.fit(points, 6, rng)
    centroids = np.array(
        [
            np.concatenate([left, right])
            for left in index.codebooks[0]
            for right in index.codebooks[1]
        ]
    )
    cells_by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(1)
    assert (index.nearest_cells(points, 99) == cells_by_distance).all()
    assert (index.nearest_cells(points, 4) == cells_by_distance[:, :4]).all()
    assert index.steps_to(points[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )


def test_cosine_clustering_has_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit_rows(rng.normal(size=(1500, 32)))
    orthogonal = rng.normal(size=(1500, 32))
    orthogonal = unit_rows(
        orthogonal - base_vectors * (orthogonal * base_vectors).sum(1, keepdims=True)
    )
    cosines = rng.uniform(0.94, 0.97, (1500, 1))
    vectors = np.concatenate(
        [
            base_vectors,
            7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    clusters = cluster_by_cosine(vectors_df, cell_rows=8).orderBy("vec_id").toArrow()
    n_links = clusters["n_links"].to_numpy()
    should_link = np.tile(cosines[:, 0] >= 0.95, 2)
    assert (
        not n_links[~should_link].any()
        and n_links[should_link].mean() >= 0.95
        and n_links.max() == 1
    )
    assert (
        clusters["component_id"].to_numpy()
        == np.where(n_links, np.arange(3000) % 1500, np.arange(3000))
    ).all()


def test_vector_query_reports_every_vector(spark, sample_dir):
    ids, vectors, _ = zip(*stored_rows(sample_dir, "embeddings"))
    cosines = unit_rows(np.array(vectors)) @ unit_rows(np.array(vectors)).T
    clusters = brute_force_clusters(list(ids), lambda a, b: cosines[a, b] >= 0.95)
    expected = Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, component_id, n_links in clusters
    )
    assert to_multiset(queries.near_duplicate_vectors(spark, sample_dir)) == expected


def test_cosine_clustering_handles_skewed_cell_and_edge_case_vectors(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    centroid, nan = rng.normal(size=16), float("nan")
    valid_vectors = [
        *(centroid + rng.normal(size=(70, 16)) * 0.02),
        *[centroid] * 40,
        *rng.normal(size=(120, 16)),
    ]
    valid_vectors = [
        list(map(float, vector))
        for vector in [
            *valid_vectors,
            [1, 2],
            [2, 4.1],
            centroid * 1e300,
            centroid * 1e-300,
        ]
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [nan] * 16,
        [nan] * 16,
        [float("inf")] * 16,
        [None, 1.0],
        [None, 1.0],
    ]
    vectors = valid_vectors + invalid_vectors
    ids = [None, 5, 5, *range(10, len(vectors) + 7)]
    normalized = [unit_rows(np.array([vector]))[0] for vector in valid_vectors]

    def is_linked(a, b):
        return (
            max(a, b) < len(normalized)
            and len(normalized[a]) == len(normalized[b])
            and normalized[a] @ normalized[b] >= 0.95
        )

    vectors_df = with_conflicting_columns(
        spark.createDataFrame(list(zip(ids, vectors)), VECTOR_SCHEMA), "kept"
    )
    expected = Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, component_id, n_links in brute_force_clusters(ids, is_linked)
    )
    assert (
        to_multiset(cluster_by_cosine(vectors_df, target_recall=1.0, tile_rows=4))
        == expected
    )
