import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, size

from kithgraph.llm import queries
from kithgraph.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    conflicting_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import to_multiset, stored_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_in_place_shuffle(spark):
    rng = random.Random(1)
    cases = [
        [rng.randint(0, step) for step in range(count)]
        for count in [*range(1, 40), 500]
    ]
    cases += [list(range(33)), [0] * 33, [max(0, step - 1) for step in range(65)]]
    draws = col("draws")
    permutations_df = spark.createDataFrame(
        [(case,) for case in cases], "draws ARRAY<INT>"
    ).select(draws, fisher_yates(size(draws), lambda step: draws[step]))
    for case, actual in permutations_df.collect():
        expected = list(range(len(case)))
        for step in reversed(range(len(case))):
            expected[step], expected[case[step]] = expected[case[step]], expected[step]
        assert actual == expected


def test_shuffle_is_well_mixed_and_deterministic_per_seed(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'one hot text', string(id)) AS text"
    )
    shuffled_df = shuffle_into_shards(docs, 7, bucket_bytes=50_000)
    assert not uses_python_udf(shuffled_df)
    rows = shuffled_df.collect()
    assert_balanced_and_contiguous(rows, 7)
    shuffled_ids = np.array(
        [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    )
    assert abs(np.corrcoef(shuffled_ids, np.arange(3000))[0, 1]) < 0.06
    assert 0.46 < (np.diff(shuffled_ids) > 0).mean() < 0.54
    assert max(Counter(row.shard for row in rows if row.doc_id < 1000).values()) < 190

    expected = Counter(map(tuple, rows))
    assert (
        to_multiset(shuffle_into_shards(docs.repartition(5), 7, bucket_bytes=50_000))
        == expected
    )
    assert (
        to_multiset(shuffle_into_shards(docs, 7, seed=1, bucket_bytes=50_000))
        != expected
    )


def test_shuffle_preserves_edge_case_rows_and_conflicting_columns(spark):
    input_rows = edge_case_rows() + [(1, "copy", None, None)] * 50
    rows = shuffle_into_shards(
        with_conflicting_columns(documents(spark, input_rows), "shard"),
        80,
        bucket_bytes=20_000,
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(input_rows)
    assert conflicting_columns_preserved(rows)
    assert_balanced_and_contiguous(rows, 80)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    rng = random.Random(2)
    docs = documents(spark, [(doc_id, random_text(rng, 20)) for doc_id in range(200)])
    assert (
        write_shards(docs, str(tmp_path / "out"), 2, bucket_bytes=5000).count() == 200
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
    assert write_shards(docs.limit(0), str(tmp_path / "none"), 2).count() == 0


def test_query_reports_every_document(spark, sample_dir):
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    encoded_texts = {
        row[0]: row[1].encode() for row in stored_rows(sample_dir, "documents")
    }
    assert {row[:4] for row in rows} == {
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts.items()
    }
