import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kithgraph.llm import queries, recipes
from kithgraph.llm.hypergeometric import sample_hypergeometric, allocate_shard_quotas
from kithgraph.llm.mixing import SourceMixer, with_capped_targets
from tests.llm.corpora import (
    conflicting_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import stored_rows


def expected_capped_targets(
    sizes: dict, weights: dict, budget_ratio: float = 1.0
) -> dict:
    """Cap each target at three times its source size, redistributing the excess until all targets fit."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: weight
            and remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def draws(spark, population, successes, sample_size, num_samples):
    params = (
        lit(value).cast("bigint") for value in (population, successes, sample_size)
    )
    return (
        spark.range(num_samples)
        .select(sample_hypergeometric(*params, col("id")))
        .toArrow()[0]
        .to_numpy()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    observed = np.bincount(draws(spark, 20, 7, 16, 20_000), minlength=8) / 20_000
    expected = [
        math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16) for k in range(8)
    ]
    assert observed == pytest.approx(expected, abs=0.012)

    large_samples = draws(spark, 10**12, 10**5, 5 * 10**11, 600)
    assert large_samples.mean() == pytest.approx(
        50_000, abs=25
    ) and large_samples.std() == pytest.approx(158, rel=0.12)


@pytest.mark.parametrize("shards", [1, 100])
def test_allocation_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = [5000, 0, 1, 777, 2500]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "stream INT, blocks BIGINT"
    )
    blocks_by_stream = defaultdict(list)
    shard_sizes = Counter()
    for shard, stream, start, num_blocks in allocate_shard_quotas(
        quotas_df, shards, seed=3
    ).collect():
        blocks_by_stream[stream] += range(start, start + num_blocks)
        shard_sizes[shard] += num_blocks
    assert [sorted(blocks_by_stream[stream]) for stream in range(5)] == [
        list(range(quota)) for quota in quotas
    ]
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize("share", [0.1, 1.0, 2.5, 9.0])
def test_targets_are_capped_and_excess_is_redistributed(spark, share):
    sizes = {"a": 1000, "b": 10, "c": 40, "d": 0, "e": 40, "f": 70, None: 300}
    weights = {"a": 1, "b": 5, "c": 2, "d": 5, "e": 2, "f": 0, None: 1}
    sources_df = spark.createDataFrame(
        [(source, sizes[source], weights[source]) for source in sizes],
        "source STRING, source_size BIGINT, weight INT",
    )
    actual = {
        row.source: row.target
        for row in with_capped_targets(sources_df, share).collect()
    }
    assert actual == pytest.approx(expected_capped_targets(sizes, weights, share))


def test_whole_document_mix_approximates_targets_and_is_deterministic(
    spark, as_if_large
):
    rng = random.Random(4)
    sources = ["web"] * 300 + ["books"] * 40 + ["code"] * 5
    input_rows = edge_case_rows() + [
        (n, random_text(rng, rng.randint(1, 400)), "aa", source)
        for n, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(documents(spark, input_rows), "epoch")
    target_words = {
        "web": 20_000,
        "books": 20_000,
        "code": 2500,
        None: 70_000,
        "absent": 100,
    }
    targets_df = spark.createDataFrame(
        list(target_words.items()), "source STRING, target BIGINT"
    )
    mixed_df = SourceMixer(docs).mix(targets_df, shards=5, block_words=200)
    assert not uses_python_udf(mixed_df)
    rows = mixed_df.collect()
    assert conflicting_columns_preserved(rows) and {row[:4] for row in rows} <= set(
        input_rows
    )
    assert {row.source for row in rows} == {"web", "books", "code", None}

    for source in ("web", "books", "code", None):
        group_rows = [row for row in rows if row.source == source]
        max_doc_words = max(
            len(split_words(row[1])) for row in input_rows if row[3] == source
        )
        assert (
            abs(
                sum(len(split_words(row.text)) for row in group_rows)
                - target_words[source]
            )
            <= max_doc_words / 2
        )
        repeat_counts = Counter(row.mix_key for row in group_rows).values()
        assert max(repeat_counts) - min(repeat_counts) <= 1
    for shard in range(5):
        group_rows = sorted(
            (row.slot, row.source) for row in rows if row.shard == shard
        )
        assert [slot for slot, _ in group_rows] == list(range(len(group_rows)))
        assert (
            sum(prev[1] != curr[1] for prev, curr in zip(group_rows, group_rows[1:]))
            > len(group_rows) / 5
        )

    rerun_rows = (
        SourceMixer(docs.repartition(7))
        .mix(targets_df, shards=5, block_words=200)
        .collect()
    )
    assert Counter((r.mix_key, r.shard, r.slot) for r in rerun_rows) == Counter(
        (r.mix_key, r.shard, r.slot) for r in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mixer = SourceMixer(documents(spark, rows))
    assert mixer.mix(recipes.compute_source_targets(mixer), shards=2).collect() == []


def test_query_meets_source_targets_to_nearest_word(spark, sample_dir):
    doc_stats = {
        row[0]: (len(split_words(row[1])), row[3])
        for row in stored_rows(sample_dir, "documents")
    }
    sizes, sampled_words = Counter(), Counter()
    for size, source in doc_stats.values():
        sizes[source] += size
    targets = expected_capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc_stats)
    for row in rows:
        size, source = doc_stats[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
