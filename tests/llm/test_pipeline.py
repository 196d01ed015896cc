import random
from collections import Counter

import pytest
import tokenizers
from pyspark.sql.functions import length

import corpus_pipeline
from kithgraph.llm.recipes import TOKENIZER_FILE
from tests.llm.corpora import (
    SYLLABLES_BY_LANG,
    conflicting_columns_preserved,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    tokenizer_path,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(autouse=True)
def tokenizer():
    return tokenizer_path(TOKENIZER_FILE)


def make_corpus(spark, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    return with_conflicting_columns(
        docs, "shard", "score", "secrets", "rest", "token_ids", "decoded", "record.text"
    )


def write_corpus(spark, data_dir, rows):
    docs = make_corpus(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return docs.dtypes


def run_stage_on_edge_cases(spark, stage):
    """Run a single stage on the unfiltered edge-case rows and return its output as a multiset."""
    docs = make_corpus(spark, edge_case_rows())
    result_df = stage(spark, docs, "")
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and conflicting_columns_preserved(rows)
    assert all(row["record.text"] == row.shard == row.rest == "mine" for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return Counter(row[:4] for row in rows)


def test_language_stage_drops_rows_without_letters(spark):
    id_counts = Counter(
        row[0]
        for row in run_stage_on_edge_cases(
            spark, corpus_pipeline.keep_known_languages
        ).elements()
    )
    assert not id_counts.keys() & {9000, 9001, 9002, 9003}
    assert (id_counts[9004], id_counts[9005], id_counts[None]) == (1, 2, 1)


def test_deduplication_stage_drops_only_duplicate_row(spark):
    assert run_stage_on_edge_cases(spark, corpus_pipeline.keep_one_of_each) == Counter(
        set(edge_case_rows())
    )


def test_redaction_stage_leaves_edge_case_rows_unchanged(spark):
    assert run_stage_on_edge_cases(spark, corpus_pipeline.mask_secrets) == Counter(
        edge_case_rows()
    )


def test_mixing_stage_upsamples_small_sources_and_drops_blank_text(spark):
    non_blank_rows = [row for row in edge_case_rows() if split_words(row[1])]
    expected = Counter(
        row for row in non_blank_rows for _ in range(1 if row[3] is None else 3)
    )
    assert run_stage_on_edge_cases(spark, corpus_pipeline.mix_sources) == expected


def test_tokenization_stage_encodes_all_edge_case_rows(spark, tokenizer):
    encode = tokenizers.Tokenizer.from_file(tokenizer).encode
    rows = corpus_pipeline.tokenize(
        spark, make_corpus(spark, edge_case_rows()), ""
    ).collect()
    assert Counter(
        (row.doc_id, row.lang, row.source, *row.token_ids) for row in rows
    ) == Counter(
        (doc_id, lang, source, *encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, lang, source in edge_case_rows()
    )


def test_pipeline_applies_all_stages_and_skips_completed_run(spark, tmp_path):
    rng = random.Random(12)
    clean_rows = [
        (n, random_text(rng, 200, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(list(SYLLABLES_BY_LANG) * 10)
    ]
    duplicate_rows = [
        (100, *clean_rows[0][1:]),
        (101, apply_random_edits(rng, clean_rows[1][1], 2), *clean_rows[1][2:]),
    ]
    # This password is made up for the test.
    secret_row = (102, f"{random_text(rng, 99)} password=madeup-1234", "aa", "s0")
    input_dtypes = write_corpus(
        spark, tmp_path, [*clean_rows, *duplicate_rows, secret_row, *edge_case_rows()]
    )
    output_dir = tmp_path / "out"
    tokenized = corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).collect()

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    assert conflicting_columns_preserved(mixed)
    filtered_ids, deduplicated_ids = (
        Counter(row.doc_id for row in rows) for rows in (filtered, deduplicated)
    )
    assert filtered_ids.keys() >= {
        *range(40),
        100,
        101,
        102,
    } and not filtered_ids.keys() & {9000, 9001, 9002, 9003}
    assert filtered_ids - deduplicated_ids == {100: 1, 101: 1, 9005: 1}
    (changed_row,) = {row[:5] for row in redacted} - {row[:5] for row in deduplicated}
    assert (
        len(redacted) == len(deduplicated)
        and changed_row[1].endswith("password=[SECRET]")
        and changed_row[4] == len(changed_row[1])
    )
    assert {row[:5] for row in mixed} <= {row[:5] for row in redacted}
    assert max(Counter(row.text for row in mixed).values()) == 3
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized)

    files_before_rerun = sorted(output_dir.rglob("*"))
    corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert sorted(output_dir.rglob("*")) == files_before_rerun


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
