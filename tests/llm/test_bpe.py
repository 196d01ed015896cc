import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kithgraph.llm import queries
from kithgraph.llm.batches import lengths_to_offsets
from kithgraph.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from kithgraph.llm.merge_trees import MergeTable
from tests.llm.corpora import (
    conflicting_columns_preserved,
    documents,
    edge_case_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import index_by_first_column, stored_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *[" ", " ", " ", "  ", "\n", "\t", "\xa0", "\u2003", "\x1c", "\x85", "\x00"],
    *[
        "'s",
        "'LL",
        "'",
        "!?",
        "12",
        "½",
        "the",
        "The",
        "a",
        "aaa",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "日本語",
    ],
    *["e\u0301", "\u0301", "\U0001f600", "\u088f", "\U00011de0"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"],
]


def test_merge_table_applies_leftmost_lowest_rank_merge_first():
    rng, ranks = random.Random(0), {}
    while len(ranks) < 40:
        ranks.setdefault(
            rng.randrange(3 + len(ranks) // 3) << 32
            | rng.randrange(3 + len(ranks) // 3),
            len(ranks),
        )

    def merge_naively(word):
        pairs = [
            (ranks.get(a << 32 | b, 99), index)
            for index, (a, b) in enumerate(zip(word, word[1:]))
        ]
        rank, index = min(pairs, default=(99, 0))
        return (
            word
            if rank == 99
            else merge_naively([*word[:index], 3 + rank, *word[index + 2 :]])
        )

    words = [
        rng.choices(range(3), k=length) for length in [*range(20)] * 30 + [64, 65, 700]
    ]
    merges = MergeTable(ranks, list(range(3, 43)))
    symbols, offsets = merges.apply(
        np.array(sum(words, [])), lengths_to_offsets(list(map(len, words)))
    )
    assert [part.tolist() for part in np.split(symbols, offsets[1:-1])] == list(
        map(merge_naively, words)
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_codec_matches_reference_tokenizer_on_edge_cases(name):
    rng, path = random.Random(1), tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    codec = BytePairCodec(path)
    all_chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
    ]
    texts += [
        "a".join(all_chars[start : start + 50])
        for start in range(0, len(all_chars), 50)
    ]
    texts += [f"A{char}b {char} E{char}" for char in all_chars[:0x600]]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )
    corrupted_ids = [token_ids[1:] + [10**6] for token_ids in expected[:500]]
    assert codec.decode(pa.array(corrupted_ids)).to_pylist() == reference.decode_batch(
        corrupted_ids, skip_special_tokens=False
    )
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_round_trip_preserves_edge_case_rows(spark):
    codec = BytePairCodec(tokenizer_path(BYTE_BPE))
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "token_ids")
    rows = decode_tokens(encode_texts(docs, codec), codec).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        edge_case_rows()
    ) and conflicting_columns_preserved(rows)
    assert all(row.decoded == (row.text or "") for row in rows)
    assert encode_texts(docs.limit(0), codec).collect() == []
    invalid_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 65],)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in decode_tokens(invalid_df, codec).collect()] == [
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(tmp_path / "other.json")


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = {}
    for doc_id, text, *_ in stored_rows(sample_dir, "documents"):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )
    assert index_by_first_column(queries.token_digests(spark, sample_dir)) == expected
