"""An inverted index from every trigram in a corpus to the documents that contain it.

Each task splits its documents into segments and builds a postings bitmap per trigram and segment, so
building the index needs no shuffle and no posting list grows with the corpus. A search reads only the
postings for the trigrams in its queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    getbit,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from kithgraph.llm.batches import (
    clean_text,
    distinct,
    matrix_to_lists,
    offsets_to_parent_indices,
    run_start_mask,
    iter_text_slices,
    get_utf8_buffers,
)
from kithgraph.llm.trigram_queries import Query
from kithgraph.workspace import materialize

_INDEX_SCHEMA = "segment BIGINT, trigram INT, postings ARRAY<BIGINT>"
# Sentinel trigram for the row that lists a segment's document keys in bitmap order.
_ROW_KEYS_SENTINEL = -1
_SEGMENT_BITS = 8
_SEGMENT_ROWS = 1 << _SEGMENT_BITS
_SEGMENT_BYTES = 2 << 20
_BITMAP_WORDS = _SEGMENT_ROWS // 64


def document_key_column() -> Column:
    """Return the index's document key. Rows with the same ``doc_id``, including null, share a key."""
    return xxhash64("doc_id")


@dataclass(frozen=True)
class TrigramIndex:
    """The stored postings of all documents. Null texts and texts under three bytes have no postings."""

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, output: str | None = None) -> TrigramIndex:
        """Index every document. If an ``output`` directory is given, write the index there for later sessions."""
        texts = docs.select(
            document_key_column().alias("key"), clean_text("text").alias("text")
        )
        index_df = texts.mapInArrow(_build_segments, _INDEX_SCHEMA)
        if output is None:
            return cls(materialize(index_df))
        index_df.write.parquet(output, compression="zstd")
        return cls.load(docs.sparkSession, output)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrigramIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def search(self, queries: Sequence[Query]) -> DataFrame:
        """Return ``key, queries``: each matching document and the indices of the queries it satisfies."""
        query_trigrams = {
            int.from_bytes(trigram) for query in queries for trigram in query.trigrams()
        }
        hits = [
            struct(
                lit(query_index).alias("query"),
                _bitmap_to_keys(_matching_bitmap(query)).alias("keys"),
            )
            for query_index, query in enumerate(queries)
        ]
        return (
            self.rows.where(
                col("trigram").isin(_ROW_KEYS_SENTINEL, *sorted(query_trigrams))
            )
            .groupBy("segment")
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(trigram, postings))) AS lists"
                )
            )
            .select(inline(array(*hits)))
            .select("query", explode("keys").alias("key"))
            .groupBy("key")
            .agg(collect_set("query").alias("queries"))
        )


def _matching_bitmap(query: Query | bytes) -> Column:
    """Return the bitmap of the documents in a segment that satisfy ``query``."""
    if isinstance(query, bytes):
        return expr(
            f"coalesce(lists[{int.from_bytes(query)}], array_repeat(0L, {_BITMAP_WORDS}))"
        )
    if not query.parts:
        return expr(f"array_repeat(-1L, {_BITMAP_WORDS})")

    def combine(left: Column, right: Column) -> Column:
        return left.bitwiseAND(right) if query.every else left.bitwiseOR(right)

    return reduce(
        lambda left, right: zip_with(left, right, combine),
        map(_matching_bitmap, query.parts),
    )


def _bitmap_to_keys(bitmap: Column) -> Column:
    def select_keys(word: Column, word_index: Column) -> Column:
        keys = F.slice(col("lists")[_ROW_KEYS_SENTINEL], word_index * 64 + 1, 64)
        return F.filter(keys, lambda _, bit: getbit(word, bit) == 1)

    return flatten(transform(bitmap, select_keys))


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for text_slice in iter_text_slices(
            batch["text"], _SEGMENT_BYTES, _SEGMENT_ROWS
        ):
            trigrams, bitmaps = _build_postings(batch["text"][text_slice])
            doc_keys = matrix_to_lists(batch["key"][text_slice].to_numpy()[None, :])
            segment_id += 1
            yield pa.record_batch(
                {
                    "segment": np.full(len(trigrams) + 1, segment_id),
                    "trigram": np.concatenate([[_ROW_KEYS_SENTINEL], trigrams]).astype(
                        np.int32
                    ),
                    "postings": pa.concat_arrays([doc_keys, matrix_to_lists(bitmaps)]),
                }
            )


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a segment's sorted trigrams and, for each, a bitmap of the texts that contain it."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    data = data.astype(np.uint32)
    text_indices = offsets_to_parent_indices(offsets).astype(np.uint8)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    pairs = distinct(
        (trigrams << _SEGMENT_BITS | text_indices[2:])[
            text_indices[:-2] == text_indices[2:]
        ]
    )
    trigrams, text_indices = np.divmod(pairs.astype(np.int64), _SEGMENT_ROWS)
    is_run_start = run_start_mask(trigrams)
    bitmaps = np.zeros(is_run_start.sum() * _BITMAP_WORDS, np.int64)
    np.add.at(
        bitmaps,
        (np.cumsum(is_run_start) - 1) * _BITMAP_WORDS + text_indices // 64,
        1 << text_indices % 64,
    )
    return trigrams[is_run_start], bitmaps.reshape(-1, _BITMAP_WORDS)
