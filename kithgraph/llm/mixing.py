"""Mix sources according to target weights, so that every shard is a representative sample of the mix.

Each source is treated as a stream of words: its documents in a seeded order, repeated as needed to
reach its target. The streams are split into blocks. A hypergeometric tree allocates each source's
block count across the shards; each shard then takes its slice of a permutation of the blocks and
shuffles it. Planning uses only keys and sizes; the texts are joined last. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kithgraph import settings
from kithgraph.llm.hypergeometric import allocate_shard_quotas
from kithgraph.llm.records import to_keyed_records, with_start_offsets
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize, measure, row_count

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_ADDED_COLUMNS = ("shard", "slot", "epoch", "words", "mix_key")
_WORDS_PER_SHARD = 1 << 24
_MIN_SHARDS = 32


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "bigint"
    )


def with_capped_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``source_size`` and ``weight``.

    A fraction ``share`` of the total word count is allocated by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight to sources still
    below their cap. A null or non-positive weight gives a target of 0.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    # Water-filling: words per unit of weight if all preceding sources are capped. The true level is the maximum.
    words_per_weight = try_divide(
        share * F.sum("source_size").over(global_window)
        - zeroifnull(F.sum("cap").over(preceding_window)),
        F.sum("weight").over(global_window)
        - zeroifnull(F.sum("weight").over(preceding_window)),
    )
    return (
        sources.select(
            "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
        .withColumn("cap", col("source_size") * float(max_repeats))
        .withColumn("level", when(col("weight") > 0, words_per_weight).otherwise(0.0))
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(global_window))
        )
        .drop("cap", "level")
    )


class SourceMixer:
    """Build mixes from a corpus with ``doc_id``, ``text`` and ``source``, counting its words only once.

    Null is treated as a regular source, and heavily skewed sources are supported. The number of sources
    should be small, because targets are computed with unpartitioned windows. Null and blank texts have
    no words and are never sampled. Duplicate rows and ids count as separate documents. Empty input
    gives an empty mix. The same rows and ``seed`` give the same mix on any cluster.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._seed = seed
        self._records = to_keyed_records(docs.drop(*_ADDED_COLUMNS), seed)
        self._sizes = materialize(
            self._records.select(
                "key",
                "record.doc_id",
                "record.source",
                word_count("record.text").alias("size"),
            )
        )

    @property
    def sizes(self) -> DataFrame:
        """``mix_key, doc_id, source, size``: each row's unique key, stable across mixes, and word count."""
        return self._sizes.withColumnRenamed("key", "mix_key")

    @property
    def sources(self) -> DataFrame:
        """``source, source_size``: the total word count per source."""
        return self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))

    def mix(
        self,
        targets: DataFrame,
        shards: int | None = None,
        block_words: int = 1024,
        whole_documents: bool = True,
    ) -> DataFrame:
        """Sample documents to meet the ``source, target`` word counts, returning one row per occurrence.

        Adds or replaces ``shard``, ``slot`` (contiguous within a shard), ``epoch`` (0 for the first use),
        ``words`` and ``mix_key``. No document repeats until every document in its source has been used.
        With ``whole_documents``, a source misses its target by at most half a document. Otherwise its last
        document is truncated after the word that meets the target. Sources without a target are excluded.
        By default there are at least 32 shards, of up to about 16 million words each.
        """
        quotas, totals = measure(
            targets.select(
                struct("source").alias("origin"),
                (row_number().over(Window.orderBy("source")) - 1).alias("stream"),
                F.round("target").cast("bigint").alias("quota"),
            )
            .join(
                self.sources.selectExpr("struct(source) AS origin", "source_size"),
                "origin",
                "left",
            )
            .withColumn("quota", expr("if(source_size > 0, greatest(quota, 0), 0)"))
            .withColumn(
                "blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
            ),
            words="zeroifnull(sum(quota))",
        )
        shards = shards or max(
            _MIN_SHARDS, math.ceil(totals["words"] / _WORDS_PER_SHARD)
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("key", "epoch"), "key", "epoch"
        )
        assignments = (
            self._uses(quotas, whole_documents)
            .withColumn("block", expr(f"position div {block_words}"))
            .join(self._dealt_blocks(quotas, shards), ["stream", "block"])
            .withColumn("slot", row_number().over(shard_window).cast("bigint") - 1)
            .withColumn("mix_key", col("key"))
        )
        text = col("record.text")
        truncated_text = array_join(
            F.slice(
                split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
                1,
                "words",
            ),
            "",
        )
        output_text = when(col("words") < col("size"), truncated_text).otherwise(text)
        joined = (
            assignments.select("key", "size", *_ADDED_COLUMNS)
            .hint("shuffle_hash")
            .join(self._records, "key")
        )
        return joined.withColumn(
            "record", col("record").withField("text", output_text)
        ).select("record.*", *_ADDED_COLUMNS)

    def _uses(self, quotas: DataFrame, whole_documents: bool) -> DataFrame:
        """Return one row per document occurrence, with its word ``position`` in the source's stream."""
        sizes = self._sizes.where("size > 0").selectExpr(
            "key", "size", "struct(source) AS origin"
        )
        eligible_docs = lookup(
            sizes, quotas.where("quota > 0"), "origin", table_rows=row_count(quotas)
        )
        occurrences = (
            self._in_key_order(eligible_docs)
            .withColumn(
                "epoch", expr("explode(sequence(0, int((quota - 1) div source_size)))")
            )
            .withColumn("position", expr("epoch * source_size + start"))
        )
        if whole_documents:
            return occurrences.where("2 * position + size <= 2 * quota").withColumn(
                "words", col("size")
            )
        return occurrences.where("position < quota").withColumn(
            "words", expr("least(size, quota - position)")
        )

    def _dealt_blocks(self, quotas: DataFrame, shards: int) -> DataFrame:
        """Assign blocks to shards as ``stream, block, shard``. A stream's n-th draw gets its n-th permuted block."""
        shard_quotas = materialize(allocate_shard_quotas(quotas, shards, self._seed))
        draws = shard_quotas.repartition(
            settings.partitions_for(quotas.sparkSession, shards, 1), "shard"
        ).selectExpr(
            "stream", "shard", "explode(sequence(first, first + blocks - 1)) AS start"
        )
        blocks = draws.selectExpr(
            "stream",
            "start AS block",
            f"xxhash64({self._seed}, stream, start) AS key",
            "1L AS size",
        )
        return (
            self._in_key_order(blocks)
            .join(draws, ["stream", "start"])
            .select("stream", "block", "shard")
        )

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        """Add ``start`` offsets per stream in key order. Keys are uniform, so their top bits give balanced sections."""
        prefix_bits = (
            int(df.sparkSession.conf.get(settings.SHUFFLE_PARTITIONS)).bit_length() + 3
        )
        return with_start_offsets(
            df, ["stream"], "key", shiftright("key", 64 - prefix_bits), "size"
        )


def repartition_by_shard(mixed_docs: DataFrame) -> DataFrame:
    """Prepare a mix for writing: put each shard in a single partition, sorted by slot."""
    return mixed_docs.repartition("shard").sortWithinPartitions("shard", "slot")
