"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, including extra columns of any name. Every stage processes texts of
any length without truncation, and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kithgraph import folders
from kithgraph.llm import recipes
from kithgraph.llm.batches import limit_batch_size
from kithgraph.llm.bpe import encode_and_decode
from kithgraph.llm.jaccard import drop_near_duplicates
from kithgraph.llm.language import drop_ambiguous_languages
from kithgraph.llm.mixing import SourceMixer, repartition_by_shard
from kithgraph.llm.secrets import MASK, redact_secrets
from kithgraph.workspace import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text has no letters or whose language is ambiguous.

    Null and empty texts are dropped, as are ties between two languages. The filter depends only on the
    text, so nulls in other columns have no effect and duplicate rows are kept or dropped together. The
    model is trained on the ``lang`` labels; if no eligible training row has one, no text is identified.
    """
    limit_batch_size(spark)
    return drop_ambiguous_languages(docs, recipes.train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, directly or transitively.

    Each cluster keeps the document with the lowest id, nulls last. Duplicate rows and tied ids resolve
    deterministically to one row. Null and blank texts never match, so all of them are kept.
    """
    limit_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute ``n_chars`` for the masked texts.

    All rows are kept, including duplicates. Overlapping credentials share one mask. Null and empty texts,
    and nulls in other columns, are left unchanged.
    """
    limit_batch_size(spark)
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, and shuffle them into shards.

    Null and blank texts have no words and are never sampled. A null source sorts last. Duplicate rows and
    duplicate or null ids count as separate documents. A seeded order breaks ties, so runs are reproducible.
    """
    # Pack the other columns into a struct so the mixer cannot overwrite them on a name collision.
    passthrough = struct("*").dropFields("text").alias("rest")
    mixer = SourceMixer(docs.select("doc_id", "text", "source", passthrough))
    mixed = repartition_by_shard(mixer.mix(recipes.compute_source_targets(mixer)))
    return mixed.select("text", "rest.*").to(docs.schema.toNullable())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ids of each document, with a SHA-256 digest of the decoded text.

    Each input row, including duplicates, yields one output row with its id, language and source, even if
    they are null. Null and blank texts have no tokens. Equally ranked merges are applied leftmost first.
    """
    limit_batch_size(spark)
    return encode_and_decode(docs, recipes.load_word_codec()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    If ``output`` is set, each stage's table is kept there under the stage name, and an interrupted run
    resumes after the last completed stage. Otherwise, the tables are removed when Spark shuts down.
    """
    output = output or scratch_path(spark)
    docs = recipes.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not folders.has_success_marker(spark, path):
            folders.quarantine_incomplete_output(spark, path)
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(path)
            folders.write_success_marker(spark, path)
        docs = spark.read.parquet(path)
    return docs
