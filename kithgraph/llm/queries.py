"""Queries that run each corpus operator on a full table and return one summary row per document or vector."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    expr,
    sha2,
    size,
    struct,
    transform,
)

from kithgraph.llm import recipes
from kithgraph.llm.bpe import encode_and_decode
from kithgraph.llm.embeddings import cluster_by_cosine
from kithgraph.llm.fingerprints import Fingerprinter, fit_lexicon
from kithgraph.llm.jaccard import cluster_by_jaccard
from kithgraph.llm.language import identify_languages
from kithgraph.llm.mixing import SourceMixer, word_count
from kithgraph.llm.quality import score_quality
from kithgraph.llm.recipes import read_corpus_table, held_out
from kithgraph.llm.secrets import BASE_RULES, DEFAULT_RULES, find_secrets
from kithgraph.llm.sharding import write_shards
from kithgraph.llm.toxicity import fit_toxicity_model, score_toxicity
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize, row_count, scratch_path


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write 24 shards with equal row counts and return each document's shard, slot, size and checksum."""
    shards = write_shards(
        read_corpus_table(spark, data_dir),
        output_path or scratch_path(spark),
        recipes.NUM_SHARDS,
    )
    return shards.selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest for the base kinds.

    The span of an assignment runs from its name to the end of its value.
    """

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]
    return find_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), rules
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, recipes.train_language_model(docs))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability after restoring obfuscated words."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out(), "score", "predicted")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at Jaccard similarity >= 0.85 on four-word shingles."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality from the content view, the page view and both combined."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(read_corpus_table(spark, data_dir), labels)
    return scored.select(
        "doc_id", held_out(), "score", "predicted", "content_score", "page_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and ``shard:slot`` positions in a weighted mix."""
    mixer = SourceMixer(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    targets = materialize(recipes.compute_source_targets(mixer))
    doc_usage = (
        mixer.mix(targets, whole_documents=False)
        .groupBy("mix_key")
        .agg(
            F.sum(word_count("text")).alias("taken"),
            expr(
                "array_join(sort_array(collect_list(concat(shard, ':', slot))), ',') AS places"
            ),
        )
    )
    sizes = mixer.sizes.join(doc_usage, "mix_key", "left").withColumn(
        "source", struct("source")
    )
    report = lookup(
        sizes,
        targets.withColumn("source", struct("source")),
        "source",
        "inner",
        row_count(targets),
    )
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "zeroifnull(taken) AS taken",
        "coalesce(places, '') AS places",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match signatures. A near-duplicate is likely to share at least one."""
    docs = read_corpus_table(spark, data_dir)
    return Fingerprinter(fit_lexicon(docs)).add(docs).select("doc_id", "fingerprint")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster at cosine similarity >= 0.95, and whether deduplication keeps it."""
    return cluster_by_cosine(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenized = encode_and_decode(
        read_corpus_table(spark, data_dir), recipes.load_word_codec(tokenizer_dir)
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
