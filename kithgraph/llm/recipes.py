"""Corpus table loading and default settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, row_number

from kithgraph.llm.bpe import BytePairCodec
from kithgraph.llm.language import LanguageModel, fit_language_model
from kithgraph.llm.mixing import SourceMixer, with_capped_targets

NUM_SHARDS = 24
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents held out for evaluation. Their labels are never used for training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.where(~held_out()))


def compute_source_targets(mixer: SourceMixer) -> DataFrame:
    """Compute targets for a mix as large as the corpus, with no source used more than three times."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return with_capped_targets(
        mixer.sources.withColumn("weight", weight), share=1.0, max_repeats=3.0
    )


def load_word_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the lowercasing BPE tokenizer with end-of-word markers, from ``$TOKENIZER_DIR`` by default."""
    return BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
