"""Corpus jobs that read the `documents`, `labels` and `benchmark` tables from a source."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.corpus import in_fold, read_documents, read_table
from tablefit.llm.decontamination import find_contamination
from tablefit.llm.language_model import score_texts
from tablefit.llm.lexicon_training import fit_lexicon
from tablefit.llm.licenses import scan_licenses
from tablefit.llm.mixing import plan_mix
from tablefit.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tablefit.llm.quality import apply_rules
from tablefit.llm.sharding import document_bytes, write_shards
from tablefit.llm.substrings import remove_repeats
from tablefit.llm.token_files import read_tokens, write_tokens
from tablefit.llm.toxicity import Lexicon, score_toxicity
from tablefit.operators.joins import join_dimension
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output

TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Documents that fail any of these rules are unusable regardless of the other thresholds.
BASE_RULES = ["too_short", "repeated_phrases"]

# Test folds held out from training, as (number of folds, fold index).
TOXICITY_TEST_FOLD = (5, 0)
LANGUAGE_TEST_FOLD = (7, 2)


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Report which documents contain a benchmark item and where it occurs."""
    return find_contamination(
        read_documents(spark, source), read_table(spark, source, "benchmark")
    )


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quality metrics and failed rules for each document."""
    quality_df = apply_rules(read_table(spark, source, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.arrays_overlap("failed_rules", F.lit(BASE_RULES)).alias(
        "base_failed"
    )
    return quality_df.select(*leading_cols, base_failed, "kept", "failed_rules")


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document with a lexicon trained on the labels outside the test fold."""
    scored_df = score_toxicity(
        read_documents(spark, source), train_toxicity_lexicon(spark, source)
    )
    return scored_df.select(
        "doc_id",
        in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    return plan_mix(read_documents(spark, source))


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeats(read_documents(spark, source))


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """List the license notices and license texts in every document."""
    return scan_licenses(read_documents(spark, source))


def token_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's offset and checksum."""
    return pack_tokens(read_table(spark, source, "documents"), output)


def language_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document with a trigram model trained on the documents outside the test fold."""
    return score_texts(read_documents(spark, source), in_fold(*LANGUAGE_TEST_FOLD))


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(
        read_documents(spark, source), SimilarityConfig(width=4)
    )


def shard_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all documents to shards and read back the shard each one is stored in."""
    output_dir = Output(spark, output).location
    shard_directory_df = write_shards(
        read_table(spark, source, "documents"), output_dir
    ).table(spark)
    written_df = spark.read.schema("doc_id bigint, text string").parquet(
        f"{output_dir}/shards"
    )
    shard_id = F.regexp_extract("_metadata.file_path", r"(\d+)/[^/]+$", 1).cast(
        "bigint"
    )
    sizes_df = written_df.select("doc_id", shard_id.alias("shard"), document_bytes())
    last_shard = F.col("first_shard") + F.col("shards") - 1
    shards_df = shard_directory_df.select(
        F.explode(F.sequence("first_shard", last_shard)).alias("shard"),
        "prefix",
        "depth",
    )
    return join_dimension(sizes_df, shards_df, "shard").select(
        "doc_id", "shard", "prefix", "depth", "bytes"
    )


def train_toxicity_lexicon(spark: SparkSession, source: Source) -> Lexicon:
    """Train a toxicity lexicon on the source's labels, excluding the test fold."""
    labels = read_table(spark, source, "labels").filter(~in_fold(*TOXICITY_TEST_FOLD))
    return fit_lexicon(read_table(spark, source, "documents"), labels)


def pack_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize `docs` into `output/tokens`, then read back and checksum each document's token ids."""
    spark = docs.sparkSession
    tokens_dir = Output(spark, output).path("tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_tokens(docs, tokens_dir, tokenizer_file, EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
