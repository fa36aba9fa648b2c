"""Pipeline that converts raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output documents, and the source directory
containing the labels and benchmark tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tablefit.llm.corpus import read_table
from tablefit.llm.decontamination import drop_contaminated
from tablefit.llm.jobs import train_toxicity_lexicon, pack_tokens
from tablefit.llm.mixing import mix
from tablefit.llm.near_duplicates import drop_near_duplicates
from tablefit.llm.toxicity import drop_toxic
from tablefit.runtime import ensure_parallelism
from tablefit.sources.outputs import Output


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the source's labels."""
    return drop_toxic(ensure_parallelism(docs), train_toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% 5-word shingle similarity, keeping the lowest ID."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the source's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return pack_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, writing each result to the shared directory."""
    output = Output(spark, None)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
