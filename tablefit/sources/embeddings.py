"""Read and validate the embeddings table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import is_finite
from tablefit.sources.inputs import Source, read_input

WIDTH_CONF_KEY = "spark.tablefit.embeddingWidth"
DEFAULT_WIDTH = 64


def embedding_width(spark: SparkSession) -> int:
    return int(spark.conf.get(WIDTH_CONF_KEY, str(DEFAULT_WIDTH)))


def is_valid_embedding(embedding: Column, width: int) -> Column:
    """Check whether an embedding consists of exactly `width` finite values."""
    is_valid = (F.size(embedding) == width) & F.forall(embedding, is_finite)
    return F.coalesce(is_valid, F.lit(False))


def read_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid embeddings as `id, label, features`."""
    embedding = F.col("embedding")
    return (
        read_input(spark, source, "embeddings")
        .filter(is_valid_embedding(embedding, embedding_width(spark)))
        .select(F.col("vec_id").alias("id"), "label", embedding.alias("features"))
    )
