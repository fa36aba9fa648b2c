"""Jobs that profile page features and preprocess them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.sampling import assign_split
from tablefit.functions.vectors import count_negative, zero_negative
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.encoding import OneHot, Scaler, index_categories
from tablefit.operators.statistics import profile_missing, summarise_columns
from tablefit.runtime import cached, checkpoint
from tablefit.sources import pages
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output
from tablefit.sources.pages import page_feature_count
from tablefit.sources.records import filter_valid


def column_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each page feature: count, range, mean, variance, norms and non-zero count."""
    return summarise_columns(pages.read_examples(spark, source))


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report the effect of imputing missing values and clipping negatives, by label and feature."""
    parsed = pages.parse_pages(pages.page_lines(spark, source), mark_missing=True)
    return profile_missing(filter_valid(parsed), ["label"])


def category_index(spark: SparkSession, source: Source) -> DataFrame:
    """Index the page categories for one-hot encoding and count the pages in each."""
    return index_categories(pages.read_examples(spark, source))


def one_hot_append(spark: SparkSession, source: Source) -> DataFrame:
    """Append the one-hot encoded category to each page's feature vector."""
    examples = checkpoint(pages.read_examples(spark, source))
    return (
        OneHot.fit(examples).transform(examples).select("line_id", "label", "features")
    )


def standardize(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Scale each page feature to zero mean and unit standard deviation.

    Writes `result` and `scaler`, which can be loaded with `Scaler.from_table` to scale other rows.
    """
    examples = checkpoint(
        pages.read_examples(spark, source).select("line_id", "label", "features")
    )
    scaler = Scaler.fit(VectorBlocks.of(examples, page_feature_count(spark)))
    out = Output(spark, output)
    out.report("scaler", scaler.to_table(spark))
    return out.result(scaler.transform(examples))


def clip_negative(spark: SparkSession, source: Source) -> DataFrame:
    """Clip negative page features to 0, since naive Bayes treats features as counts."""
    features = F.col("features")
    return pages.read_examples(spark, source).select(
        "line_id",
        "label",
        zero_negative(features).alias("features"),
        count_negative(features).alias("n_clipped"),
    )


def encode_new_pages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Encode crawled pages with the one-hot encoder and scaler fitted on the training pages.

    Writes `result` and `unknown_categories`, the pages with an unseen category and null features.
    """
    with cached(
        pages.read_examples(spark, source).select("category", "features")
    ) as examples:
        encoder = OneHot.fit(examples)
        n_features = page_feature_count(spark) + encoder.width
        scaler = Scaler.fit(VectorBlocks.of(encoder.transform(examples), n_features))
    encoded = checkpoint(
        scaler.transform(encoder.transform(pages.read_new_pages(spark, source)))
    )
    is_known_category = F.col("features").isNotNull()
    out = Output(spark, output)
    out.write(
        "unknown_categories",
        encoded.filter(~is_known_category).select("line_id", "category"),
    )
    return out.result(
        encoded.select(
            "line_id", "label", is_known_category.alias("known_category"), "features"
        )
    )


def train_test_split(
    spark: SparkSession, source: Source, *, train_share: float = 0.6, seed: int = 123
) -> DataFrame:
    """Deterministically assign each labelled page to the train or test split."""
    split = assign_split(F.col("line_id"), train_share, seed)
    return pages.read_examples(spark, source).select(
        "line_id", "label", split.alias("split")
    )
