"""Read and parse labelled web pages.

Each line has tab-separated fields: URL, page ID, body, category, numeric features and label.
Fields are usually double-quoted, but quotes do not escape delimiters. `?` marks a missing value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import NUMBER_PATTERN, matches, strip_quotes, trim_text
from tablefit.functions.vectors import all_finite
from tablefit.runtime import ensure_parallelism
from tablefit.sources.inputs import Source, read_input
from tablefit.sources.records import (
    filter_valid,
    null_unless_valid,
    with_column_evaluated_once,
    with_status,
)

# Line format. Field indexes are zero-based.
CATEGORY_FIELD = 3
FIRST_FEATURE_FIELD = 4
MISSING_MARKER = "?"
LABELS = "01"

WIDTH_CONF_KEY = "spark.tablefit.pageFeatures"
DEFAULT_WIDTH = 20


def page_feature_count(spark: SparkSession) -> int:
    """Return the configured feature count. Malformed lines would make inferring it unreliable."""
    return int(spark.conf.get(WIDTH_CONF_KEY, str(DEFAULT_WIDTH)))


def parse_pages(
    lines: DataFrame,
    *,
    unlabelled: bool = False,
    mark_missing: bool = False,
    fill: float = 0.0,
) -> DataFrame:
    """Add `status, category, label, features` to `lines`, imputing missing features with `fill`.

    With `unlabelled`, a missing label is allowed and becomes null. With `mark_missing`, a boolean
    array column `missing` flags the imputed features.
    """
    num_features = page_feature_count(lines.sparkSession)
    fields = F.col("fields")
    tail = F.col("tail")
    numbers = F.col("numbers")
    # Keep the features and label in one string to validate and cast them together, not per value.
    raw_fields = F.split(trim_text(F.col("line")), "\t", FIRST_FEATURE_FIELD + 1)
    imputed = F.replace(tail, F.lit(MISSING_MARKER), F.lit(str(fill)))
    split_df = with_column_evaluated_once(lines, "fields", raw_fields)
    split_df = with_column_evaluated_once(
        split_df, "tail", strip_quotes(F.get(fields, FIRST_FEATURE_FIELD))
    )
    split_df = with_column_evaluated_once(
        split_df, "numbers", F.split(imputed, "\t").try_cast("array<double>")
    )

    allowed_labels = LABELS + MISSING_MARKER if unlabelled else LABELS
    tail_pattern = rf"(?:(?:[{MISSING_MARKER}]|{NUMBER_PATTERN})\t)*+[{allowed_labels}]"
    validated_df = with_status(
        split_df,
        has_fields=F.size(numbers) == num_features + 1,
        has_values=matches(tail, tail_pattern) & all_finite(numbers),
    )
    parsed_cols = {
        "category": strip_quotes(F.get(fields, CATEGORY_FIELD)),
        "label": F.when(
            ~tail.endswith(MISSING_MARKER), F.get(numbers, num_features).try_cast("int")
        ),
        "features": F.slice(numbers, 1, num_features),
    }
    if mark_missing:
        raw_features = F.slice(F.split(tail, "\t"), 1, num_features)
        parsed_cols["missing"] = F.transform(
            raw_features, lambda value: value == MISSING_MARKER
        )
    return validated_df.withColumns(null_unless_valid(**parsed_cols)).drop(
        "fields", "tail", "numbers"
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse crawled pages, which may not be labelled yet."""
    return parse_pages(lines, unlabelled=True)


def page_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw training pages, repartitioning if needed for parallel parsing."""
    return ensure_parallelism(read_input(spark, source, "page_lines"), "line_id")


def read_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid training pages as `line_id, category, label, features`."""
    return filter_valid(parse_pages(page_lines(spark, source)))


def read_new_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid crawled pages, deduplicating redelivered records."""
    feed = read_input(spark, source, "page_feed").select("line_id", "line")
    return filter_valid(parse_feed(feed.distinct()))


def filter_labelled(pages: DataFrame) -> DataFrame:
    """Return the pages with a non-null label."""
    return pages.filter(F.col("label").isNotNull())
