"""Streaming jobs for the crawl feed.

The feed contains duplicates and arbitrarily late pages. These jobs therefore keep every line id
in deduplication state and set no watermark, since a watermark would drop late pages.

If `model` is given, jobs load the classifier from that path instead of training one. The online
learners update once per micro-batch, so their models depend on `files_per_batch`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.dates import to_utc_date
from tablefit.functions.metrics import predict_label
from tablefit.functions.vectors import sigmoid
from tablefit.operators.bayes import (
    merge_class_totals,
    compute_class_totals,
    with_log_probabilities,
)
from tablefit.operators.blocks import VectorBlocks, cached_blocks
from tablefit.operators.encoding import Scaler
from tablefit.operators.evaluation import evaluate_predictions
from tablefit.operators.linear import ScaledClassifier
from tablefit.operators.online import OnlineKMeans, OnlineLogistic
from tablefit.operators.statistics import summarise_columns
from tablefit.plans.classifiers import fit_page_classifier
from tablefit.sources import pages
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output
from tablefit.sources.records import filter_valid
from tablefit.sources.tables import AppendTable, VersionedTable, load_or_compute_table
from tablefit.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    process_with_quarantine,
    deduplicate_stream,
    open_stream,
)


def stream_column_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute page feature statistics per crawl day to monitor drift.

    Writes `daily_summary`.
    """
    out = Output(spark, output)
    summary_df = summarise_columns(
        _with_crawl_day(_read_page_stream(source, out, files_per_batch)), ["crawl_day"]
    )
    return _write_streaming_report(
        summary_df.drop("norm_l1", "norm_l2"), "daily_summary", out
    )


def stream_classify_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify each crawled page once, using the logistic model fitted on the training pages.

    Writes `predictions`, `classifier` and `quarantine/page_feed`.
    """
    out = Output(spark, output)
    score = _load_classifier_snapshot(source, out, model).score(F.col("features"))
    schema = "line_id bigint, label int, probability double, prediction int"
    predictions_table = AppendTable(out, "predictions", schema)

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_columns = [
            sigmoid(score).alias("probability"),
            predict_label(score).alias("prediction"),
        ]
        predictions_table.append(
            batch_df.select("line_id", "label", *prediction_columns), batch_id
        )

    feed_df = _read_deduplicated_feed(source, out, files_per_batch)
    process_with_quarantine(feed_df, pages.parse_feed, "page_feed", out, classify_batch)
    return predictions_table.read()


def stream_daily_metrics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Evaluate the logistic classifier on each crawl day's labelled pages.

    Writes `daily_metrics` and `classifier`.
    """
    out = Output(spark, output)
    prediction = predict_label(
        _load_classifier_snapshot(source, out, model).score(F.col("features"))
    )
    labelled_df = _with_crawl_day(
        pages.filter_labelled(_read_page_stream(source, out, files_per_batch))
    )
    metrics_df = evaluate_predictions(
        labelled_df.withColumn("prediction", prediction), ["crawl_day"]
    )
    return _write_streaming_report(metrics_df, "daily_metrics", out)


def stream_naive_bayes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Fit naive Bayes on the training pages, then update it with incoming labelled pages.

    The result equals a single fit on all of those pages. Writes `model`, with an initial version
    for the training pages and one version per batch.
    """
    out = Output(spark, output)
    initial_model_df = with_log_probabilities(
        compute_class_totals(pages.read_examples(spark, source))
    )
    model_table = VersionedTable(out, "model", initial_model_df.schema)
    if not model_table.versions():
        model_table.store(initial_model_df, 0)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = merge_class_totals(
            model_table.read(before=batch_id + 1), compute_class_totals(batch_df)
        )
        model_table.store(with_log_probabilities(totals_df), batch_id + 1)

    process_available_batches(
        pages.filter_labelled(_read_page_stream(source, out, files_per_batch)),
        out,
        update_model,
    )
    return model_table.read().drop("total")


def stream_logistic_fit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Train an online logistic classifier on incoming labelled pages.

    Writes `model` (one version per batch) and `scaler`.
    """
    out = Output(spark, output)
    scaler = _load_or_fit_scaler(source, out)
    model_table = VersionedTable(out, "model", OnlineLogistic.SCHEMA)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        current_model = OnlineLogistic.from_table(
            model_table.read(before=batch_id), scaler.width
        )
        blocks = VectorBlocks.of(batch_df, scaler.width, "label").map(scaler.apply)
        model_table.store(
            current_model.update(blocks).to_table(spark).coalesce(1), batch_id
        )

    process_available_batches(
        pages.filter_labelled(_read_page_stream(source, out, files_per_batch)),
        out,
        update_model,
    )
    return model_table.read().drop("curvature")


def stream_kmeans(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 5,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Cluster standardized pages with online k-means, updating the centroids on each batch.

    Writes `model` (one version per batch) and `scaler`.
    """
    out = Output(spark, output)
    scaler = _load_or_fit_scaler(source, out)
    model_table = VersionedTable(out, "model", OnlineKMeans.SCHEMA)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        current_model = OnlineKMeans.from_table(
            model_table.read(before=batch_id), k, scaler.width
        )
        with cached_blocks(batch_df, scaler.width) as blocks:
            updated_model = current_model.update(blocks.map(scaler.apply))
        model_table.store(updated_model.to_table(spark).coalesce(1), batch_id)

    process_available_batches(
        _read_page_stream(source, out, files_per_batch), out, update_model
    )
    final_model = OnlineKMeans.from_table(model_table.read(), k, scaler.width)
    return final_model.to_table(spark).withColumn(
        "n_seen", F.lit(int(final_model.sizes.sum())).cast("bigint")
    )


def _read_deduplicated_feed(
    source: Source, out: Output, files_per_batch: int
) -> DataFrame:
    return deduplicate_stream(
        open_stream(source, "page_feed", out, files_per_batch), "line_id"
    )


def _read_page_stream(source: Source, out: Output, files_per_batch: int) -> DataFrame:
    return filter_valid(
        pages.parse_feed(_read_deduplicated_feed(source, out, files_per_batch))
    )


def _with_crawl_day(feed_df: DataFrame) -> DataFrame:
    return feed_df.dropna(subset="crawled_at").withColumn(
        "crawl_day", to_utc_date(F.col("crawled_at"))
    )


def _write_streaming_report(
    report_df: DataFrame, table_name: str, out: Output
) -> DataFrame:
    """Write a streaming aggregation in full after each batch. It has only a few rows per day."""
    table = VersionedTable(out, table_name, report_df.schema)
    process_available_batches(report_df, out, table.store, mode="complete")
    return table.read()


def _load_or_fit_scaler(source: Source, out: Output) -> Scaler:
    def fit_scaler() -> DataFrame:
        examples_df = pages.read_examples(out.spark, source)
        scaler = Scaler.fit(
            VectorBlocks.of(examples_df, pages.page_feature_count(out.spark))
        )
        return scaler.to_table(out.spark).coalesce(1)

    return Scaler.from_table(
        load_or_compute_table(out, "scaler", Scaler.SCHEMA, fit_scaler)
    )


def _load_classifier_snapshot(
    source: Source, out: Output, model: str | None
) -> ScaledClassifier:
    """Load the classifier saved on the job's first run, so restarts don't change predictions."""

    def load_or_fit_classifier() -> DataFrame:
        if model:
            return out.spark.read.schema(ScaledClassifier.SCHEMA).parquet(model)
        classifier = fit_page_classifier(pages.read_examples(out.spark, source))
        return classifier.to_table(out.spark).coalesce(1)

    snapshot_df = load_or_compute_table(
        out, "classifier", ScaledClassifier.SCHEMA, load_or_fit_classifier
    )
    return ScaledClassifier.from_table(snapshot_df)
