"""Face recognition job based on the principal components of portrait images."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import parent_path
from tablefit.operators.templates import fit_templates, classify_leave_one_out
from tablefit.plans.components import DEFAULT_NUM_COMPONENTS, fit_portrait_pca
from tablefit.plans.pictures import mean_to_dataframe
from tablefit.runtime import checkpoint, run_concurrently, create_dataframe
from tablefit.sources import pictures
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output
from tablefit.sources.records import filter_valid

SIZE_COLUMNS = ["width", "height"]


def recognize_faces(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    widths: Sequence[int] = (50, 20),
    heights: Sequence[int] = (50, 25),
    k: int = DEFAULT_NUM_COMPONENTS,
    codec: str = "png",
    strict: bool = False,
) -> DataFrame:
    """Classify each portrait by its nearest mean face and compare accuracy across image sizes.

    The parent directory identifies the person. Evaluation is leave-one-out, so a person with only
    one portrait cannot be recognized and is excluded from the accuracy. `widths` and `heights` are
    zipped into image sizes. Writes `result`, `summary` (accuracy per size), the model for each
    size (`mean_faces`, `components` and `templates`), and `quarantine/face_files`.
    """
    if not widths or len(widths) != len(heights) or min(*widths, *heights) < 1:
        raise ValueError("every size needs a positive width and a positive height")
    sizes = list(dict.fromkeys(zip(widths, heights)))
    out = Output(spark, output, strict)
    files = pictures.read_image_files(spark, source, "face_files", codec)
    gray_df = filter_valid(
        out.sift("face_files", pictures.decode_gray_sizes(files, codec, sizes))
    )
    evaluations = (
        partial(
            _recognize_at_size,
            gray_df.select("path", gray_df.versions[i].alias("features")),
            *size,
            k,
        )
        for i, size in enumerate(sizes)
    )
    predictions, templates, components, mean_faces = (
        reduce(DataFrame.union, tables)
        for tables in zip(*run_concurrently(spark, *evaluations))
    )
    result = run_concurrently(
        spark,
        lambda: out.write("result", predictions),
        lambda: out.write("templates", templates),
        lambda: out.report("components", components),
        lambda: out.report("mean_faces", mean_faces),
    )[0]
    out.report("summary", _accuracy_by_size(result, sizes))
    return result


def _recognize_at_size(
    portraits: DataFrame, width: int, height: int, k: int
) -> list[DataFrame]:
    """Return predictions, templates, components and the mean face, with size columns prepended."""
    spark = portraits.sparkSession
    pca = fit_portrait_pca(portraits, k, width * height)
    rank = len(pca.singular_values)
    labelled = portraits.select("path", parent_path(F.col("path")), "features")
    projected = checkpoint(pca.transform(labelled.toDF("id", "person", "features")))
    templates = checkpoint(fit_templates(projected, "person", rank))
    predictions = classify_leave_one_out(
        projected, templates, "person", rank
    ).withColumnRenamed("id", "path")
    tables = (
        predictions,
        templates,
        pca.to_table(spark),
        mean_to_dataframe(spark, pca.mean),
    )
    size_cols = F.lit(width).alias("width"), F.lit(height).alias("height")
    return [table.select(*size_cols, "*") for table in tables]


def _accuracy_by_size(
    predictions: DataFrame, sizes: list[tuple[int, int]]
) -> DataFrame:
    counts = predictions.groupBy(SIZE_COLUMNS).agg(
        F.count("*").alias("n_pictures"),
        F.count("own_distance").alias("n_tested"),
        F.count_if(F.col("predicted") == F.col("person")).alias("n_recognized"),
    )
    sizes_df = create_dataframe(
        predictions.sparkSession, sizes, "width int, height int"
    )
    accuracy = F.try_divide("n_recognized", "n_tested")
    return (
        sizes_df.join(counts, SIZE_COLUMNS, "left")
        .fillna(0)
        .withColumn("share", accuracy)
    )
