"""Streaming jobs for face image files."""

from pyspark.sql import DataFrame, SparkSession

from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.statistics import Moments, compute_moments
from tablefit.runtime import ensure_parallelism
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output
from tablefit.sources.pictures import VECTOR_SIDE, VECTOR_WIDTH, decode_gray
from tablefit.sources.tables import AppendTable, VersionedTable
from tablefit.streaming.runner import (
    IMAGES_PER_BATCH,
    process_with_quarantine,
    open_stream,
)


def stream_mean_face(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    codec: str = "png",
    files_per_batch: int = IMAGES_PER_BATCH,
) -> DataFrame:
    """Vectorize incoming face images and maintain each pixel's running mean and variance.

    Writes `vectors` (one byte per grayscale pixel), `moments` and `quarantine/face_files`.
    """
    out = Output(spark, output)
    vectors_table = AppendTable(out, "vectors", "path string, features binary")
    moments_table = VersionedTable(out, "moments", Moments.SCHEMA)

    def decode_images(files_df: DataFrame) -> DataFrame:
        return decode_gray(
            ensure_parallelism(files_df, "path"), codec, VECTOR_SIDE, VECTOR_SIDE
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        vectors_df = vectors_table.append(batch_df.select("path", "features"), batch_id)
        previous_moments = Moments.from_table(moments_table.read(before=batch_id))
        updated_moments = previous_moments + compute_moments(
            VectorBlocks.of(vectors_df, VECTOR_WIDTH)
        )
        moments_table.store(updated_moments.to_table(spark).coalesce(1), batch_id)

    stream_df = open_stream(source, "face_files", out, files_per_batch)
    process_with_quarantine(stream_df, decode_images, "face_files", out, process_batch)
    return (
        moments_table.read()
        .filter("n > 0")
        .selectExpr("feature AS pixel", "n", "mean", "variance")
    )
