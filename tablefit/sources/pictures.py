"""Decode image files into rasters and grayscale vectors.

The `png` and `jpeg` codecs decode content from both tables and individual files: `png` in Arrow
batches and `jpeg` with the JDK decoder. The `any` codec uses Spark's image data source, which
supports every format Java does, but reads only individual files and skips empty ones.

Unreadable files still produce a row, with a `status` of `empty`, `wrong_format`, `cut_off`,
`corrupt` or `unsupported`.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.java import call_java
from tablefit.runtime import ensure_parallelism
from tablefit.sources import png
from tablefit.sources.inputs import (
    Source,
    is_parquet_input,
    resolve_input_path,
    read_input,
)
from tablefit.sources.records import STATUS_OK, filter_valid
from tablefit.tasks import Batches, map_batches, map_vectors

# RGB weights for grayscale conversion, scaled by 256.
GRAY_WEIGHTS = (77, 150, 29)

# Portraits are 50x50 pixels for training and 100x100 for display.
VECTOR_SIDE = 50
VECTOR_WIDTH = VECTOR_SIDE**2
THUMBNAIL_SIDE = 100

# A task flushes its batch once it has buffered this many decoded samples.
MAX_SAMPLES_PER_BATCH = 2**24

IMAGE_SCHEMA = (
    "path string, status string, width int, height int, channels int, pixels binary"
)
_DECODED_JPEG_SCHEMA = "struct<status:string, width:int, height:int, samples:binary>"
_IMAGE_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "status": pa.string(),
        "width": pa.int32(),
        "height": pa.int32(),
        "channels": pa.int32(),
        "pixels": pa.binary(),
    }
)


class _Codec(NamedTuple):
    """`read` parses one file, `size` counts its samples, `finish` converts a batch to rasters."""

    read: Callable[[bytes | dict], object]
    size: Callable[[object], int]
    finish: Callable[[list], list[np.ndarray]]


def _spark_image_to_raster(image: dict) -> np.ndarray:
    """Convert a Spark image struct to a raster, reordering channels from BGR to RGB."""
    if image["width"] < 0:
        raise ValueError("corrupt")
    raster = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return np.dstack([raster[:, :, 2::-1], raster[:, :, 3:]])


def _jpeg_to_raster(decoded: dict) -> np.ndarray:
    """Convert a `_DECODED_JPEG_SCHEMA` struct to a raster."""
    if decoded["status"] != STATUS_OK:
        raise ValueError(decoded["status"])
    samples = np.frombuffer(decoded["samples"], np.uint8)
    return samples.reshape(decoded["height"], decoded["width"], -1)


CODECS = {
    "png": _Codec(png.read_scanlines, lambda image: image.samples.size, png.unfilter),
    "jpeg": _Codec(_jpeg_to_raster, np.size, list),
    "any": _Codec(_spark_image_to_raster, np.size, list),
}


def decode(files: DataFrame, codec: str) -> DataFrame:
    """Decode each file to an `IMAGE_SCHEMA` row. `pixels` holds raw samples in row-major order."""
    return _decode(files, codec, np.asarray)


def decode_gray(files: DataFrame, codec: str, width: int, height: int) -> DataFrame:
    """Like `decode`, but replace `pixels` with `features`: grayscale bytes at the given size."""
    gray_df = _decode(files, codec, partial(gray_resize, width=width, height=height))
    return gray_df.withColumnRenamed("pixels", "features")


def decode_gray_sizes(
    files: DataFrame, codec: str, sizes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Like `decode`, but replace `pixels` with `versions`: grayscale bytes per (width, height)."""

    def resize_and_concat(raster: np.ndarray) -> np.ndarray:
        return np.concatenate([gray_resize(raster, *size).ravel() for size in sizes])

    lengths = [width * height for width, height in sizes]
    spans = zip(accumulate(lengths, initial=1), lengths)
    versions = F.array([F.substring("pixels", *span) for span in spans])
    return (
        _decode(files, codec, resize_and_concat)
        .withColumn("versions", versions)
        .drop("pixels")
    )


def gray_resize(raster: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize by nearest neighbour at pixel centres and convert to grayscale, ignoring alpha."""
    rows = (2 * np.arange(height) + 1) * raster.shape[0] // (2 * height)
    columns = (2 * np.arange(width) + 1) * raster.shape[1] // (2 * width)
    planes = raster.transpose(2, 0, 1).take(rows, axis=1).take(columns, axis=2)
    if len(planes) == 1:
        return planes[0]
    weighted_sum = sum(
        np.uint16(weight) * plane for weight, plane in zip(GRAY_WEIGHTS, planes)
    )
    return ((weighted_sum + 128) >> 8).astype(np.uint8)


def _decode(
    files: DataFrame, codec: str, convert: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {sorted(CODECS)}, not {codec!r}")
    if codec == "jpeg":
        decoded = call_java(
            files.sparkSession, "JpegDecoder", _DECODED_JPEG_SCHEMA, "content"
        )
        files = files.withColumn("content", decoded)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for images, failures in _open_files(batch, CODECS[codec]):
                rows = [{"path": path, "status": status} for path, status in failures]
                rasters = CODECS[codec].finish([image for _, image in images])
                for (path, _), raster in zip(images, rasters):
                    height, width, channels = raster.shape
                    values = (
                        path,
                        STATUS_OK,
                        width,
                        height,
                        channels,
                        convert(raster).tobytes(),
                    )
                    rows.append(dict(zip(_IMAGE_ARROW_SCHEMA.names, values)))
                yield pa.RecordBatch.from_pylist(rows, _IMAGE_ARROW_SCHEMA)

    return map_batches(files.select("path", "content"), decode_batches, IMAGE_SCHEMA)


def _open_files(batch: pa.RecordBatch, codec: _Codec) -> Iterator[tuple[list, list]]:
    """Yield size-bounded groups of (path, image) pairs, each with its (path, status) failures."""
    images, failures, num_samples = [], [], 0
    for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
        try:
            if not content:
                raise ValueError("empty")
            image = codec.read(content)
        except ValueError as error:
            failures.append((path, str(error)))
            continue
        images.append((path, image))
        num_samples += codec.size(image)
        if num_samples >= MAX_SAMPLES_PER_BATCH:
            yield images, failures
            images, failures, num_samples = [], [], 0
    if images or failures:
        yield images, failures


def read_image_files(
    spark: SparkSession, source: Source, name: str, codec: str
) -> DataFrame:
    """Read the files of image input `name` for parallel decoding with `codec`."""
    if codec != "any":
        return ensure_parallelism(
            read_input(spark, source, name).select("path", "content"), "path"
        )
    location = resolve_input_path(spark, source, name)
    if is_parquet_input(name, location):
        raise ValueError(
            f"the codec 'any' reads only loose files, not the table {location}"
        )
    images = spark.read.format("image").load(location, recursiveFileLookup=True)
    return images.selectExpr("image.origin AS path", "image AS content")


def read_archive(
    spark: SparkSession,
    source: Source,
    width: int = VECTOR_SIDE,
    height: int = VECTOR_SIDE,
    codec: str = "png",
) -> DataFrame:
    """Read all archived portraits, with grayscale pixels as the byte vector `features`."""
    return decode_gray(
        read_image_files(spark, source, "face_files", codec), codec, width, height
    )


def read_portraits(
    spark: SparkSession,
    source: Source,
    width: int = VECTOR_SIDE,
    height: int = VECTOR_SIDE,
    codec: str = "png",
) -> DataFrame:
    """Read the valid archived portraits as `path, features`."""
    return filter_valid(read_archive(spark, source, width, height, codec)).select(
        "path", "features"
    )


def read_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Read all uploaded portraits, with the same schema as `read_archive`."""
    files = read_image_files(spark, source, "face_uploads", "jpeg")
    return decode_gray(files, "jpeg", VECTOR_SIDE, VECTOR_SIDE)


def as_doubles(
    gray_df: DataFrame, width: int = VECTOR_WIDTH, origin: np.ndarray | float = 0.0
) -> DataFrame:
    """Cast byte `features` to doubles and subtract `origin`. Apply last, as the data grows 8x."""
    return map_vectors(
        gray_df, width, lambda vectors: [vectors - origin], "features array<double>"
    )
