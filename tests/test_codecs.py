import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tablefit.sources import png
from tablefit.sources.pictures import decode, gray_resize
from tests.picture_files import (
    encode_jpeg,
    encode_png,
    encode_png_chunk,
    decode_with_spark,
)

SIDE_LENGTHS = st.integers(1, 5)
RASTERS = arrays(
    np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.sampled_from([1, 3, 4]))
)
FILTERS = st.lists(st.integers(0, 4), min_size=1, max_size=5)


def make_smooth_image(height: int, width: int, channels: int) -> np.ndarray:
    y, x, channel = np.indices((height, width, channels))
    return (
        128 + 50 * np.sin(x / 3 + y / 5) + 30 * np.cos(y / 20 + 2 * channel)
    ).astype(np.uint8)


@given(st.lists(st.tuples(RASTERS, FILTERS), max_size=8))
def test_png_round_trip_for_every_filter_and_mixed_sizes(images):
    decoded = png.unfilter([png.read_scanlines(encode_png(*image)) for image in images])
    assert all(
        np.array_equal(actual, expected)
        for actual, (expected, _) in zip(decoded, images, strict=True)
    )


def test_rejects_invalid_png_with_reason():
    raster = make_smooth_image(4, 4, 3)
    valid_png = encode_png(raster)
    # Synthetic, deliberately invalid files and their expected rejection reasons.
    invalid_cases = [
        (b"GIF89a", "wrong_format"),
        (valid_png[:60] + b"\0" + valid_png[61:], "corrupt"),
        (valid_png[:33] + encode_png(raster[:3])[33:], "corrupt"),
        (encode_png(raster, filters=[5]), "corrupt"),
        (encode_png(raster, interlace=1), "unsupported"),
        (
            valid_png[:33] + encode_png_chunk(b"ABCD", b"") + valid_png[33:],
            "unsupported",
        ),
        *((valid_png[:length], "cut_off") for length in range(8, len(valid_png))),
    ]
    for content, reason in invalid_cases:
        with pytest.raises(ValueError, match=reason):
            png.read_scanlines(content)


def test_gray_resize_matches_hand_computed_values():
    colours = np.array(
        [[[255, 0, 0, 0], [0, 255, 0, 9], [0, 0, 255, 0], [255] * 4]], np.uint8
    )
    row = np.array([[[10], [20], [30], [40]]], np.uint8)
    assert gray_resize(colours, 4, 1).tolist() == [[77, 149, 29, 255]]
    assert gray_resize(row, 2, 2).tolist() == [[20, 40], [20, 40]]


def decode_jpegs(spark, files: dict[str, bytes | None]) -> dict:
    files_df = spark.createDataFrame(list(files.items()), "path string, content binary")
    return {row.path: row for row in decode(files_df, "jpeg").collect()}


def test_decoded_jpeg_variants_match_spark_image_source(spark, tmp_path):
    noise = np.random.default_rng(0).integers(0, 256, (16, 24, 1), np.uint8)
    files = {
        "gray": encode_jpeg(spark, make_smooth_image(37, 21, 1)),
        "noise": encode_jpeg(spark, noise),
        "colour": encode_jpeg(spark, make_smooth_image(45, 70, 3)),
        "restarts": encode_jpeg(spark, make_smooth_image(45, 70, 3), restart=2),
        "progressive": encode_jpeg(
            spark, make_smooth_image(45, 70, 3), progressive=True
        ),
        "dot": encode_jpeg(spark, make_smooth_image(1, 1, 3)),
    }
    expected_rasters = decode_with_spark(spark, tmp_path, files)
    for session in (spark, spark.newSession()):
        for name, row in decode_jpegs(session, files).items():
            assert (row.height, row.width, row.channels) == expected_rasters[name].shape
            assert row.pixels == expected_rasters[name].tobytes()


def test_rejects_invalid_jpeg_with_reason(spark):
    raster = make_smooth_image(40, 40, 3)
    valid_jpeg = encode_jpeg(spark, raster)
    # Synthetic, deliberately invalid files and their expected rejection reasons.
    invalid_cases = [
        (None, "empty"),
        (encode_png(raster), "wrong_format"),
        (valid_jpeg[:-2], "cut_off"),
        (encode_jpeg(spark, raster, progressive=True)[:-200], "cut_off"),
        (valid_jpeg[:-90] + valid_jpeg[-2:], "corrupt"),
        (valid_jpeg[:2] + valid_jpeg[-2:], "corrupt"),
        (valid_jpeg.replace(b"\0\x28\0\x28", b"\xfa\0\xfa\0", 1), "unsupported"),
    ]
    decoded = decode_jpegs(
        spark, {str(i): content for i, (content, _) in enumerate(invalid_cases)}
    )
    assert [decoded[str(i)].status for i in range(len(invalid_cases))] == [
        reason for _, reason in invalid_cases
    ]


def test_single_byte_jpeg_corruption_does_not_fail_task(spark):
    valid_jpeg = encode_jpeg(spark, make_smooth_image(20, 20, 3))
    files = {
        f"{offset} {value}": valid_jpeg[:offset]
        + bytes([value])
        + valid_jpeg[offset + 1 :]
        for offset in range(len(valid_jpeg))
        for value in (0, 255, offset % 251)
    }
    statuses = {row.status for row in decode_jpegs(spark, files).values()}
    assert statuses <= {"ok", "wrong_format", "cut_off", "corrupt", "unsupported"}
