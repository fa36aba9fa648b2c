"""Image encoding and decoding helpers for tests, independent of the library's decoders."""

import struct
import zlib

import numpy as np


def encode_png_chunk(kind: bytes, payload: bytes) -> bytes:
    return (
        struct.pack(">I", len(payload))
        + kind
        + payload
        + struct.pack(">I", zlib.crc32(kind + payload))
    )


def encode_png(
    raster: np.ndarray, filters=(0, 1, 2, 3, 4), interlace: int = 0
) -> bytes:
    """Encode a (height, width, channels) raster as PNG, cycling through `filters` by scanline."""
    height, width, channels = raster.shape
    padded = np.pad(raster.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth_index = np.abs(left + up - upper_left - neighbours).argmin(axis=0)
    predictors = [
        0 * up,
        left,
        up,
        (left + up) // 2,
        np.choose(paeth_index, neighbours),
    ]
    scanlines = b""
    for row in range(height):
        filter_type = filters[row % len(filters)]
        scanlines += (
            bytes([filter_type])
            + (raster[row] - predictors[filter_type % 5][row])
            .astype(np.uint8)
            .tobytes()
        )
    compressed = zlib.compress(scanlines)
    colour_type = {1: 0, 3: 2, 4: 6}[channels]
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, interlace)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"Comment\0test"),
        (b"IDAT", compressed[:7]),
        (b"IDAT", compressed[7:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_png_chunk(*chunk) for chunk in chunks)


def encode_jpeg(
    spark, raster: np.ndarray, progressive: bool = False, restart: int = 0
) -> bytes:
    """Encode a raster as JPEG with Java ImageIO, which subsamples chroma to half resolution."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(encode_png(raster)))
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(int(progressive))
    metadata = writer.getDefaultImageMetadata(
        imageio.ImageTypeSpecifier(image), options
    )
    if restart:
        tree = metadata.getAsTree("javax_imageio_jpeg_image_1.0")
        restart_node = imageio.metadata.IIOMetadataNode("dri")
        restart_node.setAttribute("interval", str(restart))
        tree.getLastChild().insertBefore(
            restart_node, tree.getLastChild().getFirstChild()
        )
        metadata.setFromTree("javax_imageio_jpeg_image_1.0", tree)
    sink = java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(sink)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, metadata), options)
    stream.close()
    return bytes(sink.toByteArray())


def decode_with_spark(
    spark, directory, contents: dict[str, bytes | None]
) -> dict[str, np.ndarray]:
    """Decode `contents` to RGB-order rasters with Spark's image source, dropping invalid images."""
    names = [name for name, content in contents.items() if content]
    for index, name in enumerate(names):
        (directory / str(index)).write_bytes(contents[name])
    rasters = {}
    for (image,) in (
        spark.read.format("image").load(str(directory), dropInvalid=True).collect()
    ):
        raster = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        channel_order = [2, 1, 0, 3][: image.nChannels] if image.nChannels > 1 else [0]
        rasters[names[int(image.origin.rpartition("/")[2])]] = raster[
            :, :, channel_order
        ]
    return dict(sorted(rasters.items()))


def to_grayscale_vector(
    raster: np.ndarray, target_width: int, target_height: int | None = None
) -> np.ndarray:
    target_height = target_height or target_width
    height, width, channels = raster.shape
    gray = (
        raster[:, :, 0]
        if channels == 1
        else (raster[:, :, :3] @ [77, 150, 29] + 128) // 256
    )
    row_indices = [
        int((y + 0.5) * height // target_height) for y in range(target_height)
    ]
    column_indices = [
        int((x + 0.5) * width // target_width) for x in range(target_width)
    ]
    return gray[np.ix_(row_indices, column_indices)].ravel().astype(float)
