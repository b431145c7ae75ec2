"""Upload checks: PNG decoding round trips, format sniffing, requests and file export."""

from __future__ import annotations

import base64
import os
import struct
import zlib

import numpy as np
import pytest

from pomona.operators import uploads as U


def png(img: np.ndarray, colour_type: int) -> bytes:
    """Minimal PNG writer (filter 0 on every row) for building test files."""
    h, w = img.shape[:2]
    raw = b"".join(b"\x00" + img[y].tobytes() for y in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return (struct.pack(">I", len(data)) + kind + data
                + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", w, h, 8, colour_type, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def pictures():
    rng = np.random.default_rng(0)
    rgb = rng.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    grey = rng.integers(0, 256, size=(4, 3), dtype=np.uint8)
    rgba = rng.integers(0, 256, size=(3, 3, 4), dtype=np.uint8)
    return rgb, grey, rgba


def jpeg(spark, content: bytes, folder) -> bytes:
    """The picture of a PNG file as a JPEG file, written by Java's own encoder."""
    imageio, file = spark._jvm.javax.imageio.ImageIO, spark._jvm.java.io.File
    (folder / "a.png").write_bytes(content)
    imageio.write(imageio.read(file(str(folder / "a.png"))), "jpg", file(str(folder / "a.jpg")))
    return (folder / "a.jpg").read_bytes()


def test_pictures_decode_unchanged(spark, pictures):
    files = spark.createDataFrame([(bytearray(png(pic, kind)),) for pic, kind in zip(pictures, (2, 0, 6))], "content binary")
    got = {r["image"]["nChannels"]: r["image"] for r in U.pictures(files.union(files)).collect()}
    assert sorted(got) == [1, 3, 4]
    for pic in pictures:
        channels = pic.shape[2] if pic.ndim == 3 else 1
        data = np.frombuffer(bytes(got[channels]["data"]), np.uint8).reshape(*pic.shape[:2], channels)
        assert (data[:, :, :3][:, :, ::-1] == pic.reshape(*pic.shape[:2], channels)[:, :, :3]).all()


def test_jpeg_and_broken_files(spark, pictures, tmp_path):
    good = png(pictures[0], 2)
    photo = jpeg(spark, good, tmp_path)
    # made-up damage: files cut at various places
    files = [good, photo, good[:-5], good[:40], photo[:-2], photo[:len(photo) // 2]]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(files)], "upload_id bigint, content binary")
    got = {r["upload_id"]: (r["format"], r["is_valid"], r["width"]) for r in U.inspected(df).collect()}
    assert got == {0: ("png", True, 7), 1: ("jpeg", True, 7), 2: ("png", False, None), 3: ("png", False, None),
                   4: ("jpeg", False, None), 5: ("jpeg", False, None)}
    assert sorted(r["upload_id"] for r in U.input_check(df).collect()) == [0, 1]


def _uploads(spark, pictures):
    rgb, grey, _ = pictures
    good = png(rgb, 2)
    # made-up uploads: a good PNG under a JPEG name, a grey PNG, a truncated copy,
    # garbage bytes, an empty file and a missing body
    rows = [(1, "photo.jpg", "image/jpeg", bytearray(good)),
            (2, "grey é.png", None, bytearray(png(grey, 0))),
            (3, "cut.png", "image/png", bytearray(good[:30])),
            (4, "junk.png", "image/png", bytearray(b"\x00\x01junk" * 20)),
            (5, "empty.png", "image/png", bytearray()),
            (6, "none.png", "image/png", None)]
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, content_type string, "
                                       "content binary")


def test_inspection_uses_bytes_not_names(spark, pictures):
    got = {r["upload_id"]: r for r in U.inspected(_uploads(spark, pictures)).collect()}
    assert (got[1]["format"], got[1]["is_valid"], got[1]["width"], got[1]["height"]) == \
        ("png", True, 7, 5)
    assert (got[2]["format"], got[2]["is_valid"], got[2]["channels"]) == ("png", True, 1)
    assert (got[3]["format"], got[3]["is_valid"]) == ("png", False)
    assert (got[4]["format"], got[4]["is_valid"]) == ("unknown", False)
    assert (got[5]["format"], got[5]["is_valid"]) == ("unknown", False)
    assert (got[6]["format"], got[6]["is_valid"]) == ("missing", False)


def test_scoring_requests_carry_the_unchanged_bytes(spark, pictures):
    df = _uploads(spark, pictures)
    got = {r["upload_id"]: r["request"] for r in U.scoring_requests(df).collect()}
    assert 6 not in got
    body = got[1]
    assert body.startswith('{"image": "') and "\n" not in body and "\r" not in body
    decoded = base64.b64decode(body[len('{"image": "'):-2])
    assert decoded == png(pictures[0], 2)


def test_input_check_of_decoded_uploads(spark, pictures):
    white = np.full((6, 6, 3), 255, dtype=np.uint8)
    df = spark.createDataFrame([(1, bytearray(png(white, 2)))], "upload_id bigint, content binary")
    row = U.input_check(df).collect()[0]
    assert (row["width"], row["height"], row["corner_mean"], row["is_light"]) == (6, 6, 255.0, True)
    assert (row["tensor_mean"], row["tensor_std"]) == (1.0, 0.0)
