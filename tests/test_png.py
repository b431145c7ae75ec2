"""PNG files checked without drawing them, and grey pictures of 16 bits a sample."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from pomona.functions import png as P
from pomona.operators import uploads as U
from pomona.streaming.intake import intake, read_status
from tests.test_uploads import png


def packed(width, height, depth, colour, rows, interlaced=0, extra=b""):
    """A PNG file around rows that are packed already, each with its filter byte."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    return (P.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)) + extra
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


PALETTE = struct.pack(">I", 3) + b"PLTE" + b"abc" + struct.pack(">I", zlib.crc32(b"PLTEabc"))


@pytest.mark.parametrize("content, expected", [
    (packed(3, 2, 8, 0, bytes(2 * 4)), (3, 2, 1)), (packed(3, 2, 16, 0, bytes(2 * 7)), (3, 2, 1)),
    (packed(3, 2, 1, 0, bytes(2 * 2)), (3, 2, 1)), (packed(3, 2, 8, 2, bytes(2 * 10)), (3, 2, 3)),
    (packed(3, 2, 8, 4, bytes(2 * 7)), (3, 2, 4)), (packed(3, 2, 8, 6, bytes(2 * 13)), (3, 2, 4)),
    (packed(9, 2, 1, 3, bytes(2 * 3), extra=PALETTE), (9, 2, 3)), (packed(9, 2, 1, 3, bytes(2 * 3)), None),
    # interlaced, 3 x 2: passes of 1 x 1, 1 x 1, 2 x 1 (columns 0, 2 of row 0 less those before) and 3 x 1
    (packed(3, 2, 8, 0, bytes(2 + 2 + 2 + 4), interlaced=1), (3, 2, 1)),
    (packed(3, 2, 8, 0, bytes(2 * 4), interlaced=1), None), (packed(3, 2, 8, 0, bytes(7)), None),
    (packed(3, 2, 8, 0, bytes(9)), None), (packed(3, 2, 8, 0, b"\5" + bytes(7)), None), (packed(3, 2, 4, 2, bytes(8)), None),
    (packed(0, 2, 8, 0, b""), None), (b"", None), (P.SIGNATURE, None), (packed(3, 2, 8, 0, bytes(8)) + b"x", None)])
def test_size_and_soundness(content, expected):
    assert P.picture_size(content) == expected


def test_every_changed_byte_is_noticed():
    content = png(np.arange(24, dtype=np.uint8).reshape(2, 4, 3), 2)
    for at in range(len(content)):
        assert P.picture_size(content[:at] + bytes([content[at] ^ 1]) + content[at + 1:]) is None


def test_deep_grey_keeps_its_brightness(spark):
    """Made-up grey picture of brightness 200 with noise in the low bytes."""
    rows = b"".join(b"\0" + b"".join(bytes([200, 37 * x % 256]) for x in range(6)) for _ in range(6))
    files = spark.createDataFrame([(1, bytearray(packed(6, 6, 16, 0, rows)))], "upload_id long, content binary")
    row = U.input_check(files).first()
    assert (row.width, row.height, row.corner_mean) == (6, 6, 200.0)


def test_pictures_are_decoded_in_several_folders(spark):
    files = [(bytearray(png(np.full((2, 3, 3), i, np.uint8), 2)),) for i in range(12)]
    got = U.pictures(spark.createDataFrame(files + files, "content binary"), files_at_once=5).collect()
    assert sorted(r.image.data[0] for r in got) == list(range(12))
    assert U.pictures(spark.createDataFrame([(None,)], "content binary")).collect() == []


def test_an_older_upload_that_comes_late_changes_no_file(spark, tmp_path):
    schema = "upload_id long, file_name string, content_type string, uploaded_at timestamp, content binary"
    shade = lambda i: bytearray(png(np.full((2, 2, 3), i, np.uint8), 2))
    folder = {name: str(tmp_path / name) for name in ("landing", "files", "status", "aside", "checkpoint")}
    batches = [[(1, "a.png", 50), (2, "b.png", 10)], [(3, "a.png", 40), (4, "b.png", 10), (5, "c.png", 1)], [(6, "a.png", 49), (7, "a.png", 51)]]
    for i, batch in enumerate(batches):
        spark.createDataFrame([(u, name, at, shade(u)) for u, name, at in batch], "u long, name string, t long, content binary").selectExpr(
            "u AS upload_id", "name AS file_name", "'' AS content_type", "timestamp_seconds(t) AS uploaded_at", "content").coalesce(
            1).write.parquet(f"{folder['landing']}/{i}")
        stream = spark.readStream.schema(schema).parquet(f"{folder['landing']}/*/*.parquet")
        intake(stream, folder["files"], folder["status"], folder["aside"], folder["checkpoint"]).awaitTermination()
        files = {p.name: p.read_bytes() for p in (tmp_path / "files").iterdir() if p.suffix == ".png"}
        seen = sorted((t, u, name) for part in batches[:i + 1] for u, name, t in part)
        assert files == {name: bytes(shade(u)) for _, u, name in seen}
    assert read_status(spark, folder["status"]).count() == 7
