"""What a PNG file says about its picture, and whether the file is whole.

Nothing is drawn here: the checks cover what can be wrong in a file without computing a single pixel.
"""

from __future__ import annotations

import struct
import zlib

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples for each pixel and allowed bits for each sample, by colour type: grey, colour, palette, and
# grey and colour with alpha.
COLOUR_TYPES = {0: (1, (1, 2, 4, 8, 16)), 2: (3, (8, 16)), 3: (1, (1, 2, 4, 8)), 4: (2, (8, 16)), 6: (4, (8, 16))}
# First column and row and steps between them for the seven passes of an interlaced picture.
PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def chunks(content: bytes) -> list[tuple[bytes, bytes]] | None:
    """Kind and data of every chunk; None if a checksum is wrong or the file doesn't end with its last chunk."""
    found, at = [], len(SIGNATURE)
    while at + 12 <= len(content):
        size, kind = struct.unpack_from(">I4s", content, at)
        data = content[at + 8:at + 8 + size]
        if content[at + 8 + size:at + 12 + size] != struct.pack(">I", zlib.crc32(kind + data)):
            return None
        found.append((kind, data))
        at += 12 + size
        if kind == b"IEND":
            break
    return found if found and found[-1][0] == b"IEND" and at == len(content) else None


def picture_size(content: bytes) -> tuple[int, int, int] | None:
    """Width, height and channels (1 grey, 3 colour, 4 with alpha) of a whole PNG file, else None.

    A whole file has right checksums, a valid header, and packed rows of just the size that it announces.
    """
    parts = chunks(content) if content.startswith(SIGNATURE) else None
    if not parts or parts[0][0] != b"IHDR" or len(parts[0][1]) != 13:
        return None
    width, height, depth, colour, packing, filtering, interlaced = struct.unpack(">IIBBBBB", parts[0][1])
    samples, depths = COLOUR_TYPES.get(colour, (0, ()))
    kinds = {kind for kind, _ in parts}
    if not (width and height and depth in depths and packing == filtering == 0 and interlaced < 2) or (
            colour == 3 and b"PLTE" not in kinds):
        return None
    rows = []  # number of rows and bytes in each, by pass
    for x, y, right, down in PASSES if interlaced else ((0, 0, 1, 1),):
        across, along = -(-(width - x) // right), -(-(height - y) // down)
        if across > 0 and along > 0:
            rows.append((along, 1 + -(-across * samples * depth // 8)))
    size, unpacker = sum(n * row for n, row in rows), zlib.decompressobj()
    try:
        data = unpacker.decompress(b"".join(data for kind, data in parts if kind == b"IDAT"), size + 1)
    except zlib.error:
        return None
    at = 0
    for n, row in rows:
        if max(data[at:at + n * row:row], default=5) > 4:  # each row starts with one of five filters
            return None
        at += n * row
    return (width, height, 4 if colour in (4, 6) or b"tRNS" in kinds else 1 if colour == 0 else 3) if len(data) == size else None


def eight_bit_grey(content: bytes) -> bytes:
    """A grey picture of 16 bits a sample as one of 8 bits with alpha; other files as they are.

    Both take two bytes for each pixel, so only the header changes: the high byte becomes the grey
    value and the low byte an alpha value that readers of grey pictures ignore.
    """
    if content[:8] != SIGNATURE or content[12:16] != b"IHDR" or content[24:26] != b"\x10\x00":
        return content
    header = content[16:24] + b"\x08\x04" + content[26:29]
    return SIGNATURE + _chunk(b"IHDR", header) + content[33:]
