"""Binary format of Zstandard-compressed WARC files: a dictionary in a skippable frame, then one frame per record."""

import struct
from collections.abc import Iterator, Sequence

import zstandard

# Magic numbers for a compressed frame, the first of the 16 skippable frame types, and the dictionary frame.
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# An empty extension frame, which all readers skip.
EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, 0)

_HEADER_TERMINATOR = b"\r\n\r\n"

# Dictionary training fails with too few samples, so smaller sample sets are repeated to reach this count.
_MIN_TRAINING_SAMPLES = 16


def train_dictionary(samples: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a compression dictionary of at most ``max_bytes`` bytes. Requires at least one sample."""
    training_samples = list(samples) * -(-_MIN_TRAINING_SAMPLES // len(samples))
    max_bytes = min(max_bytes, max(sum(map(len, samples)) // 20, 1024))
    return zstandard.train_dictionary(
        max_bytes, training_samples, k=200, d=8, split_point=1.0, level=level
    ).as_bytes()


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary


def record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the content size, checksum and dictionary id, as the format requires."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, header fields and content block. Raise on corrupt input."""
    buffer, offset = bytearray(), 0
    for start, end, content in _iter_frames(memoryview(archive)):
        offset = offset if buffer else start
        buffer += content
        if not buffer.startswith(b"WARC/"[: len(buffer)]):
            raise ValueError(f"no WARC record at byte {offset}")
        if (header_end := buffer.find(_HEADER_TERMINATOR)) < 0:
            continue
        fields = parse_header_fields(buffer[:header_end])
        block_start = header_end + len(_HEADER_TERMINATOR)
        block_end = block_start + int(fields["content-length"])
        if len(buffer) >= block_end + len(_HEADER_TERMINATOR):
            if buffer[block_end:] != _HEADER_TERMINATOR:
                raise ValueError(
                    f"the record at byte {offset} does not end where it says"
                )
            yield offset, end - offset, fields, bytes(buffer[block_start:block_end])
            buffer.clear()
    if buffer:
        raise ValueError(f"the record at byte {offset} is cut off")


def split_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and body."""
    header, _, body = block.partition(_HEADER_TERMINATOR)
    return parse_header_fields(header), body


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = (
        line.partition(":")
        for line in header.decode("utf-8", "replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        magic = _read_uint_le(archive, start, 4)
        end = (
            start + 8 + _read_uint_le(archive, start + 4, 4)
            if magic & ~0xF == _SKIPPABLE_FRAME_MAGIC
            else _find_frame_end(archive, start)
        )
        if end > len(archive):
            raise ValueError(f"the frame at byte {start} is cut off")
        if magic == _DICTIONARY_FRAME_MAGIC:
            dictionary = bytes(archive[start + 8 : end])
            if _read_uint_le(dictionary, 0, 4) == _ZSTD_FRAME_MAGIC:
                dictionary = zstandard.decompress(dictionary)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        elif magic == _ZSTD_FRAME_MAGIC:
            yield start, end, decompressor.decompress(archive[start:end])
        start = end


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Find a frame's end offset by scanning its block headers, since frames do not store their compressed size."""
    if _read_uint_le(archive, start, 4) != _ZSTD_FRAME_MAGIC:
        raise ValueError(f"no Zstandard frame at byte {start}")
    offset = start + zstandard.frame_header_size(archive[start:])
    is_last_block = False
    while not is_last_block and offset <= len(archive):
        header = _read_uint_le(archive, offset, 3)
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        offset += 3 + (1 if is_rle_block else header >> 3)
    return offset + 4 * zstandard.get_frame_parameters(archive[start:]).has_checksum


def _read_uint_le(data: bytes | memoryview, start: int, size: int) -> int:
    return int.from_bytes(data[start : start + size], "little")
