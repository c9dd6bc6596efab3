"""Web archive binary format: WARC 1.1 records (ISO 28500) in Zstandard frames (RFC 8878), one frame per record.

An archive may start with a skippable frame holding an optionally compressed dictionary shared by all its frames.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress

import zstandard

FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_FRAME_MAGIC = re.compile(rb"[\x50-\x5F]\x2A\x4D\x18")
VERSIONS = ("WARC/1.0", "WARC/1.1")
# Required header fields and the pattern each must match.
MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
BLANK_LINE = b"\r\n\r\n"

# Random-access archive reader, called as read_at(num_bytes, offset).
ReadAt = Callable[[int, int], bytes]


class CorruptArchiveError(Exception):
    """Raised when archive data violates the WARC or Zstandard format."""


class TruncatedFrameError(CorruptArchiveError):
    """Raised when a frame extends past the end of the buffer."""


def read_records(archive: bytes) -> Iterator[dict]:
    """Yield each frame's ``offset`` and ``length`` with its record's ``headers`` and ``payload``, or an ``error``.

    If a frame cannot be decoded, reading resumes at the next frame magic number.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            end = _find_frame_end(archive, offset)
            if offset == 0 and archive.startswith(DICTIONARY_FRAME_MAGIC):
                dictionary = archive[8:end]
                dictionary = (
                    _decompress_frame(decompressor, dictionary)
                    if dictionary.startswith(FRAME_MAGIC)
                    else dictionary
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            elif archive.startswith(FRAME_MAGIC, offset):
                yield {
                    "offset": offset,
                    "length": end - offset,
                    **_parse_record(
                        _decompress_frame(decompressor, archive[offset:end])
                    ),
                }
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            end = archive.find(FRAME_MAGIC, offset + 1)
            end = len(archive) if end < 0 else end
            yield {"offset": offset, "length": end - offset, "error": str(error)}
        offset = end


def split_archive(
    read_at: ReadAt, length: int, part_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned ``(start, end)`` byte ranges of up to ``part_bytes``, or more to fit an oversized frame."""
    start, read_size = 0, part_bytes
    while start + read_size < length:
        if split_offset := _find_last_frame_start(read_at(read_size, start)):
            yield start, start + split_offset
        start = start + split_offset
        read_size = part_bytes if split_offset else 2 * read_size
    yield start, length


def read_part(read_at: ReadAt, start: int, end: int) -> Iterator[dict]:
    """Yield the records in one ``split_archive`` range, decoded with the dictionary at the start of the archive."""
    frame_header = read_at(8, 0)
    dictionary_frame = b""
    if start and frame_header.startswith(DICTIONARY_FRAME_MAGIC):
        dictionary_frame = read_at(8 + int.from_bytes(frame_header[4:], "little"), 0)
    for record in read_records(dictionary_frame + read_at(end - start, start)):
        if record["offset"] >= len(dictionary_frame):
            yield record | {"offset": start + record["offset"] - len(dictionary_frame)}


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def encode_archive_frames(
    records: Sequence[bytes], dictionary_bytes: int = 32 << 10
) -> Iterator[bytes]:
    """Yield an archive's compressed frames, using a dictionary trained on ``records`` if there are enough of them."""
    dictionary = None
    with suppress(zstandard.ZstdError):
        samples = [record[: 16 << 10] for record in records[:: len(records) // 500 + 1]]
        dictionary = zstandard.train_dictionary(dictionary_bytes, samples, k=200, d=8)
    if dictionary:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield DICTIONARY_FRAME_MAGIC + struct.pack(
            "<I", len(compressed_dictionary)
        ) + compressed_dictionary
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        records,
    )


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _find_frame_end(archive: bytes, offset: int) -> int:
    """Return the end offset of the frame at ``offset``, computed from its declared size or its block sizes."""
    if SKIPPABLE_FRAME_MAGIC.match(archive, offset):
        end = offset + 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    elif archive.startswith(FRAME_MAGIC, offset):
        frame_header = archive[offset : offset + 18]
        is_last_block = False
        end = offset + zstandard.frame_header_size(frame_header)
        while not is_last_block and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise CorruptArchiveError("not a Zstandard frame")
    if end > len(archive):
        raise TruncatedFrameError("frame is cut short")
    return end


def _find_last_frame_start(data: bytes) -> int:
    """Return the start offset of the last frame in ``data``, scanning headers without decompressing."""
    offset = last_start = 0
    while 0 <= offset < len(data):
        last_start = offset if data.startswith(FRAME_MAGIC, offset) else last_start
        try:
            offset = _find_frame_end(data, offset)
        except TruncatedFrameError:
            break
        except (CorruptArchiveError, zstandard.ZstdError):
            offset = data.find(FRAME_MAGIC, offset + 1)
    return last_start


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    return decompressor.decompressobj().decompress(frame)


def _parse_record(record: bytes) -> dict:
    try:
        raw_headers, _, rest = record.partition(BLANK_LINE)
        headers = _parse_headers(raw_headers)
        block = rest[: int(headers["content-length"])]
        if rest[len(block) :] != BLANK_LINE:
            raise CorruptArchiveError(
                "frame does not hold exactly one record of its Content-Length"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(BLANK_LINE)[2] if is_http else block
        _check_digest(headers, "warc-block-digest", block)
        # Skip revisit, truncated and segmented records: their digest covers a full payload that they do not contain.
        if (
            headers["warc-type"] != "revisit"
            and not {"warc-truncated", "warc-segment-number"} & headers.keys()
        ):
            _check_digest(headers, "warc-payload-digest", payload)
    except CorruptArchiveError as error:
        return {"error": str(error)}
    return {"headers": headers, "payload": payload}


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines and joining repeated fields."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise CorruptArchiveError("no WARC version line")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise CorruptArchiveError("malformed header line")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in MANDATORY_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise CorruptArchiveError(f"{name} is missing or malformed")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{field} does not match")
