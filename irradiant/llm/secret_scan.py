"""Secrets in texts, also inside encoded parts.

Three kinds are searched: values assigned to a password-like name, access key
ids and long hexadecimal strings.  Parts of a text may be URL-encoded, written
with Unicode escapes, in base64, or compressed, one inside the other.  A
worklist decodes every such part, searches what comes out, and looks there for
further encoded parts, until nothing new appears; contents seen before at the same
place are not entered again, so that an archive that contains itself ends.  What is found in
a decoded part is reported at the encoded part's place in the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Shorter runs never count, and a run is only tried from its start.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Encoded parts are only tried from the start of a run, so that a long text without spaces takes linear time.
URL_PART = re.compile(r"(?<![^\s%])[^\s%]*(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
ESCAPED_PART = re.compile(r"(?<![^\s\\])[^\s\\]*(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[^\s\\]*)+")
BASE64_PART = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Lines that hold nothing but base64, as MIME, PEM and the base64 command wrap it; the last one may be short.
BASE64_LINES = re.compile(r"^[ \t]*[A-Za-z0-9+/_-]{16,}[ \t]*\r?\n(?:[ \t]*(?!--)[A-Za-z0-9+/_-]+={0,2}[ \t]*(?:\r?\n|\r?\Z))+", re.MULTILINE)
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# Bytes of a decompressed part that are searched at once, and those at its end in which a line end is looked for.
STRETCH, OVERLAP = 1 << 22, 1 << 12


def find(text: str) -> Iterator[tuple[int, str, int, str]]:
    """Start, kind, end and matching text of every secret that is written in ``text`` as it stands."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            yield m.start(), "assign", m.end(), m[0]
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 16:
                yield m.start(), "access", m.end(), m[0]
    for m in HEX.finditer(text):
        yield m.start(), "hex", m.end(), m[0]


def _unpacker(data: bytes) -> object | None:
    """What unpacks ``data`` if it starts as bzip2, gzip or zlib data do; a few plain texts do as well."""
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    zlib_header = data[:1] == b"\x78" and len(data) > 2 and (data[0] * 256 + data[1]) % 31 == 0
    return zlib.decompressobj(47) if data[:2] == b"\x1f\x8b" or zlib_header else None


def _members(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Stretches of what compressed data unpack to, one member after the other, until the data end or are damaged."""
    unpacker, data = None, b""
    for part in parts:
        data += part
        while data or unpacker:
            if not unpacker and not (unpacker := _unpacker(data)):
                break
            try:
                fresh = unpacker.decompress(data, STRETCH)
            except (zlib.error, OSError):
                return
            data = b"" if isinstance(unpacker, bz2.BZ2Decompressor) else unpacker.unconsumed_tail
            if fresh:
                yield fresh
            if unpacker.eof:
                data, unpacker = unpacker.unused_data, None
            elif not fresh:
                break


def _layers(parts: Iterator[bytes], outer: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """``parts`` unpacked until they are not compressed; data that contain themselves end."""
    first = next(parts, b"")
    digest = hashlib.sha256(first[:STRETCH]).digest()
    parts = itertools.chain([first], parts)
    if not _unpacker(first):
        yield from parts
    elif digest not in outer:
        yield from _layers(_members(parts), outer | {digest})


def _texts(data: bytes) -> Iterator[str]:
    """``data`` as text, whatever else it holds; with zero bytes also as UTF-16."""
    yield data.decode("utf-8", "replace")
    if b"\0" in data:
        # one of the two starts fits ASCII characters of either byte order
        yield data.decode("utf-16-le", "replace")
        yield data[1:].decode("utf-16-le", "replace")


def _searchable(parts: Iterator[bytes]) -> Iterator[str]:
    """Texts of a stream, one stretch at a time, cut at line ends where there are any."""
    data = next(parts, None)
    while data is not None:
        if (after := next(parts, None)) is None:
            yield from _texts(data)
            return
        cut = data.rfind(b"\n", -OVERLAP) + 1
        yield from _texts(data[:cut] if cut else data)
        data = data[cut or -OVERLAP :] + after


def _readable(data: bytes) -> Iterator[str]:
    """``data`` as text, and what they unpack to if they are compressed."""
    yield from _texts(data)
    if _unpacker(data):
        yield from _searchable(_layers(iter([data])))
        return
    try:
        data.decode()
    except UnicodeDecodeError:
        # compressed data without a header look like any other bytes
        unpacker = zlib.decompressobj(-15)
        yield from _searchable(_layers(_inflated(unpacker, data)))


def _inflated(unpacker: object, data: bytes) -> Iterator[bytes]:
    try:
        while not unpacker.eof and (fresh := unpacker.decompress(data, STRETCH)):
            yield fresh
            data = unpacker.unconsumed_tail
    except zlib.error:
        return


def _unbase64(text: str) -> bytes:
    """The bytes that ``text`` stands for; a single character after the last group of four stands for none."""
    body = text.rstrip("=").translate({45: 43, 95: 47})
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def wrapped_blocks(text: str) -> Iterator[list[re.Match]]:
    """The lines of each base64 block: of one width, but for a shorter last one."""
    for found in BASE64_LINES.finditer(text):
        block: list[re.Match] = []
        for line in BASE64_LINE.finditer(text, found.start(), found.end()):
            width = len(block[0][0]) if block else 0
            if block and (len(block[-1][0]) < width or len(line[0]) > width or block[-1][0].endswith("=")):
                if len(block) > 1:
                    yield block
                block = []
            block.append(line)
        if len(block) > 1:
            yield block


def encoded_parts(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end and decoded text of each encoded part, and the text in which its secrets show already."""
    if "%" in text:
        for m in URL_PART.finditer(text):
            for plain in _readable(unquote_to_bytes(m[0])):
                yield m.start(), m.end(), plain, m[0]
    if "\\" in text:
        for m in ESCAPED_PART.finditer(text):
            plain = ESCAPE.sub(lambda e: chr(int(e[1] or e[2], 16)), m[0])
            # two escapes may form one character
            yield m.start(), m.end(), plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), m[0]
    for m in BASE64_PART.finditer(text):
        for plain in _readable(_unbase64(m[0])):
            yield m.start(), m.end(), plain, m[0]
    for block in wrapped_blocks(text):
        start, end = block[0].start(), block[-1].end()
        # what a line holds by itself is reported at that line
        lines = [plain for line in block if len(line[0]) >= 16 for plain in _readable(_unbase64(line[0]))]
        for plain in _readable(_unbase64("".join(line[0] for line in block))):
            yield start, end, plain, "\n".join([text[start:end], *lines])


def secrets_in(text: str | None) -> list[tuple[int, str, int, bool]]:
    """Start, kind, end (code points) and whether it was decoded, of every secret, by start and order of kind.

    Different secrets in one encoded part are listed one by one, each with the part's place.
    """
    text = text or ""
    plainly = {(start, kind, end) for start, kind, end, _ in find(text)}
    decoded: set[tuple[int, str, int, str]] = set()
    # one stretch of each layer is held at a time, and a digest of those before
    work, seen = [encoded_parts(text)], set()
    while work:
        if (part := next(work[-1], None)) is None:
            work.pop()
            continue
        start, end, plain, source = part
        content = start, end, hashlib.sha256(plain.encode("utf-8", "surrogatepass")).digest()
        if content in seen or plain == source:
            continue
        seen.add(content)
        decoded.update((start, kind, end, match) for _, kind, _, match in find(plain) if match not in source and (start, kind, end) not in plainly)
        work.append(_placed(start, end, plain))
    found = [(*span, False) for span in plainly]
    listed = sorted(decoded)
    for one, after in itertools.zip_longest(listed, listed[1:]):
        # a secret cut short, as at the end of a damaged part, is the same as the whole one
        if not after or one[:3] != after[:3] or not after[3].startswith(one[3]):
            found.append((*one[:3], True))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


def _placed(start: int, end: int, plain: str) -> Iterator[tuple[int, int, str, str]]:
    """Encoded parts of a decoded text, at the place of the part that it came from."""
    return ((start, end, deeper, shown) for _, _, deeper, shown in encoded_parts(plain))


def scan(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``secrets`` (``kind``, ``start``, ``end``, ``decoded``) for every row of ``docs``; a NULL text has none.

    Positions are code points, the end exclusive.  Other columns of ``docs`` are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("decoded", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": k, "start": s, "end": e, "decoded": d} for s, k, e, d in secrets_in(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [key, "secrets"])

    docs = docs.select(key, "text")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint, decoded: boolean>>"
    return docs.mapInArrow(run, schema)
