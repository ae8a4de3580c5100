"""Secrets in texts, also inside layers of encoding.

A text is the first layer of a worklist.  From every layer up to three more are
made, in which all percent escapes, all character escapes or all base64 runs
are replaced by what they stand for; compressed data in base64 is unpacked.
Each new layer is scanned in turn and unwrapped again, until nothing is left to
decode.  A layer that was seen before is not followed, so that data that
unpack to themselves end too.  Every layer knows for each of its characters
where that comes from in the original text, and matches are reported there.

Three rules find secrets: ``assign``, a password, secret, token or API key that
is given a value of 12 characters or more; ``access``, access key ids of 18 or
more; ``hex``, 16 or more hexadecimal digits.

Defined results: NULL and empty texts hold no secrets; repeated rows and rows
without a key are kept; other columns are not read; an empty table gives an
empty result.  Compressed data may unpack to ``MAX_UNPACKED`` bytes a piece;
more is taken for an attack on the scanner, left packed, and ``complete`` is
false for that text.
"""

from __future__ import annotations

import binascii
import bz2
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_UNPACKED = 1 << 26

_KEY_WORDS = "password|passwd|secret|token|api_?key"
_ASSIGNED = re.compile(rf"""(?:{_KEY_WORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_LEAST_VALUE = 12
# Whole runs that are long enough; a shorter run never hides a longer one of its kind.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
# A pair of surrogates, then single characters; the last kind is decimal.
_ESCAPE = re.compile(
    r"\\u([Dd][89ABab][0-9A-Fa-f]{2})\\u([Dd][C-Fc-f][0-9A-Fa-f]{2})"
    r"|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
)
_DECIMAL = 8
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_LEAST_RUN = 16
_BREAK = re.compile(r"[+/_-]")
_CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]")

# A decoded piece: its place in the layer, its text, and where in the layer each of its characters starts and ends.
Piece = tuple[int, int, str, np.ndarray, np.ndarray]


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of each secret in plain sight."""
    for match in _ASSIGNED.finditer(text):
        if match.end(1) - match.start(1) >= _LEAST_VALUE:
            yield 0, match.start(), match.end()
    for kind, rule in ((1, _ACCESS), (2, _HEX)):
        for match in rule.finditer(text):
            yield kind, match.start(), match.end()


def _byte_edges(text: str) -> np.ndarray:
    """Byte offsets of the characters of ``text`` in UTF-8, and its length."""
    sizes = [len(c.encode()) for c in text] if not text.isascii() else np.ones(len(text), np.int64)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def percent_pieces(text: str, left: list[int]) -> Iterator[Piece]:
    for match in _PERCENT.finditer(text):
        data = bytes.fromhex(match.group().replace("%", ""))
        try:
            decoded = data.decode()
            edges = _byte_edges(decoded)
        except UnicodeDecodeError:
            decoded, edges = data.decode("latin-1"), np.arange(len(data) + 1)
        places = match.start() + 3 * edges
        yield *match.span(), decoded, places[:-1], places[1:]


def escape_pieces(text: str, left: list[int]) -> Iterator[Piece]:
    for match in _ESCAPE.finditer(text):
        code = int(match[match.lastindex], 10 if match.lastindex == _DECIMAL else 16)
        if match[1]:
            code += 0x10000 + ((int(match[1], 16) - 0xD800) << 10) - 0xDC00
        known = code < 0xD800 or 0xDFFF < code < 0x110000
        yield *match.span(), chr(code) if known else "\ufffd", np.array([match.start()]), np.array([match.end()])


class TooLarge(ValueError):
    """Compressed data unpack to more than is read."""


def packed_with(data: bytes) -> Callable | None:
    """What unpacks data that begin like this; None if they aren't compressed."""
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0):
        return zlib.decompressobj(zlib.MAX_WBITS | 32)
    return None


def unpacked(data: bytes) -> bytes:
    """Unpack gzip, zlib and bzip2 data until they are no longer compressed; empty for broken or endless ones."""
    seen: set[bytes] = set()
    while packed := packed_with(data):
        seen.add(hashlib.sha256(data).digest())
        try:
            data = packed.decompress(data, MAX_UNPACKED + 1)
        except (OSError, zlib.error):
            return b""
        if len(data) > MAX_UNPACKED:
            raise TooLarge
        if hashlib.sha256(data).digest() in seen:
            return b""
    return data


def from_base64(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    return binascii.a2b_base64(run + "=" * (-len(run) % 4))


def as_text(data: bytes, whole: bool = True) -> str:
    """Data as a text without control characters; empty if they are none."""
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(data, whole)
    except UnicodeDecodeError:
        return ""
    return "" if _CONTROL.search(text) else text


def base64_pieces(text: str, left: list[int]) -> Iterator[Piece]:
    """Runs of base64 that stand for text; ``left`` gets the places of those that are too large to unpack.

    A path or a name may stand right before the data, so a run may also begin after any mark in it.
    """
    for match in _BASE64.finditer(text):
        end = match.end()
        for start in (match.start(), *(m.end() for m in _BREAK.finditer(text, *match.span()))):
            head = from_base64(text[start : min(start + 64, end)])
            if end - start < _LEAST_RUN or not (packed_with(head) or as_text(head, whole=False)):
                continue
            data = from_base64(text[start:end])
            try:
                plain = unpacked(data)
            except TooLarge:
                left.append(start)
                break
            if decoded := as_text(plain):
                if plain is data:
                    edges = _byte_edges(decoded)
                    yield start, end, decoded, start + edges[:-1] * 4 // 3, start - (-edges[1:] * 4 // 3)
                else:
                    yield start, end, decoded, np.full(len(decoded), start), np.full(len(decoded), end)
                break


UNWRAPPERS = (("percent", "%", percent_pieces), ("escapes", ("\\", "&#"), escape_pieces), ("base64", "", base64_pieces))


@dataclass
class Layer:
    """A text, and where in the original text each of its characters starts and ends."""

    text: str
    starts: np.ndarray | None = None  # None for the original itself
    ends: np.ndarray | None = None
    encodings: tuple[str, ...] = ()

    def original(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where stretches of this layer, none of them empty, lie in the original."""
        return (starts, ends) if self.starts is None else (self.starts[starts], self.ends[ends - 1])

    def unwrapped(self, encoding: str, pieces: list[Piece]) -> Layer:
        """The layer in which decoded pieces take the place of encoded ones."""
        texts, starts, ends, done = [], [], [], 0
        for start, end, decoded, piece_starts, piece_ends in [*pieces, (len(self.text), 0, "", np.empty(0, int), np.empty(0, int))]:
            plain = np.arange(done, start)
            texts += [self.text[done:start], decoded]
            starts += [plain, piece_starts]
            ends += [plain + 1, piece_ends]
            done = end
        return Layer("".join(texts), *self.original(np.concatenate(starts), np.concatenate(ends)), (*self.encodings, encoding))


def secrets(text: str) -> tuple[list[tuple[int, int, int, str]], bool]:
    """Start, kind, end and encodings of all secrets of a text, in order; and whether all layers could be read."""
    found: dict[tuple[int, int, int], str] = {}
    worklist, seen, left = [Layer(text)], {text}, []
    for layer in worklist:
        for kind, start, end in matches(layer.text):
            first, last = layer.original(np.array([start]), np.array([end]))
            found.setdefault((int(first[0]), kind, int(last[0])), ">".join(layer.encodings))
        for encoding, marks, pieces_of in UNWRAPPERS:
            if not any(mark in layer.text for mark in ((marks,) if isinstance(marks, str) else marks)):
                continue
            pieces = list(pieces_of(layer.text, left))
            if pieces:
                inner = layer.unwrapped(encoding, pieces)
                if inner.text not in seen:
                    seen.add(inner.text)
                    worklist.append(inner)
    return [(*key, encodings) for key, encodings in sorted(found.items())], not left


_SPANS = "array<struct<kind: string, start: bigint, end: bigint, encodings: string>>"


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encodings", pa.string())])
    for batch in batches:
        spans, complete = [], []
        for text in batch.column(1):
            found, read = secrets(text.as_py()) if text.is_valid else ([], True)
            spans.append([{"kind": KINDS[k], "start": s, "end": e, "encodings": via} for s, k, e, via in found])
            complete.append(read)
        columns = [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(complete)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "complete"])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every text.

    ``spans`` lists them by start, with their kind, their place in characters
    and the encodings they were under, outermost first ('' in plain sight).
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text))
    return rows.mapInArrow(scan, f"doc_id bigint, spans {_SPANS}, complete boolean")


def secret_digests(found: DataFrame) -> DataFrame:
    """Numbers of secrets in plain sight, a digest of their places, and all places as text."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: s["encodings"] == "")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "complete")
