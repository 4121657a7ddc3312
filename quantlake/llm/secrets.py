"""Secrets in texts, found by pattern and confirmed by their structure.

Patterns alone report assignments to secret-looking names, access key ids and
long hexadecimal strings.  Base64 and hexadecimal candidates are also decoded
and parsed, and reported only when the decoded bytes are what they claim to be:

* ``key``: a DER sequence whose nested lengths add up exactly and which begins
  with a small version number, or the fields of an OpenSSH private key, in a
  private key block or bare, on one line or several.  Of a block whose header
  lines say that it is encrypted, only the length can be checked;
* ``jwt``: three dot-separated base64url parts whose first two are JSON
  objects, the first with a signing algorithm.

Positions are code points, ends exclusive.  NULL text reads as empty and has no
secrets; repeated rows are scanned one by one.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.words import pieces

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "jwt")
REPLACEMENT = "[secret]"

# Kind, pattern, group whose length counts and the least length.
BASE_PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
PEM = re.compile(r"-----BEGIN ((?:[A-Z0-9]+ )*PRIVATE KEY)-----([^-]*(?:-(?!----)[^-]*)*)-----END \1-----")
# Header lines of a block; where line breaks were lost, a value ends at white space.
HEADERS = (re.compile(r"\s*(?:[A-Za-z][\w-]*:[^\n]*\n\s*)+"), re.compile(r"\s*(?:[A-Za-z][\w-]*:\s*\S+\s+)+"))
TOKEN = re.compile(r"(?<![\w.-])(eyJ[\w-]+)\.([\w-]+)\.([\w-]+)", re.ASCII)
ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
# Line breaks may be written as escapes.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
WRAPPED = re.compile(rf"[A-Za-z0-9+/]+(?:{_BREAK}[A-Za-z0-9+/]+)*")
# How keys begin in base64 and hexadecimal.
BEGINS = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?=M|b3BlbnNzaC1rZXktdjE|30|6[Ff]70656[Ee]737368)[A-Za-z0-9+/]{40}")
HEX = re.compile("[0-9A-Fa-f]*")
# The most values that a private key's outer sequence has: RSA with more than two primes.
KEY_FIELDS = 10
# Every text with a match of any pattern above also matches this one.
LIKELY = (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]|[0-9a-f]{32}"
          r"|[A-Za-z0-9+/]{40}|PRIVATE KEY-----|eyJ")


# Gives up to so many bytes (second argument) from an offset (first).
Read = Callable[[int, int], bytes]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _der_fields(read: Read, at: int, end: int) -> list[tuple[int, int, int]]:
    """Tag, start and size of the values from ``at`` to ``end``, by their headers
    alone; empty unless they fit exactly or if they are more than a key has."""
    fields = []
    while at < end and len(fields) < KEY_FIELDS:
        head = read(at, 6)
        more = head[1] & 0x7F if len(head) > 1 and head[1] & 0x80 else 0
        if more > 4 or len(head) < 2 + more or head[1] == 0x80:
            return []
        start, size = at + 2 + more, int.from_bytes(head[2:2 + more], "big") if more else head[1]
        fields.append((head[0], start, size))
        at = start + size
    return fields if at == end else []


def _key_size(read: Read) -> int:
    """How many bytes the key has that begins at 0, by its own account; 0 if none
    does.  Only headers are read, so the work does not depend on the lengths claimed."""
    if read(0, 15) == b"openssh-key-v1\0":
        at = 15
        for _ in range(3):
            at += 4 + int.from_bytes(read(at, 4), "big")
        if read(at, 4) != b"\0\0\0\1":
            return 0
        at += 4
        for _ in range(2):  # the public key, then the private one
            size = read(at, 4)
            if len(size) < 4:
                return 0
            at += 4 + int.from_bytes(size, "big")
        return at
    head = read(0, 6)
    if len(head) < 6 or head[0] != 0x30 or head[1] == 0x80 or head[1] > 0x84:
        return 0
    more = head[1] & 0x7F if head[1] & 0x80 else 0
    start = 2 + more
    end = start + (int.from_bytes(head[2:start], "big") if more else head[1])
    fields = _der_fields(read, start, end)
    if len(fields) < 2:
        return 0
    (tag, at, size), (second, _, _) = fields[:2]
    versioned = tag == 0x02 and size == 1 and read(at, 1) in (b"\0", b"\1") and second in (0x02, 0x04, 0x30)
    encrypted = tag == 0x30 and second == 0x04 and len(fields) == 2 and _der_fields(read, at, at + size)
    return end if versioned or encrypted else 0


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in DER or OpenSSH form, and nothing more."""
    return 0 < _key_size(lambda at, n: data[at:at + n]) == len(data)


class _Lines:
    """A run of wrapped lines: their characters without the breaks (``body``), where
    each line starts in the text, and how many characters come before it."""

    def __init__(self, text: str, at: int):
        parts = re.split(f"({_BREAK})", WRAPPED.match(text, at)[0])
        self.body = "".join(parts[::2])
        self.starts = list(accumulate(map(len, parts), initial=at))[:-1:2]
        self.before = list(accumulate(map(len, parts[::2]), initial=0))
        self.hex_end = 0

    def line_at(self, at: int) -> int | None:
        i = bisect_left(self.starts, at)
        return i if i < len(self.starts) and self.starts[i] == at else None

    def end_of(self, size: int) -> int | None:
        """Where in the text the first ``size`` characters end, if that is a line's end."""
        i = bisect_left(self.before, size)
        return self.starts[i - 1] + size - self.before[i - 1] if i < len(self.before) and self.before[i] == size else None

    def reader(self, first: int, in_hex: bool) -> Read:
        """Reads bytes of what is encoded from character ``first`` on."""
        if in_hex:
            if first >= self.hex_end:
                self.hex_end = HEX.match(self.body, first).end()
            last = self.hex_end - (self.hex_end - first) % 2
            return lambda at, n: bytes.fromhex(self.body[first + 2 * at:min(first + 2 * (at + n), last)])

        def read(at: int, n: int) -> bytes:
            skip = at % 3
            code = self.body[first + at // 3 * 4:first + (at + n + 2) // 3 * 4]
            known = len(code) * 3 // 4
            return base64.b64decode(code + "A" * (-len(code) % 4))[skip:min(skip + n, known)]

        return read


def _bare_keys(text: str) -> Iterator[tuple[int, int]]:
    """Keys outside blocks, on one line or several.  A key's own length tells where
    it ends, as the line after it may look like more of it.  Every run of lines is
    split once, however many of them begin like a key."""
    end, lines = 0, None
    for m in BEGINS.finditer(text):
        if m.start() < end:
            continue
        if lines is None or lines.line_at(m.start()) is None:
            lines = _Lines(text, m.start())
        first = lines.before[lines.line_at(m.start())]
        in_hex = HEX.fullmatch(m[0]) is not None
        read = lines.reader(first, in_hex)
        size = _key_size(read)
        if not size or not read(size - 1, 1):
            continue
        stop = lines.end_of(first + (2 * size if in_hex else -(-4 * size // 3)))
        if stop is not None:
            end = stop + len(re.match("={0,2}", text[stop:stop + 2])[0])
            yield m.start(), end


def is_key_block(body: str) -> bool:
    """Whether the text between the lines that begin and end a private key block
    is one: after any header lines, a key, or whole blocks of a cipher if the
    headers say so."""
    body = re.sub(r"\\+r|\r", "", body)
    body = re.sub(r"\\+n", "\n", body)
    for headers in HEADERS:
        found = headers.match(body)
        data = _decoded(body[found.end():] if found else body)
        if is_private_key(data) or found and re.search("ENCRYPTED|DEK-Info", found[0]) and len(data) >= 16 and len(data) % 8 == 0:
            return True
    return False


def _decoded(text: str) -> bytes:
    """Bytes of a hexadecimal or base64 string; empty if it is neither."""
    body = re.sub(r"\\n|\s", "", text)
    try:
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", body):
            return bytes.fromhex(body)
        body = body.rstrip("=").translate({45: "+", 95: "/"})
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def is_signed_token(header: str, claims: str) -> bool:
    """Whether both parts decode to JSON objects and the header names an algorithm."""
    try:
        head, body = (json.loads(_decoded(x)) for x in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(body, dict) and isinstance(head.get("alg"), str)


def _inside(at: int, blocks: list[tuple[int, int]]) -> bool:
    """Whether one of the sorted, separate ``blocks`` covers the position."""
    i = bisect_right(blocks, (at, float("inf")))
    return i > 0 and at < blocks[i - 1][1]


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start, then kind."""
    spans = [Span(kind, *m.span()) for kind, pattern, group, least in BASE_PATTERNS
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    blocks = [m.span() for m in PEM.finditer(text) if is_key_block(m[2])]
    blocks = sorted([*blocks, *(x for x in _bare_keys(text) if not _inside(x[0], blocks))])
    spans += [Span("key", *x) for x in blocks]
    spans += [Span("key", *m.span()) for m in ENCODED.finditer(text)
              if not _inside(m.start(), blocks) and is_private_key(_decoded(m[0]))]
    spans += [Span("jwt", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], REPLACEMENT]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def _likely(column: pa.Array) -> list[int]:
    found = pc.match_substring_regex(column, LIKELY)
    return pc.indices_nonzero(pc.fill_null(found, False)).to_pylist()


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with ``secrets``, an array of kind, start and end.
    Other columns of ``docs`` are not used."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            column, found = batch.column("text"), [[]] * batch.num_rows
            for i in _likely(column):
                found[i] = [s._asdict() for s in find_secrets(column[i].as_py())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with every secret in the text replaced."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            column = batch.column(text)
            changed = {i: redact(t, s) for i in _likely(column) if (s := find_secrets(t := column[i].as_py()))}
            if changed:
                mask = pa.array([i in changed for i in range(batch.num_rows)])
                column = pc.replace_with_mask(column, mask, pa.array(list(changed.values()), column.type))
                batch = batch.set_column(batch.schema.get_field_index(text), text, column)
            yield batch

    return docs.mapInArrow(run, docs.schema)


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, a digest of
    their spans, and all spans written as kind:start:end."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
