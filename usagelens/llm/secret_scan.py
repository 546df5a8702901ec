"""Secret scan: pattern matches, and encoded values confirmed by their structure.

Three patterns are reported wherever they match: ``assign`` (a credential name,
``:`` or ``=``, and a value), ``access`` (access key ids) and ``hex`` (long hex
runs). Long base64 and hex runs are reported as further kinds only when their
bytes turn out to be a key or token:

- ``token``: three dot-separated parts whose first decodes to a JSON object
  that names a signature algorithm;
- ``key``: bytes that are one DER sequence whose nested lengths fit exactly and
  which starts like a private or public key, or an OpenSSH private key. A key ends
  where its own lengths say, whatever text follows.

Spans count code points and exclude their end. A null or empty text has none.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which findings with equal starts are listed.
KINDS = ("assign", "access", "hex", "token", "key")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: The first line of a base64 value that may be a key, and a value on one line or broken into lines as in key files.
KEY_LINE = re.compile(r"(?<![A-Za-z0-9+/_-])[Mb][A-Za-z0-9+/_-]{39,}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]+(?:\r?\n(?!-----)[A-Za-z0-9+/_-]+)*")

FINDINGS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))

OPENSSH = b"openssh-key-v1\0"
SEQUENCE, INTEGER, BITS, OCTETS, OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06


def from_base64(text: str) -> bytes | None:
    """The decoded bytes of standard or url-safe base64, or None."""
    plain = re.sub(r"[\r\n=]", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return None


def der_content(data: bytes, at: int) -> tuple[int, int] | None:
    """Start and end of the content of the DER item at ``at``, as its header states them, or None."""
    if at + 2 > len(data):
        return None
    size, at = data[at + 1], at + 2
    if size >= 0x80:
        wide = size & 0x7F
        if not 1 <= wide <= 4 or at + wide > len(data):
            return None
        size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
    return at, at + size


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        content = der_content(data, at)
        if not content or content[1] > len(data):
            return None
        items.append((data[at], data[slice(*content)]))
        at = content[1]
    return items


def is_key(data: bytes) -> bool:
    """Whether the bytes are an encoded private or public key."""
    if data.startswith(OPENSSH):
        size = int.from_bytes(data[len(OPENSSH) : len(OPENSSH) + 4], "big")
        return 0 < size < len(data) - len(OPENSSH)
    if data[:1] != bytes([SEQUENCE]):
        return False
    outer = der_items(data)
    if not outer or len(outer) != 1:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == SEQUENCE and tags[1] == BITS:
        return (der_items(inner[0][1]) or [(0, b"")])[0][0] == OBJECT_ID
    version = tags[0] == INTEGER and inner[0][1] in (b"\0", b"\1")
    return version and (tags[1] == OCTETS or (tags[1] == SEQUENCE and OCTETS in tags) or tags.count(INTEGER) >= 6)


def openssh_size(data: bytes) -> int:
    """The number of bytes of the OpenSSH private key at the start of ``data``; all of them if it is cut short."""
    number = lambda at: int.from_bytes(data[at : at + 4], "big")
    at = len(OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    # The public keys, as many as stated, and the private part.
    left, at = number(at) + 1, at + 4
    while left and at < len(data):
        left, at = left - 1, at + 4 + number(at)
    return min(at, len(data))


def first_chars(value: str, n: int) -> str | None:
    """The start of ``value`` with ``n`` characters besides line ends, or None if it has fewer."""
    at = 0
    for line in value.split("\n"):
        size = len(line.rstrip("\r"))
        if n <= size:
            return value[: at + n]
        n, at = n - size, at + len(line) + 1
    return None


def key_text(text: str, start: int) -> str | None:
    """The base64 key that begins at ``start``, without padding and whatever follows the key, or None."""
    head = from_base64(text[start : start + 12]) or b""
    if OPENSSH.startswith(head):
        value = BASE64.match(text, start)[0]
        n = len(re.sub(r"[\r\n]", "", value))
        size = openssh_size(from_base64(first_chars(value, n - (n % 4 == 1))))
    else:
        content = der_content(head, 0)
        if head[:1] != bytes([SEQUENCE]) or not content or head[content[0]] not in (INTEGER, SEQUENCE):
            return None
        size = content[1]
        value = BASE64.match(text, start, start + 4 * size)[0]
    found = first_chars(value, -(-size * 4 // 3))
    return found if found and is_key(from_base64(found)) else None


def base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every base64 key, with its padding."""
    at = 0
    while line := KEY_LINE.search(text, at):
        at = line.end()
        if found := key_text(text, line.start()):
            at = line.start() + len(found)
            at += len(re.match("={0,2}", text[at : at + 2])[0])
            yield line.start(), at


def is_signed_header(part: str) -> bool:
    """Whether the first part of a dotted token is a JSON object that names an algorithm."""
    data = from_base64(part)
    try:
        header = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def findings(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span()))
        if m[0].startswith("30") and is_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            found.append(("key", *m.span()))
    found += [("token", *m.span()) for m in TOKEN.finditer(text) if is_signed_header(m[1])]
    found += [("key", *span) for span in base64_keys(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@F.pandas_udf(FINDINGS)
def find_secrets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("kind", "start", "end"), x)) for x in findings(t)])


@F.pandas_udf(T.StringType())
def mask_secrets(texts: pd.Series) -> pd.Series:
    return texts.map(masked)


def masked(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every run of overlapping findings replaced by ``mark``."""
    found = findings(text)
    if not found:
        return text
    kept, at = [], 0
    for _, start, end in found:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def scan(docs: DataFrame) -> DataFrame:
    """doc_id and ``findings``, an array of (kind, start, end): one row per document."""
    return docs.select("doc_id", find_secrets("text").alias("findings"))


def spans_text(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
