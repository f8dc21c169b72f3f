"""Secrets in texts: passwords and keys by pattern, encoded keys by structure.

Assignments, access keys and long hexadecimal strings are reported as they
match.  Other base64 or hexadecimal strings, also when wrapped over lines or
with line breaks written as backslash and n, are only candidates: they are
decoded, and a private key or signed token is reported when its encoding
parses to the end, with every nested length in place.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect, bisect_left
from collections.abc import Iterator

from pyspark.sql import Column

from wxarchive.llm.spans import Span, find_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}+={0,2}")
ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}+(?![0-9A-Fa-f])")
# A line break or blank, also as written inside a quoted string, and a slash written there.
BREAK, SLASH = r"(?:\s|\\++[nrt])", r"\\++/"
ARMOURED = re.compile(rf"-----BEGIN (?:[A-Z]++ )*?PRIVATE KEY-----((?:[A-Za-z0-9+/=]|{BREAK}|{SLASH})*+)-----END (?:[A-Z]++ )*?PRIVATE KEY-----")
# How a key starts in base64, and in bytes: a sequence of at most 64 KB that opens with its version.
KEY_START = re.compile(r"(?<![A-Za-z0-9+/_-])(?:M[A-Za-z0-9+/_-]{15}|b3BlbnNzaC1rZXkt)|(?<=\\n)M[A-Za-z0-9+/_-]{15}")
VERSIONED = re.compile(rb"0(?:[\0-\x7f]|\x81.|\x82..)\x02\x01[\0\1]|openssh-key-", re.DOTALL)
WRAPPED = re.compile(rf"(?:[A-Za-z0-9+/_-]|{BREAK})++")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]*+)")

# Tags of the binary key encoding.
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
OPEN_MAGIC = b"openssh-key-v1\0"
# More parts than any private key has.
MAX_PARTS = 12


def _unbase64(text: str) -> bytes:
    plain = "".join(text.split()).replace("-", "+").replace("_", "/").rstrip("=")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element, if their lengths fill the data exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size = int.from_bytes(data[at : at + wide])
            at += wide
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _open_key_size(data: bytes) -> int:
    """Where the strings after the magic end: cipher, key derivation, options, count, keys; 0 if they are cut."""
    at = len(OPEN_MAGIC)
    for field in range(6):
        if field == 3:
            at += 4
            continue
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4])
    return at


class _Encoded:
    """Bytes behind the base64 text from ``start`` on, decoded only where they are looked at."""

    def __init__(self, code: str, start: int) -> None:
        self.code, self.start = code, start
        self.size = (len(code) - start) * 3 // 4

    def read(self, at: int, count: int) -> bytes:
        first = self.start + at // 3 * 4
        last = first + (at % 3 + count + 2) // 3 * 4
        text = self.code[first:last]
        return _unbase64(text[:-1] if len(text) % 4 == 1 else text)[at % 3 :][:count]

    def element(self, at: int) -> tuple[int, int, int]:
        """Tag, start and end of the content of the element at a place; it ends at 0 if it is cut."""
        head = self.read(at, 6)
        if len(head) < 2 or head[1] > 0x84 or head[1] == 0x80:
            return 0, 0, 0
        wide = max(0, head[1] - 0x80)
        size = int.from_bytes(head[2 : 2 + wide]) if wide else head[1]
        return head[0], at + 2 + wide, at + 2 + wide + size

    def key_size(self) -> int:
        """Bytes of the key that starts here, if the lengths of its parts agree; 0 otherwise.

        Only the heads of the parts are read, so a false start costs little, however long it claims to be.
        """
        if self.read(0, len(OPEN_MAGIC)) == OPEN_MAGIC:
            at = len(OPEN_MAGIC)
            for field in range(6):
                at += 4 if field == 3 else 4 + int.from_bytes(self.read(at, 4))
                if at > self.size:
                    return 0
            return at
        _, at, end = self.element(0)
        tags = []
        while at < end <= self.size and len(tags) < MAX_PARTS:
            tag, _, at = self.element(at)
            tags.append(tag)
            if not at:
                return 0
        return end if at == end and _has_key_parts(tags) else 0


def _has_key_parts(tags: list[int]) -> bool:
    """Whether the parts of a sequence are those of a key: many numbers, or a version with a curve's or a wrapped key."""
    return len(tags) >= 9 and set(tags[:9]) == {INTEGER} or tags[:2] == [INTEGER, OCTETS] or tags[:3] == [INTEGER, SEQUENCE, OCTETS]


def is_private_key(data: bytes) -> bool:
    """Whether bytes are one private key: RSA, elliptic-curve, wrapped, or in the OpenSSH form."""
    if data.startswith(OPEN_MAGIC):
        return _open_key_size(data) == len(data)
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _elements(outer[0][1])
    if not parts or parts[0][0] != INTEGER or parts[0][1] not in (b"\0", b"\1"):
        return False
    is_wrapped = parts[1:] and parts[1][0] == SEQUENCE
    return _has_key_parts([tag for tag, _ in parts]) and (not is_wrapped or bool(_elements(parts[1][1])))


def is_signed_token(header: str, payload: str) -> bool:
    """Whether both parts decode to JSON objects and the header names its algorithm."""
    try:
        head, body = (json.loads(_unbase64(part)) for part in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(body, dict) and isinstance(head.get("alg"), str)


def _wrapped_keys(text: str) -> Iterator[tuple[int, int]]:
    """Keys in base64 that may run over several lines; their own lengths tell where they end."""
    end, block_end, places, code = 0, 0, [], ""
    for m in KEY_START.finditer(text):
        if m.start() < end or not VERSIONED.match(_unbase64(m[0])):
            continue
        if m.start() >= block_end:
            # The characters of a block without its breaks, and where each one stands; shared by all starts in it.
            block = WRAPPED.match(text, m.start())
            shown = re.sub(BREAK, lambda b: " " * len(b[0]), block[0])
            places, code, block_end = [m.start() + i for i, c in enumerate(shown) if c != " "], shown.replace(" ", ""), block.end()
        start = bisect_left(places, m.start())
        n = -(-_Encoded(code, start).key_size() * 4 // 3)
        if n and start + n <= len(code) and is_private_key(_unbase64(code[start : start + n])):
            end = places[start + n - 1] + 1
            end += len(re.match("={0,2}", text[end : end + 2])[0])
            yield m.start(), end


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    armoured = []
    for m in ARMOURED.finditer(text):
        body = re.sub(BREAK, "", re.sub(SLASH, "/", m[1]))
        if is_private_key(_unbase64(body)):
            armoured.append(m.span())
    yield from armoured
    for m in ENCODED_HEX.finditer(text):
        if is_private_key(bytes.fromhex(m[0])):
            yield m.span()
    for m in ENCODED.finditer(text):
        if is_private_key(_unbase64(m[0])):
            yield m.span()
    for start, end in _wrapped_keys(text):
        around = bisect(armoured, (start, end)) - 1
        if around < 0 or armoured[around][1] < end:
            yield start, end


def secrets_in(text: str) -> Iterator[Span]:
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", *m.span()
    for m in ACCESS.finditer(text):
        if len(m[0]) >= 20:
            yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()
    for span in sorted(set(_private_keys(text))):
        yield "private_key", *span
    for m in SIGNED.finditer(text):
        if is_signed_token(m[1], m[2]):
            yield "signed_token", *m.span()


def scan_secrets(text: Column) -> Column:
    """Secrets in each whole text as an array of spans; an empty array for null and clean texts."""
    return find_spans(text, lambda texts: [list(set(secrets_in(t))) for t in texts], KINDS)
