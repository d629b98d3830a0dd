"""Finds credentials in texts by pattern, then by the structure of what they decode to.

Long base64 and hex runs are everywhere in web text.  A run is reported as a
key only if it decodes to a DER structure whose nested lengths add up exactly,
or to a private-key file of the OpenSSH format; a dotted triple only if its
first part decodes to the JSON header of a signed token.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgermatch.llm.batches import per_text

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: What parts the lines of a key file: a line end, or one escaped as in JSON strings, and the next line's indent.
LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
#: Base64 that opens with at least KEY_LINE characters, in one run or in wrapped lines.  The n of an escaped line end is no part of it.
BASE64 = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/])(?!(?<=\\)n))[A-Za-z0-9+/]{48,}"
                    rf"(?:{LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
KEY_LINE = 48
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
OPENSSH_MAGIC = b"openssh-key-v1\x00"
OPENSSH_LETTERS = base64.b64encode(OPENSSH_MAGIC).decode()

#: The order in which kinds are listed where spans start together.
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_key")
BASE_KINDS = KINDS[:3]


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    order: int
    end: int

    @property
    def label(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if their lengths do not add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            length, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def key_kind(data: bytes) -> str | None:
    """What secret key ``data`` encodes: ``private_key``, ``encoded_key`` (one under a password) or None."""
    if data.startswith(OPENSSH_MAGIC):
        return "private_key"
    if not data.startswith(b"\x30"):
        return None
    outer = der_items(data)
    if outer is None or len(outer) != 1:
        return None
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return None
    # Constructed items must themselves be filled exactly.
    if any(tag & 0x20 and der_items(content) is None for tag, content in inner):
        return None
    # Private keys open with a small version number.  Public keys and certificates, which are no
    # secrets, open with a sequence like encrypted keys, but only those go on with a string of bytes.
    if inner[0][0] == 0x02 and len(inner[0][1]) == 1:
        return "private_key"
    return "encoded_key" if [tag for tag, _ in inner] == [0x30, 0x04] else None


def is_token_header(part: str) -> bool:
    """Whether ``part`` is the base64url JSON header of a signed token."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def der_size(head: bytes) -> int:
    """How many bytes the DER sequence that opens with ``head`` (6 bytes) takes; 0 if it is none."""
    if head[0] != 0x30:
        return 0
    if head[1] < 0x80:
        return 2 + head[1]
    n = head[1] & 0x7F
    return 2 + n + int.from_bytes(head[2:2 + n], "big") if 1 <= n <= 4 else 0


def openssh_size(data: bytes) -> int:
    """How many bytes the OpenSSH private key at the start of ``data`` takes by its own lengths."""
    number = lambda at: int.from_bytes(data[at:at + 4], "big")
    at = len(OPENSSH_MAGIC)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number(at)
    keys, at = number(at), at + 4
    for _ in range(keys + 1):  # the public keys and the private part
        if at >= len(data):
            break
        at += 4 + number(at)
    return at


def base64_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every key in base64.

    A run of wrapped lines can go on past a key without padding, into the next
    line of text or another key, and can begin before it.  So a key may start
    at any line of a run, and ends at the line end that its own lengths give.
    """
    for run in BASE64.finditer(text):
        breaks = [m.span() for m in LINE_BREAK.finditer(text, *run.span())]
        spans = list(zip([run.start(), *(end for _, end in breaks)], [*(start for start, _ in breaks), run.end()]))
        lines = [text[start:end].rstrip("=") for start, end in spans]
        letters = "".join(lines)
        starts = [0, *accumulate(map(len, lines))]
        ends = dict(zip(starts[1:], (end for _, end in spans)))
        done = 0
        for at, line, (start, _) in zip(starts, lines, spans):
            if at < done or len(line) < KEY_LINE:
                continue
            if letters.startswith(OPENSSH_LETTERS, at):
                data = _decoded(letters[at:])
                end = at + _letters_of(openssh_size(data))
                if end not in ends:  # cut short or damaged, but still a key
                    end = len(letters)
            else:
                end = at + _letters_of(der_size(_decoded(letters[at:at + 8])))
            if end > at and end in ends and (kind := key_kind(_decoded(letters[at:end]))):
                yield kind, start, ends[end]
                done = end


def _letters_of(size: int) -> int:
    """How many base64 letters, without padding, ``size`` bytes take."""
    return -(-size * 4 // 3)


def _decoded(letters: str) -> bytes:
    """The whole bytes in unpadded base64."""
    whole = len(letters) - (len(letters) % 4 == 1)
    return base64.b64decode(letters[:whole] + "=" * (-whole % 4))


def find_spans(text: str) -> list[Span]:
    """All secrets of ``text``, by start, then kind."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [Span(m.start(), 3, m.end()) for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    found += [Span(start, KINDS.index(kind), end) for kind, start, end in base64_keys(text)]
    for m in HEX_BYTES.finditer(text):
        if kind := key_kind(bytes.fromhex(m[0])):
            found.append(Span(m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (array of kind:start:end) for every row of ``documents`` (doc_id, text).

    Offsets are code points of the whole text, end exclusive.  Null and empty
    texts have no spans; repeated rows each get a row; other columns are ignored.
    """
    return per_text(documents, lambda: lambda text: ([s.label for s in find_spans(text)],), "spans array<string>")
