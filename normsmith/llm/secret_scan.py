"""Secrets in documents, also under layers of encoding.

A worklist holds pieces of text that are still to be scanned, at first the whole
document. Scanning a piece looks for secrets and for encoded parts: URL escapes,
Unicode escapes, base64 and, inside it, compressed data. What a part decodes to
is a new piece; it keeps the span of the encoded part in the document. Pieces seen
before are skipped, so the list always runs empty.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_left, bisect_right
from hashlib import blake2b
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import once, slices

STEP = 1 << 20
# A name that announces a secret, and its value; other letters than ASCII's never match.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex"]
UNBROKEN = re.compile(r"[^\s\"'<>]+")
URL = re.compile(r"%[0-9A-Fa-f]{2}")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Lines of nothing but base64 after one that ends with it.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++"
                     r"(?:[\t\x20]*+(?:\r\n?|\n)[\t\x20]*+[A-Za-z0-9+/_-]++(?=={0,2}[\t\x20]*+(?:[\r\n]|\Z)))++={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
# Compressed data are unpacked and scanned in pieces of about so many bytes.
PIECE = 1 << 20
# An unbroken run longer than this is scanned in pieces that overlap.
LONGEST, OVERLAP = 16 << 20, 1 << 16
# Escapes of escapes: after a percent sign or a backslash and u, what gives another of them.
NESTED = {"%": re.compile("25|5[Cc]u"), "\\u": re.compile("0025|005[Cc]u")}
DEEP = re.compile(r"(%|\\u)(?:25|5[Cc]u|0025|005[Cc]u){9,}")
LAYERS = 8
# Up to the last byte that stands in no secret, escape or base64.
WHOLE = re.compile(rb"(?s:.*)[^A-Za-z0-9+/_.=%\\:\"'\s-]")


def secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the secrets written in plain sight, in order."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _unpacked(data: bytes):
    """Pieces of what compressed data hold, all members in turn; other data as they are."""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        stream, rest = zlib.decompressobj(47), data
        try:
            while part := stream.decompress(rest, PIECE):
                yield part
                rest = stream.unconsumed_tail
        except zlib.error:
            break
        if not stream.eof:
            break
        data = stream.unused_data.lstrip(b"\0")
    if data:
        yield data


def _readable(data: bytes):
    """Decoded bytes as texts, unpacked first if they are compressed. Secrets are
    ASCII, so bytes that are no text do not hide them. Large data give several texts,
    parted where no secret or encoded part can be cut."""
    held = []
    for part in _unpacked(data):
        if held and (whole := WHOLE.match(held[-1])):
            yield b"".join([*held[:-1], whole[0]]).decode("utf-8", "replace")
            held = [held[-1][whole.end():]]
        held.append(part)
        if sum(map(len, held)) > LONGEST:
            data = b"".join(held)
            yield data.decode("utf-8", "replace")
            held = [data[-OVERLAP:]]
    yield b"".join(held).decode("utf-8", "replace")


def _without_unicode_escapes(text: str) -> str:
    plain = UNICODE.sub(lambda x: chr(int(x[1], 16)), text)
    return plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _shortened(word: str) -> str:
    """``word`` with at most ``LAYERS`` escapes of escapes in a row. Undoing one of more gives
    only a shorter row, so nothing is missed, and a long row costs no more than a short one."""
    def shorten(row: re.Match) -> str:
        state, at, places = row[1], row.end(1) - row.start(), []
        while step := NESTED[state].match(row[0], at):
            at, state = step.end(), "%" if step[0].endswith("25") else "\\u"
            places.append((at, state))
        if len(places) <= LAYERS:
            return row[0]
        begin, state = places[-LAYERS - 1]
        return state + row[0][begin:]

    return DEEP.sub(shorten, word)


def _unescaped(text: str):
    """The text without its escapes, layer by layer. For each layer: the words that
    changed, with their spans in ``text``; then the whole text, as a name may stand outside the
    word that holds the escape, and a function that gives the span in ``text`` of a part that
    reaches beyond one such word."""
    words = [m.span() for m in UNBROKEN.finditer(text) if URL.search(m[0]) or UNICODE.search(m[0])]
    inner = [_shortened(text[a:b]) for a, b in words]
    while any(escaped := [bool(URL.search(x) or UNICODE.search(x)) for x in inner]):
        inner = [_shortened(_without_unicode_escapes(unquote(x))) if e else x for x, e in zip(inner, escaped)]
        changed = [(span, x) for span, x, e in zip(words, inner, escaped) if e]
        parts, begins, ends, at, size = [], [], [], 0, 0
        for (a, b), word in zip(words, inner):
            parts += [text[at:a], word]
            begins.append(size + a - at)
            ends.append(begins[-1] + len(word))
            at, size = b, ends[-1]

        def place(start: int, end: int) -> tuple[int, int] | None:
            first, last = bisect_right(ends, start), bisect_left(begins, end) - 1
            if first > last or (begins[first] <= start and end <= ends[first]):
                return None
            return (words[first][0] - max(0, begins[first] - start),
                    words[last][1] + max(0, end - ends[last]))

        yield changed, "".join([*parts, text[at:]]), place


def _unfolded(text: str):
    """Span and text of every part that was encoded, and whether it may hold escapes of its
    own. Those of escaped words are all undone here, each layer once."""
    if "%" in text or "\\u" in text:
        for changed, layer, place in _unescaped(text):
            for span, word in changed:
                yield span, word, False
                yield from _decoded(word, lambda start, end: span)
            for start, end, _ in secrets(layer):
                if span := place(start, end):
                    yield span, layer[start:end], False
            yield from _decoded(layer, place)
    yield from _decoded(text)


def _wrapped(text: str):
    """Span and joined lines of base64 that is wrapped: lines of one width and a
    shorter last one. The first may also begin within a line of text."""
    for m in WRAPPED.finditer(text):
        lines = [(m.start() + x.start(), m.start() + x.end()) for x in LINE.finditer(m[0])]
        width = [b - a for a, b in lines]
        k = 0
        while k < len(lines):
            end = k + 1
            while end < len(lines) and width[end] == width[k]:
                end += 1
            last = end + (end < len(lines) and width[end] < width[k])
            for first in {k, max(0, k - 1)} if width[k] >= 16 else ():
                if last - first > 1:
                    yield ((lines[first][0], lines[last - 1][1]),
                           "".join(text[a:b] for a, b in lines[first:last]))
            k = end


def _decoded(text: str, place=lambda start, end: (start, end)):
    """Span and decoded texts of every base64 part that has a place: each line, and
    wrapped lines as one."""
    for span, part in chain(((m.span(), m[0]) for m in BASE64.finditer(text)), _wrapped(text)):
        if not (span := place(*span)):
            continue
        body = part.rstrip("=").replace("-", "+").replace("_", "/")
        if len(body) % 4 == 1:  # no base64 ends so; the last letter is of the text around it
            body = body[:-1]
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue
        for inner in _readable(data):
            yield span, inner, True


def scan(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The secrets in plain sight, and those under layers of encoding, whose kind
    is prefixed with ``decoded_`` and whose span is that of the encoded part, with
    the plain text around it that belongs to the secret."""
    text = text or ""
    plain = secrets(text)
    hidden = set()
    seen = set()
    work = [(None, _unfolded(text))]  # one open piece of each layer, so few are held at a time
    while work:
        outer, parts = work[-1]
        span, piece, encoded = next(parts, (None, None, None))
        if piece is None:
            work.pop()
            continue
        span = outer or span
        key = (blake2b(piece.encode("utf-8", "surrogatepass"), digest_size=16).digest(), span)
        if key in seen:
            continue
        seen.add(key)
        hidden |= {(*span, f"decoded_{kind}") for _, _, kind in secrets(piece)}
        if encoded:
            work.append((span, _unfolded(piece)))
    order = lambda x: (x[0], KINDS.index(x[2].removeprefix("decoded_")), x[1])
    return plain, sorted(hidden, key=order)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` (in plain sight) and ``hidden_secrets`` (encoded).

    Both are arrays of ``start``, ``end`` and ``kind``; positions count code points
    of the text, the end is exclusive. Null texts have none. Whole texts are
    scanned; columns of these names are replaced.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    kind = pa.struct([("plain", pa.list_(span)), ("hidden", pa.list_(span))])
    spans = "array<struct<start: long, end: long, kind: string>>"

    @F.arrow_udf(f"struct<plain: {spans}, hidden: {spans}>")
    def search(texts: pa.Array) -> pa.Array:
        named = lambda found: [dict(zip(("start", "end", "kind"), x)) for x in found]
        return pa.array([dict(zip(("plain", "hidden"), map(named, scan(t))))
                         for part in slices(texts, STEP) for t in part], kind)

    return (docs.withColumn("_found", once(search)(F.col("text")))
            .withColumns({"secrets": F.col("_found.plain"), "hidden_secrets": F.col("_found.hidden")})
            .drop("_found"))
