"""Find credentials in texts, also under nested encodings.

A worklist starts with the text itself. Every layer is scanned for secrets and
for encoded parts: percent and Unicode escapes, base64, gzip, zlib or zstandard
data inside base64, and text of two bytes a character. What they decode to joins
the worklist until no new layer appears; a layer seen before at the same place is
not scanned again, so cycles end and every copy of an encoded secret is found.
Escapes of escapes are resolved in one pass, so the work follows the text's length.
Findings inside a layer are mapped back to the characters of the original text
that encode them.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from canvass.llm.columns import schema_with

KINDS = ("assign", "access", "hex")
# A compressed layer that unpacks to more than this is read up to here, so that a
# decompression bomb cannot exhaust a task.
MAX_UNPACKED_BYTES = 1 << 26
# Shorter runs of base64 characters are taken for words.
MIN_BASE64 = 18

_KEY = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_ASSIGN = re.compile(_KEY + r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
# In decoded text a key with a short value must not hide the key that follows it.
_DECODED_ASSIGN = re.compile(_KEY + r"([A-Za-z0-9+/_.=-]{8,})", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})")
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_BASE64},}}={{0,2}}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)+={0,2}")
# ASCII text of two bytes a character, in either byte order.
_WIDE = re.compile(r"[\t-~]?(?:\x00[\t-~]){7,}\x00?")
_BINARY = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
# Decoded data without any of these holds neither a secret nor a further layer.
_WORTH_SCANNING = re.compile(rf"(?i:passw|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_-]{{{MIN_BASE64}}}|"
                             rf"{_ESCAPE.pattern}|(?:\x00[\t-~]){{7}}")
# How gzip, zlib and zstandard data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|\x28\xb5\x2f\xfd")
_URL_SAFE = str.maketrans("-_", "+/")


class Secret(NamedTuple):
    """A finding: code point span in the original text, and how many encodings it lay under."""

    start: int
    kind: int
    end: int
    depth: int


class Layer(NamedTuple):
    """Decoded text and where it came from.

    Character i stands for the original characters ``starts[i]`` to ``ends[i]``,
    unless the layer was compressed: then all of it stands for ``within``.
    ``levels`` counts the escapes that were resolved one after another for each
    character. Bytes are kept as the characters of the same number, since secrets
    are ASCII.
    """

    text: str
    starts: array | range
    ends: array | range
    depth: int
    levels: array | None = None
    within: tuple[int, int] | None = None

    def place(self, start: int, end: int) -> tuple[int, int, int]:
        """Original start and end of a stretch of this layer, and how many encodings it lies under."""
        depth = self.depth + (max(1, *self.levels[start:end]) if self.levels else 0)
        return (*(self.within or (self.starts[start], self.ends[end - 1])), depth)


def _scan(text: str, decoded: bool) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of the secrets that stand in the text as it is."""
    for m in (_DECODED_ASSIGN if decoded else _ASSIGN).finditer(text):
        if m.end(2) - m.start(2) >= 8:
            yield 0, m.start(), m.end()
    for m in _ACCESS.finditer(text):
        yield 1, m.start(), m.end()
    for m in _HEX.finditer(text):
        yield 2, m.start(), m.end()


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole layer with its escapes resolved, if it has any: a key may stand apart from its escaped value.

    Reading from the end, what follows a character is free of escapes already, so
    only a character that begins one needs a look, also when it was itself escaped.
    """
    text, until = layer.text, len(layer.text)
    if not _ESCAPE.search(text):
        return
    chars, starts, ends, levels = [], array("q"), array("q"), array("q")
    for at in chain(reversed([m.start() for m in re.finditer(r"[%\\]", text)]), [0]):
        chars.extend(text[at:until][::-1])
        starts.extend(layer.starts[at:until][::-1])
        ends.extend(layer.ends[at:until][::-1])
        levels.frombytes(bytes(levels.itemsize * (until - at)))
        until = at
        while chars[-1] in "%\\" and (m := _ESCAPE.match("".join(chars[:-7:-1]))):
            n = m.end()
            whole = starts[-1], ends[-n], 1 + max(levels[-n:])
            del chars[-n:], starts[-n:], ends[-n:], levels[-n:]
            chars.append(chr(int(m[m.lastindex], 16)))
            for values, value in zip((starts, ends, levels), whole):
                values.append(value)
    for values in (chars, starts, ends, levels):
        values.reverse()
    yield Layer("".join(chars), starts, ends, layer.depth, levels, layer.within)


def _narrowed(layer: Layer) -> Iterator[Layer]:
    """Each stretch of text of two bytes a character, with one byte a character."""
    for m in _WIDE.finditer(layer.text):
        at = [i for i in range(*m.span()) if layer.text[i] != "\0"]
        yield Layer("".join(layer.text[i] for i in at), array("q", (layer.starts[i] for i in at)),
                    array("q", (layer.ends[i] for i in at)), layer.place(*m.span())[2] + 1, None, layer.within)


def _unpacked(data: bytes) -> tuple[int, str] | None:
    """Where compressed data begins in these bytes, and what it holds in the end, if that is worth scanning."""
    for m in _PACKED.finditer(data):
        part, known = memoryview(data)[m.start():], set()
        try:
            while _PACKED.match(part) and (mark := hash(bytes(part))) not in known:
                known.add(mark)
                if part[:1] == b"\x28":
                    with zstandard.ZstdDecompressor().stream_reader(part) as reader:
                        part = reader.read(MAX_UNPACKED_BYTES)
                else:
                    part = zlib.decompressobj(47).decompress(part, MAX_UNPACKED_BYTES)
        except (zlib.error, zstandard.ZstdError):
            pass
        if known and isinstance(part, bytes) and _WORTH_SCANNING.search(text := part.decode("latin-1")):
            return m.start(), text
    return None


def _is_text(data: bytes) -> bool:
    try:
        return not _BINARY.search(data.decode())
    except UnicodeDecodeError:
        return False


def _decoded_run(layer: Layer, lines: list[range]) -> tuple[list[Layer], bool, bool]:
    """What the base64 characters at these places hold, whether all of it is text, and whether it was compressed.

    Characters before the run, such as a path or a prefix, may look like a part of
    it. So unless the whole run is text, it is read from each of its first four characters.
    """
    at = array("q", chain.from_iterable(lines))
    run = "".join(layer.text[line.start:line.stop] for line in lines).rstrip("=").translate(_URL_SAFE)
    depth = layer.place(at[0], at[-1] + 1)[2] + 1
    found = []
    for skipped in range(4):
        part = run[skipped:]
        data = base64.b64decode(part[:len(part) - (len(part) % 4 == 1)] + "=" * (-len(part) % 4 % 3))
        if packed := _unpacked(data):
            offset, text = packed
            within = layer.place(at[skipped + offset * 4 // 3], at[-1] + 1)[:2]
            return [Layer(text, range(len(text)), range(len(text)), depth, None, within)], False, True
        whole = skipped == 0 and _is_text(data)
        text = data.decode("latin-1")
        if _WORTH_SCANNING.search(text):
            # Three bytes stand in four characters.
            starts = array("q", (layer.starts[at[skipped + k * 4 // 3]] for k in range(len(text))))
            ends = array("q", (layer.ends[at[min(skipped - (-(k + 1) * 4 // 3), len(at)) - 1]] for k in range(len(text))))
            found.append(Layer(text, starts, ends, depth, None, layer.within))
        if whole:
            return found, True, False
    return found, False, False


def _wrapped_blocks(lines: list[range]) -> Iterator[list[list[range]]]:
    """Which of these neighbouring lines may be one wrapped run, as alternatives from long to short.

    All lines of a wrapped run are equally long, but the first may share its
    line with other text and the last may be shorter. Words before or after the
    run can look like a part of it.
    """
    for first in range(len(lines) - 1):
        width = len(lines[first + 1])
        if first and len(lines[first - 1]) == len(lines[first]) == width:
            continue
        last = first + 1
        while last + 1 < len(lines) and len(lines[last + 1]) == width:
            last += 1
        shorter = last + 1 < len(lines) and len(lines[last + 1]) < width
        yield [lines[first:end + 1] for end in dict.fromkeys((last + shorter, last, first + 1))]


def _unbased(layer: Layer) -> Iterator[Layer]:
    """What each base64 run holds, also if it is wrapped over several lines."""
    compressed = set()
    for m in _WRAPPED.finditer(layer.text):
        lines = [range(*x.span()) for x in _BASE64_LINE.finditer(layer.text, m.start(), m.end())]
        for block in _wrapped_blocks(lines):
            unclear = []
            for part in block:
                if sum(map(len, part)) < MIN_BASE64:
                    continue
                found, is_text, packed = _decoded_run(layer, part)
                if packed:
                    compressed.update(line.start for line in part)
                if is_text or packed:
                    yield from found
                    break
                unclear += found
            else:
                yield from unclear
    for m in _BASE64.finditer(layer.text):
        # A line of a longer compressed run holds nothing of its own.
        if m.start() not in compressed:
            yield from _decoded_run(layer, [range(*m.span())])[0]


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of a text by start, then kind; an equal span of a kind is given once, with its least depth."""
    if not text:
        return []
    found: dict[tuple[int, int, int], int] = {}
    work = deque([Layer(text, range(len(text)), range(1, len(text) + 1), 0)])
    seen = {(text, 0, len(text))}
    while work:
        layer = work.popleft()
        for kind, first, last in _scan(layer.text, layer.depth > 0 or layer.levels is not None):
            start, end, depth = layer.place(first, last)
            found[start, kind, end] = min(depth, found.get((start, kind, end), depth))
        for inner in chain(_unescaped(layer), _narrowed(layer), _unbased(layer)):
            if (place := (inner.text, *inner.place(0, len(inner.text))[:2])) not in seen:
                seen.add(place)
                work.append(inner)
    return [Secret(*key, depth) for key, depth in sorted(found.items())]


def redact(text: str | None, secrets: list[Secret], mark: str = "[SECRET]") -> str | None:
    """The text with every found span, overlapping ones merged, replaced by ``mark``."""
    if not secrets:
        return text
    parts, at, until = [], 0, -1
    for s in secrets:
        if s.start >= until:
            parts += [text[max(at, 0):s.start], mark]
        until = at = max(until, s.end)
    return "".join(parts) + text[at:]


def scan_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``secrets`` (start, end, kind, depth) and ``redacted_text`` to every row.

    ``depth`` 0 is a secret in plain sight. A null or empty text has no
    secrets. Input columns with one of these names are replaced.
    """
    added = ("secrets", "redacted_text")
    kept = documents.select([c for c in documents.columns if c not in added])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("depth", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for text in batch.column(text_column):
                text = text.as_py()
                secrets = find_secrets(text)
                spans.append([{"start": s.start, "end": s.end, "kind": KINDS[s.kind], "depth": s.depth}
                              for s in secrets])
                texts.append(redact(text, secrets))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())],
                names=[*batch.schema.names, *added])

    return kept.mapInArrow(run, schema_with(
        kept, "secrets array<struct<start:bigint,end:bigint,kind:string,depth:int>>, redacted_text string"))
