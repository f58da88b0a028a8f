"""Secrets in texts, also below nested URL, Unicode, base64 and compressed encodings.

A worklist starts with the text itself.  Everything encoded in a layer is decoded into new layers,
until none is left.  Each distinct layer is decoded and scanned once, so encodings that lead back to
themselves end, and its finds are mapped to every place where it stands, up to the characters of the
original text.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import texts

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: Lines of base64, and a shorter one below them: the last line of the run, or something else.
_BASE64 = re.compile(r"([A-Za-z0-9+/_-]{20,}(?:\r?\n[A-Za-z0-9+/_-]{20,})*)(\r?\n[A-Za-z0-9+/_-]{1,19})?={0,2}")
#: Where a compressed stream in base64 may begin behind a path or a prefix.
_PACKED_BEHIND = re.compile(r"(?<=[/_-])(?:H4sI|QlpoO|/Td6|_Td6|e[AFJN])")
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
_OPENERS: tuple[tuple[bytes, Callable[[bytes], bytes]], ...] = (
    (b"\x1f\x8b", gzip.decompress), (b"BZh", bz2.decompress), (b"\xfd7zXZ\x00", lzma.decompress),
    (b"\x78", zlib.decompress))

#: Byte classes that tell quickly whether a text can hold a long run of hex or base64 characters.
_HEX_CLASS = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
_BASE64_CLASS = bytes(120 if c < 128 and (chr(c).isalnum() or chr(c) in "+/_-") else 32 for c in range(256))

Span = tuple[int, int, int]  # start, number of the kind, end
Place = Callable[[int, int, bool], tuple[int, int] | None]  # of a span, and whether the layer shows it openly


def scan(text: str) -> Iterator[Span]:
    """Matches of every kind, leftmost and not overlapping within a kind."""
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        for m in _ASSIGN.finditer(text):
            if m.end() - m.start(2) >= 12:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield m.start(), 1, m.end()
    if b"x" * 16 in text.encode().translate(_HEX_CLASS):
        for m in _HEX.finditer(text):
            yield m.start(), 2, m.end()


def _unescaped(text: str) -> tuple[str, Place] | None:
    """The text with its URL and Unicode escapes decoded, and the way back."""
    out: list[str] = []
    begins, sources, widths = [], [], []  # of each decoded character, and of each literal stretch (width 0)
    size = at = 0

    def add(piece: str, source: int, width: int) -> None:
        nonlocal size
        if piece:
            out.append(piece)
            begins.append(size)
            sources.append(source)
            widths.append(width)
            size += len(piece)

    for m in _ESCAPES.finditer(text):
        run, step = m.group(), 3 if m.group()[0] == "%" else 6
        try:
            if step == 3:
                decoded = bytes.fromhex(run.replace("%", "")).decode()
            else:
                decoded = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
        except ValueError:
            continue
        add(text[at:m.start()], at, 0)
        source = m.start()
        for char in decoded:
            width = 3 * len(char.encode()) if step == 3 else 6 * (1 + (ord(char) > 0xFFFF))
            add(char, source, width)
            source += width
        at = m.end()
    if not any(widths):
        return None
    add(text[at:], at, 0)

    def place(start: int, end: int, is_open: bool) -> tuple[int, int] | None:
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        if is_open and not any(widths[first:last + 1]):
            return None  # untouched by any escape: the layer above shows it too
        return (sources[first] + (0 if widths[first] else start - begins[first]),
                sources[last] + (widths[last] or end - begins[last]))

    return "".join(out), place


def _unpacked(data: bytes) -> tuple[str, bool]:
    """Bytes as text, after undoing compression as often as it was applied, and whether they surely are one.

    What is not UTF-8 is read as Latin-1, which leaves the characters of secrets as they are.
    """
    seen = set()
    opened = False
    while (digest := hashlib.sha256(data).digest()) not in seen:
        seen.add(digest)
        for magic, opener in _OPENERS:
            if data.startswith(magic):
                try:
                    data = opener(data)
                    opened = True
                    break
                except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
                    continue
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1"), opened
    return text, opened or not _CONTROL.search(text)


def _base64_layer(m: re.Match[str]) -> tuple[str, int] | None:
    """What a match of ``_BASE64`` decodes to, and where it ends; the short line is left out if that alone gives a text."""
    found = []
    for run, end in ((m.group(), m.end()), (m.group(1), m.end(1)))[:1 + bool(m.group(2))]:
        run = run.rstrip("=").translate({10: None, 13: None, 45: "+", 95: "/"})
        if len(run) % 4 != 1:
            found.append((*_unpacked(base64.b64decode(run + "=" * (-len(run) % 4))), end))
    if len(found) == 2 and found[1][1] and (not found[0][1] or found[0][0] == found[1][0]):
        del found[0]
    return (found[0][0], found[0][2]) if found else None


def _plain_base64(run: str) -> bytes:
    run = run.translate({10: None, 13: None, 45: "+", 95: "/"})
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _behind_prefixes(m: re.Match[str]) -> Iterator[tuple[str, Place]]:
    """What a run of base64 holds behind other characters of its alphabet, such as a path.

    Groups of four characters may begin at any of four places; from where the encoded text begins, one of them
    reads it rightly.  A compressed stream has to be read from its very beginning.
    """
    run, begin, end = m.group(1), m.start(), m.end(1) if m.group(2) else m.end()
    for shift in (1, 2, 3):
        def place(start: int, _end: int, _open: bool, shift: int = shift) -> tuple[int, int]:
            if "\n" in run:
                return begin, end
            at = shift + start * 4 // 3
            return begin + (max(run.rfind(c, 0, at + 1) + 1 for c in "/_-") or at), end

        yield _plain_base64(run[shift:]).decode("latin-1"), place
    for packed in _PACKED_BEHIND.finditer(run):
        text, opened = _unpacked(_plain_base64(run[packed.start():]))
        if opened:
            yield text, lambda start, end_, is_open, span=(begin + packed.start(), end): span


def _decoded(text: str) -> Iterator[tuple[str, Place]]:
    """The layers directly below a text, each with the way back to it."""
    if ("%" in text or "\\u" in text) and (layer := _unescaped(text)):
        yield layer
    if b"x" * 20 in text.encode().translate(_BASE64_CLASS):
        for m in _BASE64.finditer(text):
            if layer := _base64_layer(m):
                yield layer[0], lambda start, end, is_open, span=(m.start(), layer[1]): span
            yield from _behind_prefixes(m)


def find_spans(text: str | None) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, depth)`` of every secret, sorted; depth 0 is the text itself.

    A find below an encoding that covers the same characters as one of its kind above it is not repeated.
    """
    layers = [text or ""]
    above: dict[str, list[tuple[int, Place]]] = {layers[0]: []}  # every place of a layer, with the number of the layer it stands in
    for number, layer in enumerate(layers):  # grows on the way
        for inner, place in _decoded(layer):
            if inner not in above:
                above[inner] = []
                layers.append(inner)
            above[inner].append((number, place))
    finds = [(number, span, 0) for number, layer in enumerate(layers) for span in scan(layer)]
    known = {find[:2] for find in finds}
    for number, (start, kind, end), depth in finds:  # grows on the way, by depth
        for outer, place in above[layers[number]]:
            if (origin := place(start, end, depth == 0)) and (find := (outer, (origin[0], kind, origin[1]))) not in known:
                known.add(find)
                finds.append((*find, depth + 1))
    return sorted((*span, depth) for number, span, depth in finds if number == 0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, kinds, starts, ends, depths``: the secrets of every whole text, as parallel arrays.

    Offsets count code points, ends are exclusive, and entries are sorted by start, then kind.  A null
    text is empty and has none.
    """

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            spans = [find_spans(t) for t in part["text"]]
            yield {"doc_id": part["doc_id"], "kinds": [[KINDS[x[1]] for x in s] for s in spans],
                   "starts": [[x[0] for x in s] for s in spans], "ends": [[x[2] for x in s] for s in spans],
                   "depths": [[x[3] for x in s] for s in spans]}

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                              "doc_id long, kinds array<string>, starts array<int>, ends array<int>, depths array<int>")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret, encoded ones included, replaced by ``mark``; null stays null."""
    if text is None:
        return None
    out, at = [], 0
    for start, _, end, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with every secret replaced."""

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            yield {"doc_id": part["doc_id"], "text": [redact(t) for t in part["text"]]}

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, text string")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document shows openly, and where all of them are."""
    found = F.transform(F.arrays_zip("kinds", "starts", "ends", "depths"), lambda s: F.struct(
        s["kinds"].alias("kind"), s["depths"].alias("depth"),
        F.concat_ws(":", s["kinds"], s["starts"], s["ends"]).alias("label")))
    rows = find_secrets(texts.documents(spark, tables_dir)).select("doc_id", found.alias("found"))
    plain = F.filter("found", lambda s: s["depth"] == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def labels(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: s["label"]), ",")

    return rows.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(labels(plain), 256).alias("base_sha256"), labels(F.col("found")).alias("spans"))
