"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A character tagger (``tagger``) trained
on spans of those forms, and on the same spans written more loosely, adds what
the patterns miss. All four kinds hold a digit or an ``@``, so the tagger reads
every stretch of text around one. Stretches longer than its window are read in
overlapping windows, whose scores are averaged before one decoding of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.flattext import flat, pieces, ranges
from tiffin.llm.tagger import WINDOW, Tagger

KINDS = ("email", "ip", "card", "phone")
NUMBER_PATTERNS = {
    # If no address begins at the first of some digits, none begins at the others.
    "ip": re.compile(rb"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(rb"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"),
}
MAIL_NAME = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(rb"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
SAMPLE_TEXTS, SAMPLE_EXCERPTS = 2_000, 8
CONTEXT = 16
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def _bytes_in(characters: bytes) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[np.frombuffer(characters, np.uint8)] = True
    return chosen


_DIGITS = b"0123456789"
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_DIGIT = _bytes_in(_DIGITS)
# No match of a pattern leaves a run of these bytes.
_NUMBER_RUN, _EMAIL_RUN = _bytes_in(_DIGITS + b" ().-+"), _bytes_in(_DIGITS + _LETTERS + b"._%+-@")
# What the tagger tells apart: 0 padding, digits, letters, line ends, other bytes, and each of these marks.
_MARKS = b" @.-+()_%,:;/"
_SYMBOLS = np.full(256, 4, np.int64)
_SYMBOLS[_DIGIT] = 1
_SYMBOLS[_bytes_in(_LETTERS)] = 2
_SYMBOLS[[10, 13]] = 3
_SYMBOLS[np.frombuffer(_MARKS, np.uint8)] = np.arange(5, 5 + len(_MARKS))


def _passes(kind: str, found: bytes) -> bool:
    """The checks beyond the pattern: parts up to 255, digit counts and the card checksum."""
    if kind == "ip":
        return all(len(part.lstrip(b"0")) <= 3 and int(part.lstrip(b"0") or b"0") <= 255 for part in found.split(b"."))
    digits = [byte - 48 for byte in found if 48 <= byte <= 57]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def _runs(data: np.ndarray, members: np.ndarray, holding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of ``members`` bytes that hold any of the given places."""
    if not len(holding):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.flatnonzero(~members[data])  # every text is followed by a line break
    at = np.unique(np.searchsorted(breaks, holding))
    return np.where(at > 0, breaks[at - 1] + 1, 0), breaks[at]


def _mail_addresses(text: bytes) -> Iterator[tuple[int, int]]:
    """Bounds of all e-mail addresses, in time that grows with the text however long its words are."""
    free, at = 0, text.find(b"@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, free
        at = text.find(b"@", free)


def pattern_spans(data: np.ndarray) -> list[tuple[str, int, int]]:
    """Every pattern match that passes its checks, as byte places."""
    spans = []
    for start, end in zip(*_runs(data, _EMAIL_RUN, np.flatnonzero(data == 64))):
        spans += [("email", int(start) + a, int(start) + b) for a, b in _mail_addresses(data[start:end].tobytes())]
    for start, end in zip(*_runs(data, _NUMBER_RUN, np.flatnonzero(_DIGIT[data]))):
        run = data[start:end].tobytes()
        spans += [(kind, int(start) + m.start(), int(start) + m.end()) for kind, pattern in NUMBER_PATTERNS.items() for m in pattern.finditer(run) if _passes(kind, m[0])]
    return spans


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text around every digit and ``@``, joined where it overlaps, never beyond its text."""
    places = np.flatnonzero(_DIGIT[data] | (data == 64))
    texts = np.searchsorted(bounds, places, side="right") - 1
    starts, ends = np.maximum(places - 2 * CONTEXT, bounds[texts]), np.minimum(places + 2 * CONTEXT, bounds[texts + 1] - 1)
    first = np.ones(len(places), bool)
    first[1:] = starts[1:] >= ends[:-1]
    return starts[first], ends[np.append(first[1:], True)] if len(places) else ends


def tagged_spans(data: np.ndarray, bounds: np.ndarray, tagger: Tagger) -> list[tuple[str, int, int]]:
    """Spans by the tagger, as byte places."""
    starts, ends = _stretches(data, bounds)
    spans = []
    for some in range(0, len(starts), 512):
        begins, lengths = starts[some : some + 512], (ends - starts)[some : some + 512]
        counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // (WINDOW // 2)))
        windows = np.repeat(begins, counts) + (WINDOW // 2) * ranges(np.zeros_like(counts), counts)
        last = np.repeat(begins + lengths, counts)
        places = windows[:, None] + np.arange(WINDOW)
        inside = places < last[:, None]
        symbols = np.where(inside, _SYMBOLS[data[np.minimum(places, len(data) - 1)]], 0)
        scores = np.concatenate([tagger.emissions(symbols[i : i + 2048]) for i in range(0, len(symbols), 2048)])
        edges = np.cumsum(counts) - counts
        for begin, length, edge, count in zip(begins, lengths, edges, counts):
            total, times = np.zeros((length, scores.shape[2]), np.float32), np.zeros((length, 1), np.float32)
            for k in range(count):
                at = k * (WINDOW // 2)
                size = min(WINDOW, length - at)
                total[at : at + size] += scores[edge + k, :size]
                times[at : at + size] += 1
            path = tagger.best_path(total / times)
            opening = np.flatnonzero((path > 0) & ((path % 2 == 1) | (np.concatenate([[0], path[:-1]]) == 0)))
            for start in opening:
                kind = (path[start] - 1) // 2
                end = start + 1
                while end < length and path[end] == 2 * kind + 2:
                    end += 1
                spans.append((KINDS[kind], int(begin + start), int(begin + end)))
    return spans


def _loosened(kind: str, span: bytes, rng: np.random.Generator) -> bytes:
    """The same datum as people also write it: numbers without a plus sign, other separators."""
    if kind == "phone":
        return [span, span.lstrip(b"+"), span.replace(b" ", b"."), re.sub(rb"[() -]+", b"-", span.lstrip(b"+"))][rng.integers(4)]
    if kind == "card":
        digits = re.sub(rb"[ -]", b"", span)
        return [span, b" ".join(digits[i : i + 4] for i in range(0, len(digits), 4)), b".".join(digits[i : i + 4] for i in range(0, len(digits), 4))][rng.integers(3)]
    if kind == "email":
        return [span, span, span.replace(b"@", b" @ ")][rng.integers(3)]
    return span


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_texts: int = SAMPLE_TEXTS, sample_excerpts: int = SAMPLE_EXCERPTS) -> Tagger | None:
    """Train the tagger on pattern matches in up to ``sample_texts`` texts that hold a digit or ``@``.

    The texts are chosen by a hash of the id. Only their first
    ``sample_excerpts`` stretches around such a character are learned from, so
    no text travels whole. None if they hold no match.
    """
    around = F.regexp_extract_all("text", F.lit(r"(?s).{0,40}[0-9@].{0,60}"), F.lit(0))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9]{4}|@|[0-9][.][0-9]"))
    last = texts.select(F.xxhash64("id").alias("at")).orderBy("at").limit(sample_texts).agg(F.max("at")).first()[0]
    if last is None:
        return None
    chosen = texts.where(F.xxhash64("id") <= last).select("id", F.slice(around, 1, sample_excerpts).alias("parts"))
    rows = chosen.orderBy(F.xxhash64("id"), "id").limit(sample_texts).collect()
    rng = np.random.default_rng(11)
    windows, tags = [], []
    for part in (part.encode() for row in rows for part in row["parts"]):
        data = np.frombuffer(part + b"\n", np.uint8)
        marks, text, at = [], b"", 0
        for kind, start, end in sorted(pattern_spans(data), key=lambda s: s[1]):
            if start < at:
                continue
            text += part[at:start]
            written = _loosened(kind, part[start:end], rng)
            marks.append((KINDS.index(kind), len(text), len(text) + len(written)))
            text, at = text + written, end
        text += part[at:]
        symbols, right = _SYMBOLS[np.frombuffer(text, np.uint8)], np.zeros(len(text), np.int64)
        for kind, start, end in marks:
            right[start:end] = 2 * kind + 2
            right[start] = 2 * kind + 1
        shift = int(rng.integers(0, max(1, min(40, len(text) - WINDOW + 1))))
        pad = max(0, WINDOW - len(text) + shift)
        windows.append(np.pad(symbols[shift : shift + WINDOW], (0, pad)))
        tags.append(np.pad(right[shift : shift + WINDOW], (0, pad)))
    if not any(t.any() for t in tags):
        return None
    return Tagger(5 + len(_MARKS), 1 + 2 * len(KINDS)).fit(np.array(windows), np.array(tags))


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None, text_column: str = "text", columns: list[str] | None = None, masked: bool = False
) -> DataFrame:
    """Every row of ``docs`` with ``spans``, its personal data by start and then in the order of ``KINDS``.

    Places count characters, the end is exclusive. ``base`` marks pattern
    matches; spans of the tagger that touch one are left out. Null and empty
    texts have none. ``columns`` are those to return besides, all by default;
    an existing column ``spans`` is replaced.

    ``masked`` adds, and replaces, a column of that name: the text with the
    kind in brackets in place of each stretch of personal data.
    """
    added = {"spans": SPANS} | ({"masked": "string"} if masked else {})
    docs = docs.drop(*added)
    columns = docs.columns if columns is None else columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            data, bounds = flat(piece.column(text_column), b"\n")
            base = pattern_spans(data)
            taken = np.zeros(len(data) + 1, np.int32)
            for _, start, end in base:
                taken[start:end] = 1
            taken = np.concatenate([[0], np.cumsum(taken)])
            more = [s for s in tagged_spans(data, bounds, tagger) if taken[s[1]] == taken[s[2]]] if tagger else []
            inner = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])  # bytes that continue a character
            found: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for (kind, start, end), fixed in sorted([*((s, True) for s in base), *((s, False) for s in more)], key=lambda x: (x[0][1], KINDS.index(x[0][0]))):
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                place = lambda at: int(at - bounds[text] - (inner[at] - inner[bounds[text]]))
                found[text].append({"kind": kind, "start": place(start), "end": place(end), "base": fixed})
            results = [pa.array(found, _SPAN_TYPE)]
            if masked:
                texts = piece.column(text_column).to_pylist()
                results.append(pa.array([_mask(text, spans) if spans else text for text, spans in zip(texts, found)], pa.string()))
            yield pa.RecordBatch.from_arrays([*piece.select(columns).columns, *results], [*columns, *added])

    types = {c: docs.schema[c].dataType.simpleString() for c in columns} | added
    return docs.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in types.items()))


def _mask(text: str, spans: Iterable[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
