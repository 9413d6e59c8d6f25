"""Remove text that an earlier document already has, by sorting suffixes in buckets.

Two suffixes matter to each other only if they agree on their first 50 bytes.
A cover sample of suffixes makes this cheap to find. From each 50-byte string
the sample takes the start of its smallest 20-byte hash, so equal strings have
equal samples at equal offsets, and neighbouring strings mostly share one.
Suffixes are sent to buckets by the hash of their sample, and a task sorts one
bucket at a time:

1. A stretch of neighbouring suffixes with one sample is ranked as a whole.
   Most repeated text is settled here.
2. Where the samples agree but the stretches do not, which happens at the ends
   of repeats, the suffixes are ranked one by one.

A classic difference cover samples fixed positions instead. The offset at
which two suffixes can be compared then depends on both of them, so it cannot
be a sort key, and the sample is three times as large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.flattext import SpanHashes, binary_array, flat, mix, pack, pieces, ranges, unpack
from tiffin.operators.lineage import materialize

LENGTH = 50
SAMPLE_BYTES = 20
# Ids that share all but their last 9 bits travel together.
CHUNK_BITS = 9
MARKS_AT_ONCE = 1 << 20
# Text whose suffixes a task sorts at once.
BUCKET_BYTES = 1 << 23
# Text that a task deals to the buckets at once; less of it makes more rows.
SORTED_BYTES = 1 << 21
WHOLE, OPEN = 1, 2

_CLAIMS = "bucket int, chunk long, samples binary, keys binary, ids binary, starts binary, counts binary"
_MARKS = "chunk long, ids binary, starts binary, counts binary, kinds binary"
_TEXTS = "chunk long, ids binary, sizes binary, data binary"
_SIGN = np.uint64(1 << 63)


def _pack_ids(ids: np.ndarray) -> bytes:
    return pack(ids.astype(np.int64).view(np.uint64) ^ _SIGN, 8)


def _unpack_ids(blob: bytes) -> np.ndarray:
    return (unpack(blob, 8) ^ _SIGN).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes with one sample: hash of the sample and of the whole stretch, text, first suffix and number.

    Only suffixes with ``length`` bytes left in their text take part.
    """
    size = min(SAMPLE_BYTES, length)
    hashes = SpanHashes(data)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sample = _sliding_minimum(hashes.windows(size), length - size + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(sample)]
    changes = np.ones(len(sample), bool)
    changes[1:] = (sample[1:] != sample[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(changes)
    text = text[starts]
    ends = np.minimum(np.append(starts[1:], len(sample)), bounds[text + 1] - length + 1)
    fit = ends > starts
    starts, ends, text = starts[fit], ends[fit], text[fit]
    return sample[starts], hashes(starts, ends + length - 1), text, starts - bounds[text], ends - starts


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places that have it."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for places in np.split(order, cuts) if len(order) else ():
        yield int(keys[places[0]]), places


def _first_owner(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that has each row's key."""
    order = np.lexsort((ids, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    owner = np.empty_like(ids)
    owner[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return owner


def _marks(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, kinds: np.ndarray) -> Iterator[dict]:
    for chunk, at in _grouped(ids >> CHUNK_BITS):
        yield {"chunk": chunk, "ids": _pack_ids(ids[at]), "starts": pack(starts[at]), "counts": pack(counts[at]), "kinds": pack(kinds[at])}


def _claims(buckets: int, samples: np.ndarray | None, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """Rows for the buckets. Text that an earlier document of the same piece has is settled here: it goes along as marks."""
    later = ids > _first_owner(keys, ids)
    for row in _marks(ids[later], starts[later], counts[later], np.full(int(later.sum()), WHOLE)):
        yield {"bucket": row["chunk"] % buckets, "chunk": row["chunk"], "ids": row["ids"], "starts": row["starts"], "counts": row["counts"]}
    first = np.flatnonzero(~later)
    spread = (keys if samples is None else samples)[first]
    for bucket, at in _grouped((mix(spread) % np.uint64(buckets)).astype(np.int64)):
        at = first[at[np.argsort(spread[at])]]  # in order, they compress better
        row = {"bucket": bucket, "keys": pack(keys[at], 8), "ids": _pack_ids(ids[at]), "starts": pack(starts[at]), "counts": pack(counts[at])}
        yield row if samples is None else row | {"samples": pack(samples[at], 8)}


def _rank_bucket(rows: list[dict]) -> Iterator[tuple[np.ndarray, ...]]:
    """Sort one bucket's suffixes; ids, starts, counts and kinds of those that an earlier document has, or that need a closer look."""
    for row in rows:
        if row["keys"] is None:
            ids = _unpack_ids(row["ids"])
            yield ids, unpack(row["starts"]), unpack(row["counts"]), np.full(len(ids), WHOLE)
    rows = [row for row in rows if row["keys"] is not None]
    if not rows:
        return
    keys, ids = np.concatenate([unpack(r["keys"], 8) for r in rows]), np.concatenate([_unpack_ids(r["ids"]) for r in rows])
    starts, counts = (np.concatenate([unpack(r[c]) for r in rows]) for c in ("starts", "counts"))
    samples = np.concatenate([unpack(r["samples"], 8) for r in rows]) if rows[0]["samples"] is not None else None
    kinds = np.where(ids > _first_owner(keys if samples is None else mix(samples * np.uint64(3) + keys), ids), WHOLE, 0)
    if samples is not None:
        # First stretches of their kind, where another document has the sample in a stretch of another kind.
        names, of = np.unique(samples, return_inverse=True)
        low, high = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), np.iinfo(np.int64).min)
        np.minimum.at(low, of, ids)
        np.maximum.at(high, of, ids)
        several = np.bincount(of, kinds == 0, len(names)) > 1
        kinds[(kinds == 0) & (low < high)[of] & several[of]] = OPEN
    some = kinds > 0
    yield ids[some], starts[some], counts[some], kinds[some]


def _rank_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bucket after another; their marks are gathered, so that each chunk of texts gets few rows."""
    current, rows, found = None, [], []

    def gathered() -> pa.RecordBatch:
        marks = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        found.clear()
        return pa.RecordBatch.from_pylist(list(_marks(*marks)), _schema(_MARKS))

    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != current and rows:
                found += _rank_bucket(rows)
                rows = []
                if sum(len(x[0]) for x in found) > MARKS_AT_ONCE:
                    yield gathered()
            current = row["bucket"]
            rows.append(row)
    found += _rank_bucket(rows)
    yield gathered()


def _texts_by_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", SORTED_BYTES):
        rows = []
        for chunk, at in _grouped(np.asarray(piece.column("id")) >> CHUNK_BITS):
            part = piece.take(pa.array(at))
            data, bounds = flat(part.column("text"))
            rows.append({"chunk": chunk, "ids": _pack_ids(np.asarray(part.column("id"))), "sizes": pack(np.diff(bounds)), "data": pa.compress(data.tobytes(), codec="zstd", asbytes=True)})
        yield pa.RecordBatch.from_pylist(rows, _schema(_TEXTS))


def _marked_texts(texts: pa.Table, marks: pa.Table, kind: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each part of a chunk's texts with the marks of one kind: ids, data, bounds, and text, place and count of each mark."""
    rows = marks.to_pylist()
    kinds = np.concatenate([unpack(r["kinds"]) for r in rows]) if rows else np.zeros(0, np.uint32)
    some = kinds == kind
    ids = np.concatenate([_unpack_ids(r["ids"]) for r in rows])[some] if rows else np.zeros(0, np.int64)
    starts, counts = ((np.concatenate([unpack(r[c]) for r in rows])[some].astype(np.int64) if rows else ids) for c in ("starts", "counts"))
    order = np.argsort(ids, kind="stable")
    ids, starts, counts = ids[order], starts[order], counts[order]
    for part in texts.to_pylist():
        own, sizes = _unpack_ids(part["ids"]), unpack(part["sizes"]).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(pa.decompress(part["data"], decompressed_size=int(bounds[-1]), codec="zstd", asbytes=True), np.uint8)
        low, high = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        at, text = ranges(low, high - low), np.repeat(np.arange(len(own)), high - low)
        yield own, data, bounds, text, bounds[text] + starts[at], counts[at]


def _schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns per row ``id_column``, ``n_bytes`` (of the text in UTF-8),
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes. Strings are judged on the texts as given and never cross
    them. Cuts can fall inside a character, so ``kept`` is binary.

    Null texts count as empty. Ids are integers, one per document, not null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def claim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", SORTED_BYTES):
            ids = np.asarray(piece.column("id"))
            samples, keys, text, starts, counts = stretches(*flat(piece.column("text")), length)
            # Five bytes tell samples apart well enough: a mix-up only causes a closer look.
            yield pa.RecordBatch.from_pylist(list(_claims(buckets, samples >> np.uint64(24), keys >> np.uint64(8), ids[text], starts, counts)), _schema(_CLAIMS))

    def claim_open(texts: pa.Table, marks: pa.Table) -> pa.Table:
        found = []
        for ids, data, bounds, text, places, counts in _marked_texts(texts, marks, OPEN):
            suffixes, owner = ranges(places, counts), np.repeat(text, counts)
            found.append((SpanHashes(data)(suffixes, suffixes + length), ids[owner], suffixes - bounds[owner], np.ones_like(suffixes)))
        # However many tasks a chunk's texts came from, each bucket gets one row of it.
        rows = _claims(buckets, None, *map(np.concatenate, zip(*found))) if found else []
        return pa.Table.from_pylist(list(rows), _schema(_CLAIMS))

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        parts = []
        for ids, data, bounds, _, places, counts in _marked_texts(texts, marks, WHOLE):
            size = len(data) + 1
            open_at = np.bincount(places, minlength=size) - np.bincount(places + counts - 1 + length, minlength=size)
            gone = np.cumsum(open_at)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = bounds[:-1][np.diff(bounds) > 0]
            begins[starts] = gone[starts]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone, begins))
            kept = binary_array(data[~gone], np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)]))
            parts.append(pa.table([pa.array(ids), pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans), kept], names))
        return pa.concat_tables(parts) if parts else result.empty_table()

    def rank(claims: DataFrame) -> DataFrame:
        return claims.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_rank_buckets, _MARKS)

    names = [id_column, "n_bytes", "n_removed", "n_spans", "kept"]
    result = pa.schema([*((name, pa.int64()) for name in names[:4]), ("kept", pa.binary())])
    chunks = texts.mapInArrow(_texts_by_chunk, _TEXTS).groupBy("chunk")
    whole = materialize(rank(texts.mapInArrow(claim, _CLAIMS)), "suffix-marks")
    single = rank(chunks.cogroup(whole.groupBy("chunk")).applyInArrow(claim_open, _CLAIMS))
    marks = whole.union(single).groupBy("chunk")
    return chunks.cogroup(marks).applyInArrow(cut, f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept binary")
