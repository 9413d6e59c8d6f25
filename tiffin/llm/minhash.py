"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its shingles, runs of a few words. One hash per
shingle picks a register, which keeps the smallest hash as its count of leading
zeros and some mantissa bits. Documents that agree on a band of registers become candidates.
Their similarity is first estimated from the sketches and then computed from
the full sets.

Copies with equal sets are merged before anything is compared. Inside a
crowded band, documents are compared with few members first; only documents
that this leaves in different components are compared with all others, in crowded
bands tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.flattext import LOWER, SpanHashes, binary_array, flat, mix, pieces
from tiffin.llm.idfilter import IdFilter
from tiffin.llm.tiles import comparable, compare_tiles, smallest_reachable, tiled
from tiffin.operators.lineage import materialize

SHINGLE_WORDS = 5
REGISTERS = 256
MANTISSA_BITS = 10
# 42 bands of 6 registers: two documents of similarity 0.8 share none with a chance of about 3 in a million.
BANDS, BAND_ROWS = 42, 6
# Sketching holds many numbers for each word, so it takes less text at once than other scans.
SKETCHED_BYTES = 1 << 17
# Bands that more documents share are compared in tiles, not pair by pair.
CROWDED = 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PROBES = np.random.default_rng(5).integers(0, REGISTERS, (600, REGISTERS))


def _joined(words: Iterable[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, given the hashes of all first words, all second words and so on."""
    return reduce(lambda before, word: before * np.uint64(0x9E3779B97F4A7C15) + word, words)


def shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds.

    A shingle is ``width`` consecutive words; a text of fewer words has all of them as its only one.
    """
    data, bounds = flat(texts, b"\n")
    data = LOWER[data]
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    words = SpanHashes(data)(starts, ends)
    first = np.searchsorted(starts, bounds)
    runs = mix(_joined([words[i : len(words) - width + 1 + i] for i in range(width)])) if len(words) >= width else words[:0]
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        sets.append(np.unique(runs[a : b - width + 1]) if b - a >= width else mix(_joined(words[a:b, None])) if b > a else words[:0])
    return np.concatenate(sets) if sets else words[:0], np.cumsum([0, *map(len, sets)])


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of registers per set: 0 if empty, else leading zeros and mantissa of the register's smallest hash."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    register = (values >> np.uint64(56)).astype(np.int64)
    place = rows * REGISTERS + register
    first = np.flatnonzero(np.diff(place, prepend=-1))
    # A float's exponent is the count of leading zeros, turned around; its top bits are the mantissa.
    rest = ((values[first] & np.uint64((1 << 56) - 1)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    table = np.zeros((len(bounds) - 1) * REGISTERS, np.uint16)
    table[place[first]] = (rest >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS) + np.uint64(1)
    return table.reshape(-1, REGISTERS)


def band_keys(table: np.ndarray) -> np.ndarray:
    """A hash of each band of registers, rows by ``BANDS``.

    An empty register borrows from others in an order that depends on the register alone, so small sets agree
    as often as large ones.
    """
    own = table.astype(np.uint64) * np.uint64(REGISTERS) + np.arange(REGISTERS, dtype=np.uint64)
    full = own.copy()
    rows, columns = np.nonzero(table == 0)
    for probe in _PROBES:
        if not len(rows):
            break
        source = probe[columns]
        found = table[rows, source] > 0
        full[rows[found], columns[found]] = own[rows[found], source[found]]
        rows, columns = rows[~found], columns[~found]
    full[rows, columns] = own[rows, (table > 0).argmax(1)[rows]]
    used = mix(full[:, : BANDS * BAND_ROWS] + (np.arange(BANDS * BAND_ROWS, dtype=np.uint64) << np.uint64(32)))
    return mix(used.reshape(-1, BANDS, BAND_ROWS).sum(2, dtype=np.uint64))


def may_be_similar(one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether estimated similarities lie above ``similarity`` or less than five standard errors below it."""
    used = np.maximum(((one > 0) | (other > 0)).sum(1), 1)
    raw = ((one == other) & (one > 0)).sum(1) / used
    chance = 2.0 ** -(MANTISSA_BITS + 1)  # registers of different shingles that agree by accident
    return (raw - chance) / (1 - chance) + 5 * np.sqrt(similarity * (1 - similarity) / used) >= similarity


def _sketch(width: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", SKETCHED_BYTES):
            values, bounds = shingles(piece.column("text"), width)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
            mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(values))])
            digest = np.stack([np.diff(sums[bounds]), np.diff(mixed[bounds])], 1).astype(np.uint64)
            table = sketches(values, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    pa.array(np.diff(bounds)),
                    binary_array(digest.view(np.uint8).ravel(), 16 * np.arange(len(bounds))),
                    binary_array(table.view(np.uint8).ravel(), 2 * REGISTERS * np.arange(len(bounds))),
                ],
                ["id", "size", "digest", "sketch"],
            )

    return run


def _registers(column: pa.Array) -> np.ndarray:
    return flat(column)[0].view(np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "sketch"):
        keys = band_keys(_registers(piece.column("sketch"))).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.asarray(piece.column("id")), BANDS)), pa.array(keys.ravel())], ["id", "band"])


class _Comparer:
    """Finds which pairs ``a``, ``b`` of documents are similar."""

    def __init__(self, sketched: DataFrame, sets: DataFrame, percent: int):
        self.sketched, self.sets, self.percent = sketched, sets, percent

    def similar(self, pairs: DataFrame) -> DataFrame:
        percent = self.percent

        def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    close = may_be_similar(_registers(batch.column("one")), _registers(batch.column("other")), percent / 100)
                    yield batch.select(["a", "b"]).filter(pa.array(close))

        def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                one, other = (batch.column(c) for c in ("one", "other"))
                close = []
                for x, y in zip(one, other):
                    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    close.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

        likely = self._with_both(pairs, self.sketched, "sketch").mapInArrow(estimate, "a long, b long")
        return self._with_both(likely, self.sets, "shingles").mapInArrow(verify, "a long, b long")

    @staticmethod
    def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        one, other = (table.select(F.col("id").alias(key), F.col(column).alias(name)) for key, name in (("a", "one"), ("b", "other")))
        return pairs.join(one, "a").join(other, "b")


def _links_in_tile(rows: pa.Table, percent: int) -> pa.RecordBatch | None:
    """Spanning links between the similar documents of a tile, by the exact sizes of all intersections."""
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for chunk in rows.column("shingles").chunks for s in chunk]
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = (times > 1)[column]
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(times > 1) - 1)[column][shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((times > 1).sum()), 4096):
        some = (column >= start) & (column < start + 4096)
        member = np.zeros((len(sets), 4096), np.float32)
        member[row[some], column[some] - start] = 1
        common += member @ member.T
    close = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & comparable(np.asarray(rows.column("side")))
    ids = np.asarray(rows.column("id"))
    towards = smallest_reachable(ids, close)
    moved = towards != ids
    return pa.RecordBatch.from_arrays([pa.array(towards[moved]), pa.array(ids[moved])], ["a", "b"])


def _shingle_sets(texts: DataFrame, wanted: IdFilter, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(wanted(np.asarray(batch.column("id"))))) for batch in batches if batch.num_rows)
        for piece in pieces(chosen, "text"):
            values, bounds = shingles(piece.column("text"), width)
            yield pa.RecordBatch.from_arrays([piece.column("id"), binary_array(values.view(np.uint8), 8 * bounds)], ["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles binary")


def _links(texts: DataFrame, sketched: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between similar documents: enough of them to hold every component together."""
    bands = sketched.mapInArrow(_bands, "id long, band long")
    shared = bands.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("members")).where("members > 1").drop("members")
    crowded = materialize(bands.join(shared, "band"), "crowded-bands")
    wanted = IdFilter(crowded, "id")
    compare = _Comparer(sketched, materialize(_shingle_sets(texts, wanted, width), "shingle-sets"), percent)

    # First each document with the one it shares most bands with, of the smallest ids of its bands; then with the others.
    met = materialize(crowded.where("id <> pivot").groupBy("id", "pivot").agg(F.count("*").alias("bands")), "band-pivots")
    best = met.groupBy("id").agg(F.max_by("pivot", F.struct("bands", -F.col("pivot"))).alias("pivot"))
    links = materialize(compare.similar(best.select(F.col("pivot").alias("a"), F.col("id").alias("b"))), "similar")
    apart = _across(links, met.select(F.col("pivot").alias("a"), F.col("id").alias("b")))
    links = materialize(links.union(compare.similar(apart.select("a", "b"))), "similar")

    # What still lies in different components of one band: all documents outside its largest component with all others.
    labelled = materialize(_labelled(crowded.select("band", "id"), links, "id", "part"), "band-parts")
    parts = labelled.groupBy("band", "part").agg(F.count("*").alias("members"))
    main = parts.groupBy("band").agg(F.max_by("part", F.struct("members", "part")).alias("main"), F.count("*").alias("parts"), F.sum("members").alias("members"))
    divided = materialize(labelled.join(main.where("parts > 1"), "band"), "divided-bands")
    few = divided.where(F.col("members") <= CROWDED)
    outside = few.where("part <> main").select("band", F.col("id").alias("a"), F.col("part").alias("one"))
    pairs = outside.join(few.select("band", F.col("id").alias("b"), "part", "main"), "band").where("one <> part and (part = main or a < b)")
    many = tiled(divided.where(F.col("members") > CROWDED).select("band", "id"), ["band"]).join(compare.sets, "id")
    crowds = compare_tiles(many, ["band"], lambda rows: _links_in_tile(rows, percent), "a long, b long")
    return links.union(compare.similar(pairs.select("a", "b").distinct())).union(crowds)


def _labelled(rows: DataFrame, links: DataFrame, column: str, label: str) -> DataFrame:
    found = connected_components(links).select(F.col("node").alias(column), F.col("component").alias(label))
    return rows.join(found, column, "left").withColumn(label, F.coalesce(label, column))


def _across(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose ends the links do not connect."""
    components = connected_components(links)
    for column, label in (("a", "one"), ("b", "other")):
        found = components.select(F.col("node").alias(column), F.col("component").alias(label))
        pairs = pairs.join(found, column, "left").withColumn(label, F.coalesce(label, column))
    return pairs.where("one <> other")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per row its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets share at least ``percent`` of the
    shingles, runs of ``width`` words, that either has. ``component_id`` is the smallest id that can be
    reached by links; ``kept`` marks the document that has it. Words are
    separated by ASCII white space and compared with A-Z in lower case.

    Ids are integers, one per document. Null, empty and blank texts have no
    shingles and are linked with nothing.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    every = materialize(texts.mapInArrow(_sketch(width), "id long, size long, digest binary, sketch binary"), "sketches")
    full = every.where("size > 0")
    copies = full.groupBy("digest", "size").agg(F.min("id").alias("first"))
    member = full.select("id", "digest", "size").join(copies, ["digest", "size"]).select("id", "first")
    originals = materialize(full.join(copies.select(F.col("first").alias("id")), "id", "left_semi").select("id", "sketch"), "distinct-sketches")
    grouped = _labelled(member, _links(texts, originals, percent, width), "first", "component")
    return every.select("id", "size").join(grouped.select("id", "component").distinct(), "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
