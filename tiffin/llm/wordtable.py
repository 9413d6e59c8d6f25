"""Encode every text through one table of distinct words.

Natural text repeats its words, and a tokenizer's result for a word does not
depend on its neighbours. So texts are exploded into words with positions,
each distinct word goes through the tokenizer once for the whole corpus, and
the ids are joined back and put together by position.

Texts are handled in blocks of some megabytes. A block lists its distinct words
and holds, for every position, the number of the word there. Only the word
lists are shuffled; the positions wait in a file per block, in the shared
checkpoint folder, until the words' ids come back. No group is larger than a
block, and a word that fills a third of the corpus still costs one entry per
block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.flattext import LOWER, SpanHashes, flat, pack, pieces, ranges, unpack
from tiffin.operators.lineage import checkpoint_folder, materialize

# Text whose words a task numbers at once.
NUMBERED_BYTES = 1 << 21
BLOCK_BYTES = 16 << 20
UNITS_AT_ONCE = 1 << 18

Encoder = Callable[[list[bytes]], list[list[int]]]

_BLOCKS = "block long, bucket int, words binary, positions string"
_ENCODED = "block long, bucket int, counts binary, tokens binary"

# Byte classes for finding places where no tokenizer match can span.
_GRAPHIC, _TWO_BYTE_LEAD, _HIGH, _LETTER, _MARK = 1, 2, 4, 8, 16
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] |= _GRAPHIC
_CLASS[0xC3:0xE0] |= _TWO_BYTE_LEAD
_CLASS[0x80:] |= _HIGH
_CLASS[65:91] |= _LETTER
_CLASS[97:123] |= _LETTER
_CLASS[np.frombuffer(b",.!?;:%&$*", np.uint8)] |= _MARK


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words start: at each text, at single spaces, and at marks such as commas after a letter.

    A space counts only between characters that are certainly not white
    space, so runs of white space stay whole.
    """
    kind = _CLASS[data]
    start = np.zeros(len(data), bool)
    if len(data) > 2:
        solid = (kind & _GRAPHIC) > 0
        solid[1:] |= ((kind[1:] & _HIGH) > 0) & ((kind[:-1] & _TWO_BYTE_LEAD) > 0)
        start[1:-1] = (data[1:-1] == 32) & solid[:-2] & ((kind[2:] & (_GRAPHIC | _TWO_BYTE_LEAD)) > 0)
        start[1:] |= ((kind[1:] & _MARK) > 0) & ((kind[:-1] & _LETTER) > 0)
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(start)


def _pack_words(data: np.ndarray, lengths: np.ndarray) -> bytes:
    head = pack(lengths)
    body = pa.compress(data.tobytes(), codec="zstd", asbytes=True)
    return len(head).to_bytes(8, "little") + head + body


def _unpack_words(blob: bytes) -> list[bytes]:
    cut = 8 + int.from_bytes(blob[:8], "little")
    ends = np.cumsum(unpack(blob[8:cut]), dtype=np.int64).tolist()
    body = pa.decompress(blob[cut:], decompressed_size=ends[-1], codec="zstd", asbytes=True)
    return [body[a:b] for a, b in zip([0, *ends], ends)]


def _put_aside(values: dict[str, bytes], folder: str) -> str:
    """Write ``values`` to a new file in ``folder`` and return its path. A task that runs again writes another."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = uuid.uuid4().hex
    table = pa.Table.from_pylist([values])
    with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table)
    return f"{folder}/{name}"


def _fetch(file: str) -> dict[str, bytes]:
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as stream:
        return pa.ipc.open_file(stream).read_all().to_pylist()[0]


class _Block:
    """Texts gathered so far, as word numbers, with their distinct words."""

    def __init__(self):
        self.bytes, self.last = 0, None
        self.ids, self.nulls, self.lengths = [], [], []
        self.hashes, self.units, self.words, self.sizes = [], [], [], []

    def add(self, ids: pa.Array, texts: pa.Array, fold_case: bool) -> None:
        data, bounds = flat(texts)
        if fold_case:
            data = LOWER[data]
        starts = word_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        hashes, first, units = np.unique(SpanHashes(data)(starts, ends), return_index=True, return_inverse=True)
        self.ids.append(np.asarray(ids.fill_null(0), np.int64))
        self.nulls.append(np.asarray(ids.is_null()))
        self.lengths.append(np.diff(np.searchsorted(starts, bounds)))
        self.units.append(units.astype(np.uint32))
        self.hashes.append(hashes)
        self.sizes.append((ends - starts)[first])
        self.words.append(data[ranges(starts[first], self.sizes[-1])])
        self.bytes += len(data)

    def rows(self, number: int, buckets: int, folder: str) -> Iterator[dict]:
        hashes, first, numbers = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        at = np.cumsum([0, *map(len, self.hashes)])
        units = np.concatenate([numbers[a:b].astype(np.uint32)[u] for a, b, u in zip(at, at[1:], self.units)])
        # Frequent words get small numbers, which compress well.
        by_count = np.argsort(-np.bincount(units, minlength=len(hashes)), kind="stable")
        rank = np.empty(len(hashes), np.uint32)
        rank[by_count] = np.arange(len(hashes), dtype=np.uint32)
        bucket = (hashes[by_count] % np.uint64(buckets)).astype(np.int64)
        positions = {
            "ids": np.concatenate(self.ids).tobytes(),
            "null_ids": np.concatenate(self.nulls).tobytes(),
            "lengths": pack(np.concatenate(self.lengths)),
            "units": pack(rank[units]),
            "word_buckets": pack(bucket),
        }
        yield {"block": number, "positions": _put_aside(positions, folder)}
        sizes, words = np.concatenate(self.sizes), np.concatenate(self.words)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(bucket, kind="stable")
        chosen = first[by_count][order]
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            some = chosen[a:b]
            yield {"block": number, "bucket": int(bucket[order[a]]), "words": _pack_words(words[ranges(starts[some], sizes[some])], sizes[some])}


def _blocks(buckets: int, fold_case: bool, ascending: bool, folder: str) -> Callable:
    schema = _arrow_schema(_BLOCKS)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block = _Block()
        for piece in pieces(batches, "text", NUMBERED_BYTES):
            for part in _ascending_runs(piece) if ascending else [piece]:
                key = part.column("id")[0].as_py()
                broken = ascending and block.bytes + len(block.ids) > 0 and (block.last or 0) > (key or 0)
                if block.bytes >= BLOCK_BYTES or broken:
                    yield pa.RecordBatch.from_pylist(list(block.rows(number, buckets, folder)), schema)
                    number, block = number + 1, _Block()
                block.add(part.column("id"), part.column("text"), fold_case)
                block.last = part.column("id")[-1].as_py()
        if block.ids:
            yield pa.RecordBatch.from_pylist(list(block.rows(number, buckets, folder)), schema)

    return split


def _ascending_runs(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids = np.asarray(piece.column("id").fill_null(0), np.int64)
    cuts = [0, *(np.flatnonzero(ids[1:] < ids[:-1]) + 1).tolist(), len(ids)]
    for a, b in zip(cuts, cuts[1:]):
        yield piece.slice(a, b - a)


def _encode_words(encoder: Encoder, schema: pa.Schema) -> Callable:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        current = None
        for batch in batches:
            rows = []
            for block, bucket, blob in zip(*(batch.column(c).to_pylist() for c in ("block", "bucket", "words"))):
                if bucket != current:
                    known, current = {}, bucket
                words = _unpack_words(blob)
                new = [w for w in words if w not in known]
                known.update(zip(new, (np.array(x, np.uint32) for x in encoder(new))))
                found = [known[w] for w in words]
                rows.append({"block": block, "bucket": bucket, "counts": pack(np.array([len(x) for x in found])), "tokens": pack(np.concatenate(found))})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return encode


def _tokens_of(texts: dict, words: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token counts and token ids of a block's texts, some texts at a time."""
    lengths, units = unpack(texts["lengths"]).astype(np.int64), unpack(texts["units"])
    order = np.argsort(unpack(texts["word_buckets"]), kind="stable")
    words = sorted(words, key=lambda row: row["bucket"])
    listed = np.concatenate([unpack(w["counts"]) for w in words]).astype(np.int64) if words else np.zeros(0, np.int64)
    tokens = np.concatenate([unpack(w["tokens"]) for w in words]) if words else np.zeros(0, np.uint32)
    counts, starts = np.empty_like(listed), np.empty_like(listed)
    counts[order], starts[order] = listed, np.cumsum(listed) - listed
    ends = np.cumsum(lengths)
    text = 0
    while text < len(lengths):
        begin = int(ends[text] - lengths[text])
        stop = max(text + 1, int(np.searchsorted(ends, begin + UNITS_AT_ONCE, side="right")))
        some = units[begin : ends[stop - 1]]
        sums = np.concatenate([[0], np.cumsum(counts[some])])
        inside = np.concatenate([[0], ends[text:stop] - begin])
        yield np.diff(sums[inside]), tokens[ranges(starts[some], counts[some])]
        text = stop


def encode_blocks(texts: DataFrame, encoder: Encoder, finish: Callable, schema: str, fold_case: bool = False, ascending: bool = False) -> DataFrame:
    """Encode columns ``id`` and ``text`` and hand each block of texts to ``finish``.

    ``finish(block, ids, parts)`` gets the block's number, the ids of its
    texts and an iterator of (token counts, token ids) over them in order; it
    returns an Arrow table of ``schema``. ``fold_case`` lower-cases A-Z first,
    for tokenizers that do so anyway. With ``ascending``, ids never fall
    within a block.
    """
    spark = texts.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = _blocks(buckets, fold_case, ascending, f"{checkpoint_folder(spark)}/text-positions-{uuid.uuid4().hex}")
    blocks = materialize(texts.select("id", "text").mapInArrow(split, _BLOCKS), "text-blocks")
    words = blocks.where(F.col("words").isNotNull()).select("block", "bucket", "words")
    encode = _encode_words(encoder, _arrow_schema(_ENCODED))
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, _ENCODED)
    together = blocks.where(F.col("words").isNull()).drop("bucket", "words").unionByName(encoded, allowMissingColumns=True)

    def assemble(table: pa.Table) -> pa.Table:
        held = table.column("positions").is_valid()
        block = table.filter(held).select(["block", "positions"]).to_pylist()[0]
        words = table.filter(pa.compute.invert(held)).select(["bucket", "counts", "tokens"]).to_pylist()
        texts = _fetch(block["positions"])
        ids = pa.array(np.frombuffer(texts["ids"], np.int64), mask=np.frombuffer(texts["null_ids"], bool))
        return finish(block["block"], ids, _tokens_of(texts, words))

    return together.groupBy("block").applyInArrow(assemble, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])
