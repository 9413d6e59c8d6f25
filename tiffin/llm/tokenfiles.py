"""Flat binary token files for training, with 64-bit document offsets.

Every block of documents becomes three files of plain little-endian integers:
``.tokens`` (token ids of all its documents end to end), ``.offsets`` (where
each document starts, and the end) and ``.docs`` (the document ids). Blocks
are written in parallel; an index table then gives each its place in the whole
corpus by prefix sums over the blocks. Readers map the files into memory.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.wordtable import encode_blocks
from tiffin.operators.lineage import materialize

# Up to so many ascending stretches of ids are looked at on the driver, one small row each.
MAX_RUNS = 50_000
_INDEX = "block long, file string, first_doc long, last_doc long, n_docs long, n_tokens long, width long"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _in_id_order(docs: DataFrame) -> bool:
    """Whether the rows, as stored, form stretches of ascending ids that do not overlap."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        found = []
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(0), np.int64)
            if not len(ids):
                continue
            cuts = [0, *(np.flatnonzero(ids[1:] < ids[:-1]) + 1).tolist(), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if last is not None and ids[a] >= last:
                    last = int(ids[b - 1])
                    continue
                if last is not None:
                    found.append((first, last))
                first, last = int(ids[a]), int(ids[b - 1])
        if last is not None:
            found.append((first, last))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["first", "last"])

    found = sorted(map(tuple, docs.select("id").mapInArrow(runs, "first long, last long").limit(MAX_RUNS + 1).collect()))
    return len(found) <= MAX_RUNS and all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", fold_case: bool = False) -> DataFrame:
    """Write all texts' ids, each text closed by ``end_id``, in ascending order of ``id_column``.

    ``tokenizer`` is a tokenizer definition (JSON) whose result for a word
    does not depend on its neighbours; ``fold_case`` says that it lower-cases
    A-Z anyway. ``folder`` is a new folder on shared storage. Returns the
    index, one row per block with its file, its first document's position
    (``doc_base``) and first token's position (``token_base``).

    Null and empty texts hold the end id alone. A null id counts as 0. Rows
    with the same id stay, next to each other in any order.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"), F.col(text_column).alias("text"))
    if not _in_id_order(texts):
        texts = texts.repartitionByRange("id").sortWithinPartitions("id")
    width = 2 if max(_tokenizer(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encoder(words: list[bytes]) -> list[list[int]]:
        found = _tokenizer(tokenizer).encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return [x.ids for x in found]

    def finish(block: int, ids: pa.Array, parts: Iterator) -> pa.Table:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        # A task that runs again writes files of its own; the index names those of the run that counted.
        name = f"{block:015d}-{uuid.uuid4().hex}"
        sizes = []
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for counts, tokens in parts:
                closed = np.full(len(tokens) + len(counts), end_id, f"<u{width}")
                inner = np.ones(len(closed), bool)
                inner[np.cumsum(counts + 1) - 1] = False
                closed[inner] = tokens
                out.write(closed.tobytes())
                sizes.append(counts + 1)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("<i8")
        documents = np.asarray(ids, "<i8")
        for kind, values in (("offsets", offsets), ("docs", documents)):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        row = [block, f"{folder.rstrip('/')}/{name}", int(documents[0]), int(documents[-1]), len(documents), int(offsets[-1]), width]
        return pa.table([[x] for x in row], [field.split()[0] for field in _INDEX.split(", ")])

    index = materialize(encode_blocks(texts, encoder, finish, _INDEX, fold_case, ascending=True), "token-files")
    # One row per block of some megabytes: small enough to number in one task.
    before = Window.orderBy("first_doc", "last_doc", "block").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumns({
        "doc_base": F.coalesce(F.sum("n_docs").over(before), F.lit(0)),
        "token_base": F.coalesce(F.sum("n_tokens").over(before), F.lit(0)),
    })


def _map(file: str, kind: str) -> np.ndarray:
    store, path = fs.FileSystem.from_uri(f"{file}.{kind.split('/')[0]}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind.split("/")[1], "r")
    with store.open_input_file(path) as stream:
        return np.frombuffer(stream.read(), kind.split("/")[1])


def read_token_files(index: DataFrame) -> DataFrame:
    """Per document, as the files hold it: ``doc_id``, ``start`` in the whole corpus, ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _map(row["file"], f"tokens/<u{row['width']}")
                offsets, documents = _map(row["file"], "offsets/<i8"), _map(row["file"], "docs/<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:])]
                columns = [np.array(documents), offsets[:-1] + row["token_base"], np.diff(offsets), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = min(max(1, index.count()), 4 * int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return index.select("file", "width", "token_base").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
