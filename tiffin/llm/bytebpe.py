"""Byte-level BPE: texts to token ids and back.

Texts are encoded through a table of distinct words (``wordtable``), each
encoded once. Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.flattext import binary_array, flat, pieces, ranges
from tiffin.llm.wordtable import encode_blocks

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """A rank file's content: one base64 token and its id a line."""
    with open(path, "rb") as file:
        return file.read()


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoding(content: bytes, pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    by_id = {rank: token for token, rank in _ranks(content).items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def _look_up(token_ids: pa.Array, ranks: bytes) -> pa.Array:
    """The bytes that each row of token ids stands for."""
    data, starts, lengths = _token_bytes(ranks)
    raw, bounds = flat(token_ids)
    ids = np.ascontiguousarray(raw).view(np.uint32)
    ends = np.concatenate([[0], np.cumsum(lengths[ids])])
    return binary_array(data[ranges(starts[ids], lengths[ids])], ends[bounds // 4])


def encode(
    docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN, decoded: bool = False
) -> DataFrame:
    """``id_column`` and ``token_ids`` (little-endian unsigned 32-bit integers) of every text.

    The ids are those of the whole text, without special tokens. Null and
    empty texts give no ids. Repeated rows stay, other columns are left out.

    ``decoded`` adds what ``decode`` makes of the ids, in the same Python
    process. Calling ``decode`` on the result would start a second one for
    every task, with tables and memory of its own.
    """

    def encoder(words: list[bytes]) -> list[list[int]]:
        one = _encoding(ranks, pattern).encode_ordinary
        return [one(word.decode("utf-8", "replace")) for word in words]

    def finish(block: int, ids: pa.Array, parts: Iterator) -> pa.Table:
        token_ids = [binary_array(tokens.view(np.uint8), 4 * np.concatenate([[0], np.cumsum(counts)])) for counts, tokens in parts]
        columns = [token_ids, [_look_up(some, ranks) for some in token_ids]] if decoded else [token_ids]
        return pa.table([ids, *(pa.chunked_array(c, pa.binary()) for c in columns)], [id_column, "token_ids", "decoded"][: 1 + len(columns)])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return encode_blocks(texts, encoder, finish, f"`{id_column}` long, token_ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, ranks: bytes, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for. Null ids decode to no bytes.

    An id that the rank file does not have is an error.
    """

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "token_ids"):
            token_ids = piece.column("token_ids")
            yield pa.RecordBatch.from_arrays([piece.column(id_column), token_ids, _look_up(token_ids, ranks)], [id_column, "token_ids", "decoded"])

    return encoded.select(id_column, "token_ids").mapInArrow(look_up, f"`{id_column}` long, token_ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document, how many ids it has and SHA-256 digests of the ids and of the text decoded from them."""
    return encode(docs, ranks, decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
