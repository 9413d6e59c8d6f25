"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are a structured product code: every pair of one random
codeword for each half of the dimensions. A vector is list-decoded to all
directions that exceed its own threshold, which is set so that a fixed number
do. Vectors that share a direction meet in its bin and are verified by their
exact cosine. A pair that shares several counts in the first of them alone.

Equal vectors are merged first. Bins of many vectors are cut into tiles of
bounded size, and only counts and spanning links leave a tile, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.tiles import comparable, compare_tiles, smallest_reachable, tiled
from tiffin.operators.lineage import materialize

# 64 x 64 directions, 20 for each vector: two vectors of cosine 0.98 missed each other in none of 20,000 trials.
CODEWORDS = 64
LISTED = 20


@lru_cache(maxsize=4)
def _codes(size: int, codewords: int) -> np.ndarray:
    codes = np.random.default_rng(size).normal(size=(2, codewords, -(-size // 2)))
    return codes / np.linalg.norm(codes, axis=2, keepdims=True)


def filter_lists(vectors: np.ndarray, codewords: int = CODEWORDS, listed: int = LISTED) -> np.ndarray:
    """The numbers of the ``listed`` directions closest to each unit vector, in ascending order."""
    codes = _codes(vectors.shape[1], codewords)
    halves = np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2))).reshape(len(vectors), 2, -1)
    scores = np.einsum("nhd,hkd->nhk", halves, codes)
    # A direction can only be listed if both its codewords are among the best ``listed`` of their half.
    few = min(listed, codewords)
    best = np.argsort(-scores, axis=2, kind="stable")[:, :, :few]
    tops = np.take_along_axis(scores, best, 2)
    sums = (tops[:, 0, :, None] + tops[:, 1, None, :]).reshape(len(vectors), -1)
    numbers = (best[:, 0, :, None] * codewords + best[:, 1, None, :]).reshape(len(vectors), -1)
    chosen = np.argsort(-sums, axis=1, kind="stable")[:, :listed]
    return np.sort(np.take_along_axis(numbers, chosen, 1), axis=1).astype(np.int32)


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _list_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch.column("size"))
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            lists = filter_lists(_unit(rows.column("vector")))
            column = pa.ListArray.from_arrays(np.arange(0, lists.size + 1, lists.shape[1], dtype=np.int32), pa.array(lists.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, "filters"])


def _links_in_bin(rows: pa.Table, least: float) -> pa.RecordBatch | None:
    """Counts and spanning links of one tile of a bin; ``side`` 0 and 1 are compared with each other, 2 with all."""
    vectors = _unit(rows.column("vector").combine_chunks())
    close = (vectors @ vectors.T >= least) & comparable(np.asarray(rows.column("side")))
    some = np.flatnonzero(close.any(1))
    if not len(some):
        return None
    close = close[np.ix_(some, some)]
    lists = np.asarray(rows.column("filters").combine_chunks().flatten()).reshape(len(vectors), -1)[some]
    earlier = lists < rows.column("filter")[0].as_py()
    names = np.unique(lists[earlier])
    if len(names):
        member = np.zeros((len(some), len(names)), np.float32)
        member[np.nonzero(earlier)[0], np.searchsorted(names, lists[earlier])] = 1
        close &= member @ member.T == 0
    ids, copies = np.asarray(rows.column("id"))[some], np.asarray(rows.column("copies"))[some]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close @ copies), pa.array(smallest_reachable(ids, close))], ["id", "links", "towards"])


def near_duplicate_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.98) -> DataFrame:
    """Per row its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels are linked if their cosine is at least
    ``cosine``; ``n_links`` counts the others linked directly, and
    ``component_id`` is the smallest id that links reach. ``kept`` marks the
    vector that has it. Ids and labels are integers, one id per vector.

    Rows with a null label, and vectors that are null, empty or zero or hold
    null or non-finite numbers, are linked with nothing, as are vectors of
    different length.
    """
    every = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).cast("long").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    copies = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    listed = materialize(
        copies.select("id", "label", F.size("vector").cast("long").alias("size"), "vector", "copies").mapInArrow(
            _list_filters, "id long, label long, size long, vector array<double>, copies long, filters array<int>"
        ),
        "vector-filters",
    )
    binned = listed.select("id", "label", "size", F.explode("filters").alias("filter"))
    keys = ["label", "size", "filter"]
    full = tiled(binned, keys).join(listed.select("id", "vector", "copies", "filters"), "id")
    found = compare_tiles(full, keys, lambda rows: _links_in_bin(rows, cosine), "id long, links long, towards long")
    found = materialize(found, "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("towards").alias("b"))).withColumnRenamed("node", "id")
    linked = copies.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
    linked = linked.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return every.join(linked, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
