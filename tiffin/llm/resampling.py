"""Draw the documents that look most like a target collection.

Runs of one to three words are counted in hashed buckets, over all documents
and over the target. A bucket's gain is its log ratio of the two, and a
document weighs the sum of its gains. Adding Gumbel noise to the weights turns
"the highest scores" into a draw without replacement by weight.

The last score that is drawn is found by distributed quickselect: a few random
pivots, exact counts of the rows before, at and after each, and again between
the two pivots around the place looked for. Only drawn rows are ever sorted.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.flattext import flat, pieces
from tiffin.operators.lineage import materialize
from tiffin.operators.ordered import row_numbers

BUCKETS = 10_000
LEAST_WORDS = 20
PIVOTS = 12
BLOCK_BYTES = 1 << 18
# Words are digits, letters and everything beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32 for byte in range(256))


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about ``BLOCK_BYTES`` of text at a time."""
    folded, start = text.translate(_WORD_BYTES), 0
    while start < len(folded):
        end = folded.find(b" ", start + BLOCK_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of every run of one to three words."""
    count, found, word_before, pair_before = 0, [np.zeros(0, np.int64)], [], []
    for words in filter(None, _word_blocks(text)):
        after = [b" " + word for word in words]
        # The checksum of a run goes on from that of the run without its last word.
        one = list(map(crc32, words))
        pairs_from = 1 - len(word_before)
        two = list(map(crc32, after[pairs_from:], word_before + one))
        three = list(map(crc32, after if pair_before else after[pairs_from + 1 :], pair_before + two))
        found.append(np.array(one + two + three, np.int64) % BUCKETS)
        count, word_before, pair_before = count + len(words), one[-1:], two[-1:]
    return count, np.concatenate(found)


def features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``id``, ``n_words`` and ``buckets``, a 16-bit integer for each run of words; hashed once and stored."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            texts = piece.column(text_column).cast(pa.large_binary())
            words, buckets = zip(*(feature_buckets(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts))
            yield pa.RecordBatch.from_arrays([piece.column(id_column), pa.array(words), pa.array([b.astype(np.uint16).tobytes() for b in buckets], pa.binary())], ["id", "n_words", "buckets"])

    kind = docs.schema[id_column].dataType.simpleString()
    return materialize(docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, n_words long, buckets binary"), "word-run-buckets")


def bucket_counts(found: DataFrame) -> np.ndarray:
    """How many runs of words fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches, "buckets"):
            total += np.bincount(flat(piece.column("buckets"))[0].view(np.uint16), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "times"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, times in found.select("buckets").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times")).collect():
        counts[bucket] = times
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source frequency for each bucket, each smoothed by one."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """Each document's ``id``, ``n_words``, ``n_features`` and ``weight``, the sum of its gains."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "buckets"):
            data, bounds = flat(piece.column("buckets"))
            upto = np.concatenate([[0], np.cumsum(gain[data.view(np.uint16)])])[bounds // 2]
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("n_words"), pa.array(np.diff(bounds) // 2), pa.array(np.diff(upto))], ["id", "n_words", "n_features", "weight"])

    return found.mapInArrow(run, f"id {found.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel(key: Column) -> Column:
    """Thousandths of standard Gumbel noise, always the same for the same key."""
    number = F.conv(F.substring(F.sha2(key.cast("string"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def _before(key: tuple, strictly: bool = True) -> Column:
    """Whether a row's ``score`` and ``id`` come before ``key``: higher scores first, then smaller ids."""
    score, row_id = key
    near = F.col("id") < F.lit(row_id) if strictly else F.col("id") <= F.lit(row_id)
    return (F.col("score") > F.lit(score)) | ((F.col("score") == F.lit(score)) & near)


def kth_key(rows: DataFrame, k: int) -> tuple:
    """The ``score`` and ``id`` at place ``k`` (from 1) of rows ordered by score descending, then id."""
    low = high = None  # the place looked for lies strictly between these keys
    skipped = 0
    for turn in range(10_000):
        between = F.lit(True) if low is None else ~_before(low, strictly=False)
        between &= F.lit(True) if high is None else _before(high)
        rest = rows.where(between)
        chance = F.xxhash64("id", "score", F.lit(turn))
        pivots = sorted({tuple(row) for row in rest.orderBy(chance).limit(PIVOTS).select("score", "id").collect()}, key=lambda key: (-key[0], key[1]))
        counts = [F.count_if(_before(pivot, strictly)) for pivot in pivots for strictly in (True, False)]
        places = deque(rest.agg(*counts).first())
        base = skipped
        for pivot in pivots:
            before, upto = base + places.popleft(), base + places.popleft()
            if before < k <= upto:
                return pivot
            if upto < k:
                low, skipped = pivot, upto
            else:
                high = pivot
                break
    raise RuntimeError("the rows changed while they were searched")


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw ``percent`` in a hundred of the documents with at least ``least_words`` words, by likeness to the texts of ``target``.

    Returns one row per document: its id, ``n_features``, ``weight``, ``score``
    and ``rank``, the place in the draw or null if it was not drawn. Null and
    empty texts have no features and weight 0. Documents without an id are
    never drawn. Repeated rows count each time and may each be drawn. With an
    empty ``target`` weights only follow how rare a document's words are. Long
    texts are read whole. Other columns are ignored.
    """
    found = features(docs, id_column, text_column)
    gain = gains(bucket_counts(found), bucket_counts(features(target.select(F.lit(0).alias("id"), text_column), "id", text_column)))
    noise = gumbel(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))))
    scored = materialize(weigh(found, gain).withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    wanted = percent * scored.where(able).count() // 100
    if wanted:
        drawn = able & _before(kth_key(scored.where(able).select("score", "id"), wanted), strictly=False)
        ranked = row_numbers(scored.where(drawn), [F.col("score").desc(), F.col("id").asc()], "rank")
        # Rows that repeat the last drawn key share it; only as many as wanted are drawn.
        ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))
        scored = ranked.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))), allowMissingColumns=True)
    else:
        scored = scored.withColumn("rank", F.lit(None).cast("long"))
    return scored.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
