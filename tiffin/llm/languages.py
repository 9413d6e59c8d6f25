"""Language identification with n-gram filters that answer for all languages at once.

Every language has a Bloom filter of its typical letter sequences. The filters
are bit-sliced: they share their hash functions, and one table entry holds a
bit for each language. Two look-ups thus return all languages that contain a
sequence. A text's language is the one that contains most of its sequences,
after taking off those that its filter would accept by chance.

Letter sequences are three and four bytes of lower-case text, with a space at
both ends of a word, so any script works alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.flattext import flat, mix, pieces

UNDETERMINED = "und"
SAMPLE_TEXTS = 5_000
# A language contains a sequence that is at least this common there, against the language where it is most common.
TYPICAL_SHARE = 0.25
LEAST_SEEN = 2
SCANNED_BYTES = 1 << 20
# Entries of the filter for each sequence that some language contains; two hash functions then err on about 1 in 60.
ENTRIES_PER_GRAM = 14
# Letters keep their byte, and everything else in ASCII is a gap between words.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letter sequences of all texts as 32-bit codes, and the bounds of each text's own."""
    data, bounds = flat(pc.utf8_lower(texts), b"  ")
    letters, count = _LETTER[np.concatenate([[32], data, [32, 32]])], len(data)
    a, b, c, d = (letters[i : i + count] for i in range(4)) if count else [letters[:0]] * 4
    three = a | b << 8 | c << 16
    codes = np.stack([three, three | d << 24], axis=1)
    # A sequence starts in a word or at the gap before it, and goes on after its end at most by one gap.
    whole = np.stack([b != 32, (b != 32) & (c != 32)], axis=1)
    return codes[whole], np.concatenate([[0], np.cumsum(whole.sum(axis=1))])[bounds]


@dataclass(frozen=True)
class LanguageFilters:
    """``table[slot]`` has bit ``i % 8`` of byte ``i // 8`` set for each language ``i`` that contains a sequence of that slot."""

    languages: list[str]
    table: np.ndarray
    by_chance: np.ndarray  # for each language, the share of unknown sequences that its filter accepts

    @staticmethod
    def _slots(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(codes.astype(np.uint64) + np.uint64(1))
        return (spread & np.uint64(size - 1)).astype(np.int64), (spread >> np.uint64(32) & np.uint64(size - 1)).astype(np.int64)

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        """Filters in which language ``owners[i]`` contains the sequence ``codes[i]``."""
        size = 1 << max(10, int(ENTRIES_PER_GRAM * len(np.unique(codes))).bit_length())
        table = np.zeros((size, -(-len(languages) // 8)), np.uint8)
        for slots in cls._slots(codes, size):
            np.bitwise_or.at(table, (slots, owners >> 3), np.left_shift(1, owners & 7).astype(np.uint8))
        filled = np.array([(table[:, i >> 3] >> (i & 7) & 1).mean() for i in range(len(languages))])
        return cls(languages, table, filled**2)

    def contained(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each language and text, how many of the text's sequences the language contains, less those by chance."""
        first, second = self._slots(codes, len(self.table))
        masks = self.table[first] & self.table[second]
        total, counts = np.diff(bounds), np.zeros((len(self.languages), len(bounds) - 1))
        for i, chance in enumerate(self.by_chance):
            found = np.diff(np.concatenate([[0], np.cumsum(masks[:, i >> 3] >> (i & 7) & 1, dtype=np.int64)])[bounds])
            counts[i] = np.maximum(0, found - total * chance) / (1 - chance)
        return counts


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Learn filters from about ``sample_texts`` texts of each language, chosen by a hash of their id.

    Rows without text or language teach nothing. Languages are ordered from the most to the least frequent one.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text is not null and lang is not null")
    sizes = [tuple(row) for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    languages = [lang for lang, _ in sizes]
    shares = docs.sparkSession.createDataFrame([(lang, i, sample_texts / size) for i, (lang, size) in enumerate(sizes)], "lang string, number int, share double")
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", SCANNED_BYTES):
            codes, bounds = _grams(piece.column("text"))
            numbers = np.repeat(np.asarray(piece.column("number"), np.uint64), np.diff(bounds))
            found, times = np.unique(numbers << np.uint64(32) | codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(32)).astype(np.int32)), pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(times)], ["number", "code", "times"])

    seen = sample.select("number", "text").mapInArrow(count, "number int, code long, times long").groupBy("number", "code").agg(F.sum("times").alias("times"))
    rate = F.col("times") / F.sum("times").over(Window.partitionBy("number"))
    typical = seen.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("code")))
    chosen = typical.where((F.col("times") >= LEAST_SEEN) & (F.col("rate") >= TYPICAL_SHARE * F.col("most"))).select("number", "code").toArrow()
    return LanguageFilters.build(languages, np.asarray(chosen["code"], np.uint32), np.asarray(chosen["number"], np.int64))


def identify(docs: DataFrame, filters: LanguageFilters, text_column: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its language ``lang_pred`` and a ``score`` from 0 to 1.

    The score is the language's share of all contained sequences, counted once
    for each language. Ties, and texts of unknown sequences only, go to the
    language with most training texts. Texts that are null or have no letter
    get ``und`` and score 0, as does every text if there was nothing to learn
    from. Long texts are read whole. ``columns`` are those to return besides,
    all by default; existing columns ``lang_pred`` and ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns if columns is None else columns
    names = np.array([*filters.languages, UNDETERMINED], object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column, SCANNED_BYTES):
            texts = piece.column(text_column)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if filters.languages:
                counts = filters.contained(*_grams(texts))
                lettered = np.array(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
                best[lettered] = counts.argmax(axis=0)[lettered]
                score = np.where(lettered, counts.max(axis=0) / np.maximum(counts.sum(axis=0), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([*piece.select(columns).columns, pa.array(names[best], pa.string()), pa.array(score)], [*columns, "lang_pred", "score"])

    return docs.mapInArrow(run, ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns), "lang_pred string", "score double"]))
