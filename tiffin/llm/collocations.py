"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted by hash and spelled at the end. A first pass counts all of
them by short hashes, which clash now and then: that lets a phrase be counted
again in vain, and never loses one. A second pass counts those left by whole
64-bit hashes. So only frequent phrases are ever written out, and each by the
text that was chosen as its home instead of by every part of the input.

Hashes are dealt to shards, whose number follows the size of the texts, so that
a task adds up a bounded number of them. The frequent ones are looked up in a
bit table of bounded size, which may accept others; a join drops these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.flattext import LOWER, SpanHashes, flat, mix, pack, pieces, unpack
from tiffin.operators.lineage import materialize

LONGEST = 5
SHARDS = 8
# Text whose phrases are hashed at once, and for which there is one more shard.
HASHED_BYTES, SHARD_BYTES = 1 << 22, 1 << 23
# The bit table has at least 32 bits for each hash, within these bounds (the upper one is 32 MB), and sets some of them.
LEAST_BITS, MOST_BITS, PROBES = 1 << 16, 1 << 28, 4
# Texts are told apart by a number below this one, when one is chosen to spell a phrase.
HOMES = 1 << 12
TOP_PARTS = 64
NO_LANGUAGE = "und"
# Lower case, with a line feed for each mark that ends a piece and a space for a tab.
_FOLDED = np.array([10 if chr(byte) in ".,;:!?\n\v\f\r" else 32 if byte == 9 else byte for byte in LOWER.tolist()], np.uint8)


def _seed(lang: str) -> np.uint64:
    """Tells the same word of different languages apart."""
    return np.uint64(crc32(lang.encode()) << 16)


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on by one word."""
    return mix(phrases * np.uint64(0x9E3779B97F4A7C15) + words)


class _Phrases:
    """Every occurrence of one to five words in a row within a piece of the ``texts``."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, bounds = flat(texts, b"\n")
        self._data = _FOLDED[data]
        gap = np.concatenate([[True], (self._data == 32) | (self._data == 10), [True]])
        self._starts, self._ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        piece = np.cumsum(self._data == 10)[self._starts]
        text = np.searchsorted(bounds, self._starts, side="right") - 1
        named = languages.dictionary_encode()
        self.languages, self._language = named.dictionary.to_pylist(), np.asarray(named.indices)[text]
        spans = SpanHashes(self._data)
        words = mix(spans(self._starts, self._ends) + np.array([_seed(lang) for lang in self.languages], np.uint64)[self._language])
        phrases, hashes, first = words, [words], [np.arange(len(words))]
        for more in range(1, LONGEST):
            phrases = _longer(phrases[: len(words) - more], words[more:]) if len(words) > more else words[:0]
            first.append(np.flatnonzero(piece[more:] == piece[: len(phrases)]) if len(phrases) else first[0][:0])
            hashes.append(phrases[first[-1]])
        self.hashes, self._first, self._bounds = np.concatenate(hashes), np.concatenate(first), np.cumsum([len(x) for x in hashes])
        self._homes = (spans(bounds[:-1], bounds[1:]) % np.uint64(HOMES))[text]

    def homes(self) -> np.ndarray:
        """For each occurrence a number that follows from the whole text around it."""
        return self._homes[self._first]

    def totals(self) -> np.ndarray:
        """How many words each of the ``languages`` has."""
        return np.bincount(self._language, minlength=len(self.languages))

    def spell(self, chosen: np.ndarray) -> tuple[list[str], list[str], np.ndarray]:
        """Language, words joined by a space, and number of words of the ``chosen`` occurrences."""
        first, counts, data = self._first[chosen], np.searchsorted(self._bounds, chosen, side="right") + 1, self._data.tobytes()
        spelled = [b" ".join(data[a:b] for a, b in zip(self._starts[i : i + n], self._ends[i : i + n])).decode() for i, n in zip(first, counts)]
        return [self.languages[i] for i in self._language[first]], spelled, counts


class _HashFilter:
    """A table of bits that tells whether a number may be one of the column ``hash``; never misses one."""

    def __init__(self, found: DataFrame):
        wanted = 32 * found.count()
        self._mask = min(MOST_BITS, max(LEAST_BITS, 1 << max(wanted, 1).bit_length())) - 1
        start, step = F.col("hash").bitwiseAND(F.lit(self._mask)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(self._mask))
        places = found.select(F.explode(F.array(*[(start + step * i).bitwiseAND(F.lit(self._mask)) for i in range(PROBES)])).alias("place"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(31)).cast("int"))
        words = places.groupBy(F.shiftright("place", 5).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self._bits = np.zeros((self._mask + 1) // 32, np.uint32)
        self._bits[np.asarray(words["word"])] = np.asarray(words["bits"]).astype(np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` of those that may be among the found ones."""
        left = np.arange(len(hashes))
        for i in range(PROBES):
            start, step = hashes & np.uint64(self._mask), hashes >> np.uint64(32) & np.uint64(self._mask)
            place = (start + step * np.uint64(i) & np.uint64(self._mask)).astype(np.int64)
            kept = self._bits[place >> 5] >> (place & 31).astype(np.uint32) & 1 == 1
            left, hashes = left[kept], hashes[kept]
        return left


def _frequent(texts: DataFrame, least: int, shards: int, width: int, chosen: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Hashes that occur ``least`` times, by their shard and their last ``width`` bytes, with ``times`` and the ``home`` of one occurrence.

    Only hashes that ``chosen`` accepts are counted. Homes are only told then.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text", HASHED_BYTES):
            phrases = _Phrases(part.column("text"), part.column("lang"))
            if chosen:
                kept = chosen(_short(phrases.hashes, shards))
                found, at, times = np.unique(phrases.hashes[kept], return_index=True, return_counts=True)
                homes, shard = phrases.homes()[kept[at]], _short(found, shards) >> np.uint64(32)
                order = np.argsort(shard, kind="stable")
                found, times, homes, shard = found[order], times[order], homes[order], shard[order]
            else:
                found, times = np.unique(_short(phrases.hashes, shards), return_counts=True)
                homes, shard = found[:0], found >> np.uint64(32)
            cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
            last = found & np.uint64((1 << 8 * width) - 1)
            rows = [{"shard": i, "hashes": pack(last[a:b], width), "times": pack(times[a:b]), "homes": pack(homes[a:b], 2)} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int32()), ("hashes", pa.binary()), ("times", pa.binary()), ("homes", pa.binary())]))

    def add(key: tuple[pa.Scalar], dealt: pa.Table) -> pa.Table:
        hashes, times, homes = (np.concatenate([unpack(x, size) for x in dealt[c].to_pylist()]) for c, size in (("hashes", width), ("times", 4), ("homes", 2)))
        order = np.argsort(hashes)
        hashes, times = hashes[order], times[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        sums = np.add.reduceat(times, first, dtype=np.int64)
        first, sums = first[sums >= least], sums[sums >= least]
        found = hashes[first].astype(np.uint64)
        if not chosen:
            found |= np.uint64(key[0].as_py() << 32)
        return pa.table({"hash": found.view(np.int64), "times": sums, "home": (homes[order[first]] if chosen else np.zeros(len(first))).astype(np.int32)})

    return texts.mapInArrow(deal, "shard int, hashes binary, times binary, homes binary").groupBy("shard").applyInArrow(add, "hash long, times long, home int")


def _short(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash, followed by its last four bytes."""
    return (hashes >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def phrase_counts(docs: DataFrame, least: int, text_column: str = "text", language_column: str = "lang", shards: int = SHARDS) -> DataFrame:
    """Phrases of one to five words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase`` (its words joined by a space), ``words`` and
    ``times``. A row with an empty phrase for each language counts all its words.
    """
    texts = docs.select(F.coalesce(language_column, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text")).where("text is not null")
    shards += (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    likely = _HashFilter(materialize(_frequent(texts, least, shards, 4), "phrase-candidates"))
    counts = materialize(_frequent(texts, least, shards, 8, likely), "phrase-hashes")
    at_home = _HashFilter(counts.select(F.col("hash").bitwiseXOR(F.col("home")).alias("hash")))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text", HASHED_BYTES):
            phrases = _Phrases(part.column("text"), part.column("lang"))
            chosen = at_home(phrases.hashes ^ phrases.homes())
            found, at = np.unique(phrases.hashes[chosen], return_index=True)
            langs, spelled, words = phrases.spell(chosen[at])
            none = len(phrases.languages)
            columns = [[*found.view(np.int64), *[0] * none], langs + phrases.languages, spelled + [""] * none, [*words, *[0] * none], [*[0] * len(found), *phrases.totals()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64()))], ["hash", "lang", "phrase", "words", "n"])

    spelled = materialize(texts.mapInArrow(spell, "hash long, lang string, phrase string, words int, n long"), "phrases")
    phrases = spelled.where("words > 0").select("hash", "lang", "phrase", "words").distinct().join(counts, "hash")
    totals = spelled.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("times"))
    return phrases.select("lang", "phrase", "words", "times").unionByName(totals)


def _product(a: Column, b: Column) -> Column:
    """Exact product of two whole numbers, which may pass 64 bits."""
    return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")


def _cuts(counts: DataFrame) -> DataFrame:
    """Every way to cut a phrase of several words in two, with ``l`` and ``r``, how often the parts occur, and its score."""
    known, totals = counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("times").alias("n"))
    words, k = F.split("phrase", " "), F.col("k")
    cut = known.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumns({"first": F.array_join(F.slice(words, F.lit(1), k), " "), "rest": F.array_join(F.slice(words, k + 1, F.col("words") - k), " ")})
    part = lambda name, times: known.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    # Parts are at least as frequent as their phrase, so none is missing.
    both = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(totals), "lang")
    score = F.call_function("div", _product(F.col("times") * 1000, F.col("n")), _product(F.col("l"), F.col("r")))
    return both.select("lang", "phrase", "words", F.col("times").alias("a"), "k", "first", "rest", "l", "r", "n", score.alias("score"))


def collocations(docs: DataFrame, least: int, top: int, text_column: str = "text", language_column: str = "lang", shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two to five words occurs ``a`` times, at least ``least``. It is
    cut where its parts, occurring ``l`` and ``r`` times among ``n`` words,
    explain it best; the score is ``1000 * a * n / (l * r)``, rounded down. A
    phrase that only ever occurs inside one longer phrase is left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``;
    ties go to the more frequent phrase, then by its bytes.

    Null texts have no words; a null language is ``und``. Repeated rows count
    each time. Long texts are read whole. Other columns are ignored.
    """
    cuts = materialize(_cuts(materialize(phrase_counts(docs, least, text_column, language_column, shards), "phrase-counts")), "phrase-cuts")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))
    # If a longer phrase holds this one each time, so does one that is longer by a single word.
    longer = cuts.where("words > 2")
    held = longer.where("k = words - 1 and l = a").select("lang", F.col("first").alias("phrase"))
    held = held.unionByName(longer.where("k = 1 and r = a").select("lang", F.col("rest").alias("phrase")))
    free = best.join(held, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    # The best of each part first, so that no task ever sorts all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))
    leading = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
