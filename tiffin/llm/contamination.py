"""Find benchmark passages inside training documents by winnowing.

Of every stretch of words as long as a benchmark window, only the smallest
hash of its short word runs is kept as a fingerprint. Two equal stretches have
equal fingerprints, so a join on these few hashes finds every document that
shares one; the hits are then widened to whole windows and compared word for
word. All of it is Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lineage import materialize

WINDOW_WORDS = 10
RUN_WORDS = 5
# Everything but digits, letters and characters beyond ASCII.
WORD_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAPS), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _each_start(count: Column, body: Callable[[Column], Column], kind: str) -> Column:
    """``body(start)`` for starts 0 to ``count`` - 1, which may be none."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), body)).otherwise(F.array().cast(f"array<{kind}>"))


def _fingerprints(hashes: Column, length: int, run: int) -> Column:
    """For each stretch of ``length`` word hashes, the smallest hash of its runs of ``run`` words."""
    run = min(run, length)
    wide = length - run + 1
    runs = _each_start(F.size(hashes) - (run - 1), lambda i: F.xxhash64(F.lit(length), *[F.get(hashes, i + j) for j in range(run)]), "bigint")
    return _let(runs, lambda r: _each_start(F.size(r) - (wide - 1), lambda i: F.array_min(F.slice(r, i + 1, wide)), "bigint"))


def _word_hashes(text: Column) -> Column:
    # Not lower(): it folds a capital sigma by what follows the word, so equal words could differ.
    return F.transform(words(F.translate(text, _UPPER, _LOWER)), lambda word: F.xxhash64(word))


def _windows(found: Column, starts: Column, length: int) -> Column:
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(found, i + 1, length), " ").alias("window")))


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text", window: int = WINDOW_WORDS, run: int = RUN_WORDS
) -> DataFrame:
    """Per document, its words that lie in a passage shared with a benchmark item.

    Words are compared with A-Z in lower case. A passage is ``window``
    consecutive words of an item, or the whole item if it is shorter. Returns
    ``id_column``, ``n_words``, ``n_hit`` (words inside any shared passage)
    and ``items`` (the items sharing one, as sorted strings).

    Null and empty texts have no words and share nothing. Rows with the same
    id count as one document for ``n_hit`` and ``items``; each row is
    returned. Items without an id take part, but are not listed.
    """
    tests = items.select(F.col(item_column).cast("string").alias("item"), F.translate(text_column, _UPPER, _LOWER).alias("text"))
    tests = tests.withColumn("size", F.least(F.size(words(F.col("text"))), F.lit(window))).where("size > 0")
    lengths = sorted(row["size"] for row in tests.select("size").distinct().collect())  # ``window`` values at most
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not lengths:
        none = F.array().cast("array<string>")
        return texts.select(F.col("id").alias(id_column), F.size(words(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("items"))

    def every(length_part: Callable[[int], Column]) -> Column:
        return F.concat(*[length_part(n) for n in lengths])

    passages = materialize(
        tests.select("item", "size", words(F.col("text")).alias("words"), _word_hashes(F.col("text")).alias("hashes")).select(
            "item",
            F.explode(
                every(
                    lambda n: F.when(
                        F.col("size") == n,
                        F.arrays_zip(
                            _windows(F.col("words"), _each_start(F.size("words") - (n - 1), lambda i: i, "int"), n).alias("at"),
                            _fingerprints(F.col("hashes"), n, run).alias("print"),
                        ),
                    ).otherwise(F.array())
                )
            ).alias("found"),
        ).select("item", "found.at.length", "found.at.window", "found.print"),
        "benchmark-passages",
    )
    prints = passages.select("print").distinct()
    marked = texts.select("id", F.explode(_let(_word_hashes(F.col("text")), lambda h: F.array_distinct(every(lambda n: _fingerprints(h, n, run))))).alias("print"))
    suspects = marked.join(prints, "print").groupBy("id").agg(F.collect_set("print").alias("prints"))

    def suspected(n: int) -> Column:
        shared = _fingerprints(F.col("hashes"), n, run)
        starts = _let(shared, lambda s: F.filter(_each_start(F.size(s), lambda i: i, "int"), lambda i: F.array_contains("prints", F.get(s, i))))
        return _windows(F.col("words"), starts, n)

    again = texts.join(suspects.withColumnRenamed("id", "suspect"), F.col("id").eqNullSafe(F.col("suspect")))
    wide = again.select("id", "prints", words(F.translate("text", _UPPER, _LOWER)).alias("words"), _word_hashes(F.col("text")).alias("hashes"))
    shared = wide.select("id", F.explode(every(suspected)).alias("at")).select("id", "at.*").join(passages.drop("print"), ["length", "window"])
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))))
    hits = shared.groupBy(F.col("id").alias("hit")).agg(F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    counted = texts.select("id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, F.col("id").eqNullSafe(F.col("hit")), "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
