"""Score texts for toxicity with a learned lexicon that tolerates misspelling.

The lexicon holds whole words and word beginnings that labelled toxic texts
use and clean ones do not. Levenshtein automata of its words, run in step with
the lexicon's trie, become one table of states, so all words of many texts are
matched at once, one byte a step. Each match is then weighed by its
surroundings: other matches nearby, or quotation marks around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.flattext import LOWER, flat, mix, pieces
from tiffin.llm.minhash import shingles
from tiffin.operators.lineage import materialize

# Labelled rows of each class to learn from; they are chosen by a hash of the id.
SAMPLE_ROWS = 4_000
# How surely a term's shares of toxic and clean texts must differ, as a G statistic: chance alone exceeds it for one term in 10,000.
SURE = 15.1
STEM_LENGTHS = (4, 5, 6)
CONTEXT_WORDS = 20
EXACT, MISSPELLED, STEM = 1, 2, 3

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _fold(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1, as UTF-8."""
    data = LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1 if len(data) else np.zeros(0, int)
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    data[capital] += 0x20
    return data


class LexiconAutomaton:
    """All words within one edit of a lexicon word, and all words with a lexicon stem, as one state table.

    Words of five bytes or more may have one byte inserted, left out or
    changed. State 0 is a dead end, state 1 the start.
    """

    def __init__(self, words: Iterable[str], stems: Iterable[str]):
        self.trie: list[dict[int, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.loose: set[int] = set()  # nodes on the way to a word that may be misspelled
        self.loose_ends: set[int] = set()  # where such words end; a shorter word may end on the way
        for term, kind in [*((w, EXACT) for w in words), *((s, STEM) for s in stems)]:
            node, path = 0, [0]
            for byte in term.encode():
                node = self.trie[node].setdefault(byte, len(self.trie))
                if node == len(self.trie):
                    self.trie.append({})
                path.append(node)
            self.ends[node] = max(kind, self.ends.get(node, 0))
            if kind == EXACT and len(path) > 5:
                self.loose.update(path)
                self.loose_ends.add(node)
        alphabet = sorted({byte for node in self.trie for byte in node})
        self.classes = np.zeros(256, np.int64)
        self.classes[alphabet] = np.arange(1, len(alphabet) + 1)
        self._build([None, *alphabet])

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out a byte of the term."""
        more = {(child, 1) for node, edits in states if edits == 0 and node in self.loose for child in self.trie[node].values() if child in self.loose}
        return frozenset(states | more)

    def _build(self, alphabet: list[int | None]) -> None:
        start = self._closed({(0, 0)})
        numbers, order, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for states in order:
            row = []
            for byte in alphabet:
                after = set()
                for node, edits in states:
                    if self.ends.get(node) == STEM and edits == 0:
                        after.add((node, 0))
                    if byte in self.trie[node]:
                        after.add((self.trie[node][byte], edits))
                    if edits == 0 and node in self.loose:
                        after.add((node, 1))
                        after.update((child, 1) for child in self.trie[node].values() if child in self.loose)
                after = self._closed({s for s in after if s[1] == 0 or s[0] in self.loose})
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.steps = np.array(rows, np.int32)
        self.kinds = np.array([self._kind(states) for states in order], np.int8)

    def _kind(self, states: frozenset) -> int:
        exact = max((self.ends.get(node, 0) for node, edits in states if edits == 0), default=0)
        return exact or (MISSPELLED if any(node in self.loose_ends for node, _ in states) else 0)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The kind of match of each word ``data[start:end]``; 0 for none."""
        found = np.zeros(len(starts), np.int8)
        alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts
        while len(alive):
            state = self.steps[state, self.classes[data[at]]]
            at = at + 1
            over = at == ends[alive]
            found[alive[over]] = self.kinds[state[over]]
            keep = ~over & (state > 0)
            alive, state, at = alive[keep], state[keep], at[keep]
        return found


def _inside_quotes(data: np.ndarray, bounds: np.ndarray, spots: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether places lie between straight, curly or angle quotation marks of their text."""
    inside = np.zeros(len(spots), bool)
    straight = np.flatnonzero(data == 34)
    inside |= (np.searchsorted(straight, spots) - np.searchsorted(straight, bounds[texts])) % 2 == 1
    for opening, closing in ((b"\xe2\x80\x9c", b"\xe2\x80\x9d"), (b"\xc2\xab", b"\xc2\xbb")):
        depth = 0
        for mark, sign in ((opening, 1), (closing, -1)):
            places = np.flatnonzero(data == mark[-1])
            places = places[places >= len(mark) - 1]
            for back, byte in enumerate(reversed(mark)):
                places = places[data[places - back] == byte]
            depth = depth + sign * (np.searchsorted(places, spots) - np.searchsorted(places, bounds[texts]))
        inside |= depth > 0
    return inside


def text_features(texts: pa.Array, automaton: LexiconAutomaton) -> np.ndarray:
    """One row per text: matches by kind and standing, the densest context window, and their share of all words."""
    data, bounds = flat(texts, b"\n")
    data = _fold(data)
    inner = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inner, prepend=False))  # each text ends with a line break, so edges pair up
    starts, ends = edges[::2], edges[1::2]
    kinds = automaton.match(data, starts, ends)
    hits = np.flatnonzero(kinds)
    texts_of = np.searchsorted(bounds, starts[hits], side="right") - 1
    quoted = _inside_quotes(data, bounds, starts[hits], texts_of)
    # Other matches of the same text among the next words.
    near = np.searchsorted(hits, hits + CONTEXT_WORDS)
    near = np.minimum(near, np.searchsorted(texts_of, texts_of, side="right")) - np.arange(len(hits))
    size = len(bounds) - 1
    count = lambda chosen: np.bincount(texts_of[chosen], minlength=size)
    features = np.zeros((size, 6))
    for column, kind in enumerate((EXACT, MISSPELLED, STEM)):
        features[:, column] = np.log1p(count((kinds[hits] == kind) & ~quoted))
    features[:, 3] = np.log1p(count(quoted))
    np.maximum.at(features[:, 4], texts_of, np.log1p(near) * ~quoted)
    words = np.diff(np.searchsorted(starts, bounds))
    features[:, 5] = 10 * count(~quoted) / np.maximum(words, 10)
    return features


@dataclass
class ToxicityModel:
    words: list[str]
    stems: list[str]
    automaton: LexiconAutomaton
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * features.shape[1]])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights -= np.linalg.solve(curve, x.T @ (p - labels) + penalty @ weights)
    return weights


def _certainty(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """The G statistic of a term that so many of all toxic and of all clean texts hold."""
    both, every = toxic + clean, all_toxic + all_clean
    cells = [(toxic, both * all_toxic), (clean, both * all_clean), (all_toxic - toxic, (every - both) * all_toxic), (all_clean - clean, (every - both) * all_clean)]
    return 2 * reduce(add, [F.when(seen > 0, seen * F.log(seen * every / expected)).otherwise(0.0) for seen, expected in cells])


def learn_lexicon(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words and stems surely more frequent, and at least ten times so, among toxic texts (``label`` 1) than among clean ones.

    The sample's size bounds how many there can be: each takes several toxic texts to be sure of.
    """
    spoken = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) >= STEM_LENGTHS[0]))
    stems_of = lambda word: F.filter(F.array(*[F.substring(word, 1, n) for n in STEM_LENGTHS]), lambda s: F.length(s) >= STEM_LENGTHS[0])
    sample_words = sample.select("label", spoken.alias("words"))
    beginnings = F.array_distinct(F.flatten(F.transform("words", stems_of)))
    terms = sample_words.select("label", F.lit(False).alias("stem"), F.explode("words").alias("term")).union(
        sample_words.select("label", F.lit(True), F.explode(beginnings))
    )
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = terms.groupBy("stem", "term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    sure = _certainty(F.col("toxic"), F.col("clean"), toxic, clean) >= SURE
    telling = counted.where(sure & (F.col("toxic") * (clean + 1) >= 10 * (F.col("clean") + 0.5) * (toxic + 1)))
    rows = telling.orderBy(F.desc("toxic"), "term", "stem").collect()
    whole = {r["term"]: r["toxic"] for r in rows if not r["stem"]}
    stems: list[str] = []
    for row in sorted((r for r in rows if r["stem"]), key=lambda r: len(r["term"])):
        term = row["term"]
        one_word = max((n for word, n in whole.items() if word.startswith(term)), default=0) >= 0.8 * row["toxic"]
        if not one_word and not any(term.startswith(s) for s in stems):
            stems.append(term)
    words = [w for w in whole if not any(w.startswith(s) for s in stems)]
    return words, stems


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of each group of near copies with the same label, or their words would all look telling.

    Two texts count as copies if the three smallest hashes of their three-word runs agree, by any of three hash functions.
    """
    keys = ["key0", "key1", "key2"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values, bounds = shingles(piece.column("text"), 3)
            found = []
            for seed in range(len(keys)):
                hashes = mix(values + np.uint64(seed))
                found.append(pa.array([np.sort(hashes[a:b])[:3].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays([*piece.columns, *found], [*piece.schema.names, *keys])

    sample = sample.select("id", "text", "label")
    columns = [f"{c} {sample.schema[c].dataType.simpleString()}" for c in sample.columns]
    sample = sample.mapInArrow(run, ", ".join([*columns, *(f"{key} binary" for key in keys)]))
    for key in keys:
        sample = sample.groupBy("label", key).agg(F.min_by(F.struct("id", "text", *(k for k in keys if k != key)), "id").alias("row")).select("label", key, "row.*")
    return sample.select("id", "text", "label")


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``id_column`` and ``label_column``, 1 toxic, 0 clean; other values are ignored).

    At most ``sample_rows`` labelled ids of each kind are used, and their texts
    looked up in ``docs``. Without any labelled text all scores are 0.5.
    """
    known = labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == n).orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows) for n in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # The sample's size is fixed, so it can go to every task instead of the texts to it.
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), F.col("id") == F.col("labelled"))
    sample = materialize(_without_copies(sample), "toxicity-sample")
    words, stems = learn_lexicon(sample)
    automaton = LexiconAutomaton(words, stems)
    rows = sample.select("label", "text").mapInArrow(_featured(automaton), ", ".join(["label int", *[f"f{i} double" for i in range(6)]])).toPandas()
    return ToxicityModel(words, stems, automaton, _fit_logistic(rows.iloc[:, 1:].to_numpy(), rows["label"].to_numpy()) if len(rows) else np.zeros(7))


def _featured(automaton: LexiconAutomaton) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            columns = [pa.array(x) for x in text_features(piece.column("text"), automaton).T]
            yield pa.RecordBatch.from_arrays([piece.column("label"), *columns], ["label", *[f"f{i}" for i in range(6)]])

    return run


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Every row with ``score``, from 0 (clean) to 1 (toxic); null texts score like empty ones.

    ``columns`` are those to return besides, all by default. An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    columns = docs.columns if columns is None else columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            scores = model.scores(text_features(piece.column(text_column), model.automaton))
            yield pa.RecordBatch.from_arrays([*piece.select(columns).columns, pa.array(scores)], [*columns, "score"])

    return docs.mapInArrow(run, ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns), "score double"]))
