"""Slow, plain versions of the operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Groups:
    """Union of linked ids; the smallest id names a group."""

    def __init__(self, ids):
        self.up = {i: i for i in ids}

    def __getitem__(self, i):
        while self.up[i] != i:
            i = self.up[i]
        return i

    def link(self, a, b):
        a, b = sorted((self[a], self[b]))
        self.up[b] = a


def contamination(docs, items, window=10):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    passages = defaultdict(set)
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            passages[tuple(found[i : i + size])].add(str(item))
    result = {}
    for doc, text in docs:
        found, hit, shared = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(found) - size + 1):
                if items_here := passages.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    shared |= items_here
        result[doc] = (len(found), len(hit), sorted(shared))
    return result


def repeats(docs, length=50):
    texts = {i: (t or "").encode() for i, t in docs}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][at : at + length], i)
    result = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        spans = sum(1 for at, x in enumerate(gone) if x and (at == 0 or not gone[at - 1]))
        result[i] = (len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone) if not x))
    return result


def near_duplicates(docs, percent=80, width=5):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[at : at + width]) for at in range(max(len(words) - width, 0) + 1)} if words else set()
    groups, having = Groups(sets), defaultdict(list)
    for i in sorted(sets):
        common = Counter()
        for shingle in sets[i]:
            common.update(having[shingle])
            having[shingle].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                groups.link(i, j)
    return {i: (len(s), groups[i], groups[i] == i) for i, s in sets.items()}


def collocations(docs, least, top):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    result = []
    for lang, times in counts.items():
        n = sum(count for phrase, count in times.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= least}
        held = set()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                held |= {part for i in range(len(phrase) - size + 1) if a >= times[part := phrase[i : i + size]]}
        rows = []
        for phrase in set(frequent) - held:
            a = frequent[phrase]
            score, k = min((1000 * a * n // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        result += [(lang, rank, text.decode(), -a, l, r, n, -score) for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def resample(docs, target, percent, seed, least_words=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i : i + size]).encode()) % 10000 for size in (1, 2, 3) for i in range(len(words) - size + 1)]

    found = {doc: features(text) for doc, text in docs}
    source, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = source.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(10000)]
    result = {}
    for doc, (_, buckets) in found.items():
        weight, h = sum(gain[b] for b in buckets), int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        result[doc] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-result[doc][2], doc) for doc, (words, _) in found.items() if words >= least_words)
    ranks = {doc: rank for rank, (_, doc) in enumerate(able[: percent * len(able) // 100], 1)}
    return {doc: (*row, ranks.get(doc)) for doc, row in result.items()}
