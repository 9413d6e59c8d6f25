"""Allow and block lists of hosts and paths, applied to URLs.

Rules form a trie: host labels from the last to the first, then path segments.
The longest rule that fits a URL decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rules sent to the tasks at once, so that a trie's size is bounded; longer lists go in several tries.
RULES_AT_ONCE = 200_000
_FOUND = "rule string, verdict string"


def url_host(url):
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url):
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules ``(host, path, verdict)`` for fast longest-match lookups.

    A rule fits its host and every subdomain if the path starts with the
    rule's path; an empty host fits every host. Of the rules that fit, the one with more host labels wins, then
    the longer path, then ``block``.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.split(".")) if host else ():
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})
            *segments, last = path.split("/")
            for segment in segments:
                node = node.setdefault("/" + segment, {})
            ends = node.setdefault("", {})  # the last segment of a rule may be cut short
            if ends.get(last) != (host + path, "block"):
                ends[last] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        node, found = self.root, None
        labels = iter(reversed(host.split(".")))
        while node is not None:
            if "/" in node:
                found = self._in_path(node["/"], path) or found
            node = node.get(next(labels, None))
        return found

    @staticmethod
    def _in_path(node: dict, path: str) -> tuple[str, str] | None:
        found = None
        for segment in path.split("/"):
            ends = node.get("")
            if ends:
                fits = max((end for end in ends if segment.startswith(end)), key=len, default=None)
                found = found if fits is None else ends[fits]
            node = node.get("/" + segment)
            if node is None:
                break
        return found


def _rule_blocks(rules: DataFrame, size: int) -> Iterator[list[tuple[str, str, str]]]:
    block = []
    for row in rules.select("host", "path", "verdict").toLocalIterator():
        block.append((row.host or "", row.path or "", row.verdict))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _longest(trie: Broadcast):
    def longest(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.find(h, p) or (None, None) for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    return F.pandas_udf(longest, _FOUND)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow", rules_at_once: int = RULES_AT_ONCE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict`` (``allow``
    or ``block``); nulls in the first two count as empty. Where no rule fits,
    ``rule`` is null and the verdict is ``default``. A null URL, or one
    without ``://``, has an empty host and path. Columns of ``pages`` with the
    same names as the new ones are replaced.
    """
    url = F.col(url_column)
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    best = F.lit(None).cast(f"struct<{_FOUND.replace(' ', ':').replace(',:', ', ')}>")
    for block in _rule_blocks(rules, rules_at_once):
        found = _longest(pages.sparkSession.sparkContext.broadcast(RuleTrie(block)))("host", "path")
        best = F.when(_outranks(found, best), found).otherwise(best)
    judged = judged.withColumn("_found", best)
    return judged.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit(default))}).drop("_found")


def _outranks(one, other):
    """Whether a found rule wins over one from another part of the list: more labels, then a longer path, then block."""

    def rank(found):
        host = F.substring_index(found["rule"], "/", 1)
        labels = F.when(host == "", 0).otherwise(F.size(F.split(host, r"\.")))
        return F.struct(labels, F.length(found["rule"]) - F.length(host), F.when(found["verdict"] == "block", 1).otherwise(0))

    return one["rule"].isNotNull() & (other["rule"].isNull() | (rank(one) > rank(other)))
