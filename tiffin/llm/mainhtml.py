"""The main text of web pages.

A page is cut into flat text blocks. A small decision tree keeps or drops each
by its word count and link density, those of the blocks around it, and what
its surrounding elements are called. The tree is trained on the labelled table
below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*/>"""
    r"|<(script|style|noscript|template|textarea|select|button|svg|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-z][a-z0-9-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|</?[a-z!?][^>]*(?:>|$)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and whole names in class, id or role, that mark what is not the article.
_ASIDE_TAGS = set("aside dialog footer form menu nav".split())
# These hold articles of their own.
_REPLY_NAMES = set(
    "comment comment-list comment-section comments comments-area comments-list comments-section disqus disqus-thread related related-articles "
    "related-content related-posts replies reply".split()
)
_ASIDE_NAMES = _REPLY_NAMES | set(
    "ad ad-banner ad-block ad-box ad-container ad-slot ad-unit ad-wrapper ads advert advertisement adverts banner banner-ad bottom-nav breadcrumb "
    "breadcrumb-nav breadcrumbs captcha comment-form comment-respond complementary consent consent-banner contentinfo cookie cookie-banner cookie-bar "
    "cookie-consent cookie-message cookie-notice cookie-popup cookies discussion footer footer-links footer-menu footer-nav gdpr google-ad left-sidebar "
    "login login-form main-menu main-nav main-navigation masthead menu mobile-menu mobile-nav modal nav nav-bar nav-links nav-menu navbar navigation "
    "newsletter newsletter-form newsletter-signup notice notices notification page-footer page-navigation pager pagination popup post-navigation "
    "primary-menu primary-nav promo promoted promotion respond right-sidebar search search-bar search-box search-form share share-buttons share-links "
    "sharing side-bar sidebar sidebar-left sidebar-right sidebar-widget signup signup-form site-footer site-nav site-navigation skip-link social "
    "social-icons social-links social-media social-share sponsor sponsored subscribe subscribe-form subscription toolbar top-bar top-menu top-nav topbar "
    "header site-header main-header page-header top-header global-header widget widget-area".split()
)
# Words that tell the same inside a longer name, and words that make a header part of the article.
_REPLY_WORDS = set("comment comments disqus replies reply".split())
_ASIDE_WORDS = _REPLY_WORDS | set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs consent cookie cookies footer gdpr header menu nav navbar navigation newsletter "
    "popup sidebar signup sponsored subscribe".split()
)
_ARTICLE_WORDS = set("article content entry post recipe section story title".split())
# Names that begin so describe what else is on the page, as in "has-sidebar".
_SAYING_WHETHER = set("has is no with without".split())
_CASE_CHANGE = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
# Headings of lists whose links belong to the article.
_SOURCE_HEADING = re.compile(
    r"(?:re)?sources?|references|further reading|bibliography|citations|(?:foot)?notes|works cited|quellen|literatur|fuentes|referencias|bibliograf[ií]a|r[ée]f[ée]rences|bibliographie"
)

# Labelled blocks. place: 2 inside an article or main element, 1 on a page without one, 0 outside of it; aside: 1 inside
# a menu, advert, form and the like; then words and share of words in links of the block, the one before and the one after.
# Menu entries are short; whole linked sentences and titles are part of what an article says.
# The last 112 rows are not taken from pages: they cover each combination of these marks, with sizes drawn at random and labels set by rule.
LABELLED_BLOCKS = """
place aside words links words_before links_before words_after links_after keep
2 0   8 0.0   0 0.0  40 0.0 1
2 0   1 0.0   6 0.0   1 0.0 1
2 0   2 0.0   0 0.0   0 0.0 1
2 0  60 0.1  45 0.0  80 0.0 1
2 0 300 0.0   9 0.0   0 0.0 1
2 0   5 1.0  50 0.0  60 0.0 1
2 0  12 0.5   7 0.0  30 0.1 1
2 1   1 1.0   1 1.0   1 1.0 0
2 1  14 0.0  70 0.0  70 0.0 0
2 1  80 0.0  60 0.0  10 0.0 0
2 1 250 0.1  90 0.0   0 0.0 0
2 1   6 0.0   0 0.0  90 0.0 0
1 1   1 1.0   1 1.0   1 1.0 0
1 1  90 0.0  60 0.0  70 0.0 0
1 1  20 0.0   1 1.0  80 0.0 0
1 1 180 0.0   0 0.0  90 0.0 0
1 0  80 0.0   6 0.0  90 0.0 1
1 0  45 0.1  80 0.0  60 0.0 1
1 0  25 0.2  60 0.1  50 0.0 1
1 0   9 0.0   2 1.0  70 0.0 1
1 0   6 0.0  80 0.0  90 0.0 1
1 0  12 0.0  90 0.0  18 0.0 1
1 0   3 0.0  40 0.0  35 0.0 1
1 0   2 0.0   0 0.0  30 0.0 1
1 0   7 1.0  60 0.0   7 1.0 0
1 0   3 1.0   3 1.0   3 1.0 0
1 0  30 0.9  20 0.8  25 0.9 0
1 0   2 0.9   0 0.0   2 1.0 0
1 0  60 0.7   5 1.0   4 1.0 0
1 0   4 0.6  90 0.0   3 1.0 0
0 0  12 0.0   1 1.0   9 0.0 0
0 0  70 0.0   2 1.0  80 0.0 0
0 0 120 0.0  90 0.0   0 0.0 0
0 0   3 1.0   3 1.0   3 1.0 0
0 1   9 0.1   0 0.0   1 1.0 0
0 1  90 0.0  70 0.0  10 0.0 0
2 0  70 0.0  80 0.0   2 1.0 1
2 0  30 0.1  60 0.1   5 1.0 1
2 0   4 0.0  70 0.0   1 1.0 1
2 0 200 0.0   3 1.0   3 1.0 1
2 0  15 0.3   1 1.0  12 0.9 1
2 0  50 0.0   6 1.0  70 0.0 1
2 0   3 0.0   2 1.0  90 0.0 1
2 0   2 1.0  70 0.0  25 0.0 1
2 0  14 0.9  30 0.1   8 0.0 1
2 0   3 1.0   5 0.0   0 0.0 1
2 0   1 1.0  80 0.0   1 1.0 0
2 0   2 1.0   2 1.0   1 1.0 0
2 0   9 0.9   8 1.0  70 0.9 1
2 0   1 1.0   2 1.0   0 0.0 0
2 0   4 1.0   3 1.0  90 0.0 0
1 0  75 0.0  60 0.0   1 1.0 1
1 0  35 0.1  90 0.0   6 1.0 1
1 0   5 0.0  50 0.0   2 1.0 1
1 0 150 0.0   1 1.0   1 1.0 1
1 0  20 0.3   2 1.0   8 0.9 1
1 0  60 0.0   3 1.0  45 0.0 1
1 0   8 0.0   1 1.0   4 1.0 1
1 0   6 1.0  50 0.0  60 0.0 1
1 0   2 1.0   9 0.0  12 0.1 1
1 0  25 0.8  40 0.0   7 0.0 1
1 0   1 1.0   2 1.0  60 0.0 0
1 0   2 1.0   1 1.0   0 0.0 0
1 0  12 1.0   6 0.9  95 0.0 0
1 0   6 0.8  70 0.0   5 1.0 0
0 0   5 1.0  40 0.0  60 0.0 0
0 0  15 0.9   8 0.0  20 0.0 0
0 1   4 1.0  30 0.0  80 0.0 0
1 1   7 1.0  20 0.0  75 0.0 0
2 1   3 1.0  60 0.0  55 0.0 0
0 0   2 0.0   9 0.0   2 0.0 0
0 0   4 0.2  20 0.0  90 1.0 0
0 0   4 0.0   2 1.0  20 0.0 0
0 0   1 0.2  20 1.0  60 1.0 0
0 0   1 1.0   9 0.0  90 0.0 0
0 0   2 0.8   9 0.0   2 1.0 0
0 0   1 0.8  90 1.0  60 0.0 0
0 0   1 1.0  90 1.0   4 1.0 0
0 0  14 0.0  60 0.0   4 0.0 0
0 0  14 0.2  60 0.0   4 1.0 0
0 0   9 0.0  90 1.0   4 0.0 0
0 0  14 0.1   2 1.0  20 1.0 0
0 0   6 0.8   4 0.0  90 0.0 0
0 0   6 1.0   2 0.0  90 1.0 0
0 0   5 1.0  60 1.0  90 0.0 0
0 0   5 1.0   9 1.0  60 1.0 0
0 1   4 0.2  60 0.0   2 0.0 0
0 1   4 0.0  90 0.0  20 1.0 0
0 1   4 0.0   9 1.0  60 0.0 0
0 1   3 0.0  20 1.0  90 1.0 0
0 1   1 0.9  60 0.0  20 0.0 0
0 1   3 1.0  90 0.0   2 1.0 0
0 1   4 0.8   9 1.0  90 0.0 0
0 1   4 0.9   4 1.0  60 1.0 0
0 1   7 0.0   4 0.0  60 0.0 0
0 1  30 0.0  20 0.0  60 1.0 0
0 1   9 0.1  20 1.0   9 0.0 0
0 1  80 0.0  20 1.0  90 1.0 0
0 1   6 0.9  60 0.0  60 0.0 0
0 1   5 1.0   2 0.0  20 1.0 0
0 1   5 0.9  60 1.0  20 0.0 0
0 1   5 1.0  20 1.0   9 1.0 0
1 0   1 0.1  20 0.0  60 0.0 1
1 0   1 0.0  90 0.0   4 1.0 1
1 0   2 0.0  60 1.0   9 0.0 1
1 0   1 0.0   2 1.0   2 1.0 1
1 0   4 0.8   9 0.0   4 0.0 1
1 0   3 0.8  60 0.0   4 1.0 0
1 0   3 1.0   2 0.0   4 1.0 0
1 0   2 1.0  60 0.0   4 1.0 0
1 0   3 1.0  20 1.0  90 0.0 0
1 0   3 1.0  20 1.0   2 0.0 0
1 0   1 1.0  20 1.0   9 0.0 0
1 0   4 0.9   9 1.0   2 1.0 0
1 0   9 0.0  60 0.0  20 0.0 1
1 0   5 0.0   2 0.0  20 1.0 1
1 0   7 0.0  90 1.0   4 0.0 1
1 0  14 0.2  60 1.0   4 1.0 1
1 0   6 1.0   4 0.0  60 0.0 1
1 0   6 0.8  20 0.0  90 1.0 0
1 0   6 1.0  90 0.0  90 1.0 0
1 0   5 0.8  90 0.0   9 1.0 0
1 0   5 0.9   2 1.0   9 0.0 0
1 0   5 0.8   9 1.0   9 0.0 0
1 0   6 0.9  20 1.0  60 0.0 0
1 0   5 0.9   2 1.0  60 1.0 0
1 1   1 0.0  60 0.0  20 0.0 0
1 1   2 0.0  20 0.0   4 1.0 0
1 1   3 0.0   4 1.0  60 0.0 0
1 1   4 0.0  20 1.0   2 1.0 0
1 1   4 1.0  60 0.0  20 0.0 0
1 1   1 1.0  60 0.0  20 1.0 0
1 1   3 0.8   4 1.0   4 0.0 0
1 1   3 0.9   9 1.0  20 1.0 0
1 1   7 0.1  90 0.0   2 0.0 0
1 1  14 0.1  90 0.0  60 1.0 0
1 1  14 0.0   2 1.0  90 0.0 0
1 1   5 0.0   4 1.0   4 1.0 0
1 1   5 0.9   9 0.0   9 0.0 0
1 1   6 1.0   9 0.0   9 1.0 0
1 1   5 0.8   9 1.0   4 0.0 0
1 1   6 1.0   4 1.0  60 1.0 0
2 0   1 0.1   2 0.0  20 0.0 1
2 0   1 0.2   4 0.0   4 1.0 1
2 0   3 0.0  60 1.0  60 0.0 1
2 0   4 0.0  60 1.0  60 1.0 1
2 0   2 0.8   9 0.0   9 0.0 1
2 0   3 0.8  20 0.0   9 1.0 0
2 0   1 0.8   9 0.0   2 1.0 0
2 0   1 0.8  20 0.0   2 1.0 0
2 0   1 0.9   4 1.0  60 0.0 0
2 0   4 0.9   2 1.0  20 0.0 0
2 0   2 0.9   4 1.0  90 0.0 0
2 0   1 1.0  20 1.0  60 1.0 0
2 0   9 0.1  90 0.0  20 0.0 1
2 0   9 0.0   4 0.0  90 1.0 1
2 0   9 0.0   2 1.0   2 0.0 1
2 0   9 0.1  20 1.0  20 1.0 1
2 0   5 1.0   2 0.0   2 0.0 1
2 0   5 1.0   2 0.0   9 1.0 1
2 0   5 1.0  90 0.0   9 1.0 1
2 0   5 0.9  60 0.0   4 1.0 1
2 0   5 0.9   4 1.0   9 0.0 1
2 0   5 1.0   2 1.0  20 0.0 1
2 0   5 1.0   4 1.0  20 0.0 1
2 0   5 0.8   9 1.0   4 1.0 1
2 1   3 0.1   4 0.0   9 0.0 0
2 1   1 0.0   4 0.0   4 1.0 0
2 1   1 0.0  20 1.0   2 0.0 0
2 1   3 0.0  90 1.0   2 1.0 0
2 1   1 0.8   9 0.0   9 0.0 0
2 1   4 1.0   4 0.0   2 1.0 0
2 1   3 0.8  60 1.0  90 0.0 0
2 1   2 0.9   4 1.0   4 1.0 0
2 1   9 0.1   2 0.0  90 0.0 0
2 1  30 0.1   4 0.0   4 1.0 0
2 1   7 0.0   9 1.0  60 0.0 0
2 1  80 0.0   4 1.0   9 1.0 0
2 1   5 0.9   2 0.0  90 0.0 0
2 1   6 0.9   9 0.0   2 1.0 0
2 1   6 1.0  20 1.0  60 0.0 0
2 1   5 1.0  60 1.0  20 1.0 0
"""


class DecisionTree:
    """A binary classification tree that splits where Gini impurity falls most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 8):
        self.label = bool(labels.mean() >= 0.5)
        self.column = None
        if depth == 0 or labels.min() == labels.max():
            return
        impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
        cuts = [(c, (a + b) / 2) for c in range(rows.shape[1]) for a, b in zip(np.unique(rows[:, c]), np.unique(rows[:, c])[1:])]
        costs = [impurity(labels[rows[:, c] <= at]) + impurity(labels[rows[:, c] > at]) for c, at in cuts]
        if costs and min(costs) < impurity(labels) - 1e-9:
            self.column, self.at = cuts[int(np.argmin(costs))]
            low = rows[:, self.column] <= self.at
            self.low, self.high = (DecisionTree(rows[side], labels[side], depth - 1) for side in (low, ~low))

    def keeps(self, row: tuple) -> bool:
        node = self
        while node.column is not None:
            node = node.low if row[node.column] <= node.at else node.high
        return node.label


def train_block_tree(table: str = LABELLED_BLOCKS) -> DecisionTree:
    rows = np.array([line.split() for line in table.strip().splitlines()[1:]], float)
    return DecisionTree(rows[:, :-1], rows[:, -1])


class _Aside:
    """An element that is not part of the article.

    A form, or one that only its name marks, no longer counts once an article
    starts inside. One that only a word of its name marks (``hint``) does not
    count either if it holds most of the page's text.
    """

    def __init__(self, by_guess: bool, replies: bool = False, hint: bool = False):
        self.by_guess, self.replies, self.hint, self.holds = by_guess, replies, hint, True


def _as_aside(tag: str, attributes: str, in_main: bool) -> _Aside | None:
    if tag in ("html", "body", "article", "main"):
        return None
    if tag in _ASIDE_TAGS or (tag == "header" and not in_main):
        return _Aside(tag == "form")
    if "=" not in attributes:
        return None
    given = " ".join("".join(found) for found in _NAMES.findall(attributes))
    names = _CASE_CHANGE.sub("-", given).lower().replace("_", "-").split()
    # A header inside an article holds its title.
    names = [name for name in names if not (in_main and "header" in name.split("-"))]
    if not _ASIDE_NAMES.isdisjoint(names):
        return _Aside(True, not _REPLY_NAMES.isdisjoint(names))
    for name in names:
        words = name.split("-")
        told = _ASIDE_WORDS.intersection(words)
        if told and words[0] not in _SAYING_WHETHER and not (told == {"header"} and _ARTICLE_WORDS.intersection(words)):
            return _Aside(True, not _REPLY_WORDS.isdisjoint(words), hint=True)
    return None


def _release_the_article(blocks: list[tuple[str, float, int, tuple[_Aside, ...]]]) -> None:
    """Let no word of a name hide most of the page's text; replies may outweigh an article, but not come before it."""
    before, held, total = 0.0, {}, 0.0
    for text, links, _, asides in blocks:
        if any(a.holds and not a.hint for a in asides):
            continue
        words = (1 - links) * len(text.split())
        for aside in asides:
            held.setdefault(aside, [before, 0.0])[1] += words
        before += words
        total += words
    for aside, (ahead, words) in held.items():
        if aside.hint and words > total / 2 and not (aside.replies and ahead > total / 100):
            aside.holds = False


def text_blocks(page: str) -> list[tuple[str, float, int, bool]]:
    """The page's blocks in order: text, share of words in links, whether inside an article (2) or not (0), whether inside an aside."""
    blocks: list[tuple[str, float, int, tuple[_Aside, ...]]] = []
    open_tags: list[tuple[str, bool, tuple[_Aside, ...]]] = []  # tag, inside the article, asides around
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0
    told = False  # whether the article has begun

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    def close_block() -> None:
        nonlocal linked, told
        text = " ".join("".join(parts).split())
        if text:
            _, main, asides = open_tags[-1] if open_tags else ("", False, ())
            blocks.append((text, min(1.0, linked / len(text.split())), 2 if main else 0, asides))
            told = told or (main and not any(a.holds for a in asides))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        take(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or (tag in _VOID and tag != "hr"):
            continue
        if tag in _BLOCKS:
            close_block()
            in_link = 0
        if token[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                if any(x[2] != open_tags[-1][2] for x in open_tags[depth - 1 : depth]):
                    close_block()
                del open_tags[depth:]
            in_link -= tag == "a" and in_link > 0
            continue
        if tag in _BLOCKS and open_tags:  # an open paragraph ends where the next block starts
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in _BLOCKS), None)
            if depth is not None and (open_tags[depth][0] == "p" or open_tags[depth][0] == tag == "li"):
                del open_tags[depth:]
        in_link += tag == "a"
        _, main, asides = open_tags[-1] if open_tags else ("", False, ())
        starts_main = tag in ("article", "main") or 'role="main"' in (token[4] or "")
        if starts_main and asides:
            for aside in asides:
                aside.holds &= not aside.by_guess or (aside.replies and told)
        aside = None if starts_main else _as_aside(tag, token[4] or "", main)
        if aside:
            close_block()
            asides = (*asides, aside)
        if tag != "hr":
            open_tags.append((tag, main or starts_main, asides))
    take(page[at:])
    close_block()
    _release_the_article(blocks)
    return [(text, links, place, any(a.holds for a in asides)) for text, links, place, asides in blocks]


def page_text(page: str | None, keeps: Callable[[tuple], bool]) -> str:
    """The kept blocks of one page, an empty line between them."""
    blocks = text_blocks(page or "")
    has_main = any(place == 2 and not aside for _, _, place, aside in blocks)
    sizes, cited = [(0, 0.0)], False
    for text, links, _, _ in blocks:
        cited = (cited and links > 0.5) or _SOURCE_HEADING.fullmatch(text.lower().rstrip(" :")) is not None
        sizes.append((len(text.split()), 0.0 if cited else links))
    sizes.append((0, 0.0))
    kept = []
    for i, (text, _, place, aside) in enumerate(blocks):
        if keeps((place if has_main else 1, aside, *sizes[i + 1], *sizes[i], *sizes[i + 2])):
            kept.append(text)
    return "\n\n".join(kept)


def main_text(page: Column) -> Column:
    """The main text of an HTML column; empty for null, empty pages and pages without any."""
    tree = train_block_tree()

    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(page, tree.keeps) for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(page)


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the HTML; an existing column ``text`` is replaced."""
    return pages.withColumn("text", main_text(F.col(html_column))).drop(*({html_column} - {"text"}))
