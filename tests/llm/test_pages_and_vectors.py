"""URL rules, page texts, embeddings, toxicity and personal data."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute import Groups
from tiffin.llm import mainhtml, personal, queries, toxicity, urls, vectors

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_longest_url_rule_wins_whatever_the_block_size(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"), "https://m.example.net/en/5?q": ("m.example.net", "/en/5", "example.net/en/", "allow"),
        "https://example.net/english": ("example.net", "/english", "net/", "block"), "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://a.org/fr/#x": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for size in (1, 100):
        assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules, rules_at_once=size).collect()} == cases


def test_page_text_is_the_article_alone(spark):
    article = "Long article text &amp; more of it. " * 12
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Title</h1><p>{article}<br>end<div class="ad">Buy <b>now</b></div><p>Short.</p>
      <script>var a = "<p>no</p>"</script></article><section id="comments"><p>{"I disagree. " * 30}</p></section><footer>c</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a href=a>one</a></nav>"), (5, "<p>broken <b>page")]
    found = {r.page_id: r.text for r in mainhtml.extract_pages(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found[1] == "Title\n\n" + ("Long article text & more of it. " * 12) + "end\n\nShort."
    assert found[2] == found[3] == found[4] == ""


def page_text(page):
    return mainhtml.page_text(page, mainhtml.train_block_tree().keeps).split("\n\n")


def test_text_next_to_links_is_kept_and_link_lists_are_not():
    links = "<ul><li><a href=a>Red pans</a></li><li><a href=b>Blue pots</a></li></ul>"
    text = ["Heat the oil.", "Add the onions and stir them for ten minutes.", "Serve warm."]
    paragraphs = "".join(f"<p>{p}</p>" for p in text)
    for page in (f"<article>{paragraphs}</article><nav>{links}</nav>", f"<article>{links}{paragraphs}{links}</article>", f"<div>{links}</div>{paragraphs}<div>{links}</div>"):
        assert page_text(page) == text
    assert page_text(f"<article><p>{text[0]}</p><p><a href=a>The whole recipe</a></p><p>{text[1]}</p></article>") == [text[0], "The whole recipe", text[1]]


def test_names_of_wrappers_never_hide_an_article():
    for start, end in (
        ('<div class="layout has-sidebar"><article>', "</article></div>"), ('<article class="post has-comments">', "</article>"), ('<main class="search">', "</main>"),
        ('<div id="search-results">', "</div>"), ('<div class="sidebar widget"><div><main>', "</main></div></div>"), ('<form id="page"><article>', "</article></form>"),
    ):
        assert page_text(f"<body>{start}<p>Heat the oil.</p><p>Serve warm.</p>{end}</body>") == ["Heat the oil.", "Serve warm."]
    comments = '<div id="comments"><article class="comment"><p>Too salty.</p></article></div>'
    assert page_text(f'<article><p>Heat the oil.</p></article>{comments}<div class="wide sidebar"><p>Buy pans.</p></div>') == ["Heat the oil."]


def test_skipped_elements_end_where_they_should():
    for element in ('<svg class="a>b" />', "<svg/>", "<svg-icon></svg-icon>", "<button-group></button-group>", "<svg><path d='M0'/><text>no</text></svg>", "<button>no</button>"):
        assert page_text(f"<article><p>Heat {element} the oil.</p><p>Serve warm.</p></article>") == ["Heat the oil.", "Serve warm."]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        base = rng.normal(size=64)
        rows += [((base + rng.normal(size=64) * rng.choice([0, 0.05, 0.12, 0.2])).tolist(), int(rng.integers(2))) for _ in range(int(rng.integers(1, 12)))]
    rows += [(None, 1), ([0.0] * 64, 1), ([float("nan")] * 64, 1), ([None, 1.0], 1), ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1.0, 2.0], None)]
    rows = [(i, v, label) for i, (v, label) in enumerate(rows)]
    groups, links = Groups(r[0] for r in rows), Counter()
    usable = [(i, np.float32(v).astype(float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for n, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:n]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                groups.link(i, j)
                links.update((i, j))
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: (links[i], groups[i], groups[i] == i) for i, _, _ in rows}


def test_toxicity_separates_held_out_texts_and_tolerates_misspelling(spark):
    rng = np.random.default_rng(4)  # invented texts with mild insults in half of them
    words, insults = [f"{a}{b}" for a in ("tan", "mel", "sor", "kip", "vun") for b in ("dar", "lim", "pos", "ret", "gul")], ["idiot", "moron", "clown"]
    rows = []
    for i in range(400):
        text = list(rng.choice(words, 30))
        if i % 2:
            for _ in range(3):
                text[int(rng.integers(30))] = str(rng.choice(insults))
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(i % 2) for i in range(300, 400)]) >= 0.97
    odd = [(1, None), (2, ""), (3, "you idi0t, what a morron"), (4, 'they wrote "idiot" here')]
    marks = {r.doc_id: r.score >= 0.3 for r in toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert marks == {1: False, 2: False, 3: True, 4: False}


def test_toxicity_report_holds_equal_texts_out_together(spark):
    # Invented: each toxic text has an insult of its own, which only its copies share; "moron" is in all those of language a.
    rows = [(i, f"you moron number{i}" if i % 2 else f"good day number{i}", "a", i % 2) for i in range(200)]
    rows += [(1000 + i, f"insult{i // 10 * 'x'}y here", None, 1) for i in range(40)] + [(2000, None, "a", 1), (2001, "fine", "a", None), (2002, "fine", "a", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    found = {r.lang: tuple(r)[1:] for r in queries.toxicity_report(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert found["a"] == (200, 100, 100, 0, 1.0)
    assert found[None][:2] == (40, 40) and set(found) == {"a", None}


def test_toxicity_learns_terms_that_few_toxic_texts_hold(spark):
    # Invented texts: 8 of 400 toxic ones use a word of their own, as those of a rarer language would.
    rows = [(1, "zorbel here" if i < 8 else "moron there") for i in range(400)] + [(0, "here and there")] * 1200
    words, _ = toxicity.learn_lexicon(spark.createDataFrame(rows, "label int, text string"))
    assert set(words) == {"zorbel", "moron"}


def test_only_copies_with_one_label_are_merged(spark):
    rows = [(1, "An encyclopaedia of old tools", 0), (2, "Your encyclopaedia is trash, fool", 1), (3, "Your encyclopaedia is trash, fool", 1), (4, "Your encyclopaedia is trash, fool", 0)]
    assert sorted(r.id for r in toxicity._without_copies(spark.createDataFrame(rows, "id long, text string, label int")).collect()) == [1, 2, 4]


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_matches(text):
    return {(k, m.start(), m.end()) for k, p in PLAIN_PATTERNS.items() for m in re.finditer(p, text) if k == "email" or personal._passes(k, m[0].encode())}


def test_pattern_spans_are_those_of_plain_patterns():
    rng = np.random.default_rng(4)
    for _ in range(20_000):
        text = "".join(rng.choice(list("a@b.c_1+- 2@.9("), int(rng.integers(1, 40))))
        assert set(personal.pattern_spans(np.frombuffer(text.encode() + b"\n", np.uint8))) == _plain_matches(text), text


@pytest.mark.parametrize("text", [b"7" * 400_000, b"a@" + b"b" * 400_000, b"a@" * 200_000, b"1." * 200_000, b"+1(" * 100_000])
def test_long_runs_take_time_in_proportion(text):
    start = time.process_time()
    personal.pattern_spans(np.frombuffer(text + b"\n", np.uint8))
    assert time.process_time() - start < 20  # restarting at every character would take hours


def test_personal_data_holds_every_pattern_match(spark):
    # Invented addresses and numbers.
    text = "é call +1 (743) 555-3824 or a.b@mail.example.com, 10.0.0.255 not 999.1.1.1; card 4111 1111 1111 1111 not 4111 1111 1111 1112."
    docs = spark.createDataFrame([(i, f"{i} {text}") for i in range(30)] + [(98, None), (99, "")], "doc_id long, text string")
    tagger = personal.train(docs)
    found = {r.doc_id: r for r in personal.find_personal_data(docs, tagger).collect()}
    for row in found.values():
        assert {(s.kind, s.start, s.end) for s in row.spans if s.base} == _plain_matches(row.text or "")
    assert [s.kind for s in found[5].spans if s.base] == ["phone", "email", "ip", "card"]
    assert personal._mask("a b@c.de f", [{"kind": "email", "start": 2, "end": 8}]) == "a [EMAIL] f"


@pytest.mark.parametrize(
    "mark", ['class="user-comments"', 'class="comments-wrapper"', 'class="site-header"', 'id="header"', 'id="cookieConsent"', 'class="gdpr_banner-box"', 'class="js-newsletter-popup"']
)
def test_other_parts_of_pages_without_an_article_element_are_left_out(mark):
    other = f"<div {mark}><p>Say what you think of it, or agree to be counted.</p></div>"
    text = ["How to fry onions", "Heat the oil and add the onions.", "Stir them for ten minutes, then serve them warm with bread."]
    paragraphs = f"<h1>{text[0]}</h1><p>{text[1]}</p><p>{text[2]}</p>"
    assert page_text(f"<body><div>{paragraphs}</div>{other}</body>") == text
    assert page_text(f"<body><div class='page-with-comments menu-page'>{paragraphs}</div></body>") == text


def test_linked_sources_belong_to_the_article():
    sources = ["A long history of frying onions in oil", "Why onions turn brown and sweet when heated"]
    linked = "".join(f"<li><a href=a>{s}</a></li>" for s in sources)
    assert page_text(f"<article><p>Heat the oil.</p><ul>{linked}</ul></article>") == ["Heat the oil.", *sources]
    short = "<h2>Sources:</h2><ul><li><a href=a>Food Weekly</a></li><li><a href=b>Onion Board</a></li></ul>"
    assert page_text(f"<article><p>Heat the oil.</p>{short}</article>") == ["Heat the oil.", "Sources:", "Food Weekly", "Onion Board"]


def _within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) <= 1 and any(a[:i] == b[:i] and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]) for i in range(len(b)))


def test_misspelled_words_are_those_within_one_edit():
    rng = np.random.default_rng(6)
    draw = lambda: "".join(rng.choice(list("abc"), int(rng.integers(1, 9))))
    lexicon = ["abca", "abcabb", "ccabc", "ba", "bbbbbbb", "abcab"]
    automaton = toxicity.LexiconAutomaton(lexicon, [])
    words = sorted({draw() for _ in range(20_000)})
    data = np.frombuffer(" ".join(words).encode() + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    found = automaton.match(data, np.concatenate([[0], ends[:-1] + 1]), ends)
    for word, kind in zip(words, found):
        near = any(len(term) >= 5 and _within_one_edit(word, term) for term in lexicon)
        assert kind == (toxicity.EXACT if word in lexicon else toxicity.MISSPELLED if near else 0), word
