"""Search, page extraction and the conversation trie against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from civicflow.llm import ranked_search
from civicflow.llm.conversation_trie import conversation_trie
from civicflow.llm.main_text import extract_main_text, main_text
from civicflow.llm.ranked_search import search, share_sums

LOWER = {c: c + 32 for c in range(65, 91)}


def ranked_by_hand(docs, items, k):
    found = [(i, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in found), sum(len(w) for _, w in found)
    held = Counter(t for _, w in found for t in set(w))
    for item, text in items:
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        scores = []
        for doc, words in found:
            spread = 50 + 50 * len(words) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * spread))
                for t in wanted
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("per_pass", [3, 2_000])
def test_search_equals_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
    monkeypatch.setattr(ranked_search, "BLOCK_SCORES", 300)
    rng = random.Random(3)
    words = ["The", "the", "ÉTÉ", "été", "x1", "42", "наука", "a", "b", "c", "d", "e_f", "g\x00h", "İ"]
    docs = [(None, "the a b"), (1, None), (2, ""), (3, "..."), (4, "été " * 900)]
    docs += [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 25)))) for i in range(5, 90)]
    docs += [(i, docs[7][1]) for i in range(100, 140)] + [docs[9]]
    items = [(1, "the a b c"), (2, "a b c d x1"), (3, None), (4, "!"), (None, "A B 42"), (5, "nowhere"), (1, "the a b c"), (6, "b a the")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS rank").repartition(5)
    found = search(frame, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(ranked_by_hand(docs, items, 10), key=repr)
    assert search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_shared_sums_need_fewer_additions():
    rng = random.Random(1)
    queries = [set(rng.sample(range(40), 15)) | set(range(6)) for _ in range(60)]
    sums = share_sums(queries, 40)
    scores = ranked_search.np.array([[rng.randrange(1000) for _ in range(3)] for _ in range(40)])
    assert sums.totals(scores).tolist() == [scores[sorted(q)].sum(axis=0).tolist() for q in queries]
    assert sum(map(len, sums.levels)) + sum(map(len, sums.parts)) < 0.7 * sum(map(len, queries))


def trie_by_hand(conversations):
    paths = {c: tuple(turns) for c, turns in conversations.items()}
    nodes = {path[:d] for path in paths.values() for d in range(len(path) + 1)}
    members = {n: sorted(c for c, p in paths.items() if p[: len(n)] == n) for n in nodes}
    leaves = {n for n in nodes if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in nodes)}
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        children = sum(len(m) == len(n) + 1 for m in below)
        yield members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children, len(leaves & set(below)), saved


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_equals_brute_force(spark, block_turns):
    rng = random.Random(8)
    # Made-up chats over few phrases, so that many begin alike.
    chats = {c: [(rng.choice(["user", ""]), rng.choice(["hé", "no"])) for _ in range(rng.randrange(0, 9))] for c in range(40)}
    chats |= {c: chats[7] for c in range(50, 60)} | {60: [("user", "long")] * 300, 61: [("user", "long")] * 299 + [("user", "")], 62: []}
    rows = [(c, d or None, r or None, t) for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's"), (70, 5, "user", None), (70, 5, "user", None)]
    chats[70] = [("user", ""), ("user", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS depth", "2 AS node")
    trie = conversation_trie(frame, spark.createDataFrame([(c,) for c in chats], "conv_id long"), block_turns=block_turns)
    found = trie.nodes.select("conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(trie_by_hand(chats), key=repr)
    at = {r.node: (r.conv, r.depth) for r in trie.nodes.collect()}
    assert {r.conv: at[r.node][1] for r in trie.ends.collect()} == {c: len(turns) for c, turns in chats.items()}


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(none).nodes.count() == 0
    assert [tuple(r)[3:] for r in conversation_trie(none, spark.range(3, 5).toDF("conv_id")).nodes.collect()] == [(3, None, 2, 0, 1, 0)]


TITLE, LONG, SHORT = "A title", "A paragraph that says &eacute;nough, with <b>bold</b> words\n and a <a href='/x'>link</a>.", "Short."
ARTICLE = "A title\nA paragraph that says énough, with bold words and a link.\nShort."
BODY = f"<h1>{TITLE}</h1><p>{LONG}</p><p>{SHORT}</p>"
MENU = "<ul><li><a href='/a'>News</a><li><a href='/b'>Sport</a><li><a href='/c'>All the latest stories from around here</a></ul>"
LAYOUTS = {
    "declared": "<nav>{menu}</nav><article>{body}</article><footer>&copy; us</footer>",
    "cut off": "<head><title>T</title></head><nav>{menu}</nav><main>{body}<di",
    "unmarked sides": "<div>{menu}</div><div>Sign up</div><div><div>{body}</div></div><div>All rights</div>",
    "named sides": "<div class='top-menu'>Hello, this is a rather long greeting to all our readers.</div><div class='with-sidebar'>{body}</div>"
    "<div id=comments><p>I liked reading this paragraph very much, thank you!</p></div>",
    "scripts and forms": "<script>if (a<b) x='<p>no</p>'</script><style>p{{}}</style><!-- <p>gone</p> --><main>{body}</main><form>Name <input></form>",
    "form around all": "<form><div>{menu}</div>{body}</form>",
    "advert inside": "<article><h1>A title</h1><div class=ad>Buy this now, it is cheap and good and yours!</div>{rest}</article>",
    "upper case": "<NAV>{menu}</NAV><ARTICLE CLASS=X>{body}</ARTICLE>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_layouts(layout):
    page = LAYOUTS[layout].format(menu=MENU, body=BODY, rest=BODY.partition("</h1>")[2])
    assert main_text(f"<!DOCTYPE html><html><body>{page}</body></html>" if layout != "cut off" else page) == ARTICLE


def test_main_text_of_odd_pages(spark):
    long = "word " * 300_000
    pages = [None, "", "plain  text", "<nav>menu</nav>", "<p>a &lt; b</p>", f"<p>{long}</p>", "<p>a &lt; b</p>", "<" * 5000, "<p class='x>never closed</p>"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").selectExpr("*", "'x' AS text")
    found = extract_main_text(frame).selectExpr("row.page_id", "text").orderBy("page_id").collect()
    assert [r.text for r in found] == ["", "", "plain text", "", "a < b", long.strip(), "a < b", "<" * 5000, "never closed"]
    assert extract_main_text(frame.limit(0)).count() == 0
