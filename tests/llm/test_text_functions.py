"""The Spark-free parts against brute force, the tokenizer libraries and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from orderlens.llm import bpe, html_text, metric_tree, near_duplicates, packing, unigram_counts, word_tokens

ALPHABETS = ["ab ", "aaaa ", "the in\n\t  's're0123", "éß漢字🙂   \x85\x1c", "ABCabc<|endoftext|>", "it's don't 12,34 --"]


def texts(count: int) -> list[str]:
    rng = random.Random(5)
    made = ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randrange(60))) for _ in range(count)]
    return ["", " ", "\n", "<|endoftext|>", "a" * 5000, "word " * 3000, *made]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_ids_and_round_trip():
    library, own = Tokenizer.from_file(path("byte_bpe_50k.json")), bpe.load(path("byte_bpe_50k.json"))
    for text in texts(2000):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_word_tokens_equal_the_library():
    library, own = Tokenizer.from_file(path("word_bpe_49k.json")), word_tokens.WordTokens(path("word_bpe_49k.json"), size=500)
    made = texts(2000)
    for text, ids in zip(made, own.encode(made), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_unigram_counts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    special = lambda i: model.is_control(i) or model.is_unknown(i)
    vocab = [(f"unused {i}", -1.0) if special(i) else (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    library, own = Tokenizer(models.Unigram(vocab, 0, True)), unigram_counts.load(path("piece_bpe_32k.model"))
    for text in texts(2000):
        assert own.count(text) == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


@pytest.mark.parametrize("count", [0, 1, 5, 300])
def test_packing_loses_no_id_and_pads_nothing(count):
    rng = random.Random(count)
    pieces = [(i, 0, rng.choice([1, 7, 60, 64, 65, 200])) for i in range(count)]
    full, rest = packing.pack(pieces, 64)
    tail = list(packing.powers_of_two(rest))
    assert all(sum(p[2] for p in s) == 64 for s in full)
    assert all((n := sum(p[2] for p in s)) & (n - 1) == 0 and n <= 64 for s in tail)
    packed = sorted((d, start + k) for s in full + tail for d, start, length in s for k in range(length))
    assert packed == [(d, k) for d, _, length in pieces for k in range(length)]


def test_tree_search_equals_sorting():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (700, 6))
    vectors[100:300] = vectors[0]  # many copies, so many ties
    tree = metric_tree.MetricTree(np.arange(700), vectors)
    for own in (0, 150, 650):
        scores = vectors @ vectors[own]
        expected = sorted(((int(s), i) for i, s in enumerate(scores) if i != own), key=lambda x: (-x[0], x[1]))[:10]
        assert tree.search(vectors[own], 10, own) == expected


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**63, 900, dtype=np.uint64))
    b = np.unique(np.concatenate([a[100:], rng.integers(0, 2**63, 100, dtype=np.uint64)]))  # similarity 0.8
    sketch = lambda s: near_duplicates.odd_sketch(near_duplicates.samples(s)).view(np.uint64)
    differ = int(np.bitwise_count(sketch(a) ^ sketch(b)).sum())
    assert abs(differ - near_duplicates.most_bits(0.8)) < 40


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><div id=content><h1>Big &amp; small</h1><p>First <b>bold</b>ly   said, and then a good deal more of the story.
<p>Short.</p><form><input><label>Mail</label></form><p>The last paragraph has enough words to count as text of its own.</p>
<section class="comments"><p>A reader wrote a long comment here that is no part of the article at all.</p></section></div>
<aside>More stories</aside><footer>&copy; us</footer></body>"""


def test_main_text():
    assert html_text.main_text(PAGE) == (
        "Big & small First boldly said, and then a good deal more of the story. Short. The last paragraph has enough words to count as text of its own."
    )
    assert [html_text.main_text(x) for x in ("", "<p>", "<script>x</script>", "<p>one")] == ["", "", "", "one"]


MENU = "<div><a href=1>Home</a> <a href=2>About</a></div>"
LONG = "A sentence of the block that makes up most of the article. " * 8


@pytest.mark.parametrize("block", [f"<ul><li>{LONG}</ul>", f"<pre><code>{LONG}</code></pre>", f"<table><tr><td>{LONG}</table>", f"<blockquote>{LONG}</blockquote>", f"<div><p>{LONG}</div>"])
@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_an_article_that_is_mostly_one_block_is_whole(block, around):
    page = f"<body>{MENU}<{around}><h1>Title</h1><p>Short start.</p>{block}<p>The end.</p></{around}>{MENU}</body>"
    assert html_text.main_text(page) == f"Title Short start. {LONG.strip()} The end."


@pytest.mark.parametrize("mark", ["class=content-sidebar-wrap", "class='page has-sidebar'", "id=no-comments", "class=sidebar", "role=search"])
def test_a_marked_container_keeps_the_article_inside(mark):
    page = f"<body>{MENU}<div {mark}><article><h1>Title</h1><p>{LONG}</p><aside><article>Another story</article></aside></article></div></body>"
    assert html_text.main_text(page) == f"Title {LONG.strip()}"


def test_comments_and_teasers_are_no_article():
    others = f"<div class=comments><article>{LONG * 3}</article></div><aside><article>A teaser</article></aside>"
    assert html_text.main_text(f"<body>{MENU}<div><h1>Title</h1><p>{LONG}</p></div>{others}</body>") == f"Title {LONG.strip()}"


COMMENT = "A reader has a great deal to say about this and says it at length. " * 40


@pytest.mark.parametrize(
    "body",
    [
        f"<div><h1>Title</h1><p class=ad>Buy<p>{LONG}</div>",
        f"<div><h1>Title</h1><ul><li class=share>Share<li>{LONG}</ul></div>",
        f"<div><h1>Title</h1><table><tr><td class=menu>Menu<td>{LONG}</table></div>",
        f"<div><h1>Title</h1><dl><dt class=promo>Offer<dd>{LONG}</dl></div>",
        f"<article><h1>Title</h1><p>{LONG}</article><div id=respond-wrap>{COMMENT}</div>",
        f"<article><h1>Title</h1><p>{LONG}</article><div class=anything>{COMMENT}</div><div class=bottom>{COMMENT}</div>",
        f"<main><article><h1>Title</h1><p>{LONG}</article><div>{COMMENT}</div></main>",
        f"<div><h1>Title</h1><p>{LONG}</div><div class=user-comments>{COMMENT}</div>",
        f"<div><h1>Title</h1><p>{LONG}</div><div class=footer-wrap>Words about the site and its owners.</div>",
        f"<div class=page-comments-open><h1>Title</h1><p>{LONG}</div>",
    ],
)
def test_omitted_end_tags_lose_nothing_and_other_text_stays_out(body):
    assert html_text.main_text(f"<body>{MENU}{body}") == f"Title {LONG.strip()}"


@pytest.mark.parametrize("mark", ["<![foo]>", "<![ x", "<![CDATA[ x", "<!", "<!--", "<!-- ad ", "<?", "<a b='", "&#99999999;", "<!DOCTYPE [ <!ENTITY x"])
def test_malformed_pages_raise_no_error(mark):
    assert "three" in html_text.main_text(f"<p>one {mark} <p>two</p><p>three</p>")
    assert html_text.main_text(f"<p>one{mark}").startswith("one")


def test_random_markup_raises_no_error():
    parts = "< <! [ ] -- > </p> <p> <li> <td> <table> </table> <b> </b> <article> </div> text &# x ; <script> <h1> ' \" = / <textarea> \0".split(" ")
    rng = random.Random(1)
    for _ in range(3000):
        html_text.main_text("".join(rng.choice(parts) for _ in range(rng.randrange(40))))


@pytest.mark.parametrize("part", ["<p>a", "<b>a", "<div class=comments>a", "<i>x</b>", "</p>a", "<td>a", "<article>a", "<!--", "<![", "<a b='", "</a "])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.process_time()
    html_text.main_text(part * 20_000)
    assert time.process_time() - start < 3
