"""Tokens, pieces, pages and chats: exact round trips and plain versions."""

import os
import random
import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from assayflow.llm import chat, html_text, packing, pieces


def test_packed_pieces_hold_every_id_once(spark, documents, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    distinct = documents.dropDuplicates(["doc_id"])
    packed = packing.pack(distinct, path, 256).toPandas()
    assert packed["sequence_id"].is_unique and (packed["offset"] == 0).all()
    for doc_id, text in distinct.select("doc_id", "text").collect():
        rows = packed[packed["doc_id"] == doc_id].sort_values("start")
        want = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(rows["ids"].map(bytes)) == want.tobytes()
        assert rows["start"].tolist() == np.cumsum([0, *rows["length"]])[:-1].tolist()
        assert all(n & (n - 1) == 0 and n <= 256 for n in rows["length"])
        assert (rows["doc_tokens"] == len(want)).all()
    assert packing.pack(documents.limit(0), path).count() == 0


def test_word_cache_equals_the_tokenizer(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        cache = packing.WordCache(f.read())
    odd = ["", "  ", "Été İ ΑΣ x\x1cy é £5", "ﬁ ½ 3² it's 'S don't you", "<|endoftext|> </w>", "same same\nsame"]
    want = [np.array(e.ids, "<u4").tobytes() for e in cache.tokenizer.encode_batch(odd, add_special_tokens=False)]
    assert cache.by_words and cache.encode(odd) == want and cache.encode(odd) == want


def test_words_before_signs_are_encoded_once(tokenizers, monkeypatch):
    with open(f"{tokenizers}/word_bpe_49k.json") as f:
        cache = packing.WordCache(f.read())
    text = "Harbour, harbour. (harbour harbour?! don't don't, x2, 'harbour' harbour's"
    expected = cache._encode([text])[0].tobytes()
    encode, seen = cache._encode, []
    monkeypatch.setattr(cache, "_encode", lambda texts: seen.extend(texts) or encode(texts))
    assert cache.encode([text]) == [expected]
    assert " ".join(seen).split().count("harbour") == 1
    assert not {"harbour,", "harbour.", "harbour?!"} & set(" ".join(seen).split())


def test_control_strings_get_the_ids_of_an_untouched_tokenizer(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        cache = packing.WordCache(f.read())
    texts = ["a <|endoftext|> b", "a <|EndOfText|> b", "x<|startoftext|>y", "a b"]
    want = [np.array(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert cache.by_words and cache.encode(texts) == want and cache.encode(texts) == want


def _plain_viterbi(word: str, v: pieces.Vocabulary) -> float:
    """Best total score by trying every cut."""
    score = {p: v.scores[i] for i, p in enumerate(v.pieces) if p}
    best = [0.0]
    for i in range(1, len(word) + 1):
        single = score.get(word[i - 1], v.scores.min() - pieces.FALLBACK_PENALTY)
        best.append(max([best[i - 1] + single] + [best[j] + score[word[j:i]] for j in range(i) if word[j:i] in score]))
    return best[-1]


def test_pieces_have_the_best_score_and_decode(tokenizers):
    v = pieces.load_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    codec = pieces.Codec(v)
    texts = ["", " ", "  two  spaces ", "▁ a marker▁", "日本\n\t語 🎉é", "x" * 3000, "Hello world, this is unbelievable"]
    assert [codec.decode(ids) for ids in codec.encode(texts)] == texts
    chosen = random.Random(0)
    for _ in range(40):
        word = "▁" + "".join(chosen.choice("aeinorstzéß") for _ in range(12))
        ids = codec.encode([word[1:]])[0]
        assert np.isclose(sum(v.scores[i] if v.pieces[i] else 0 for i in ids), _plain_viterbi(word, v))


def test_encoding_a_table(spark, documents, tokenizers):
    v = pieces.load_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    encoded = pieces.encode(documents, v)
    assert encoded.where("not exact").count() == 0
    decoded = pieces.decode(encoded, v).select("text", "decoded").collect()
    assert len(decoded) == documents.count() and all((r["text"] or "") == r["decoded"] for r in decoded)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("<>|\\/[]sINSTYend "), max_size=40))
def test_escaped_text_has_no_control_string(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not re.search(r"<\||\|>|</?s>|\[/?INST\]|<<?/?SYS>>", chat.escape(text))


def test_events_fold_into_messages(spark):
    # Made-up conversation events for the test.
    log = spark.createDataFrame([
        (1, 0, 0, "message", "user", "hi"), (1, 1, 0, "message", "assistant", "He"), (1, 1, 2, "delta", None, "lo"),
        (1, 1, 1, "delta", None, "l"), (1, 2, 0, "message", "user", "typo"), (1, 2, 1, "edit", None, "fixed </s>"),
        (1, 3, 0, "message", "assistant", "bad"), (1, 3, 1, "regenerate", None, None), (1, 3, 2, "delta", None, "good"),
        (2, None, 0, "message", None, None), (2, 600, 0, "message", "assistant", "late"),
    ], "conv_id long, turn long, seq long, event string, role string, text string")
    rows = {(r["conv_id"], i): r for i, r in enumerate(chat.format_events(log).orderBy("conv_id", "part").collect())}
    first = rows[1, 0]
    assert chat.parse(first["formatted"]) == [("user", "hi"), ("assistant", "Hello"), ("user", "fixed </s>"), ("assistant", "good")]
    masked = [first["formatted"][s["start"]:s["start"] + s["length"]] for s in first["loss_spans"]]
    assert masked == ["Hello", "good"]
    assert [chat.parse(r["formatted"]) for (c, _), r in rows.items() if c == 2] == [[("assistant", "late")], [("", "")]]
    assert chat.format_events(log.limit(0)).count() == 0


# Made-up pages: one marks its article, one does not.
MARKED = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie notice">We use cookies, a long notice that nobody reads, on and on and on and on and on and on.</div>
<article><header><h1>Head &amp; line</h1></header><p>First   <b>bold</b><br>part<p>Tiny.<form>Name <input></form><p>Last &lt;one&gt;.
<section id="comments"><p>I am a reader and I disagree.</section></article><aside>More</aside><footer>&copy; me</footer>"""
PLAIN = "<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><a href=3>Three</a></div><div><a href=4>Four</a></div>" + \
    "<p>" + "A long enough paragraph of an article. " * 4 + "</p><p>Short.</p><p>" + "Another paragraph that says more. " * 4 + "</p>"


def test_main_text(spark):
    pages = spark.createDataFrame([(1, MARKED, "x"), (2, PLAIN, "x"), (3, None, "x"), (4, "", "x"), (5, "<p>only &eacute;", "x")], "page_id long, html string, text string")
    got = {r["page_id"]: r for r in html_text.main_text(pages).collect()}
    assert got[1]["text"] == "Head & line\n\nFirst bold part\n\nTiny.\n\nLast <one>."
    blocks = got[2]["text"].split("\n\n")
    assert len(blocks) == 3 and blocks[1] == "Short."
    assert (got[3]["text"], got[4]["text"], got[5]["text"]) == ("", "", "only é")
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_a_story_outside_teaser_articles_is_found():
    story = ["A paragraph of the story, long enough to be read. " * 8 + str(i) for i in range(4)]
    teasers = "".join(f"<article><h3><a href={i}>Other {i}</a></h3><p>Read on.</p></article>" for i in range(3))
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in story)}</div><div>{teasers}</div></body>"
    assert html_text.extract(page) == "\n\n".join(story)
    # Short text beside a marked article stays out.
    assert html_text.extract(f"<div>All prices include taxes.</div><article><p>{story[0]}</p></article>") == story[0]


def test_adverts_do_not_tear_an_article_apart():
    long = "A paragraph that is long enough to be the article. " * 4
    adverts = "".join(f"<aside>Buy {i}</aside>" for i in range(5))
    page = f"<article><h1>News</h1>{adverts}<p>{long}</p>{adverts}<p>The end.</p></article><footer>Imprint</footer>"
    assert html_text.extract(page) == f"News\n\n{long.strip()}\n\nThe end."


def test_a_form_around_the_page_is_no_furniture():
    long = "A paragraph that is long enough to be the article. " * 4
    assert html_text.extract(f"<form><p>{long}</p><input></form>") == long.strip()
    assert html_text.extract(f"<p>{long}</p><form>Your name <input></form>") == long.strip()


def test_broken_pages_take_linear_time():
    broken = ["<script ", "<a ", "<div>", "<div><i></b></p>", "<a title=\"", "<a '\">", "<!-", "<!x", "</", "<", "<a b='>\">", "<p class=class "]
    for piece in broken:
        n = 1_000_000 // len(piece)
        started = time.process_time()
        for page in (piece * n, piece * n + ">", piece * n + "'\">"):
            html_text.extract(page)
        assert time.process_time() - started < 30, piece


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<a href='>'>", "</a>", "<b>", "<!-- x -->", "<script>", "</script>", "text ", "&amp;", "<", ">", '"', "<br/>", "<nav>", "</nav>"]), max_size=25))
def test_tags_and_text_make_up_the_page(pieces_of_page):
    page, at = "".join(pieces_of_page), 0
    for start, stop, name, closing, attributes in html_text.tags(page):
        assert at <= start < stop <= len(page) and page[start] == "<"
        assert not name or page[start:stop].lower().startswith(("</" if closing else "<") + name)
        at = stop
