"""Page text, WARC derivatives and chat windows: held-out pages and exact round trips."""

from __future__ import annotations

import gzip
import itertools
import math
import random
from hashlib import sha256

import pytest

from tunelens.llm.chat import escape, format_conversations, read_windows, unescape
from tunelens.llm.page_text import Page, _looks, extract_main_text, main_text, train
from tunelens.llm.warc import derive_records, digest, parse_response, visible_text, write_warc

from .support import keyed

# All pages, records and chat turns here are made up.
ARTICLE = ["Title of it", "First  para\n<b>bold</b> &amp; more&nbsp;text " + "word " * 30, "Second one " + "word " * 25, "Short."]
PLAIN = [" ".join(x.replace("<b>", "").replace("</b>", "").replace("&amp;", "&").replace("&nbsp;", " ").split()) for x in ARTICLE]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE)
PAGES = [
    f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    f"<div class='ad'>Buy now!</div><article>{BODY}<script>var a = '<p>no</p>';</script></article><footer>Imprint</footer></body></html>",
    f"<body><header><a>Logo</a></header><main>{BODY}</main><aside><p>Read this too, it is good</p></aside>"
    "<section id=comments><div class=comment><p>I like it a lot, thanks</p></div></section><footer><p>All rights</p></footer>",
    f"<body><div class='cookie-notice'><p>We use cookies on this site</p></div><div class=post-content>{BODY}</div>"
    "<form><p>Subscribe <input></p></form><div class='sidebar'><p>About the author of this page</p></div></body>",
]


def test_main_text_of_unseen_pages(spark):
    odd = [None, "", "<", "<p", "</div></div>", "<div>" * 3000 + "deep", "<!-- only -->", "\x00"]
    pages = spark.createDataFrame(list(enumerate(PAGES + odd)), "page_id long, html string")
    found = keyed(extract_main_text(pages.selectExpr("*", "1 as main", "2 as `a.b`")), "page_id")
    for i in range(len(PAGES)):
        assert found[i].text == "\n\n".join(PLAIN)
    assert found[len(PAGES)].text == found[len(PAGES) + 1].text == found[len(PAGES) + 6].text == ""
    assert extract_main_text(pages.where("page_id < 0")).count() == 0


REGIONS = {
    "aside": "<aside>{}</aside>",
    "footer": "<footer>{}</footer>",
    "form": "<form>{}</form>",
    "menu": "<nav>{}</nav>",
    "comments": "<section id='comments'><div class='comment-body'>{}</div></section>",
    "notice": "<div class='cookie-notice'>{}</div>",
    "advert": "<div id='adBanner'><div class='text'>{}</div></div>",
    "sidebar": "<div class='sidebar'>{}</div>",
}


@pytest.mark.parametrize("region", REGIONS)
def test_regions_are_left_out_whatever_their_length(region):
    model = train()
    article = "<h1>Title</h1><p>{}</p><ul><li><a>one link</a><li><a>another</a></ul><table><tr><td>cell<td><a>linked</a></table><p>{}</p>"
    article = article.format("short " * 12, "long " * 60)
    text = ["Title", " ".join(["short"] * 12), "one link", "another", "cell", "linked", " ".join(["long"] * 60)]
    for words in (10, 30, 60, 200):
        for times in (1, 3):
            paragraphs = f"<p>{'filler ' * words}</p>" * times
            other = REGIONS[region].format(paragraphs)
            for page in (
                f"<body>{other}<article>{article}</article></body>",
                f"<body><div class=post-content>{article}</div>{other}</body>",
                f"<body><main>{article}{other}</main></body>",
                f"<body><div class=with-sidebar><main>{article}</main>{other}</div></body>",
            ):
                assert main_text(page, model).split("\n\n") == text


def test_odds_equal_a_sum_over_all_labelings():
    model = train()
    page = Page("<div class=post><h1>a b</h1><p>c d e</p><aside><p>f g</p></aside></div><ul><li><a>x</a></ul>")
    n = len(page.elements)
    own = [sum(model.looks.get(look, 0.0) for look in _looks(e)) for e in page.elements]
    weight = [[0.0, 0.0] for _ in range(n)]
    for labels in itertools.product((0, 1), repeat=n):
        chance = 1.0
        for i, (label, element) in enumerate(zip(labels, page.elements, strict=True)):
            above = model.below_content if i and labels[element.parent] else model.below_other
            chance *= (above * math.exp(own[i])) if label else 1 - above
        for i, label in enumerate(labels):
            weight[i][label] += chance
    assert model.log_odds(page.elements) == pytest.approx([math.log(yes / no) for no, yes in weight])


def test_pages_without_the_closing_tag_of_their_head(spark):
    open_head = [PAGES[0].replace("</head>", ""), PAGES[0].replace("</head><body>", ""), PAGES[0].replace("</head>", "<noscript>")]
    pages = spark.createDataFrame(list(enumerate(open_head)), "page_id long, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == ["\n\n".join(PLAIN)] * 3


def response(number, body, content_type="text/html; charset=latin-1", more=""):
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{number}>", "WARC-Target-URI": f"http://x/{number}"}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{more}\r\n".encode()
    return headers, head + body


def test_warc_derivatives(spark, tmp_path):
    html = "<title>t</title><p>Caf\xe9 &lt;b&gt;</p><p>two</p>".encode("latin-1")
    packed = gzip.compress(html)
    chunked = b"%x\r\n%s\r\n0\r\n\r\n" % (len(html), html)
    rows = [
        response(1, html),
        response(2, packed, more="Content-Encoding: gzip\r\n"),
        response(3, chunked, more="Transfer-Encoding: chunked\r\n"),
        response(4, b"\x89PNG", "image/png"),
        ({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:5>"}, None),
        ({"WARC-Type": "request"}, b"GET /"),
        (None, b"x"),
    ]
    table = spark.createDataFrame(rows, "headers map<string,string>, content binary")
    derived = derive_records(table)
    by_source = {(r.refers_to, r.record_type): r for r in derived.collect()}
    assert len(by_source) == 9
    for i in (1, 2, 3):
        text = by_source[f"<urn:uuid:{i}>", "conversion"]
        assert text.content.split("\n") == ["Caf\xe9 <b>", "two"]
        assert text.headers["WARC-Refers-To"] == f"<urn:uuid:{i}>" and text.headers["WARC-Target-URI"] == f"http://x/{i}"
        assert text.headers["WARC-Block-Digest"] == digest(text.content.encode())
        assert int(text.headers["Content-Length"]) == len(text.content.encode())
        assert "http-Content-Type: text/html" in by_source[f"<urn:uuid:{i}>", "metadata"].content
    assert text.headers["WARC-Source-Payload-Digest"] == digest(chunked)
    assert ("<urn:uuid:4>", "conversion") not in by_source
    write_warc(derived, str(tmp_path / "warc"))
    written = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part-*"))
    at, n = 0, 0
    while at < len(written):  # records follow each other exactly as their lengths say
        head, _, _ = written[at:].partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        length = next(int(x.split(b": ")[1]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length"))
        assert written[at + len(head) + 4 + length :][:4] == b"\r\n\r\n"
        at, n = at + len(head) + length + 8, n + 1
    assert n == 9
    assert derive_records(table.where("headers is null")).count() == 0


def test_pages_with_an_open_head_and_bodies_of_several_members():
    page = "<html><head><title>t</title><meta name=a><body><p>one</p><p>two</p>"
    assert visible_text(page) == visible_text(page.replace("<body>", "")) == "one\ntwo"
    packed = gzip.compress(b"<p>one</p>") + gzip.compress(b"<p>two</p>")
    for behind in (b"", b"\0\0"):
        assert parse_response(response(1, packed + behind, more="Content-Encoding: gzip\r\n")[1])[2] == b"<p>one</p><p>two</p>"


PIECES = ["<|end|>", "<|start|>", "<\\|end|>", "</s>", "[INST]", "[/INST]", "<\\\\", "<|text|>", "a", "\n", "<", "\\", "|", "é", "\U0001f600", "<<SYS>>"]


def test_escaping_round_trip():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not any(x in escape(text) for x in ("<|", "</s>", "[INST]", "[/INST]"))


@pytest.mark.parametrize("budget, history", [(1, 0), (60, 20), (300, 100), (10**9, 10**9)])
def test_chat_windows_round_trip(spark, budget, history):
    rng = random.Random(6)
    rows, expected = [], {}
    for conv in range(60):
        turns = []
        for turn in range(rng.randint(1, 14)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant", "tool")[rng.randint(0, 2)]
            text = None if rng.random() < 0.05 else "".join(rng.choices(PIECES, k=rng.randint(0, 40)))
            turns.append((role, text or ""))
            rows.append((conv, turn, role, text))
        digested = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        expected[conv] = (len(turns), sha256(digested.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest())
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = format_conversations(table, budget, history)
    found = keyed(read_windows(windows), "conv_id")
    assert found == keyed(read_windows(windows, in_order=True), "conv_id")
    assert {k: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for k, r in found.items()} == expected
    for w in windows.collect():
        turns = w.text.count("<|start|>")
        assert w.n_tokens <= budget or turns == 1
        assert w.n_repeated < turns
    assert format_conversations(table.where("conv_id < 0")).count() == 0
