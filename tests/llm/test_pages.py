"""Main text of pages that the tests lay out around known, made-up articles."""

from __future__ import annotations

import html
import random

import pytest

from ledgerlens.llm.page_text import extract_text, main_text

WORDS = "river stone & paper été window <b> market seven bridge of the and under light".split()
NOISE = ("<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News, and more news.</a></ul></nav>",
         "<div class='ad'>Buy two, get one. Only today, only here, while stocks last.</div>",
         "<div id='cookie-notice'><p>We use cookies, as everyone does. Please agree, or leave.</p></div>",
         "<aside><h3>Most read</h3><p>A long summary of another story, with commas, and stops.</p></aside>",
         "<form><label>Your name, please.</label><input><button>Send</button></form>",
         "<script>var a = '<p>Not text, at all.</p>';</script><style>p { margin: 0 }</style>",
         "<div class='linkbox'><p><a href='/x'>Another story, somewhere else.</a></p></div>")
AFTER = ("<section id='comments'><h2>Comments</h2><p>I read it all, twice, and I disagree. Strongly, and at length!</p></section>",
         "<footer>&copy; Example, all rights reserved.</footer>")
LAYOUTS = {
    "article": "<article><h1>{title}</h1><p>{body}</p></article>",
    "containers": "<div class='page with-sidebar'><div class='post'><h1>{title}</h1><div class='text'><p>{body}</p></div></div></div>",
    "header": "<main><article><header><h1>{title}</h1></header><section><p>{body}</p></section></article></main>",
    "unclosed": "<article><h1>{title}</h1><p><b>{body}",
}


def _article(rnd: random.Random) -> list[str]:
    sentence = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n)).capitalize() + "."
    return ["A short title"] + [", ".join(sentence(rnd.randint(5, 30)) for _ in range(3)) for _ in range(5)] + ["Yes.", "No"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_told_from_the_rest(layout):
    rnd = random.Random(layout)
    for _ in range(25):
        title, *body = _article(rnd)
        body_html = ("<p>" if layout == "unclosed" else "</p>\n <p>").join(html.escape(b).replace(" ", rnd.choice((" ", "\n\t", "<br>")), 1)
                                                                       for b in body)
        noise = rnd.sample(NOISE, 4)
        end = "" if layout == "unclosed" else "".join(AFTER) + "</body></html>"
        page = f"<!DOCTYPE html><html><head><title>x</title></head><body>{''.join(noise)}" + LAYOUTS[layout].format(
            title=title, body=body_html) + end
        assert main_text(page) == "\n".join([title, *body])


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == main_text("<!-- nothing") == ""
    assert main_text("only text &amp; no tags") == "only text & no tags"
    deep = "<div>" * 20_000 + "<p>One, two.</p>" + "</span></section>" * 20_000
    assert main_text(deep) == "One, two."
    assert main_text("<p>" + "a, " * 200_000) == ("a, " * 200_000).strip()


def test_page_table(spark):
    rows = [(1, "u", "<p>One, two.</p>", 5), (1, "u", "<p>One, two.</p>", 5), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    got = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert got == [(1, "u", "One, two.", 9)] * 2 + [(None, None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
