"""Main text of web pages, and conversations as training text."""

from __future__ import annotations

import time

import numpy as np
import pytest

from cohortlens.llm import chat, html_text


def page(i: int, body: str) -> str:
    """A made-up page with an article among other parts."""
    return (f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></li><li>News</li></ul></nav>"
            f"<div class='ad'>Buy number {i}</div><article><h1>Title {i}</h1>{body}</article><footer>&copy; site {i}</footer></body></html>")


def test_blocks_of_broken_markup():
    found = html_text.blocks("a<b>b</b>c<p>one &amp; <i>two</i><br>three<p class=\"x y-z\">four<!-- no --><script>var t='</p>';</script> < 5<div>end")
    assert [t for _, t in found] == ["abc", "one & two three", "four < 5", "end"]
    assert found[2][0] == ("p", "x", "y", "z")
    assert html_text.blocks(None) == html_text.blocks("<!-- open") == html_text.blocks("<script>x") == []


def test_icons_end_in_their_own_tag_or_with_an_end_tag():
    found = html_text.blocks("<p>one <svg class='i'/>two</p><p>three<SVG><path d='M0'/>no</SVG> four</p><svg /><p>five<script src='x'/>no</script></p>")
    assert [t for _, t in found] == ["one two", "three four", "five"]


def test_gradient_equals_a_small_change():
    random = np.random.default_rng(1)
    model = html_text.Labeller()
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    pages = [random.random((n, 2 * html_text.SLOTS)) for n in (3, 5)]
    labels = [np.array([0, 1, 1.0]), np.array([1, 0, 0, 1, 0.0])]

    def loss() -> float:
        chances = np.concatenate(model.predict(pages))
        truth = np.concatenate(labels)
        return -np.mean(truth * np.log(chances) + (1 - truth) * np.log(1 - chances))

    for name, gradient in model.gradient(pages, labels).items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        before = model.weights[name][at]
        high, low = (model.weights[name].__setitem__(at, before + d) or loss() for d in (1e-3, -1e-3))
        model.weights[name][at] = before
        assert abs((high - low) / 2e-3 - gradient[at]) < 1e-3 * max(1, abs(gradient[at]))


def test_articles_of_known_and_new_layouts(spark):
    text = "of the river and its banks where people came to trade and talk".split()
    body = lambda i: "".join(f"<p>{' '.join(text[(i + k) % 12:] + text[: (i + k) % 12])} {i}</p>" for k in range(4))
    model = html_text.train([page(i, body(i)) for i in range(80)])
    other = (f"<div id='header'>Site</div><div class='cookie-notice'><p>We use cookies</p></div><div class='post-content'><h1>Title</h1>{body(3)}</div>"
             "<div class='comments'><p>people came to trade</p></div><form><p>Sign up</p></form><div class='footer'>The end</div>")
    pages = spark.createDataFrame([(1, page(99, body(99))), (2, other), (3, None), (4, ""), (5, "<nav>Home</nav>")], "page_id long, html string")
    found = dict(pages.select("page_id", html_text.main_text(pages.html, model)).collect())
    lines = lambda i: " ".join(x.replace("<p>", "") for x in body(i).split("</p>") if x)
    assert found == {1: f"Title 99 {lines(99)}", 2: f"Title {lines(3)}", 3: "", 4: "", 5: ""}


def test_articles_are_learned_without_article_elements():
    text = "of the river and its banks where people came to trade and talk".split()
    body = lambda i: "".join(f"<p>{' '.join(text[(i + k) % 12:] + text[: (i + k) % 12])} {i}</p>" for k in range(4))
    for part in ("<div class='post-content'>", "<div>"):
        made = lambda i: page(i, body(i)).replace("<article>", part).replace("</article>", "</div>").replace("<body>", "<body class='single-post has-sidebar'>")
        model = html_text.train([made(i) for i in range(80)])
        cut = html_text.blocks(made(99))
        chances = model.predict([html_text.vectors(cut)])[0]
        assert [t for (_, t), x in zip(cut, chances) if x > 0.5] == ["Title 99", *(x.replace("<p>", "") for x in body(99).split("</p>") if x)]
    assert html_text.article_labels(html_text.blocks("<title>T</title><nav>Home</nav>")) == [0, 0]


def test_conversations_are_read_back_whole(spark):
    """The turns are made up; some hold the template's own marks."""
    talks = {1: [("system", "Be kind."), ("user", "a<|im_end|>\nb\\1"), ("assistant", "\\0<|<||\\\n"), ("user", "<"), ("assistant", "")],
             2: [("assistant", "first"), ("user", "wrong order")], 3: [("user", None), ("us\ner", "odd role")], 4: [(None, "no role")]}
    rows = [(c, k, r, t, "x") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, turns string")
    made = chat.format_conversations(table)
    for r in made.select("*", chat.read_back(made.formatted).alias("back"), chat.learned_text(made.segments).alias("learned")).collect():
        turns = [(a or "", b or "") for a, b in talks[r.conv_id]]
        assert [tuple(x) for x in r.back] == turns
        assert r.learned == "".join(t for role, t in turns if role == "assistant")
        assert r.in_order == (r.conv_id == 1)
    assert chat.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<a \'", "<!x ", "<script ", "</i ", "<a b=c<d ", "<a \"x <b \'y "])
def test_tags_that_never_close_take_linear_time(part):
    start = time.perf_counter()
    html_text.blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 5
