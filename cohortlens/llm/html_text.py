"""Main text of web pages: a recurrent network labels each block from the whole page.

A page is cut into its blocks of text, in order. Each block becomes a vector of
hashed parts of its tag path (tags, words of class and id) and hashed words. A
small bidirectional LSTM reads all blocks of a page and decides for each whether
it belongs to the article; those that do are joined.

The network is trained where it is used, on at most TRAINING_PAGES whole pages of moderate length. Blocks
inside an article element are its text, or else those in a part with another
name for it, or else all outside other named parts. As pages name their parts in
many ways, the same blocks are also set in layouts put together from common names. A null
or empty page, and one without an article, gives an empty text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches

# A tag that never closes ends where the next one starts, so no part of a page is read again and again.
ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    # Only an svg element may end in its own tag.
    rf"|<(?P<raw>script|style|noscript|template|textarea|(?P<svg>svg)|iframe)\b{ATTRIBUTES}>"
    r"(?:(?(svg)(?<=/>)|(?!))|.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{ATTRIBUTES})>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = {"p", "li", "td", "th", "tr", "option", "dt", "dd"}  # a new one ends the one before

ARTICLE = {"article", "main"}
# How pages name the parts that are not the article, and the article itself.
OTHER_PARTS = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs toc pagination",
    "header": "header masthead topbar banner branding logo sitename",
    "footer": "footer colophon copyright legal bottom",
    "sidebar": "aside sidebar widget related recommended popular trending rail archive tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay paywall disclaimer",
    "advert": "ad ads advert advertisement sponsor sponsored promo promoted banner",
    "form": "form newsletter subscribe signup login search contact",
    "comments": "comments comment replies reply discussion respond disqus reviews",
    "share": "share social follow author-box byline-links",
}
MAIN_PARTS = "article main content post entry story body text page article-body post-content entry-content story-body"
MAIN_NAMES = [{"post", "entry", "story"}, {"content", "text"}]  # on pages without an article element; the first tell more
OWN_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}

SLOTS = 256  # hashed path parts, and as many hashed words
HIDDEN = 12
TRAINING_PAGES, TRAINING_CHARS = 300, 50_000  # how many pages are trained on, and how long they may be
LEVELS = 50  # outermost and innermost elements that make up a path
STEPS = 260


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(tag path, text) of each block of a page, in order; white space is single and trimmed."""
    page, found, text, at = page or "", [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    is_open: Counter[str] = Counter()

    def flush() -> None:
        words = unescape("".join(text)).split()
        text.clear()
        if words:
            levels = stack if len(stack) <= 2 * LEVELS else stack[:LEVELS] + stack[-LEVELS:]
            found.append((tuple(x for _, parts in levels for x in parts), " ".join(words)))

    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in ("", "br") or tag in INLINE:
            if tag == "br" or m["raw"]:
                text.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if is_open[tag] and (m["end"] or tag in SELF_CLOSING):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    is_open.subtract(name for name, _ in stack[i:])
                    del stack[i:]
                    break
                if not m["end"] and stack[i][0] not in SELF_CLOSING:
                    break
        if not m["end"]:
            names = " ".join(map("".join, NAMES.findall(m["rest"]))) if m["rest"] else ""
            is_open[tag] += 1
            stack.append((tag, (tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))))
    text.append(page[at:])
    flush()
    return found


def vectors(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row for each block: hashed parts of its path, then hashed words, each scaled to length 1."""
    out = np.zeros((len(page), 2 * SLOTS), np.float32)
    for half, parts in enumerate(([p for p, _ in page], [t.lower().split() for _, t in page])):
        rows = np.repeat(np.arange(len(page)), [len(p) for p in parts])
        slots = np.fromiter((zlib.crc32(x.encode()) % SLOTS for p in parts for x in p), np.int64, len(rows))
        counts = np.bincount(rows * SLOTS + slots, minlength=len(page) * SLOTS).reshape(-1, SLOTS)
        out[:, half * SLOTS : (half + 1) * SLOTS] = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over the blocks of a page, with one output for each block."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        make = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {"out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.weights |= {f"in_{d}": make(2 * SLOTS, 4 * HIDDEN), f"rec_{d}": make(HIDDEN, 4 * HIDDEN),
                             f"bias_{d}": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def _run(self, d: str, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, page, unit) of one direction, and what its gradient needs."""
        steps, pages = mask.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, saved = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            z = inputs[t] + h @ self.weights[f"rec_{d}"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            saved.append((t, h, c, i, f, o, g, squashed, m))
            c, h = np.where(m, new, c), np.where(m, o * squashed, h)
            states[t] = h
        return states, saved

    def _forward(self, pages: list[np.ndarray]):
        """Pages side by side, shorter ones filled up: flat inputs, mask, states and outputs."""
        sizes = [len(p) for p in pages]
        mask = np.arange(max(sizes))[:, None] < np.array(sizes)
        flat = np.concatenate(pages)
        runs = {}
        for d in "fb":
            inputs = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            inputs.transpose(1, 0, 2)[mask.T] = flat @ self.weights[f"in_{d}"] + self.weights[f"bias_{d}"]
            runs[d] = self._run(d, inputs, mask)
        states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        return flat, mask, runs, states, _sigmoid(states @ self.weights["out"] + self.weights["bias"])

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of each block of each page to be main text."""
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        out = [np.zeros(0)] * len(pages)
        for k in range(0, len(order), 32):
            some = order[k : k + 32]
            chances = self._forward([pages[i] for i in some])[4]
            for column, i in enumerate(some):
                out[i] = chances[: len(pages[i]), column]
        return out

    def gradient(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all blocks, back through time."""
        flat, mask, runs, states, chances = self._forward(pages)
        truth = np.zeros(mask.shape, np.float32)
        truth.T[mask.T] = np.concatenate(labels)
        error = (chances - truth) * mask / mask.sum()
        grads = {"out": np.einsum("tp,tph->h", error, states), "bias": error.sum(keepdims=True)[0]}
        for k, d in enumerate("fb"):
            above = error[:, :, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            dz, rec = np.zeros((*mask.shape, 4 * HIDDEN), np.float32), np.zeros_like(self.weights[f"rec_{d}"])
            dh = dc = np.zeros((mask.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed, m in reversed(runs[d][1]):
                dh = dh + above[t]
                inner = dc + dh * o * (1 - squashed**2)
                z = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                                    dh * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1) * m
                dz[t], rec = z, rec + h.T @ z
                dh = np.where(m, z @ self.weights[f"rec_{d}"].T, dh)
                dc = np.where(m, inner * f, dc)
            used = dz.transpose(1, 0, 2)[mask.T]
            grads |= {f"in_{d}": flat.T @ used, f"rec_{d}": rec, f"bias_{d}": used.sum(axis=0)}
        return grads

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = STEPS, seed: int = 0) -> Labeller:
        """Adam on random batches of pages."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = random.choice(len(pages), min(24, len(pages)), replace=False)
            for k, g in self.gradient([pages[i] for i in some], [labels[i] for i in some]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = self.weights[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def is_article(path: tuple[str, ...]) -> bool:
    """Whether a block lies in an article element and in no other named part inside it."""
    inside = [i for i, x in enumerate(path) if x in ARTICLE]
    others = {w for names in OTHER_PARTS.values() for w in names.split()}
    return bool(inside) and not others & set(path[inside[0] :])


def article_labels(page: list[tuple[tuple[str, ...], str]]) -> list[int]:
    """1 for each block of a page that is part of its article, judged by the names of the parts around it.

    Classes that all blocks have, such as those of the body, tell nothing.
    """
    if any(ARTICLE & set(p) for p, _ in page):
        return [int(is_article(p)) for p, _ in page]
    # The head's tags may be left out around a title.
    paths = [{"head"} if "head" in p or "title" in (p[:1] + p[1:2] * (p[0] == "html") if p else ()) else set(p) for p, _ in page]
    whole = set.intersection(*[p for p in paths if "head" not in p] or [set()]) - set(OWN_TAGS.values())
    others = {"head"}.union(*(names.split() for names in OTHER_PARTS.values()))
    free = [not others & (p - whole) for p in paths]
    for names in MAIN_NAMES:
        found = [int(x and bool(names & (p - whole))) for x, p in zip(free, paths)]
        if any(found):
            return found
    return [int(x) for x in free]


def relaid(texts: list[str], others: list[str], random: np.random.Generator) -> tuple[list, list[int]]:
    """The texts of one article in a made-up layout with other parts around and inside; blocks and labels."""
    pick = lambda xs: xs[int(random.integers(len(xs)))]
    split = lambda name: tuple(re.findall("[a-z]+", name))
    outer = ("html", "body", *(() if random.random() < 0.5 else ("div", pick(["wrapper", "container", "page", "site"]))))
    name = pick(MAIN_PARTS.split())
    inside = outer + ((name,) if name in ARTICLE and random.random() < 0.5 else ("div", *split(name)))

    def part(kind: str, around: tuple[str, ...]) -> list[tuple[tuple[str, ...], str, int]]:
        own = (OWN_TAGS.get(kind, "div"),) if random.random() < 0.5 else ("div", *split(pick(OTHER_PARTS[kind].split())))
        leaf = {"menu": ("ul", "li"), "comments": pick([("p",), ("div", "comment", "p"), ("ul", "li", "p")])}.get(kind, pick([(), ("p",), ("div",), ("h3",)]))
        said = [pick(texts if kind == "comments" and random.random() < 0.5 else others) for _ in range(random.integers(1, 7))]
        return [(around + own + leaf, s, 0) for s in said]

    made = [(("html", "head", "title"), texts[0], 0)]
    kinds = list(OTHER_PARTS)
    for kind in ["header", "menu", "notice", "advert", "form", "sidebar"]:
        if random.random() < 0.4:
            made += part(kind, outer)
    for i, text in enumerate(texts):
        tag = "h1" if i == 0 else pick(["p", "p", "p", "p", "li", "h2", "blockquote"])
        made.append((inside + (("ul", tag) if tag == "li" else (tag,)), text, 1))
        if random.random() < 0.06:
            made += part(pick(kinds), inside)
    for kind in ["share", "comments", "sidebar", "form", "advert", "notice", "footer"]:
        if random.random() < 0.4:
            made += part(kind, pick([outer, inside]))
    return [(p, t) for p, t, _ in made], [x for _, _, x in made]


def train(pages: list[str]) -> Labeller:
    """A labeller for pages like these, and for their articles in other layouts."""
    random = np.random.default_rng(7)
    cut = [blocks(p) for p in pages]
    cut = [c for c in cut if c]
    data = [(c, article_labels(c)) for c in cut]
    others = [t for c, y in data for (_, t), x in zip(c, y) if not x] or ["menu"]
    for c, y in data[:]:
        if texts := [t for (_, t), x in zip(c, y) if x]:
            data += [relaid(texts, others, random) for _ in range(3)]
    model = Labeller()
    return model.fit([vectors(c) for c, _ in data], [np.array(y, np.float32) for _, y in data]) if data else model


def main_text(html: Column, model: Labeller) -> Column:
    """The article of each page as one line of text."""

    def in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            cut = [blocks(p.as_py()) for p in pages]
            chances = model.predict([vectors(c) for c in cut])
            yield pa.array([" ".join(t for (_, t), x in zip(c, p) if x > 0.5) for c, p in zip(cut, chances)], pa.string())

    return F.arrow_udf(in_task, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page in ``folder``."""
    use_small_batches(spark)
    pages = read_table(spark, folder, "pages")
    # The ids are chosen first, so that only the chosen pages travel.
    chosen = pages.where(F.length("html").between(1, TRAINING_CHARS)).select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = pages.join(F.broadcast(chosen), "page_id").select("page_id", "html").collect()
    model = train([html for _, html in sorted(sample)])
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
