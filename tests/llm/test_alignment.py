"""Token alignment against a plain version that compares all tokens of whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from cohortlens.llm import alignment, bpe

PARTS = [" ", "  ", "\n", "\n  ", "a", "the", " of", "'s", "!!", "é", "日本語", "1", "23", "😀", " x", "<|endoftext|>", "</s>", "<0x0A>",
         "\x1c", "　", "aaaaaaa", "ing", " Zungenbrecher", "\x00", "▁"]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(bpe.read_vocabulary(), alignment.read_pieces(), part_chars=50, links_kept=300)


def plain(aligner, text):
    """Sizes, groups as text, and all links, from the tokens' byte ranges in the whole text."""
    sides = []
    for ids, side in ((aligner.encode_a.encode(" " + text, marks=False), aligner.a), (aligner.encode_b.encode(text), aligner.b)):
        end, rows = 0, []
        for i in ids:
            rows.append((end, end + len(side.tokens[i]), i))
            end = rows[-1][1]
        if not text or b"".join(side.tokens[i] for i in ids) != (" " + text).encode():
            return 0, 0, 0, "", Counter()
        sides.append(rows)
    a, b = sides
    cuts = sorted({x[1] for x in a} & {x[1] for x in b})
    groups = ["|".join(",".join(str(i) for s, e, i in rows if start <= s and e <= stop) for rows in sides)
              for start, stop in zip([0, *cuts], cuts)]
    links = Counter((i, j) for s, e, i in a for t, f, j in b if s < f and t < e)
    return len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def made_up_texts(n: int) -> list[str | None]:
    r = random.Random(4)
    return [None, ""] + ["".join(r.choices(r.sample(PARTS, r.choice([3, 6, 12])), k=r.randrange(60))) for _ in range(n)]


def test_groups_and_links_equal_a_plain_comparison(aligner):
    texts = made_up_texts(500)
    size = len(aligner.b.tokens)
    for text, row in zip(texts, aligner.align(texts)):
        links = {(int(k) // size, int(k) % size): int(n) for k, n in zip(*row[4:])}
        assert (*row[:4], links) == plain(aligner, text or ""), repr(text)
    assert aligner.align([]) == []


def test_links_are_rated_over_all_documents(aligner, make_docs, odd_docs, no_docs):
    texts = [t for t in made_up_texts(40)] + ["the same text", "the same text"]
    docs = make_docs(list(enumerate(texts))).union(odd_docs.where("doc_id IS NULL OR doc_id < 7"))
    known = [plain(aligner, r.text or "") for r in docs.collect()]
    counts = Counter(x for row in known for x in row[4])
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = Counter((*row[:3], sum(row[4].values()), sum(n for x, n in row[4].items() if counts[x] == most[x[0]]),
                        sum(n * counts[x] for x, n in row[4].items()), row[3]) for row in known)
    made = alignment.align(docs, bpe.read_vocabulary(), alignment.read_pieces())
    for common in (5, 100_000):
        rows = alignment.rate_links(made, common).select("n_a", "n_b", "n_groups", *alignment.RATES, "groups_sha256").collect()
        assert Counter(tuple(r) for r in rows) == expected
    assert alignment.rate_links(alignment.align(no_docs, bpe.read_vocabulary(), alignment.read_pieces())).count() == 0
