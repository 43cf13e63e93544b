"""Operators on documents against plain Python versions of them, and on odd rows."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import bpe, decontamination, line_dedup, quality, repeats, simhash, token_files, toxicity
from cohortlens.llm.components import components

VOCABULARY = "the of and to in it was for on are with as his they at be this from have or by one had not but what all were".split()


def prose(seed: int, n: int) -> list[str]:
    """Made-up text: common words mixed with rare ones."""
    r = random.Random(seed)
    return [r.choice(VOCABULARY) if r.random() < 0.4 else f"w{r.randrange(10**6)}" for _ in range(n)]


def test_every_filter_keeps_the_columns_and_survives_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "short x"), (4, "a passage that no document here holds")], "item_id long, text string")
    for keep in (quality.keep_good, line_dedup.remove_repeated_lines, simhash.keep_one_of_each,
                 lambda d: decontamination.drop_contaminated(d, items)):
        assert keep(odd_docs).schema.names == odd_docs.schema.names
        assert {r.lines for r in keep(odd_docs).collect()} <= {"own"}
        assert keep(no_docs).count() == 0


def test_quality_statistics(make_docs, odd_docs):
    texts = ["", None, "a b c d e a b c d e", "To " * 30, "one two\none two\n\n \nthree # $x", "\x0ba\x1fb c\n" * 3,
             " ".join(prose(1, 300)), " ".join(prose(2, 80) * 2)]
    docs = make_docs(list(enumerate(texts))).union(odd_docs.where("doc_id >= 6").selectExpr("doc_id + 100", "text", "lang", "source", "n_chars", "kept", "lines"))
    rows = {r.doc.doc_id: r for r in quality.judge(docs, ["doc_id", "text"]).collect()}
    assert len(rows) == docs.count()
    for r in rows.values():
        text = r.doc.text or ""
        words = [w.decode() for w in text.encode().split()]
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_unlike_texts_and_keeps_prose(make_docs):
    docs = [(i, " ".join(prose(i, 200))) for i in range(30)]
    docs.append((100, " ".join(f"{w}***" for w in prose(100, 200))))
    docs.append((101, " ".join(f"{w.upper()}!!" for w in prose(101, 200))))
    assert {r.doc_id for r in quality.keep_good(make_docs(docs)).collect()} == set(range(30))


def test_lines_one_word_apart_go_and_the_earliest_stays(make_docs):
    line = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    w = line.split()
    docs = make_docs([
        (1, f"{line}\nshort line"), (2, f"{line.upper()}\nshort line\nkept because it is the only line of this kind here"),
        (3, " ".join(w[:3] + ["x"] + w[4:])), (4, " ".join(w[:5] + w[6:])), (5, " ".join(w + ["more"])),
        (6, " ".join(w[:1] + ["p", "q"] + w[3:])), (7, " ".join(w[::-1]))])
    found = {r.doc_id: sorted(r.lines) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {2: [0, 1], 3: [0], 4: [0], 5: [0]}
    rest = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert set(rest) == {1, 2, 6, 7} and rest[2].startswith("kept")


def test_a_line_stays_if_no_line_like_it_does(make_docs):
    """Each of these made-up lines differs from the one before in one more word."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    docs = make_docs([(i, " ".join(["new"] * i + words[i:])) for i in range(9)])
    assert {r.doc_id for r in line_dedup.remove_repeated_lines(docs).collect()} == {0, 2, 4, 6, 8}


def test_copies_of_short_lines_go_with_their_documents(make_docs):
    docs = make_docs([(1, "All rights reserved.\n\none two"), (2, "all  rights reserved.\none two"), (3, "All rights\n\none two")])
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {
        1: "All rights reserved.\n\none two", 3: "All rights\n"}


def test_lines_match_a_plain_search(make_docs):
    r = random.Random(3)
    lines = [prose(i, r.randrange(7, 14)) for i in range(25)]
    texts = []
    for i in range(60):
        some = []
        for _ in range(3):
            w = list(r.choice(lines))
            for _ in range(r.randrange(3)):
                k = r.randrange(len(w))
                w[k : k + r.randrange(2)] = r.choice([[], ["new"], ["other"]])
            some.append(" ".join(w))
        texts.append("\n".join(some))
    expected, seen, kept = set(), [], []
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            words = line.split()
            if words in seen or any(min(len(words), len(s)) >= line_dedup.MIN_WORDS and distance(words, s) <= 1 for s in kept):
                expected.add((i, k))
            else:
                kept.append(words)
            if (i, k) not in expected or any(min(len(words), len(s)) >= line_dedup.MIN_WORDS and distance(words, s) <= 1 for s in kept):
                seen.append(words)
    found = {(r.doc_id, x) for r in line_dedup.repeated_lines(make_docs(list(enumerate(texts)))).collect() for x in r.lines}
    assert found == expected


def distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(make_docs, odd_docs):
    base = prose(5, 120)
    texts = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(60)]
    texts += [(i, " ".join(prose(i, 40))) for i in range(200, 260)]
    docs = make_docs(texts).union(odd_docs.where("doc_id IS NOT NULL"))
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fp % 2**64 for r in rows}
    assert prints == {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in rows} == group
    assert len(rows) == docs.count()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {400: 400, 500: 400}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_passages_are_found_through_edits(spark, make_docs, odd_docs):
    item = " ".join(prose(11, 45))
    edited = item[:50] + "#" + item[51:120] + item[122:]
    far = "".join(c if i % 8 else "#" for i, c in enumerate(item))
    docs = make_docs([(1, f"before {item.upper()} after"), (2, "x " * 5000 + edited.replace(" ", "\n ")), (3, far),
                      (4, item[: len(item) // 2]), (5, " ".join(prose(12, 400)))]).union(odd_docs.where("doc_id > 5").selectExpr("doc_id + 10", "text", "lang", "source", "n_chars", "kept", "lines"))
    items = spark.createDataFrame([(9, item), (10, " ".join(prose(13, 40)))], "item_id long, text string")
    hits = docs.select("doc_id", decontamination.matches(docs.text, items).alias("hits")).collect()
    assert {r.doc_id: [(h.item_id, h.distance) for h in r.hits] for r in hits if r.hits} == {1: [(9, 0)], 2: [(9, 3)]}


def test_matches_equal_a_search_for_every_item(spark, make_docs):
    r = random.Random(6)
    items = [(i, " ".join(prose(500 + i, n))) for i, n in enumerate([1, 2, 3, 4, 9, 15, 30])] + [(90, "two"), (91, "or (b)"), (92, " \n")]
    texts = []
    for k in range(60):
        words = list(r.choice(items[:7])[1])
        for _ in range(r.randrange(5)):
            words[r.randrange(len(words))] = r.choice(["", "#", "xy"])
        texts.append(" ".join(prose(700 + k, 10)) + r.choice([" ", "", "(", "\n"]) + "".join(words) + r.choice([" ", "", ")"]) + r.choice(["two", "twofold or (b).", "end"]))
    expected = set()
    for k, text in enumerate(map(decontamination.normalise, texts)):
        for i, item in items:
            item = decontamination.normalise(item)
            if len(item) >= decontamination.MIN_CHARS:
                found = decontamination.closest(item, text)[0] <= len(item) // decontamination.CHARS_PER_EDIT
            else:
                inside = lambda k: 0 < k < len(text) and text[k - 1 : k + 1].isalnum()
                found = bool(item) and any(text.startswith(item, a) and not inside(a) and not inside(a + len(item)) for a in range(len(text)))
            expected |= {(k, i)} if found else set()
    hits = make_docs(list(enumerate(texts))).select("doc_id", decontamination.matches(F.col("text"), spark.createDataFrame(items, "item_id long, text string")).alias("hits"))
    assert {(x.doc_id, h.item_id) for x in hits.collect() for h in x.hits} == expected


@pytest.mark.parametrize("seed", range(20))
def test_closest_part_has_the_least_distance(seed):
    r = random.Random(seed)
    item, text = ("".join(r.choices("abc", k=n)) for n in (r.randrange(1, 12), r.randrange(0, 25)))
    parts = [text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
    assert decontamination.closest(item, text)[0] == min(distance(item, p) for p in parts)


def test_shared_passages_match_a_plain_search(make_docs, odd_docs):
    shared = [prose(20 + i, n) for i, n in enumerate((50, 77, 140, 49))]
    texts = [prose(100 + i, 30 + i) + shared[i % 4] + prose(200 + i, 20) for i in range(16)] + [prose(300, 400)] * 2
    docs = make_docs([(i, " ".join(t)) for i, t in enumerate(texts)]).union(odd_docs.where("doc_id < 7").selectExpr("doc_id + 50", "text", "lang", "source", "n_chars", "kept", "lines"))
    found = {(r.doc_id, r.start, r.n_words, r.first_doc_id) for r in repeats.shared_passages(docs).collect()}
    expected = {(i, 30 + i, len(shared[i % 4]), i % 4) for i in range(16) if i % 4 != 3} | {(16, 0, 400, 16), (17, 0, 400, 16)}
    expected |= {(56, 0, 51, 56), (56, 2, 98, 56)}  # the same two words over and over
    assert found == expected
    assert repeats.shared_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_every_reported_word_lies_in_a_repeated_run(make_docs, seed):
    """Texts are cut from a few sources at random, so short matches with several others overlap."""
    r = random.Random(seed)
    sources = [prose(500 + 10 * seed + i, 300) for i in range(4)]
    texts = []
    for _ in range(60):
        cuts = [(r.choice(sources), r.randrange(240), r.choice([20, 30, 36, 45, 49, 50, 51, 60])) for _ in range(r.randrange(1, 6))]
        texts.append([w for source, at, n in cuts for w in source[at : at + n]])
    places = defaultdict(list)
    for i, words in enumerate(texts):
        for at in range(len(words) - 49):
            places[tuple(words[at : at + 50])].append((i, at))
    expected = {(i, at + k) for x in places.values() if len(x) > 1 for i, at in x for k in range(50)}
    found = repeats.shared_passages(make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {(x.doc_id, x.start + k) for x in found for k in range(x.n_words)} == expected


def test_passages_repeated_inside_one_document(make_docs):
    a, b = prose(31, 60), prose(32, 90)
    texts = [prose(400, 10) + a + prose(401, 30) + a + prose(402, 5), b + b, prose(403, 300), prose(404, 7) + prose(405, 49) * 2]
    found = {tuple(r) for r in repeats.shared_passages(make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    assert found == {(0, 10, 60, 0, 10), (0, 100, 60, 0, 10), (1, 0, 90, 1, 0), (1, 90, 90, 1, 0)}


def test_encoding_equals_the_tokenizer_at_any_cut():
    import os

    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.Codec(bpe.read_vocabulary(), leaf_chars=30)
    r = random.Random(1)
    parts = [" ", "  ", "\n", "a", "the", "'s", "'", "!!", "é", "日本", "1", "23", "😀", " x", "<|endoftext|>", "-" * 9, " " * 20, "aaaaaaa", "ing"]
    for _ in range(600):
        text = "".join(r.choices(r.sample(parts, r.choice([2, 4, len(parts)])), k=r.randrange(200)))
        ids = codec.encode(text)
        assert ids == plain.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids).decode() == text


def test_token_files_give_back_every_length(spark, odd_docs, tmp_path):
    vocabulary = bpe.read_vocabulary()
    codec = bpe.Codec(vocabulary)
    token_files.write_token_files(odd_docs, str(tmp_path / "tokens"), vocabulary)
    found = token_files.document_lengths(spark, str(tmp_path / "tokens"), codec.end_of_text, block_bytes=1000).collect()
    assert Counter(r.n_tokens for r in found) == Counter(len(codec.encode(r.text or "")) for r in odd_docs.collect())
    assert len({(r.path, r.position) for r in found}) == odd_docs.count()


def test_the_separator_in_a_text_ends_no_document(make_docs, tmp_path):
    """The texts are made up to hold the separator's name, also where one inside another is taken out."""
    vocabulary = bpe.read_vocabulary()
    codec = bpe.Codec(vocabulary)
    texts = ["a <|endoftext|> b", "<|endo<|endoftext|>ftext|>", "the last"]
    docs = make_docs(list(enumerate(texts))).coalesce(1)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), vocabulary)
    found = token_files.document_lengths(docs.sparkSession, str(tmp_path / "tokens"), codec.end_of_text).collect()
    assert [r.n_tokens for r in sorted(found, key=lambda r: r.position)] == [len(codec.plain.encode_ordinary(t)) for t in texts]


def test_tokens_of_odd_documents(odd_docs):
    codec = bpe.Codec(bpe.read_vocabulary())
    for r in bpe.with_tokens(odd_docs).collect():
        ids = codec.encode(r.text or "")
        assert r.n_tokens == len(ids) and hashlib.sha256(r.token_ids).digest() == hashlib.sha256(
            b"".join(i.to_bytes(4, "little") for i in ids)).digest()


def test_toxicity_learns_words_folds_disguises_and_spares_exceptions(spark, make_docs):
    """The abuse here is a made-up word."""
    docs = [(i, " ".join(prose(i, 60) + ["Grobnik"] * (i % 4 == 0) + prose(i + 500, 30))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(999, 1), (5, None)], "doc_id long, toxic int")
    weights, offset, rate = toxicity.learn(make_docs(docs), labels, ["grobnik festival"])
    lexicon = toxicity.Lexicon(weights, ["grobnik festival"], offset, rate)
    text = " ".join(prose(900, 80))
    assert lexicon.score(text + " grobnik") >= toxicity.THRESHOLD
    assert lexicon.score(text + " gr0bnіk!") >= toxicity.THRESHOLD
    for clean in (text, text + " Grobnik festival", "", None):
        assert lexicon.score(clean) < toxicity.THRESHOLD
    assert toxicity.learn(make_docs(docs), labels.limit(0))[0] == {}
    assert toxicity.Lexicon({}, []).score("any") == 0


def test_long_runs_of_exception_phrases_take_linear_time():
    lexicon = toxicity.Lexicon({" can ": 1.0}, ["trash can"])
    start = time.perf_counter()
    assert lexicon.density("trash can " * 100_000) == 0
    assert time.perf_counter() - start < 5
    assert lexicon.density("trash can can") > 0


def test_the_fingerprint_index_is_never_broadcast(spark):
    prints = spark.range(50).select("id", F.xxhash64("id").alias("fp"))
    plan = simhash.close_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_small_index_finds_all_close_fingerprints(spark):
    near = [0] + [1 << i for i in range(64)] + [1 << i | 1 << j for i in range(64) for j in range(i)][::7]
    prints = [(i, fp - 2**64 if fp >> 63 else fp) for i, fp in enumerate(near)]
    table = spark.createDataFrame(prints, "id long, fp long")
    for bits in (1, 2, 3):
        close = {(a, b) for a in range(len(near)) for b in range(a) if (near[a] ^ near[b]).bit_count() <= bits}
        assert {tuple(r) for r in simhash.close_pairs(table, bits).collect()} == close
    assert simhash.indexed(table).count() == 6 * len(near)


def test_fingerprints_are_not_sent_through_the_driver_to_name_their_groups(make_docs):
    found = simhash.near_duplicates(make_docs([(1, "one two three"), (2, "one two three"), (3, None)]))
    assert {tuple(r)[::2] for r in found.collect()} == {(1, 1), (2, 1), (3, 3)}
    joins = [x for x in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in x]
    assert "SortMergeJoin [fp" in joins[0]


def test_few_texts_are_read_at_once(spark, make_docs):
    simhash.fingerprints(make_docs([(1, "one two three")]))
    for setting in ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        assert spark.conf.get(setting) == "256"
