"""Quality rules: text statistics, and how far a text's histograms lie from its language's.

Two histograms describe a text: its characters by class, and its most common
function words. Both are compared with the sums over all documents of the same
language by Jensen-Shannon distance. Texts too short for a stable histogram
are not judged by it. Everything runs as DataFrame functions.

A null text counts as empty. Documents without a known language are compared
with each other, by characters only. Rows are never merged: equal rows get
equal verdicts, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table
from cohortlens.session import materialize

SPACE = r"[\x20\x09-\x0D]"

# Frequent function words of each language, as they stand in lower case.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "that", "is", "was", "for"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "que", "est"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}
# Classes of characters that are counted; all other characters are one more class.
CHARACTER_CLASSES = ["[A-Z]", "[0-9]", "[.,;:?'\"()-]", r"[!-/:-@\[-`{-~&&[^.,;:?'\"()-]]"]

MIN_WORDS = 10  # fewer words: rejected
MAX_REPEATED_PERCENT = 20  # words in repeated windows
WINDOW = 5
MIN_CHARS_JUDGED = 100  # shorter texts have no stable character histogram
MIN_WORDS_JUDGED = 100  # nor, below this, a stable word histogram
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.22


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("double"), lambda a, x: a + x)


def _histograms(text: Column, words: Column, lang: Column) -> tuple[Column, Column]:
    """Character-class counts, and common-word counts, each with the rest last.

    The lists are walked by higher-order functions: written out, the generated
    code would be too long for the JVM to compile.
    """
    classes = F.transform(F.array(*map(F.lit, CHARACTER_CLASSES)), lambda c: F.regexp_count(text, c))
    lists = F.create_map(*[F.lit(x) for k, v in COMMON_WORDS.items() for x in (k, v)])
    counts = F.transform(lists[lang], lambda w: F.size(words) - F.size(F.array_remove(words, w)))
    rest = lambda total, xs: F.concat(xs, F.array((total - _total(xs)).cast("int")))
    let = lambda value, f: F.get(F.transform(F.array(value), f), F.lit(0))
    return (let(classes, lambda xs: rest(F.length(F.array_join(words, "")), xs)),
            let(counts, lambda xs: rest(F.size(words), xs)))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Statistics and histograms of each text, next to the columns ``keep`` in column ``doc``."""
    d = docs.select(F.struct(*keep).alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce("lang", F.lit("")).alias("lang"))
    d = d.withColumn("words", _words(F.col("text")))
    chars, common = _histograms(F.col("text"), F.col("words"), F.col("lang"))
    word = lambda i, k: F.get(F.col("words"), i + k)
    n = F.size("words")
    d = d.withColumns({
        "chars": chars,
        "common": common,
        "windows": F.transform(
            F.slice("words", F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[word(i, k) for k in range(1, WINDOW)])),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    # Only texts with a repeated window sort their windows, to find the positions of equal ones.
    d = d.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda i, k: F.coalesce(F.get(F.col("sorted"), i + k)["h"] == F.get(F.col("sorted"), i)["h"], F.lit(False))
    d = d.withColumn("starts", F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: beside(i, -1) | beside(i, 1)), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda a, x: a + x)
    return d.select(
        "doc", "lang", "chars", "common",
        F.length("text").alias("n_chars"),
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def language_references(measured: DataFrame) -> DataFrame:
    """Both histograms summed over all documents of each language: one row per language."""
    sums = lambda name, n: F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(n)])
    return measured.groupBy(F.col("lang").alias("ref_lang")).agg(
        sums("chars", len(CHARACTER_CLASSES) + 1).alias("ref_chars"),
        sums("common", 1 + max(map(len, COMMON_WORDS.values()))).alias("ref_common"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of counts; NULL if either holds none."""
    shares = lambda x: F.transform(x, lambda v: v / F.nullif(_total(x), F.lit(0.0)))
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).when(a == 0, 0.0)
    divergence = F.zip_with(shares(p), shares(q), lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(_total(divergence), F.lit(0.0)))


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Every document: the columns ``keep`` as column ``doc``, statistics, distances, verdict ``kept``.

    The statistics of all texts are stored once, as the references need all of them first.
    """
    d = materialize(measure(docs, keep))
    # Stored as well, so that Spark sees how small they are and moves no text for this join.
    references = materialize(language_references(d))
    d = d.join(references, F.col("lang") == F.col("ref_lang"), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    within = lambda distance, most: F.coalesce(F.col(distance) <= most, F.lit(True))
    return d.withColumns({
        "character_distance": F.when(
            F.col("n_chars") >= MIN_CHARS_JUDGED, jensen_shannon(F.col("chars"), F.col("ref_chars"))),
        "word_distance": F.when(
            F.col("n_words") >= MIN_WORDS_JUDGED, jensen_shannon(F.col("common"), F.col("ref_common"))),
        "base_failed": failed,
    }).withColumn("kept", ~failed & within("character_distance", MAX_CHARACTER_DISTANCE)
                  & within("word_distance", MAX_WORD_DISTANCE))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document in ``folder``."""
    return judge(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, docs.columns).where("kept").select("doc.*")
