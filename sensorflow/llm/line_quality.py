"""Line-first text cleaning: drop failing lines, then reject texts that lose too much.

Everything here is a column expression over one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import SPACES, WORD, documents, words

SYMBOLS = "[#*$%&|<>]"
#: Lines of page furniture, by what they say.
BOILERPLATE = (
    r"(?i)\b(cookie policy|uses? cookies|privacy policy|terms of (use|service)|all rights reserved"
    r"|enable javascript|lorem ipsum|subscribe to our newsletter)\b"
)
#: Lines that are nothing but the words of a menu.
NAVIGATION = (
    r"(?i)^\W*((home|menu|login|log in|sign in|sign up|register|search|next|previous|back|top|share|tweet"
    r"|print|contact|about|help|faq|sitemap|read more|skip to content)\b\W*)+$"
)
WINDOW = 8


#: Marks that close a sentence or clause, in Latin, Greek, Devanagari, Arabic, Chinese, Armenian, Ethiopic and Tibetan script.
CLOSING = ".!?…:;।॥؟۔؛。！？：；։።፧།"


def _repeated_words(df: DataFrame, word_list: str) -> DataFrame:
    """Add ``n_repeat_words``: the words that lie in a window of eight occurring twice or more in the text.

    Windows are compared by a 64-bit hash, made by doubling: 1, 2, 4, then 8 words. Texts without a
    repeated window, nearly all, stop after one distinct count; the others sort their windows to find
    equal neighbours and sum up what those windows cover.
    """
    n = F.size(word_list)

    def doubled(name: str, by: int) -> Column:
        return F.zip_with(
            name, F.slice(name, F.lit(by + 1), F.greatest(F.size(name) - by, F.lit(0))), lambda a, b: F.xxhash64(a, b)
        )

    df = df.withColumn("_h1", F.when(n >= WINDOW, F.transform(word_list, lambda w: F.xxhash64(w))))
    df = df.withColumn("_h2", doubled("_h1", 1)).withColumn("_h4", doubled("_h2", 2))
    df = df.withColumn("_h8", F.slice(doubled("_h4", 4), F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_h8")) < F.size("_h8")
    df = df.withColumn(
        "_sorted",
        F.when(repeats, F.array_sort(F.transform("_h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    after = F.slice("_sorted", F.lit(2), F.greatest(F.size("_sorted") - 1, F.lit(0)))
    pairs = F.zip_with("_sorted", after, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    df = df.withColumn("_at", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    following = F.slice("_at", F.lit(2), F.greatest(F.size("_at") - 1, F.lit(0)))
    covered = F.zip_with("_at", following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop(
        "_h1", "_h2", "_h4", "_h8", "_sorted", "_at"
    )


def _line_fails(line: Column, n: Column, distinct: Column) -> dict[str, Column]:
    """The rules that a line with words can fail."""
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    return {
        # Running text closes its sentences; a long line without any closing mark is a list of words.
        "punctuation": (n >= 10) & ~line.rlike(rf"[{CLOSING}][\"'”»)\]]*(?:[ \t-\r]|$)") | line.rlike(r"(?:!![ \t-\r]+\S+){3}"),
        "navigation": (symbols * 4 >= n) & (symbols >= 3) | line.rlike(NAVIGATION),
        # Boilerplate repeats itself. In running text the different words number well over n ** 0.7.
        "boilerplate": (distinct < F.pow(n, F.lit(0.7))) & (n >= 10) | line.rlike(BOILERPLATE),
    }


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.4) -> DataFrame:
    """Judge each line of each text, drop those that fail, and judge the text by what is left.

    Adds to ``docs``: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in eight-word windows that occur twice
    or more), ``clean_text`` (the lines that passed, in order), ``lost_words`` (words in failed lines),
    ``base_failed`` (fewer than 20 words, or over 30% of them repeated) and ``kept`` (not ``base_failed`` and at
    most the share ``max_lost`` of the words lost).

    A null or empty text has no words: every count is 0, ``clean_text`` is empty and it is not kept. Columns of
    ``docs`` with one of the added names are replaced; all others pass through. Repeated rows are judged alike.
    """
    df = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("_words", words(F.col("_text")))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = _repeated_words(df, "_words")
    df = df.withColumn("_lines", F.split("_text", "\n"))
    df = df.withColumn("_worded", F.filter("_lines", lambda x: x.rlike(WORD)))

    def judged(line: Column) -> Column:
        parts = F.array_remove(F.split(line, SPACES), "")
        return F.struct(line.alias("line"), F.size(parts).alias("n"), F.size(F.array_distinct(parts)).alias("distinct"))

    def failed(x: Column) -> Column:
        any_rule = F.lit(False)
        for rule in _line_fails(x["line"], x["n"], x["distinct"]).values():
            any_rule = any_rule | rule
        return (x["n"] > 0) & any_rule

    df = df.withColumn("_judged", F.transform("_lines", judged))
    df = df.withColumn("_passed", F.filter("_judged", lambda x: ~failed(x)))
    kept_words = F.aggregate("_passed", F.lit(0).cast("long"), lambda s, x: s + x["n"])
    df = df.withColumn("lost_words", F.col("n_words") - kept_words)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    added = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
        "n_repeat_words": F.col("n_repeat_words"),
        "clean_text": F.array_join(F.transform("_passed", lambda x: x["line"]), "\n"),
        "lost_words": F.col("lost_words"),
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_words") <= max_lost * F.col("n_words")),
    }
    # Through a one-row generator: a filter on the verdict would otherwise be pushed into, and repeat, all of the above.
    result = F.inline(F.array(F.struct(*[c.alias(name) for name, c in added.items()])))
    return df.select(*[c for c in docs.columns if c not in added], result)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return clean_lines(documents(spark, folder, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
