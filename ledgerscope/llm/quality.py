"""Text quality by counts and by divergence from the languages of the corpus.

A document is compared with every language through two histograms: the share
of each character class among its word characters, and the share of each of
the language's most common words among its words.  The distance is the square
root of the Jensen-Shannon divergence in bits, between 0 and 1, and the nearest
language counts.  Two values bound the distance of words: a text of the language
strays by chance, the less the longer it is, and a text without any common word
has a fixed distance.  The limit lies halfway between them.  Short texts have
noisy histograms, so each comparison has a minimum length.

Everything is a column expression; the per-document work stays in arrays, so
no text is exploded into rows for the verdict.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Character classes, each taken out of what the ones before left over; the rest is punctuation.
CLASSES = {"lower": "[a-z]+", "upper": "[A-Z]+", "digit": "[0-9]+", "beyond_ascii": r"[^\x00-\x7F]+"}
#: Common words kept of each language, and words tracked to find them.
COMMON_WORDS = 20
TRACKED_WORDS = 4096


@dataclass(frozen=True)
class Language:
    """Shares of the character classes, with punctuation last, and of the common words."""

    name: str
    classes: tuple[float, ...]
    words: dict[str, float]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _with_classes(df: DataFrame) -> DataFrame:
    """Adds ``word_chars`` and the count of each class, from the column ``words``."""
    df = df.withColumn("_rest", F.array_join("words", "")).withColumn("word_chars", F.length("_rest").cast("bigint"))
    for name, pattern in CLASSES.items():
        df = df.withColumn("_left", F.regexp_replace("_rest", pattern, "")).withColumn(
            name, F.length("_rest") - F.length("_left")).drop("_rest").withColumnRenamed("_left", "_rest")
    return df.withColumn("punctuation", F.length("_rest")).drop("_rest")


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        common_words: int = COMMON_WORDS) -> list[Language]:
    """Both histograms of every language label, counted over all its documents.

    Documents without a label are left out.  The result has ``common_words``
    words for each language, found by a frequent-items sketch; their shares are
    exact to a thousandth.  Symbols and numbers are no words here.
    """
    known = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), _words(F.col(text_col)).alias("words"))
    names = [*CLASSES, "punctuation"]
    totals = _with_classes(known).groupBy("lang").agg(
        F.sum(F.size("words")).alias("n"), *(F.sum(name).alias(name) for name in names)).filter("n > 0").collect()
    frequent = known.select("lang", F.explode("words").alias("word")).groupBy("lang").agg(
        F.expr(f"approx_top_k(word, {4 * common_words}, {TRACKED_WORDS})").alias("top")).collect()
    common = {row.lang: sorted(((-t["count"], t["item"]) for t in row.top if re.search(r"[^\W\d_]", t["item"])))[:common_words]
              for row in frequent}
    return [Language(t.lang, tuple(t[name] / max(1, sum(t[n] for n in names)) for name in names),
                     {word: -count / t.n for count, word in common[t.lang]})
            for t in sorted(totals, key=lambda t: t.lang)]


def _divergence(p: Column, q: Column) -> Column:
    """One entry's part of the Jensen-Shannon divergence, in bits."""
    def half(x: Column) -> Column:
        return F.when(x > 0, x / 2 * F.log2(2 * x / (p + q))).otherwise(0.0)

    return half(p) + half(q)


def _distance(parts: Column) -> Column:
    return F.sqrt(F.greatest(parts, F.lit(0.0)))


def _class_distance(language: Language) -> Column:
    names = [*CLASSES, "punctuation"]
    return _distance(sum((_divergence(F.col(name) / F.col("word_chars"), F.lit(share))
                          for name, share in zip(names, language.classes)), F.lit(0.0)))


def _word_distance(language: Language) -> Column:
    """Distance over the common words and all other words, from ``_common`` (word and share pairs)."""
    shares = F.create_map(*(F.lit(x) for pair in language.words.items() for x in pair))
    seen = F.filter("_common", lambda c: c["word"].isin(*language.words))
    # A common word that the text lacks adds half its share.
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q"))
    return F.aggregate(seen, start, lambda a, c: F.struct(
        (a["sum"] + _divergence(c["share"], F.element_at(shares, c["word"]))).alias("sum"),
        (a["p"] + c["share"]).alias("p"), (a["q"] + F.element_at(shares, c["word"])).alias("q")),
        lambda a: _distance(a["sum"] + (F.lit(sum(language.words.values())) - a["q"]) / 2
                            + _divergence(1 - a["p"], F.lit(1 - sum(language.words.values())))))


def _wordless_distance(language: Language) -> float:
    """Word distance of a text that has none of the common words."""
    rest = 1 - sum(language.words.values())
    return math.sqrt((1 - rest + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0)) / 2)


def _word_limit(language: Language) -> Column:
    """Largest word distance of a text of ``n_words`` words that still counts as the language's.

    The squared distance of n words drawn from k shares is k / (8 n ln 2) on average, and hardly ever 2.5 times that.
    """
    chance = 2.5 * len(language.words) / (8 * math.log(2))
    return F.sqrt((F.lit(_wordless_distance(language) ** 2) + F.lit(chance) / F.col("n_words")) / 2)


def _covered(positions: Column) -> Column:
    """Words covered by three-word windows that start at the ascending ``positions``."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last"))
    return F.aggregate(positions, start, lambda a, i: F.struct(
        (a["covered"] + F.least(F.lit(3), i - a["last"])).alias("covered"), i.alias("last")), lambda a: a["covered"])


def _repeat_words() -> Column:
    """Words inside a three-word window that occurs twice or more.

    ``_windows`` has the window hashes in text order and ``_twice`` those that
    occur again.  A few repeated hashes are looked up one by one; when there
    are many, sorting hashes with their positions brings equal ones together,
    which keeps long, repetitive texts from taking quadratic time.
    """
    looked_up = F.array_compact(F.transform("_windows", lambda h, i: F.when(F.array_contains("_twice", h), i)))
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    last = F.size("_windows") - 1
    nothing = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    like_before = F.zip_with(pairs, F.concat(nothing, F.slice(pairs, 1, last)), lambda now, before: F.struct(
        now["h"].alias("h"), now["i"].alias("i"), F.coalesce(now["h"] == before["h"], F.lit(False)).alias("twice")))
    together = F.array_compact(F.zip_with(like_before, F.slice(pairs, 2, last), lambda now, after: F.when(
        now["twice"] | F.coalesce(now["h"] == after["h"], F.lit(False)), now["i"])))
    return F.when(F.size("_twice") == 0, 0).when(F.size("_twice") <= 32, _covered(looked_up)).otherwise(
        _covered(F.sort_array(together)))


def score_quality(docs: DataFrame, references: Sequence[Language], id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 50, max_repeat_percent: int = 50, min_class_words: int = 50, min_common_words: int = 100,
                  max_class_distance: float = 0.25) -> DataFrame:
    """Counts, distances and verdict for every row.

    Columns: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them repeated), ``class_distance`` and
    ``word_distance`` to the nearest language (null below ``min_class_words``
    and ``min_common_words`` words or without references), and ``kept``: false
    if a base rule fails, if ``class_distance`` is over ``max_class_distance``,
    or if ``word_distance`` is closer to that of a text without common words
    than to that of a text of the language.  Null texts have no words and fail.
    Repeated rows stay repeated.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    vocabulary = sorted({word for language in references for word in language.words})
    df = docs.select(F.col(id_col).alias("_id"), _words(F.col(text_col)).alias("words"),
                     F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), lines.alias("_lines"))
    df = df.withColumns({
        "n_words": F.size("words").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": F.when(F.size("words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3))))).otherwise(F.array().cast("array<bigint>")),
        "_short": F.filter("words", lambda w: w.isin(*vocabulary) if vocabulary else F.lit(False)),
    }).drop("_lines")
    df = df.withColumn("_sorted", F.sort_array("_windows")).withColumn("_twice", F.array_distinct(F.array_compact(F.zip_with(
        "_sorted", F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1))), lambda a, b: F.when(a == b, a)))))
    df = df.withColumn("n_repeat_words", _repeat_words().cast("bigint"))
    df = df.withColumn("_common", F.transform(F.array_distinct("_short"), lambda w: F.struct(
        w.alias("word"), (F.size(F.filter("_short", lambda x: x == w)) / F.col("n_words")).alias("share"))))
    df = _with_classes(df.drop("_windows", "_sorted", "_twice", "_short"))

    def nearest(distances: list[Column], least_words: int) -> Column:
        if not distances:
            return F.lit(None).cast("struct<distance:double,limit:double>")
        return F.when(F.col("n_words") >= least_words, F.array_min(F.array(*distances)))

    by_class = [F.struct(_class_distance(language).alias("distance"), F.lit(max_class_distance).alias("limit"))
                for language in references]
    by_words = [F.struct(_word_distance(language).alias("distance"), _word_limit(language).alias("limit"))
                for language in references if language.words]

    measured = F.struct(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
         ).alias("base_failed"),
        nearest(by_class, min_class_words).alias("_class"), nearest(by_words, min_common_words).alias("_word"))
    # As the output of a generator, the measures are computed once: a later filter on them can't be moved below.
    df = df.select(F.inline(F.array(measured)))
    near = F.lit(True)
    for compared in ("_class", "_word"):
        near = near & F.coalesce(F.col(f"{compared}.distance") <= F.col(f"{compared}.limit"), F.lit(True))
    return df.withColumns({"class_distance": F.col("_class.distance"), "word_distance": F.col("_word.distance"),
                           "kept": ~F.col("base_failed") & near}).drop("_class", "_word")
