"""Spelling variants: words of a corpus that differ from a much more frequent word by one code point.

Near words are found by asymmetric chunks.  The shorter word of a pair is cut into two disjoint chunks
(halves); the other word offers the grams at the places where a chunk can lie if one code point was
inserted, deleted or replaced, that is, shifted by one at most.  One edit leaves one of the chunks
whole.  It also leaves one half of the other chunk whole, and both together are the join key, so that
a beginning or an ending that many words share does not bring all of them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.session import materialize

#: Runs of Latin letters, accented ones included.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
#: Fewest code points and fewest occurrences of a word that takes part.
SHORTEST_WORD, FEWEST_OCCURRENCES = 6, 5
#: A variant's form occurs at least so many times as often.
FORM_RATIO = 5
_QUARTERS = 4


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(documents: DataFrame, text_column: str = "text", shortest: int = SHORTEST_WORD, fewest: int = FEWEST_OCCURRENCES) -> DataFrame:
    """The words of all texts, lower-cased, that are long and frequent enough: `word` and `n`.  A null text has none."""
    words = documents.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text_column)), F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    return words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)


def _keys(size: Column, longer: int) -> Column:
    """What is left of `word` without each quarter of a word of `size` code points, `longer` code points being extra.

    The struct holds that size, the quarter's number and the word up to the quarter's end in the shorter word.
    """
    cuts = [F.floor(size * k / _QUARTERS).cast("int") for k in range(_QUARTERS + 1)]
    word = F.col("word")
    return F.array(*[
        F.struct(
            size.alias("size"), F.lit(k).alias("quarter"),
            F.substring(word, F.lit(1), cuts[k]).alias("before"),
            F.substring(word, cuts[k + 1] + 1 + longer, size).alias("after"),
            F.substring(word, F.lit(1), cuts[k + 1]).alias("until"),
        )
        for k in range(_QUARTERS)
    ])


def find_near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by exactly one inserted, deleted or replaced code point.

    Takes `word` (distinct, at least four code points) and `n`; returns each pair once, as
    `word`, `n`, `other`, `other_n`, the shorter word (or the smaller one of two equally long) first.
    """
    size = F.length("word")
    chunks = words.select("word", "n", F.inline(_keys(size, 0)))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline(F.concat(_keys(size, 0), _keys(size - 1, 1))))
    # The planner takes the rows for as few and small as the stored words are, and would send them all to every executor.
    pairs = chunks.alias("a").join(grams.alias("b").hint("merge"), ["size", "quarter", "before", "after"])
    # The quarter that holds the first difference finds the pair; others may agree too where letters repeat.
    first = (F.col("quarter") == _QUARTERS - 1) | (F.col("a.until") != F.col("b.until"))
    ordered = (F.length("other") > F.length("word")) | (F.col("word") < F.col("other"))
    return pairs.filter(first & ordered & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For each word its near words, the form it is probably a variant of, and the root that forms lead to.

    `words` has the columns `word` (distinct, not null) and `n`.  The form is the most frequent near word
    (of equally frequent ones the smallest), if it occurs at least `ratio` times as often; `form` and
    `form_n` are null otherwise.  `root` is the last word reached by following forms, or the word itself.
    """
    words = materialize(words.select("word", "n"), "words")
    pairs = find_near_words(words)
    both = pairs.select("word", F.inline(F.array(F.struct("other", "other_n")))).unionAll(pairs.select("other", F.col("word"), F.col("n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = materialize(
        words.join(best.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    return near.join(_follow(near.filter("form is not null").select("word", F.col("form").alias("root"))).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(steps: DataFrame) -> DataFrame:
    """Each `word` with the last `root` reached.  Every pass doubles the steps taken; frequencies rise with each, so none lead back."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return steps
