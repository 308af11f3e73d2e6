"""Find secrets in texts: known forms by pattern, others because their characters look random.

A long string of letters and digits is read in the encoding that its characters suggest.  Three tests
ask whether its symbols could be random: how evenly they are spread (chi-squared), how often they
change between low and high (runs), and whether neighbours are alike (serial correlation).  Short names
made of words can pass all three.  So a string that passes is reported only if it is also too unlikely as
a name.  Both decisions follow the Benjamini-Hochberg procedure over all strings of similar length:
the first bounds the share of random strings that are given up, the second the share of reported
strings that are mere names.  Everything is a column expression or an aggregate.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.llm.members import split_members
from rigflow.llm.spans import find_spans, overlaps
from rigflow.session import materialize

#: Forms of secrets: an assignment to a telling name, an access key id, a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
SHORTEST_ASSIGNED = 8

#: Strings that are tested for randomness, and the encodings they are read in, the narrowest first.
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Cells of the chi-squared test, share of false rejections, and lengths at which a new group of strings begins.
CELLS = 8
FALSE_SHARE = 0.05
#: Share of the reported strings that may be ordinary names.
FALSE_SECRETS = 0.01
LENGTH_STEPS = (24, 32, 48, 64, 128)
#: Probabilities are sorted into this many steps for each factor of e.
STEPS = 10

#: Letters of a hundred thousand in ordinary European text, roughly.
LETTERS = {
    "a": 8200, "b": 1500, "c": 2900, "d": 4200, "e": 12600, "f": 2100, "g": 2000, "h": 4500, "i": 7200, "j": 300, "k": 800, "l": 4300, "m": 2700,
    "n": 7200, "o": 7200, "p": 2300, "q": 300, "r": 6400, "s": 6600, "t": 8600, "u": 3200, "v": 1200, "w": 1700, "x": 300, "y": 1600, "z": 300,
}
#: How often each kind of sign (A capital, a small letter, 0 digit, - other) follows each other one in names, file names and paths.
FOLLOWERS = {
    "AA": 0.50, "Aa": 0.36, "A0": 0.05, "A-": 0.09,
    "aA": 0.07, "aa": 0.84, "a0": 0.03, "a-": 0.06,
    "0A": 0.08, "0a": 0.10, "00": 0.66, "0-": 0.16,
    "-A": 0.20, "-a": 0.50, "-0": 0.25, "--": 0.05,
}


def _tail(z: Column) -> Column:
    """Two-sided probability of a normal value at least this far from 0 (closed-form approximation)."""
    return F.least(F.lit(1.0), 2 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def with_random_chance(candidates: DataFrame) -> DataFrame:
    """Adds `chance`: how likely random symbols would look at least as uneven as those of `value`.

    It is null for strings without both letters and digits, which are words or numbers.
    """
    plain = F.translate("value", "-_", "+/")
    alphabet = F.lit(None).cast("string")
    for letters in reversed(ALPHABETS.values()):
        alphabet = F.when(plain.rlike(f"^[{letters}]+$"), F.lit(letters)).otherwise(alphabet)
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    n = F.size("symbols")
    cell = F.transform("symbols", lambda symbol: F.floor(symbol * CELLS / F.length("alphabet")))
    observed = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda number: F.size(F.filter("cells", lambda one: one == number)))
    # Cells hold the symbols from k * size / CELLS on, so those of an alphabet that CELLS does not divide differ by one symbol.
    share = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda k: (F.ceil((k + 1) * F.length("alphabet") / CELLS) - F.ceil(k * F.length("alphabet") / CELLS)) / F.length("alphabet"))
    chi = _total(F.zip_with("observed", "share", lambda seen, part: F.pow(seen - n * part, 2) / (n * part)))
    freedom = CELLS - 1
    uneven = (F.cbrt(chi / freedom) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5
    high = F.transform("symbols", lambda symbol: (symbol * 2 >= F.length("alphabet")).cast("int"))
    pairs = lambda values: F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda one, next_: F.struct(one.alias("one"), next_.alias("next")))
    changes = _total(F.transform(pairs("high"), lambda pair: (pair["one"] != pair["next"]).cast("double")))
    n_high = _total(F.transform("high", lambda one: one.cast("double")))
    product = 2 * n_high * (n - n_high)
    spread = F.sqrt(product * (product - n) / (n * n * (n - 1)))
    runs = F.when(spread > 0, (changes - product / n) / spread).otherwise(F.sqrt(n))
    mean = _total("symbols") / n
    square = _total(F.transform("symbols", lambda symbol: F.pow(symbol - F.col("mean"), 2)))
    together = _total(F.transform(pairs("symbols"), lambda pair: (pair["one"] - F.col("mean")) * (pair["next"] - F.col("mean"))))
    alike = F.when(square > 0, together / square * F.sqrt(n)).otherwise(F.sqrt(n))
    return (
        candidates.withColumn("alphabet", F.when(mixed, alphabet))
        .withColumn("symbols", F.when(F.col("alphabet").isNotNull(), F.transform(F.split(plain, ""), lambda sign: (F.position(sign, F.col("alphabet")) - 1).cast("double"))))
        .withColumn("cells", cell).withColumn("observed", observed).withColumn("share", share)
        .withColumn("high", high).withColumn("mean", mean)
        .withColumn("chance", F.least(F.lit(1.0), 3 * F.least(F.when(uneven > 0, _tail(uneven)).otherwise(1.0), _tail(runs), _tail(alike))))
        .drop("alphabet", "symbols", "cells", "observed", "share", "high", "mean")
    )


def with_name_chance(candidates: DataFrame) -> DataFrame:
    """Adds `name_chance`: an upper bound on how likely an ordinary name would look at least as random as `value`.

    It compares how likely the signs are in random text of the inferred encoding and in a name.  Among names, a
    ratio of r or more has at most the probability 1 / r.
    """
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    kinds = F.translate(F.translate(F.translate("value", upper + lower, "A" * 26 + "a" * 26), string.digits, "0" * 10), "+/_", "---")
    total = sum(LETTERS.values())
    signs = {letter: math.log(often / total) for letter, often in LETTERS.items()} | dict.fromkeys(string.digits, math.log(0.1)) | dict.fromkeys("+/-_", math.log(0.25))
    table = lambda logs: F.create_map(*(F.lit(part) for entry in logs.items() for part in entry))
    n = F.length("value")
    spelled = _total(F.transform(F.split(F.lower("value"), ""), lambda sign: F.element_at(table(signs), sign)))
    followed = F.transform(F.sequence(F.lit(1), n - 1), lambda place: F.element_at(table({pair: math.log(often) for pair, often in FOLLOWERS.items()}), F.substring("kinds", place, F.lit(2))))
    as_name = spelled + _total(followed) + math.log(0.25)
    size = F.lit(len(ALPHABETS["base64"]))
    for letters in reversed(ALPHABETS.values()):
        size = F.when(F.translate("value", "-_", "+/").rlike(f"^[{letters}]+$"), len(letters)).otherwise(size)
    return candidates.withColumn("kinds", kinds).withColumn("name_chance", F.least(F.lit(1.0), F.exp(as_name + n * F.log(size)))).drop("kinds")


def _length_group(value: Column) -> Column:
    return sum(((F.length(value) >= step).cast("int") for step in LENGTH_STEPS), F.lit(0))


def rejection_limits(tested: DataFrame, chance: str = "chance", false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each length group, the probability up to which a string does not count as what `chance` tests it for.

    Benjamini-Hochberg over all strings of the group: the largest probability p such that at least a
    share p / `false_share` of them is at or below it.  The strings are counted in fixed steps of the
    logarithm, so the table that comes back has a fixed size.
    """
    step = F.floor(F.log(F.greatest(chance, F.lit(1e-30))) * STEPS)
    counts = tested.groupBy(_length_group(F.col("value")).alias("group"), step.alias("step")).count().collect()
    limits: dict[int, float] = {}
    for group in {row["group"] for row in counts}:
        steps = sorted((row["step"], row["count"]) for row in counts if row["group"] == group)
        total, so_far = sum(count for _, count in steps), 0
        limits[group] = 0.0
        for number, count in steps:
            so_far += count
            upper = 2.718281828459045 ** ((number + 1) / STEPS)
            if upper <= false_share * so_far / total:
                limits[group] = upper
    return limits


def _limit(limits: dict[int, float]) -> Column:
    limit = F.lit(0.0)
    for group, chance in limits.items():
        limit = F.when(_length_group(F.col("value")) == group, F.lit(chance)).otherwise(limit)
    return limit


def random_strings(tested: DataFrame) -> DataFrame:
    """Those strings `value` that look random and are not ordinary names."""
    random = tested.filter(F.col("chance") > _limit(rejection_limits(tested)))
    # A name's chance counts among all strings, also those that are not random.
    return random.filter(F.col("name_chance") < _limit(rejection_limits(tested, "name_chance", FALSE_SECRETS)))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every text: `base`, spans of the known forms, and `added`, other strings that look random.

    A span has kind (a key of PATTERNS, or `random`), start, end (characters, end exclusive), value and
    the text before it.  A null or empty text has none.
    """
    text = F.col(text_column)
    base = F.concat(*(find_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()))
    strong = F.filter(base, lambda span: (span["kind"] != "assign") | (F.length(F.regexp_extract(span["value"], PATTERNS["assign"], 2)) >= SHORTEST_ASSIGNED))
    found = materialize(
        documents.select(F.col(id_column), F.monotonically_increasing_id().alias("row"), F.coalesce(strong, F.array()).alias("base"), find_spans(text, "random", CANDIDATE).alias("candidates")),
        "secret-spans",
    )
    others = found.select("row", "base", F.explode("candidates").alias("span")).filter(~overlaps(F.col("base"), F.col("span")))
    tested = materialize(with_name_chance(with_random_chance(others.select("row", "span", "span.value")).filter("chance is not null")), "tested-strings")
    random = random_strings(tested).groupBy("row").agg(F.collect_list("span").alias("added"))
    return found.join(random, "row", "left").select(id_column, "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added"))


def mask_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mask`.  Other columns stay, repeated rows and ids too."""
    # Rows with the same id and text have the same secrets, so these are joined once to each of them.
    keyed = documents.withColumn("_key", F.struct(F.col(id_column), F.xxhash64(text_column)))
    found = find_secrets(keyed, "_key", text_column).select("_key", F.array_sort(F.transform(F.concat("base", "added"), lambda span: F.struct(span["start"], span["end"]))).alias("_spans")).filter(F.size("_spans") > 0).dropDuplicates(["_key"])
    secrets = materialize(found, "secrets")
    text = F.col(text_column)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        between = F.when(span["start"] >= done["at"], F.concat(F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int")), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], between).alias("text"))

    masked = F.aggregate("_spans", start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    some, others = split_members(keyed, "_key", secrets)
    changed = some.join(secrets, "_key", "left").withColumn(text_column, F.when(F.col("_spans").isNotNull(), masked).otherwise(text))
    return others.select(*documents.columns).unionAll(changed.select(*documents.columns))
