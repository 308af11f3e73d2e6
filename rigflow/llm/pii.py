"""Find personal data in texts: known forms by pattern, other numbers by weak supervision.

Nobody has labelled which of the other numbers are personal.  Several labelers, each right only some
of the time, vote on every number: its shape, a gazetteer of names before it, telling words near it, and
the last telling word before it ("phone: ", "order no. ").  Expectation-maximisation estimates from their
agreement how reliable each labeler is.  The chances it gives then train the final classifier, a logistic
regression on the form and the context of the span, which also decides where no labeler has an opinion.  Numbers that stand side by side are cut apart first; a part
that is a whole card or phone number by itself counts as personal for certain.  Votes and forms are counted by Spark; the estimates run
over these counts, whose number is fixed by the number of labelers and features.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.llm.spans import CONTEXT, find_spans
from rigflow.session import materialize

#: Forms of personal data.  Each begins where no match could have begun before, so that a long run of signs is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?=\.(?![A-Za-z0-9-])|[^A-Za-z0-9.-]|\z)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9\x20-]{16})[0-9][0-9\x20-]*?(?=[\x20-](?![0-9])|[^0-9\x20-]|\z)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Other numbers that may be personal: seven digits or more with common signs between them.
CANDIDATE = r"(?<![0-9A-Za-z])\+?[0-9](?=[0-9\x20./()-]{6})[0-9\x20./()-]*[0-9](?![0-9A-Za-z])"
SHORTEST = 7
#: One run of digits with the signs after it.  Ahead of it, from its first digit: a card number of 16 digits, one of up
#: to 19, and a phone number, personal number or date.
_CARD = r"[0-9]{4}[\x20-]*+[0-9]{4}[\x20-]*+[0-9]{4}[\x20-]*+[0-9]{4}"
_FORMS = r"(?:\+[0-9]{1,3}[\x20.(-]*|1[\x20.(-]*)?[0-9]{3}[\x20.)-]*[0-9]{3}[\x20.-]+[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}"
RUN = rf"(?=({_CARD}(?![0-9]))?)(?=({_CARD}[\x20-]*+[0-9]{{1,3}}(?![0-9]))?)(?=((?<![./-])(?:{_FORMS})(?![./-]?[0-9]))?)\+?[0-9]++[^0-9]*+"
#: First names and titles that often stand before someone's number.
NAMES = ["anna", "david", "elena", "hans", "james", "john", "jose", "juan", "laura", "maria", "marie", "michael", "paul", "peter", "pierre", "sofia", "thomas", "mr", "mrs", "ms", "dr", "herr", "frau", "señor", "señora", "madame", "monsieur"]
#: Words before a number that say it belongs to a person, and words that say it counts or names a thing.
PERSONAL_WORDS = ["account", "birth", "born", "call", "cell", "contact", "fax", "iban", "id", "mobile", "passport", "phone", "ssn", "tel", "telefon", "teléfono", "téléphone"]
OTHER_WORDS = ["invoice", "isbn", "issn", "item", "order", "page", "part", "price", "revision", "serial", "total", "version", "volume"]
#: The end of such a word, and what may stand between it and the number that it names.
END = r"[^\\p{L}]"
LINK = r"[^\\p{L}0-9]+((number|nummer|no|nr|is|of|at|me|us|my)[^\\p{L}0-9]+){0,2}$"


def _word(words: list[str]) -> str:
    """A pattern, written for an SQL string, for any of some words from its first letter on."""
    escaped = (re.escape(word).replace("\\", r"\\").replace("'", r"\'") for word in words)
    return r"(^|[^\\p{L}])(" + ("|".join(escaped) or "(?!)") + ")"


#: Votes: 0 none, 1 personal, 2 not personal.  Features of the form.
_SHAPES = {
    "known_form": "value RLIKE '^[+]' AND length(regexp_replace(value, '[^0-9]', '')) BETWEEN 8 AND 15 OR value RLIKE '^[0-9 -]+$' AND length(regexp_replace(value, '[^0-9]', '')) BETWEEN 16 AND 19 AND luhn_check(regexp_replace(value, '[^0-9]', ''))",
    "id_shape": "value RLIKE '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'",
    "date_shape": "value RLIKE '^[0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{1,4}$'",
    "grouped": "value RLIKE '[0-9][ ./()-]+[0-9]'",
    "plain": "value RLIKE '^[0-9]+$'",
    "phone_length": "length(regexp_replace(value, '[^0-9]', '')) BETWEEN 9 AND 12",
    "long": "length(regexp_replace(value, '[^0-9]', '')) > 12",
}
_LABELERS = {
    "shape": "CASE WHEN id_shape THEN 1 WHEN date_shape THEN 2 ELSE 0 END",
    "length": "CASE WHEN phone_length AND grouped THEN 1 WHEN long AND plain THEN 2 ELSE 0 END",
    "names": "CASE WHEN lower(before) RLIKE '{names}' THEN 1 ELSE 0 END",
    "context": f"CASE WHEN lower(before) RLIKE '{_word(PERSONAL_WORDS)}{END}' THEN 1 WHEN lower(before) RLIKE '{_word(OTHER_WORDS)}{END}' THEN 2 ELSE 0 END",
    "told": f"CASE WHEN lower(before) RLIKE '{_word(PERSONAL_WORDS)}{LINK}' THEN 1 WHEN lower(before) RLIKE '{_word(OTHER_WORDS)}{LINK}' THEN 2 ELSE 0 END",
}
#: What the final classifier sees: the form, and what the words before a number say.
_FEATURES = {name: name for name in _SHAPES} | {
    "named": "vote_names = 1", "near_personal": "vote_context = 1", "near_other": "vote_context = 2", "told_personal": "vote_told = 1", "told_other": "vote_told = 2",
}
#: Share of personal numbers assumed at the start, and the chance from which a number is reported.
PRIOR = 0.1
REPORT_FROM = 0.5
#: Weight of the squared factors of the final classifier against the loss summed over all numbers.
PENALTY = 0.001


def estimate_reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of being personal for each combination of votes, from how often each one occurs.

    In turn, the chances follow from the labelers' reliabilities and the reliabilities from the
    chances (expectation-maximisation).  It starts from the majority of the votes.
    """
    chance = {votes: min(0.95, max(0.02, PRIOR + 0.4 * (votes.count(1) - votes.count(2)))) for votes in counts}
    for _ in range(rounds):
        weight = {kind: sum(count * (chance[votes] if kind else 1 - chance[votes]) for votes, count in counts.items()) for kind in (0, 1)}
        share = (weight[1] + 2 * PRIOR) / (weight[0] + weight[1] + 2)
        usual = {}
        for kind in (0, 1):
            for labeler in range(len(next(iter(counts), ()))):
                for vote in (0, 1, 2):
                    seen = sum(count * (chance[votes] if kind else 1 - chance[votes]) for votes, count in counts.items() if votes[labeler] == vote)
                    # A labeler is taken to be right more often than wrong until the counts say otherwise.
                    usual[kind, labeler, vote] = (seen + (2 if vote == 2 - kind else 1)) / (weight[kind] + 4)
        for votes in counts:
            # Only a vote for personal raises the chance; else a crowd of numbers voted down could pass for the personal ones.
            evidence = [(vote, math.log(usual[1, labeler, vote] / usual[0, labeler, vote])) for labeler, vote in enumerate(votes)]
            odds = math.log(share / (1 - share)) + sum(max(0, ratio) if vote == 1 else min(0, ratio) for vote, ratio in evidence)
            chance[votes] = 1 / (1 + math.exp(-max(-30, min(30, odds))))
    return chance


def fit_span_classifier(rows: list[tuple[tuple[bool, ...], float, float]]) -> list[float]:
    """Bias and weights of a logistic regression, from (features, number of spans, sum of their chances).

    Newton steps run until nothing improves.  The penalty is the same for any number of spans, so a form
    keeps the chance that the labelers give it, however rare it is among the others.
    """
    factors = np.zeros(len(_FEATURES) + 1)
    if not rows:
        return factors.tolist()
    inputs = np.array([(1, *features) for features, _, _ in rows], dtype=float)
    count, personal = np.array([numbers for _, *numbers in rows], dtype=float).T

    def loss(tried: np.ndarray) -> float:
        score = inputs @ tried
        return float(personal @ np.logaddexp(0, -score) + (count - personal) @ np.logaddexp(0, score) + PENALTY / 2 * tried @ tried)

    while True:
        chance = 1 / (1 + np.exp(-inputs @ factors))
        slope = inputs.T @ (count * chance - personal) + PENALTY * factors
        bend = (inputs.T * (count * chance * (1 - chance))) @ inputs + PENALTY * np.eye(len(factors))
        step, now = np.linalg.solve(bend, slope), loss(factors)
        # A full step can overshoot far from the best factors; the loss is convex, so a shorter one improves it.
        size = next((0.5**halvings for halvings in range(40) if loss(factors - 0.5**halvings * step) < now), 0)
        if not size or slope @ step < 1e-9:
            return factors.tolist()
        factors = factors - size * step


def _valid(span: Column) -> Column:
    """Whether a match of a known form holds: parts of an address, check digit of a card, digits of a phone number."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    part = F.forall(F.split(span["value"], "[.]"), lambda number: F.regexp_replace(number, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(span["kind"] == "ip", part)
        .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _outside(span: Column, taken: Column) -> Column:
    """The parts of a span that none of some others cover, from digit to digit, where long enough for a number."""
    inside = F.filter(taken, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    # As many spans have ended as have begun only between them, so sorted ends and starts pair up to the gaps.
    begins = F.concat(F.array(span["start"]), F.array_sort(F.transform(inside, lambda other: other["end"])))
    ends = F.concat(F.array_sort(F.transform(inside, lambda other: other["start"])), F.array(span["end"]))
    gaps = F.filter(F.zip_with(begins, ends, lambda begin, end: F.struct(begin.alias("start"), end.alias("end"))), lambda gap: gap["end"] - gap["start"] >= SHORTEST)

    def trim(gap: Column) -> Column:
        value = F.substring(span["value"], (gap["start"] - span["start"] + 1).cast("int"), (gap["end"] - gap["start"]).cast("int"))
        begin = gap["start"] + F.length(F.regexp_extract(value, "^[^0-9+]*+", 0))
        return F.struct(begin.alias("start"), (begin + F.length(F.regexp_extract(value, "[0-9+](.*[0-9])?", 0))).alias("end"))

    return F.transform(F.filter(F.transform(gaps, trim), lambda gap: gap["end"] - gap["start"] >= SHORTEST), lambda gap: _part(span, gap))


def _part(span: Column, place: Column) -> Column:
    """The part of a span at a place in the text, as a span."""
    skipped = (place["start"] - span["start"]).cast("int")
    return F.struct(
        span["kind"].alias("kind"), place["start"].alias("start"), place["end"].alias("end"),
        F.substring(span["value"], skipped + 1, (place["end"] - place["start"]).cast("int")).alias("value"),
        F.right(F.concat(span["before"], F.left(span["value"], skipped)), F.lit(CONTEXT)).alias("before"),
    )


def _complete_numbers(span: Column) -> Column:
    """Places of the card numbers with a right check digit, phone numbers, personal numbers and dates in a span, from the left."""
    runs, card, long_card, form = (F.regexp_extract_all(span["value"], F.lit(RUN), F.lit(group)) for group in range(4))
    right = lambda number: (number != "") & F.call_function("luhn_check", F.regexp_replace(number, "[^0-9]", ""))
    sizes = F.transform(F.arrays_zip(card.alias("card"), long_card.alias("long_card"), form.alias("form")), lambda ahead: F.when(right(ahead["card"]), F.length(ahead["card"])).when(right(ahead["long_card"]), F.length(ahead["long_card"])).otherwise(F.length(ahead["form"])))
    start = F.struct(span["start"].alias("at"), span["start"].alias("free"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("places"))

    def add(done: Column, run: Column) -> Column:
        end = done["at"] + run["size"]
        taken = (run["size"] > 0) & (done["at"] >= done["free"])
        return F.struct(
            (done["at"] + run["length"]).alias("at"), F.when(taken, end).otherwise(done["free"]).alias("free"),
            F.when(taken, F.concat(done["places"], F.array(F.struct(done["at"].alias("start"), end.alias("end"))))).otherwise(done["places"]).alias("places"),
        )

    return F.aggregate(F.zip_with(runs, sizes, lambda run, size: F.struct(F.length(run).alias("length"), size.alias("size"))), start, add, lambda done: done["places"])


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", names: list[str] = NAMES) -> DataFrame:
    """Personal data in every text: `base`, spans of the known forms, and `added`, other personal numbers.

    A span has kind (a key of PATTERNS, or `number`), start, end (characters, end exclusive), value and
    the text before it.  A null or empty text has none.  `names` is the gazetteer, in lower case.
    """
    text = F.col(text_column)
    base = F.filter(F.concat(*(find_spans(text, kind, pattern) for kind, pattern in PATTERNS.items())), _valid)
    found = materialize(
        documents.select(F.col(id_column), F.monotonically_increasing_id().alias("row"), F.coalesce(base, F.array()).alias("base"), find_spans(text, "number", CANDIDATE).alias("candidates")),
        "personal-spans",
    )
    joined = found.select("row", "base", F.explode("candidates").alias("span")).select("row", F.explode(_outside(F.col("span"), F.col("base"))).alias("span"))
    placed = joined.withColumn("places", _complete_numbers(F.col("span")))
    whole = F.filter("places", lambda place: place["end"] - place["start"] >= SHORTEST)
    parts = F.concat(F.transform(whole, lambda place: _part(F.col("span"), place)), _outside(F.col("span"), F.col("places")))
    numbers = placed.select("row", F.explode(parts).alias("span")).select("row", "span", "span.value", "span.before")
    formed = numbers.withColumns({name: F.expr(rule) for name, rule in _SHAPES.items()})
    voted = formed.withColumns({f"vote_{name}": F.expr(rule.replace("{names}", _word(names) + END)) for name, rule in _LABELERS.items()})
    voted = voted.withColumns({name: F.expr(rule) for name, rule in _FEATURES.items()})
    votes, features = [f"vote_{name}" for name in _LABELERS], list(_FEATURES)
    counted = [row.asDict() for row in voted.groupBy(*votes, *features).count().collect()]
    by_votes: dict[tuple[int, ...], int] = {}
    for row in counted:
        if not row["known_form"]:
            key = tuple(row[name] for name in votes)
            by_votes[key] = by_votes.get(key, 0) + row["count"]
    chance = estimate_reliabilities(by_votes)
    personal = lambda row: 1.0 if row["known_form"] else chance[tuple(row[name] for name in votes)]
    bias, *weights = fit_span_classifier([(tuple(row[name] for name in features), row["count"], row["count"] * personal(row)) for row in counted])
    score = sum((F.lit(weight) * F.col(name).cast("int") for name, weight in zip(features, weights)), F.lit(bias))
    added = voted.filter(1 / (1 + F.exp(-score)) >= REPORT_FROM).groupBy("row").agg(F.collect_list("span").alias("added"))
    return found.join(added, "row", "left").select(id_column, "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added"))
