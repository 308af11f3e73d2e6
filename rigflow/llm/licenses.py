"""Find licence notices and identifier tags in texts and evaluate licence expressions."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from rigflow.llm.texts import map_texts

#: Notice phrases, as lower-case words, and the licence that each one names.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license 2 0": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: How freely a text under each licence may be reused, from 0 (not at all) to 1 (with a notice at most).
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache-2": 1.0, "cc-by": 0.9,
    "mpl-2": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl-2": 0.4, "gpl-3": 0.4, "agpl-3": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}

#: Beginnings of licence identifiers in tags, longest first where one begins another, and the licence each one names.
IDENTIFIERS = {
    "mit": "mit", "isc": "isc", "bsd": "bsd", "0bsd": "bsd", "apache-2": "apache-2", "mpl-2": "mpl-2",
    "agpl-3": "agpl-3", "lgpl": "lgpl", "gpl-2": "gpl-2", "gpl-3": "gpl-3", "cc0": "cc0",
    "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by", "unlicense": "public-domain",
}

#: An exception after WITH takes away this share of what a licence forbids.
EXCEPTION_GAIN = 0.5
UNKNOWN_FREEDOM = 0.0

_TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_EXPRESSION_PART = re.compile(r"[()]|[a-z0-9.+-]+", re.IGNORECASE | re.ASCII)
_BINDING = {"or": 1, "and": 2, "with": 3}
_NOT_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def licence_of(identifier: str) -> str | None:
    """The licence that an identifier such as `GPL-3.0-or-later` names, or None."""
    name = identifier.lower()
    return next((licence for start, licence in IDENTIFIERS.items() if name.startswith(start)), None)


def evaluate_expression(expression: str) -> tuple[set[str], float] | None:
    """Licences named in an expression of AND, OR, WITH and parentheses, and the freedom it grants.

    Operators wait on a stack until a weaker one or a closing parenthesis comes (shunting-yard).
    OR lets the reader choose, so the freer side counts; AND binds to both, so the stricter side
    counts; an exception after WITH loosens its licence.  Reading ends at the first part that does
    not fit; None if no complete expression was read.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        kind, (right, free_right), (left, free_left) = waiting.pop(), values.pop(), values.pop()
        if kind == "with":
            values.append((left, free_left + (1 - free_left) * EXCEPTION_GAIN))
        else:
            values.append((left | right, (max if kind == "or" else min)(free_left, free_right)))

    operand_next = True
    for part in map(str.lower, _EXPRESSION_PART.findall(expression)):
        if operand_next and part == "(":
            waiting.append(part)
        elif operand_next and part not in _BINDING and part != ")":
            licence = None if waiting and waiting[-1] == "with" else licence_of(part)
            values.append(({licence} if licence else set(), FREEDOM.get(licence, UNKNOWN_FREEDOM)))
            operand_next = False
        elif not operand_next and part in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[part]:
                apply()
            waiting.append(part)
            operand_next = True
        elif not operand_next and part == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] in _BINDING:
        waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


def _scanner():
    automaton = ahocorasick.Automaton()
    phrases = {**MORE_PHRASES, **BASE_PHRASES, _TAG_WORDS: None}
    for phrase, licence in phrases.items():
        automaton.add_word(f" {phrase} ", (phrase, licence))
    automaton.make_automaton()

    def scan(text: str) -> tuple:
        words = text.encode().lower().translate(_NOT_WORDS).split()
        line = b" ".join([b"", *words, b""]).decode()
        base, labels, granted = [], set(), []
        counted, n_before, tagged = 0, 0, False
        found = sorted((end - len(phrase) - 1, phrase, licence) for end, (phrase, licence) in automaton.iter(line))
        for start, phrase, licence in found:
            n_before += line.count(" ", counted, start)
            counted = start
            if licence is None:
                tagged = True
                continue
            labels.add(licence)
            granted.append(FREEDOM[licence])
            if phrase in BASE_PHRASES:
                base.append((n_before, licence))
        for tag in _TAG.finditer(text) if tagged else ():
            if value := evaluate_expression(tag[1]):
                labels |= value[0]
                granted.append(value[1])
        return (
            len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
            sorted({licence for _, licence in base}), sorted(labels), min(granted, default=UNKNOWN_FREEDOM),
        )

    return scan


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named in every text.

    One automaton reads the lower-cased words once and finds all notice phrases and the words of
    identifier tags; the expressions behind the tags are then evaluated.  Columns: the id,
    n_words, n_base (places of the basic notice phrases), first_word and last_word (smallest and
    largest start among them, from 0; null without any), base_labels and labels (sorted, distinct),
    score (freedom to reuse under all notices together; 0 without any).  A null text has no words.
    """
    return map_texts(
        documents, id_column, text_column, _scanner,
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double",
    )
