"""Spelling variants, vector search and collocations against brute-force versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rigflow.llm import collocations, spelling, vector_search


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(5)
    words = {"aaaaaa": 900, "aaaaaaa": 180, "aaaaab": 180, "aaaaaé": 30, "baaaaa": 5, "straße": 40, "strasse": 8, "strase": 200}
    for _ in range(60):
        word = "".join(pick.choices("abé", k=pick.randint(6, 11)))
        words.setdefault(word, pick.choice([5, 6, 30, 200, 2000]))
        place = pick.randrange(len(word) + 1)
        words.setdefault(word[:place] + pick.choice("abc") + word[place + pick.randint(0, 1) :], pick.choice([5, 25, 150]))
    expected = {}
    near = {word: [other for other in words if _one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other.encode()), default=None)
        if best and words[best] >= 5 * words[word]:
            forms[word] = best
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        expected[word] = (word, forms.get(word), root, words[word], len(near[word]), words.get(forms.get(word)))
    assert any(forms.get(form) for form in forms.values())
    table = spark.createDataFrame([(word, n, "x") for word, n in words.items()], "word string, n long, form string")
    assert {row["word"]: tuple(row) for row in spelling.group_variants(table).collect()} == expected
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_parts_of_words_are_not_sent_to_every_executor(spark, tmp_path):
    spark.createDataFrame([("colour", 90), ("color", 9)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = spelling.find_near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in near.collect()] == [("color", 9, "colour", 90)]


def test_words_are_runs_of_latin_letters(spark):
    texts = [(None,), ("",), ("12 Éclairs éclairs;ÉCLAIRS éclairs2 short",), ("x" * 50_000 + " Éclairs",)]
    found = spelling.count_words(spark.createDataFrame(texts, "text string"), fewest=2).collect()
    assert {tuple(row) for row in found} == {("Éclairs", 3), ("éclairs", 2)}


def _best(rows, queries, count):
    found = []
    for query, vector in queries:
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), number) for number, other in rows if number != query)
        found += [(query, rank, number, -score) for rank, (score, number) in enumerate(scores[:count], 1)]
    return sorted(found)


def test_search_equals_all_products(spark, monkeypatch):
    pick = np.random.default_rng(3)
    rows = [(number, [int(x) for x in vector]) for number, vector in enumerate(pick.integers(-40, 41, (3000, 12)))]
    # Equal vectors, a short one, an empty one, components near the limit of exact floats, and a negative id.
    rows += [(3000 + k, [40] * 12) for k in range(9)] + [(4000, [7, -7]), (4001, []), (4002, [2**40, 1]), (-50, [-1] * 12)]
    queries = [row for row in rows if row[0] % 50 == 0]
    kind = "vec_id long, vector array<long>, score string"
    table = spark.createDataFrame([(*row, "x") for row in [*rows, (5000, None)]], kind)
    asked = table.filter("vec_id % 50 = 0")
    assert sorted(map(tuple, vector_search.search_vectors(asked, table).collect())) == _best(rows, queries, 5)
    few = table.filter("vec_id < 3")
    assert sorted(map(tuple, vector_search.search_vectors(few, few).collect())) == _best(rows[-1:] + rows[:3], rows[-1:] + rows[:3], 5)
    assert vector_search.search_vectors(asked, table.limit(0)).count() == 0
    assert vector_search.search_vectors(asked.limit(0), table).count() == 0


def test_blocks_are_skipped_without_losing_results():
    pick = np.random.default_rng(4)
    centres = pick.integers(-200, 201, (12, 16))
    vectors = np.concatenate([centre + pick.integers(-5, 6, (1500, 16)) for centre in centres])
    ids = pick.permutation(len(vectors))
    index = vector_search.ShardIndex(ids, vectors)
    for place in range(0, len(vectors), 997):
        products = vectors @ vectors[place]
        order = [k for k in np.lexsort((ids, -products)) if k != place][:7]
        scores, found = index.search(vectors[place], ids[place], 7)
        assert (scores.tolist(), found.tolist()) == (products[order].tolist(), ids[order].tolist())


def test_vectors_with_missing_or_infinite_components_are_left_out(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],), (None,), ([],)]
    table = spark.createDataFrame(rows, "embedding array<float>").select(vector_search.scale_vector(spelling.F.col("embedding")).alias("v"))
    assert [row["v"] for row in table.collect()] == [[128, -1], None, None, None, None, []]


@pytest.mark.parametrize("sizes", [{}, {"chunk_words": 7, "group_words": 100}])
def test_collocations_equal_counts_of_all_phrases(spark, sizes):
    pick = random.Random(8)
    vocabulary = ["the", "of", "New", "york", "city", "a", "b", "é", "|"]
    texts = [("en", " ".join(pick.choices(vocabulary, k=60)) + pick.choice([". ", "\n", "\t", ";"]) + "New York City, new york") for _ in range(40)]
    texts += [("en", None), ("en", ""), (None, "x y " * 30), ("und", "X\tY.x"), ("de", "a b  c"), ("fr", "q " * 5000)]
    counts, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").replace("N", "n").replace("Y", "y").replace("C", "c").replace("X", "x")):
            found = [word for word in re.split("[ \t]", piece) if word]
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(found[k:] for k in range(size))))
    expected = []
    for lang, known in counts.items():
        often = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= 10}
        rows = []
        for phrase, a in often.items():
            if len(phrase) == 2 and any(100 * n >= 50 * a for longer, n in often.items() if len(longer) == 3 and phrase in (longer[:2], longer[1:])):
                continue
            score, cut = min((1_000_000 * a * a // (known[phrase[:k]] * known[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), known[phrase[:cut]], known[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(itertools.islice(sorted(rows), 50), 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    table = spark.createDataFrame([(*row, 1) for row in texts], "lang string, text string, n int").repartition(3)
    result = collocations.mine_collocations(table, reported=50, **sizes)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert collocations.mine_collocations(table.limit(0)).count() == 0
