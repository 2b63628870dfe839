"""Spelling variants against a comparison of all pairs of made-up words."""
import random
from collections import Counter

from quarry.llm.spelling import spelling_variants, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, least_length=6, least_count=5):
    counts = {w: n for w, n in counts.items() if w and len(w) >= least_length and n >= least_count}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def occurrences(spark, counts):
    rows = [(w, 1, "x") for w, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "word string, n int, other string")


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = Counter({None: 9, "": 9, "short": 50, "aaaaaa": 200, "aaaaaaa": 30, "aaaaaaaa": 6, "éèêëàç": 40, "éèêëàc": 7, "abcdef": 4})
    for _ in range(60):       # made-up words and edits of edits; few letters, so that many are near each other
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 10)))
        n = 3000
        while n > 3:
            counts[word] += n
            at, n = rng.randrange(len(word)), n // rng.choice([2, 5, 9])
            word = word[:at] + rng.choice(["", "a", "b", "é", word[at] + "é"]) + word[at + 1:]
    found = spelling_variants(occurrences(spark, counts)).collect()
    assert len(found) > 100 and {tuple(r) for r in found} == expected(counts) and len(found) == len(expected(counts))


def test_short_words_and_no_words(spark):
    counts = {"ab": 5, "abc": 25, "ac": 5, "b": 9, "abcd": 125, "xy": 5}
    found = spelling_variants(occurrences(spark, counts), least_length=2)
    assert {tuple(r) for r in found.collect()} == expected(counts, least_length=2)
    assert spelling_variants(occurrences(spark, {})).count() == 0


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Élan VITAL, l'eau-de-vie_2x",), (None,), ("12 34",), ("",)], "text string")
    assert [r[0] for r in texts.select(text_words(texts["text"])).collect()] == [
        ["Élan", "vital", "l", "eau", "de", "vie", "x"], [], [], []]
