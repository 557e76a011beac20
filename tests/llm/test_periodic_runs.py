import random
import re

import pytest

from visitflow.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every period at every place, keeping the smallest period of a stretch."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in best.items())


def plain(text):
    words = WORD.findall(text or "")
    runs = plain_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def results(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs.repartition(2), ["doc_id"]).collect()
    return {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}


def made_up_texts(seed, count):
    """Random words of a small alphabet, with repeated stretches of random period and length."""
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            alphabet = "ab" if rng.random() < 0.5 else "abcdefgh"
            unit = [rng.choice(alphabet) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 16, 17, 31, 33, 70]))]
            length = int(len(unit) * rng.uniform(0.5, 7))
            words += (unit * 8)[:length]
        yield rng.choice([" ", "\n", "  "]).join(words)


@pytest.mark.parametrize("seed", range(3))
def test_matches_plain_search(spark, seed):
    texts = list(made_up_texts(seed, 400))
    got = results(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == plain(text), text


def test_odd_texts(spark):
    texts = [None, "", " \n\t ", "one", "é " * 6, "é " * 5, " 😀 x\n" * 4, "a b " * 40_000, "w" * 3000 + " end", "a  b\tc\x0bd"]
    texts += [" ".join(f"w{i % 5000}" for i in range(20_001))]
    got = results(spark, texts)
    for i in range(7):
        assert got[i] == plain(texts[i])
    assert got[7] == ([(0, 80_000, 2)], "a b")
    assert got[8] == ([], texts[8])
    assert got[9] == ([], "a b c d")
    assert got[10][0] == [(0, 20_001, 5000)]
    assert results(spark, []) == {}


def test_long_words_that_a_polynomial_hash_confuses(spark):
    """Thue-Morse words and their complements have equal polynomial hashes modulo 2 ** 64."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    assert results(spark, [" ".join([one, other, one, one, other, one, one])])[0][0] == []
