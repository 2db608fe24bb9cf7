"""Periodic runs against a scan of every lag."""

import random

import numpy as np

from tickframe.llm.periodic_runs import collapse_runs, frequent_segments


def every_lag(words, repeats=4, least=6):
    found = {}
    for lag in range(1, len(words) // repeats + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - start + lag >= max(least, repeats * lag) and end > start:
                found.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up_texts():
    """Texts of a few words, put together from repeated passages."""
    random.seed(5)
    for _ in range(400):
        words = []
        while len(words) < random.randint(0, 120):
            passage = random.choices("ab" if random.random() < 0.6 else "cdefgh", k=random.randint(1, 9))
            words += (passage * random.randint(1, 7))[: random.randint(1, 60)]
        yield random.choice([" ", "\n", "\t  "]).join(words)


def test_all_runs_are_found_and_collapsed(spark):
    texts = [*made_up_texts(), None, "", " \n", "x " * 6, "x " * 5, "Ü ü " * 3, "a b " * 3, "a b " * 4]
    rows = [(None if i % 9 == 0 else i % 300, t, "clash", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = collapse_runs(docs).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for text, row in zip(texts, found):
        words = (text or "").split()
        runs = every_lag(words)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for start, length, lag in runs for i in range(start + lag, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row["n_words"] == len(words)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_very_long_texts(spark):
    n = 400_000
    passage = random.Random(1).choices(range(50), k=7919)
    texts = ["same " * n, " ".join(map(str, range(n))), " ".join(str(i % 90_000) for i in range(n)), " ".join(str(passage[i % 7919]) for i in range(n))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [[tuple(x) for x in r["runs"]] for r in collapse_runs(docs).select("runs").collect()]
    assert runs == [[(0, n, 1)], [], [(0, n, 90_000)], [(0, n, 7919)]]


def test_rare_words_split_until_nothing_changes():
    words = "a a a a x b a b a b a x b b b".split()
    _, values = np.unique(words, return_inverse=True)
    place, segment = frequent_segments(values, np.zeros(len(words), np.int64), repeats=4, least=4)
    assert place.tolist() == [0, 1, 2, 3] and set(segment.tolist()) == {0}
