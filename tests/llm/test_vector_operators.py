"""Vector operators and credentials against brute force."""

import collections

import numpy as np
import pytest

from tickframe.llm import credentials, near_vectors, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters of near copies, many equal rows, and unusable ones."""
    rng = np.random.default_rng(11)
    x = rng.standard_normal((900, 24))
    for group in range(20):
        x[40 * group + 1 : 40 * group + 2 + group] = x[40 * group] + 0.12 * rng.standard_normal((1 + group, 24))
    x[850:] = x[850]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1000, None, "x"), (1020, [0.0] * 24, "x"), (1040, [float("nan")] * 24, "x"), (1060, [None] * 24, "x"), (1080, [1.0, 2.0], "x"), (1100, [], "x")]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")


def test_near_vectors_count_every_link(vectors, monkeypatch):
    x, df = vectors
    monkeypatch.setattr(near_vectors, "GROUP_ROWS", 16)
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert len(got) == 906
    assert [got[i]["n_links"] for i in range(900)] == (near.sum(axis=1) - 1).tolist()
    for i in range(900):
        todo, seen = [i], {i}
        while todo:
            for j in np.flatnonzero(near[todo.pop()]).tolist():
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        assert got[i]["component_id"] == min(seen) and got[i]["kept"] == (i == min(seen))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(1000, 1101, 20))


def test_near_vectors_find_isolated_pairs_in_large_tables(spark):
    # Made-up pairs right above the threshold, each far from all others.
    rng = np.random.default_rng(5)
    x, y = rng.standard_normal((2, 10_000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosine = rng.uniform(0.801, 0.81, (10_000, 1))
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * y])
    df = spark.createDataFrame(list(enumerate(both.tolist())), "vec_id long, embedding array<float>")
    found = near_vectors.near_vectors(df, least=0.8).where("n_links > 0").count()
    assert found >= 0.98 * len(both)


def test_vector_search_recalls_the_nearest(vectors):
    x, df = vectors
    found = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 900, 20):
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:20]
        hits += len({i for i, _ in found[q]} & set(best.tolist()))
        assert found[q] == sorted(found[q], key=lambda r: (-r[1], r[0])) and len(found[q]) == 20
        assert all(abs(score - scores[i]) < 1e-9 for i, score in found[q])
    assert hits >= 0.9 * 20 * 45
    assert not set(found) - set(range(0, 900, 20))


def test_repeated_rows_are_searched_once(vectors):
    _, df = vectors
    few = df.where("vec_id < 100")
    twice = few.union(few)
    once = vector_search.nearest_vectors(few, few.where("vec_id % 20 = 0"), k=20, share=1).collect()
    again = vector_search.nearest_vectors(twice, twice.where("vec_id % 20 = 0"), k=20, share=1).collect()
    assert len(once) == 100 and [r[:3] for r in sorted(once)] == [r[:3] for r in sorted(again)]


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.near_vectors(empty).count() == 0
    assert vector_search.nearest_vectors(empty, empty).count() == 0


def test_credentials_are_told_from_harmless_strings(spark):
    # Keys and numbers made up for the test.
    rows = []
    for i in range(80):
        rows.append((4 * i, f'of the token = "{i * 7919:08x}c0ffee{i:06x}ab12" and', "a.py"))
        rows.append((4 * i + 1, f"card 4000{i:012d} was used", "b.txt"))
        rows.append((4 * i + 2, f"commit {i * 104729:010x}deadbeef01 fixes it", "b.txt"))
        rows.append((4 * i + 3, "nothing to see here", None))
    rows += [(1000, None, None), (1001, "", "x"), (1002, "password: 9f8e7d6c5b4a39281706", "c.env")]
    got = credentials.leaked_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = {r[0]: r[1] for r in rows}
    assert all(texts[r["doc_id"]][r["start"] :][: r["length"]] == r["secret"] for r in got)
    assert len(got) == 3 * 80 + 1
    assert all(r["leaked"] == (r["doc_id"] % 4 == 0 or r["doc_id"] == 1002) for r in got)
    few = spark.createDataFrame(rows[3:4] + rows[-3:], "doc_id long, text string, source string")
    assert [r["score"] for r in credentials.leaked_credentials(few).collect()] == [1.0]
    assert credentials.leaked_credentials(few.limit(0)).count() == 0
