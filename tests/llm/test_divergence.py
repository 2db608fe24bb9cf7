"""Source divergence against the same result stated in SQL."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql
from tickframe.llm import divergence, queries


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(queries.document_source_divergence(spark, path), path, divergence.SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("gathered", [1 << 20, 20])
def test_odd_rows(spark, tmp_path, monkeypatch, gathered):
    """Made-up rows: nulls, repeated rows, a source without terms, a language of one source, a long text."""
    monkeypatch.setattr(divergence, "GATHERED", gathered)
    monkeypatch.setattr(divergence, "TERMS_TOGETHER", 3 if gathered == 20 else 4096)
    random.seed(2)
    words = ["The", "the,", "THE-the", "Éa", "éa", "x1y", "don't", "日本", "42", "--", "Zed"]
    rows = [
        (i, " ".join(random.choices(words[: 3 + i % 9], k=i % 17)), random.choice(["en", None, ""]), random.choice(["s1", "s2", None]), i)
        for i in range(150)
    ]
    rows += [rows[3]] * 12 + [(None, None, None, None, 0), (1, "1 2 3", "en", "digits", 0), (2, "alone", "fr", "s1", 0), (3, "the Zed " * 50_000, "en", "s3", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term int")
    docs.repartition(3).write.parquet(str(tmp_path / "all"))
    spark.read.parquet(str(tmp_path / "all")).coalesce(1).toPandas().to_parquet(tmp_path / "documents.parquet")
    result = divergence.source_divergence(spark.read.parquet(str(tmp_path / "documents.parquet")))
    assert_matches_sql(result, str(tmp_path), divergence.SOURCE_DIVERGENCE_SQL)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_travel_packed():
    """Made-up counts: every word is in two tasks' rows and has a document in each."""
    words = [f"w{i}" for i in range(5000)]
    tasks = [
        pa.table({"lang": ["en"] * 5000, "source": ["s"] * 5000, "word": words, "doc": [doc] * 5000, "n": [1] * 5000}) for doc in (3, 4)
    ]
    packed = [batch for rows in tasks for batch in divergence._packed(rows, 64)]
    assert sum(batch.num_rows for batch in packed) == 128
    together = pa.Table.from_batches(packed).sort_by("bucket").to_batches()
    found = pa.concat_tables(divergence._merged(iter(together), 2)).to_pylist()
    assert sorted(r["word"] for r in found) == sorted(words) and {(r["doc"], r["n"]) for r in found} == {(divergence.ENOUGH, 2)}
