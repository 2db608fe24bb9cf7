"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before kept and is written before the next one
reads it.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.mixing import draw, mixture
from tickframe.llm.near_texts import near_texts
from tickframe.llm.packing import pack_pieces, token_pieces
from tickframe.llm.privacy import hide_private
from tickframe.llm.queries import tokenizer_path
from tickframe.llm.storage import stored
from tickframe.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores
from tickframe.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of their present text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")) if "n_chars" in docs.columns else docs


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, or a longer one where ``docs`` has such a column."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, as ids may be null or repeat, and that column's name.

    They are written first, because numbers given anew could differ.
    """
    row = _unused("_row", docs)
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def clean_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose text scores below 0.5; null and empty texts do."""
    score = _unused("_toxicity", docs)
    return toxicity_scores(docs, model, score_column=score).where(F.col(score) < 0.5).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 on toxicity."""
    return clean_texts(docs, fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 percent alike, that with the smallest id.

    Of rows that repeat an id one stays; null ids come last.  Texts without words are alike to none and stay.
    """
    rows, row = _numbered(docs)
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    groups = near_texts(rows, id_column=row, words=5, percent=80).select(F.col(row).alias("row"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it hidden."""
    return _measured(hide_private(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that the sources' words stand in the ratios 1, 2 and 3; some come repeatedly."""
    rows, row = _numbered(docs)
    return _measured(draw(rows, mixture(rows, weights=(1, 2, 3), keep=[row]), id_column=row).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    # The stages before leave their own memory in the workers, so fewer words are remembered here.
    return pack_pieces(token_pieces(docs, tokenizer_path(), length=2048, known_bytes=256 << 20), tokens=2048)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("hide personal data", hide_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
