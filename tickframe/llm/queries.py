"""Each operation applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .credentials import leaked_credentials
from .divergence import source_divergence
from .licenses import license_labels
from .mixing import mixture
from .near_texts import near_texts
from .near_vectors import near_vectors
from .packing import pack_pieces, token_pieces
from .passages import remove_repeated_passages
from .privacy import KINDS, private_spans
from .toxicity import fit_toxicity, toxicity_scores
from .url_rules import UrlRule, url_verdicts
from .vector_search import nearest_vectors


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states."""
    return license_labels(_read(spark, data_dir, "documents"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data, and of terms that reveal it, in every document."""
    found = private_spans(_read(spark, data_dir, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin(*KINDS))

    def text(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 2048 tokens."""
    pieces = token_pieces(_read(spark, data_dir, "documents"), tokenizer_path(), length=2048)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), tokens=2048)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    kept = remove_repeated_passages(_read(spark, data_dir, "documents"), words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _read(spark, data_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model, score_column="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 percent alike."""
    return near_texts(_read(spark, data_dir, "documents"), words=4, percent=85)


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible credentials in all documents, each with a score and without its text."""
    found = leaked_credentials(_read(spark, data_dir, "documents"))
    return found.withColumn("secret", F.sha2("secret", 256)).withColumnRenamed("secret", "secret_sha256")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(_read(spark, data_dir, "embeddings"), least=0.9)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of the sources by 1, 2 and 3 parts takes."""
    return mixture(_read(spark, data_dir, "documents"), weights=(1, 2, 3))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently the sources of the documents use words, and the words that stand out in each."""
    return source_divergence(_read(spark, data_dir, "documents"))


#: Sites of which only some languages are wanted.
PAGE_SITES = (
    UrlRule("block", "net/", site=True),
    UrlRule("allow", "example.net/en/", site=True),
    UrlRule("block", "example.com/de/", site=True),
    UrlRule("allow", "org/fr/", site=True),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the site rules and the patterns of unwanted addresses."""
    return url_verdicts(_read(spark, data_dir, "pages"), PAGE_SITES)
