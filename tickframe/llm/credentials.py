"""Leaked credentials in texts.

A search by form finds every string that could be a password, token or key,
and with them many that are none: card numbers, hashes, encoded names.  A
random forest sifts them.  It looks at the string itself (length, changes between
letters and digits, how much of it are dictionary words), at the path of the text
and at the words before the string.  It learns from findings that were reviewed,
or, where there are none yet, from those that an unambiguous form or
assignment settles.

Everything runs as DataFrame expressions and Spark ML on each finding.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import earlier_sums, let
from .storage import stored

#: Characters before a candidate whose words are its neighbours.
NEIGHBOURS = 48
#: Names that credentials are assigned to.
NAMES = "pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|access_?key|auth|credentials?|bearer|private_?key"
#: A name that a value is assigned to, up to the value.
ASSIGNED = rf"(?<![A-Za-z])(?i:{NAMES})[\"']?\s*+[=:]\s*+[\"']?"
#: A candidate is any value assigned to such a name, up to the closing quote if it has an opening one, ...
VALUE = r"""(?:(?<=")[^"\r\n]+|(?<=')[^'\r\n]+|[^\s"'<>,;]+)"""
#: ... or 12 or more characters of keys and encodings, a digit among them, unless they end in the name of a value.
KEY = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
    rf"(?<!(?<![A-Za-z])(?i:{NAMES})(?=[\"']?\s{{0,9}}[=:]))"
)
CANDIDATE = f"{ASSIGNED}{VALUE}|{KEY}"
#: Words that name harmless strings.
HARMLESS = "sha\\d*|md5|hash|commit|checksum|digest|uuid|guid|id|version|build|card|phone|tel|isbn|order|example|sample|dummy"
#: Fixed beginnings of issued keys.
ISSUED = "(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-|sk_live_|AIza[A-Za-z0-9_-]{35}$"

#: Words in the dictionary make up at least one in this many of the collection, so there are no more than that.
DICTIONARY = 5_000
#: Most findings that the forest learns from.
LEARNED_FINDINGS = 20_000
FEATURES = [
    "length", "changes", "digits", "uppers", "variety", "coverage", "path_kind", "named", "harmless", "assigned", "quoted",
]


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """Every string of a text that could be a credential: id, ``path``, ``start``, ``secret`` and ``before``.

    ``start`` counts characters from 0.  Null and empty texts have none.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(path_column).cast("string").alias("path"), F.col(text_column).alias("text")
    )
    hits = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    parts = let(hits, lambda hits: F.zip_with(
        F.slice(F.split("text", CANDIDATE, -1), F.lit(1), F.size(hits)),
        hits,
        lambda gap, hit: F.struct(F.length(gap).alias("skip"), F.right(gap, F.lit(NEIGHBOURS)).alias("before"), hit.alias("hit")),
    ))
    placed = let(parts, lambda parts: F.zip_with(
        parts,
        earlier_sums(F.transform(parts, lambda x: x["skip"] + F.length(x["hit"]))),
        lambda x, sum: F.struct((sum + x["skip"]).alias("at"), x["before"].alias("before"), x["hit"].alias("hit")),
    ))
    name = F.regexp_extract("hit", f"^{ASSIGNED}(?={VALUE})", 0)
    return (
        rows.where(F.col("text").rlike(CANDIDATE))
        .select("id", "path", F.explode(placed).alias("x"))
        .select("id", "path", "x.*")
        .withColumn("name", name)
        .select(
            "id",
            "path",
            (F.col("at") + F.length("name")).alias("start"),
            F.substring("hit", F.length("name") + 1, F.length("hit")).alias("secret"),
            F.lower(F.right(F.concat("before", "name"), F.lit(NEIGHBOURS))).alias("before"),
        )
    )


def dictionary(docs: DataFrame, text_column: str = "text") -> list[str]:
    """The frequent words of four or more letters in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit("(?<![A-Za-z])[a-z]{4,12}(?![A-Za-z0-9])"), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    rows = counts.where(F.col("count") * DICTIONARY >= total).select("word").collect()  # at most DICTIONARY rows
    return sorted(row["word"] for row in rows)


def _any_of(words: list[str]) -> str:
    """A pattern of all words, the longer first, that looks at those with the same first letter only."""
    by_letter = {letter: [w[1:] for w in words if w[0] == letter] for letter in sorted({w[0] for w in words})}
    return "|".join(f"{x}(?:{'|'.join(sorted(rest, key=lambda w: (-len(w), w)))})" for x, rest in by_letter.items()) or "(?!)"


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with the numbers that the forest looks at."""
    secret, before = F.col("secret"), F.coalesce("before", F.lit(""))
    changes = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
    known = _any_of(words)

    def flag(pattern: str) -> Column:
        return before.rlike(pattern).cast("double")

    return (
        found.withColumn("length", F.length(secret).cast("double"))
        .withColumn("changes", F.regexp_count(secret, F.lit(changes)) / F.col("length"))
        .withColumn("digits", F.regexp_count(secret, F.lit("[0-9]")) / F.col("length"))
        .withColumn("uppers", F.regexp_count(secret, F.lit("[A-Z]")) / F.col("length"))
        .withColumn("variety", F.size(F.array_distinct(F.split(secret, ""))) / F.col("length"))
        .withColumn("coverage", 1 - F.length(F.regexp_replace(F.lower(secret), known, "")) / F.col("length"))
        .withColumn("path_kind", F.coalesce(F.pmod(F.hash("path"), F.lit(16)), F.lit(-1)).cast("double"))
        .withColumn("named", flag(f"(?<![a-z])(?:{NAMES})(?![a-z])[^a-z]*$"))
        .withColumn("harmless", flag(f"(?<![a-z])(?:{HARMLESS})(?![a-z])[^a-z]*$"))
        .withColumn("assigned", flag("[=:]\\s*[\"']?$"))
        .withColumn("quoted", flag("[\"']$"))
    )


def settled(found: DataFrame) -> DataFrame:
    """Findings that their form settles, with ``label`` 1 (credential) or 0, for want of reviewed ones.

    Issued keys with a fixed beginning, and strings assigned to the name of
    a credential, are credentials, unless they are dictionary words and nothing else
    ("password: required").  Digits alone and strings named as something harmless are not.  Others have no label and are left out.
    """
    leak = F.col("secret").rlike(f"^(?:{ISSUED})") | ((F.col("named") > 0) & (F.col("assigned") > 0) & (F.col("coverage") < 1))
    harmless = (F.col("digits") == 1) | (F.col("harmless") > 0) | (F.col("coverage") > 0.6)
    return found.withColumn("label", F.when(leak, 1.0).when(harmless, 0.0)).where("label is not null")


def fit_forest(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 1) -> PipelineModel | None:
    """A random forest from findings with ``FEATURES`` and a ``label``.

    At most ``LEARNED_FINDINGS`` of them are used, chosen by a hash.  Without
    findings of both labels there is nothing to learn, and no forest.
    """
    learned = labelled.orderBy(F.xxhash64("id", "start", "secret")).limit(LEARNED_FINDINGS)
    if learned.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
    return PipelineModel([assembler, forest.fit(assembler.transform(learned))])


def leaked_credentials(
    docs: DataFrame,
    reviewed: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Every candidate with the forest's judgement: id, ``start``, ``length``, ``secret``, ``score`` and ``leaked``.

    ``reviewed`` holds earlier findings (``id``, ``path``, ``start``,
    ``secret``, ``before``) with a ``label`` of 1 for real credentials and 0 for
    false alarms.  Without it, the findings that their form settles take its place.  Where
    there is nothing to learn from, the settled ones keep their label and
    all others score 0.5.

    Null and empty texts have no findings; repeated rows repeat theirs.  A very
    long text is searched whole, in time about proportional to its length and findings.
    Other columns are not looked at.  An empty table gives an empty result.
    """
    words = dictionary(docs, text_column)
    found = stored(features(candidates(docs, id_column, text_column, path_column), words), "credential-candidates")
    forest = fit_forest(settled(found) if reviewed is None else features(reviewed, words))
    if forest is None:
        sure = settled(found).select("id", "start", "secret", "label").distinct()
        scored = found.join(sure, ["id", "start", "secret"], "left").withColumn("score", F.coalesce("label", F.lit(0.5)))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_column),
        "start",
        F.col("length").cast("long").alias("length"),
        "secret",
        "score",
        (F.col("score") >= 0.5).alias("leaked"),
    )
