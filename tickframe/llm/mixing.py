"""Source mixtures cut to exact word budgets.

Every document gets a random but repeatable key from a hash of its id.  Sorted
by it within its source, a document is taken while the words before it leave
budget.  The sums before each document are built in two steps, over
ranges of keys and within each range, so a source of any size is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Most times that a source is repeated.
MOST_EPOCHS = 3
#: Documents of a source in one range of keys, about.
RANGE_ROWS = 8192

WORD = r"[^ \t\n\x0B\f\r]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sources`` with the number of words that each shall give, as ``target``.

    ``sources`` has one row for each ``source`` with its ``source_size``.  In
    the order of their names, null last, the sources weigh ``weights``, which
    repeat.  They share the sum of all sizes by weight.  None gives more than
    ``epochs`` times its size; what is left over is shared again by the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = F.col("source_size") * epochs
    # Sources reach their limit in the order of limit by weight.  The share of
    # a unit of weight grows until the first source that stays below its limit.
    everything = Window.partitionBy()
    before = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weighing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("unit", words / weighing)
        .withColumn("unit", F.max("unit").over(everything))
        .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("unit")))
        .drop("weight", "unit")
    )


def mixture(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    seed: int = 0,
    keep: list[str] | None = None,
) -> DataFrame:
    """What the mixture takes of every document: id, ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts the words of the text (null: 0), ``taken`` those that the
    mixture takes, repeats included.  A source gives its target, rounded to
    whole words: all its documents as often as they fit, then once more
    in random order up to the budget; the document at the cut gives a part.
    The same rows and ``seed`` give the same mixture.

    A null source is a source of its own.  Sources without words give none.
    Rows that repeat an id are documents of their own.  ``keep`` names more
    columns to return.  An empty table gives an empty result.
    """
    keep = keep or []
    sized = stored(
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("key"),
            F.hash(text_column).alias("version"),
            *(F.col(c).alias(f"kept_{c}") for c in keep),
        ),
        "document-sizes",
    )
    # The key's highest bits number its range, so ranges are in the order of keys.
    bits = max(0, (sized.count() // RANGE_ROWS).bit_length())
    sized = sized.withColumn("range", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))
    source = [F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name")]
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("words_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .select(*source, "range", "words_before")
        .join(targets.select(*source, "source_size", "target"), ["unnamed", "name"])
    )
    within = (
        Window.partitionBy("unnamed", "name", "range")
        .orderBy("key", "id", "size", "version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before: Column = F.col("words_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        sized.select("*", *source)
        .join(ranges, ["unnamed", "name", "range"])
        .withColumn("before", before)
        .withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .select(
            F.col("id").alias(id_column),
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before"))))
            .cast("long")
            .alias("taken"),
            *(F.col(f"kept_{c}").alias(c) for c in keep),
        )
    )


def draw(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, the last one cut to what is left.

    ``id_column`` tells the rows apart: it is in both tables, never null and never
    repeated.  Where the documents' own ids aren't like that, number the rows and
    let ``mixture`` keep the number.  Documents that give no words are left out.
    """
    plan = mixed.select(F.col(id_column).alias("id"), "size", "taken").where("taken > 0")
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    left = F.col("taken") - F.col("copy") * F.col("size")
    # In a struct, the documents' columns can have any names.
    doc = {c: F.col("doc").getField(c) for c in docs.columns}
    words = F.slice(F.regexp_extract_all(doc[text_column], F.lit(WORD), F.lit(0)), 1, left.cast("int"))
    text = F.when(left >= F.col("size"), doc[text_column]).otherwise(F.array_join(words, " "))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"))
        .join(plan, doc[id_column] == F.col("id"))
        .select("doc", "size", "taken", F.explode(copies).alias("copy"))
        .select(*((text if c == text_column else column).alias(c) for c, column in doc.items()))
    )
