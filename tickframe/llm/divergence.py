"""How differently the sources of a collection use words.

For every language the terms that enough documents have are counted by source.  Two
sources diverge by the sum of ``(p - q)^2 / (p + q)`` over the smoothed relative
frequencies of all these terms; the terms that stand out in a source are those with
the largest share of it against the whole language.  All of it is whole-number
arithmetic, so results don't depend on the order of additions.

Terms come from factored text.  A collection has far fewer different chunks between
white space than words, so each different chunk is cut into terms once:

1. Every task counts the chunks of its documents by source.
2. The counts of all tasks meet by chunk.  The chunk is cut, and its terms get its counts.
3. The counts of all chunks meet by term.

Counts travel packed, thousands to a row, by buckets of their chunks or terms.

Whether enough documents have a term is decided without a list of all of them: counts stay
apart by document only until enough different ones are known.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .text import find_words, sorted_groups, text_slices

#: Rows of chunk counts that a task gathers before it hands them on.
GATHERED = 1 << 20
#: Words of the collection for each bucket of chunks or terms, about.
BUCKET_WORDS = 1 << 22
#: Stands for the documents of a chunk or term that enough documents have.
ENOUGH = -1
#: Kept terms that a task compares between all sources at once.
TERMS_TOGETHER = 4096
#: Smoothed frequencies are parts of this whole.
WHOLE = 1_000_000_000
#: Counts below this can be multiplied by ``WHOLE`` as long numbers.
MOST_LONG = 9_000_000_000
#: Letters: A to Z and a to z, and every character that isn't ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def merge_counts(rows: pa.Table, least_docs: int) -> pa.Table:
    """Counts ``n`` summed by ``lang``, ``source``, ``word`` and ``doc``.

    A word of a language that ``least_docs`` or more of the documents have no longer tells them apart.
    """
    lang, source, word = (rows.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source", "word"))
    own = lang.indices.to_numpy().astype(np.int64) * len(word.dictionary) + word.indices.to_numpy()
    doc, n = rows.column("doc").to_numpy(), rows.column("n").to_numpy()
    order = np.lexsort((doc, own))
    new_word = np.diff(own[order], prepend=-1) != 0
    new_doc = new_word | (np.diff(doc[order], prepend=ENOUGH) != 0)
    at = np.flatnonzero(new_word)
    enough = (np.add.reduceat(new_doc, at, dtype=np.int64) >= least_docs) | (doc[order[at]] == ENOUGH)
    enough = np.repeat(enough, np.diff(np.append(at, len(order))))
    # A document has one source, so only the words of many documents are summed by source.
    rare, new_doc = order[~enough], new_doc[~enough]
    first = np.flatnonzero(new_doc)
    sums = [np.add.reduceat(n[rare], first) if len(first) else n[:0]]
    often = order[enough]
    _, example, which = np.unique(own[often] * len(source.dictionary) + source.indices.to_numpy()[often], return_index=True, return_inverse=True)
    totals = np.zeros(len(example), np.int64)
    np.add.at(totals, which, n[often])
    kept = rows.select(["lang", "source", "word"]).take(pa.array(np.concatenate([rare[first], often[example]])))
    doc = np.concatenate([doc[rare[first]], np.full(len(example), ENOUGH)])
    return kept.append_column("doc", pa.array(doc)).append_column("n", pa.array(np.concatenate([*sums, totals])))


def _packed(counts: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of words that has counts, with these as an Arrow stream."""
    words = counts.column("word").cast(pa.binary()).to_pylist()
    bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(bucket, kind="stable")
    counts, bucket = counts.take(pa.array(order)).combine_chunks(), bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    rows = []
    for low, high in zip(edges[:-1], edges[1:]):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, counts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(counts.slice(low, high - low))
        rows.append(out.getvalue().to_pybytes())
    yield pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(rows, pa.binary())], ["bucket", "counts"])


def _merged(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.Table]:
    """All counts of each bucket, from packed rows that are sorted by it."""
    for bucket in sorted_groups(batches, ["bucket"]):
        parts = [pa.ipc.open_stream(part).read_all() for part in bucket.column("counts").to_pylist()]
        yield merge_counts(pa.concat_tables(parts), least_docs)


def _chunk_counts(least_docs: int, buckets: int) -> Callable:
    """How often each source has each chunk, over many documents of a task."""

    def counted(rows: pa.RecordBatch, texts: pa.Array) -> pa.Table:
        found = find_words(texts)
        doc, keys = np.repeat(np.arange(len(rows)), np.diff(found.first)), found.keys()
        order = np.lexsort((keys, doc))
        first = np.flatnonzero((np.diff(doc[order], prepend=-1) != 0) | (np.diff(keys[order], prepend=keys[order[:1]]) != 0))
        of, raw = order[first], found.raw.tobytes()
        chunks = [raw[a:b] for a, b in zip(found.start[of].tolist(), found.end[of].tolist())]
        return pa.Table.from_batches([rows.select(["lang", "source", "doc"]).take(pa.array(doc[of]))]).append_column(
            "word", pa.array(chunks, pa.binary()).cast(pa.string())
        ).append_column("n", pa.array(np.diff(np.append(first, len(order)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for rows, texts in text_slices(batches):
            found = counted(rows, texts)
            if len(found):
                held.append(found)
            if sum(map(len, held)) >= GATHERED:
                merged = merge_counts(pa.concat_tables(held), least_docs)
                held = [merged]
                if len(merged) >= GATHERED // 2:
                    yield from _packed(merged, buckets)
                    held = []
        if held:
            yield from _packed(merge_counts(pa.concat_tables(held), least_docs), buckets)

    return run


def _cut_chunks(least_docs: int, buckets: int) -> Callable:
    """Packed counts of chunks as packed counts of the terms in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _merged(batches, least_docs):
            chunks = counts.column("word").combine_chunks().dictionary_encode()
            cut = [TERM.findall(chunk) for chunk in pc.ascii_lower(chunks.dictionary).to_pylist()]
            size = np.array([len(t) for t in cut], np.int64)
            of = chunks.indices.to_numpy()
            if not size[of].sum():
                continue
            row = np.repeat(np.arange(len(of)), size[of])
            begin = np.cumsum(size) - size
            which = np.repeat(begin[of] - np.cumsum(size[of]) + size[of], size[of]) + np.arange(len(row))
            words = pa.array([t for terms_of in cut for t in terms_of], pa.string()).take(pa.array(which))
            rows = counts.select(["lang", "source", "doc", "n"]).take(pa.array(row))
            yield from _packed(merge_counts(rows.append_column("word", words), least_docs), buckets)

    return run


def _common_terms(least_docs: int) -> Callable:
    """Of packed term counts, those of terms that enough documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _merged(batches, least_docs):
            yield from counts.filter(pc.equal(counts.column("doc"), ENOUGH)).drop(["doc"]).to_batches()

    return run


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """How often (``n``) each ``lang`` and ``source`` has each ``term`` that enough documents of the language have.

    ``docs`` has the text columns ``text``, ``lang`` and ``source`` without nulls.
    """
    packed = "bucket long, counts binary"
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes about six bytes.
    buckets = 1 << max(6, (size // 6 // BUCKET_WORDS).bit_length())
    numbered = docs.withColumn("doc", F.monotonically_increasing_id())
    chunks = numbered.mapInArrow(_chunk_counts(least_docs, buckets), packed)
    terms = chunks.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_cut_chunks(least_docs, buckets), packed)
    common = terms.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _common_terms(least_docs), "lang string, source string, word string, n long"
    )
    return common.withColumnRenamed("word", "term")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed relative frequency in parts of ``WHOLE``, from 1."""
    whole = total + 2 * terms
    exact = F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), whole.cast("decimal(20,0)"))
    # Products of counts up to some billion fit a long, which is much faster.
    return F.lit(1) + F.when(n < MOST_LONG, F.call_function("div", (n + 2) * WHOLE, whole)).otherwise(exact)


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums of the gaps between all sources of a language over some of its terms."""
    source, term, p = (rows.column(c).combine_chunks() for c in ("source", "term", "p"))
    names = source.dictionary_encode()
    column, p = names.indices.to_numpy(), p.to_numpy()
    header = np.asarray(term.is_null())
    least = np.zeros(len(names.dictionary), np.int64)
    least[column[header]] = p[header]
    term = term.filter(pa.array(~header)).dictionary_encode()
    shares = np.tile(least, (len(term.dictionary), 1))
    shares[term.indices.to_numpy(), column[~header]] = p[~header]
    sums = [((shares - shares[:, [i]]) ** 2 // (shares + shares[:, [i]])).sum(axis=0) for i in range(len(least))]
    n = len(least)
    return pa.Table.from_arrays(
        [
            pa.array([key[0].as_py()] * (n * n), pa.string()),
            names.dictionary.take(pa.array(np.repeat(np.arange(n), n))),
            names.dictionary.take(pa.array(np.tile(np.arange(n), n))),
            pa.array(np.concatenate(sums)),
        ],
        names=["lang", "source", "item", "value"],
    )


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between sources and the terms that stand out: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; others are not looked at.  A
    term is a run of letters with A-Z lower-cased, where every character beyond ASCII counts
    as a letter.  A language keeps the terms that at least ``least_docs`` of its
    documents have.

    Rows of part ``pair`` hold the divergence of a source from each other source
    (``item``) of its language over all kept terms, 0 if none is kept.  Rows of part
    ``term`` hold the ``top`` terms that the source uses more than the language as a
    whole.  Ranks start at 1 with the largest value; ties go by ``item``.

    A null text, language or source counts as empty text.  A source without terms still has
    its pairs.  Each row counts as a document, also when it repeats another or has no id.  An
    empty table gives an empty result.
    """
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]
    texts = docs.select(*columns)
    counts = stored(term_counts(texts, least_docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = counts.join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0),
        "text-sources",
    )
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    # Terms that a source lacks have its least share, which every part of the comparison gets once.
    parts = F.col("terms") / TERMS_TOGETHER
    header = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), F.floor(parts).cast("int"))).alias("part"), "source",
        F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
    )
    dealt = shares.select("lang", F.pmod(F.hash("term"), F.floor(parts).cast("int") + 1).alias("part"), "source", "term", "p")
    gaps = (
        dealt.union(header)
        .groupBy("lang", "part")
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    names = groups.select("lang", "source")
    pairs = (
        names.join(names.withColumnRenamed("source", "item"), "lang")
        .where("source != item")
        .join(gaps, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.withColumn("rank", F.row_number().over(order)).union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    )


#: The same result for a table ``documents``, with the terms cut from whole texts.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
  SELECT s.lang, s.source, coalesce(sum(u.n), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM texts) s LEFT JOIN used u USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 2) // (s.total + 2 * l.v)::HUGEINT AS p,
         1 + 1000000000::HUGEINT * (k.n + 2) // (l.total + 2 * l.v)::HUGEINT AS q
  FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN used u USING (lang, source, term)),
gaps AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b USING (lang, term) WHERE a.source != b.source GROUP BY ALL),
results AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(g.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN gaps g ON g.lang = a.lang AND g.source = a.source AND g.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM results QUALIFY part = 'pair' OR rank <= 10
"""
