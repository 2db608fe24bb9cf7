"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Removing them isn't enough when a word nearby points to the same person.  So the
collection itself is asked how much a term reveals: the pointwise mutual
information of term and entity, as a share of the entity's own information.
It is 1 when the term occurs with that entity only, and near 0 for a word that
occurs everywhere.  Terms above a first threshold are generalised,
above a second one removed.

A passage that is copied many times counts as one observation, with the entity
and elsewhere, so copies neither make their words suspicious nor clear them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import NOT_ALPHANUMERIC, find_words, text_slices, window_keys

KINDS = ("email", "ip", "card", "phone")
#: Characters on either side of an entity whose whole words are its context.
CONTEXT = 60
#: Words on either side of a term that make its context; about as far as ``CONTEXT`` reaches.
CONTEXT_WORDS = 10
#: Different contexts that a term must share with an entity to be judged.
LEAST_CONTEXTS = 3
#: Share of an entity's information at which a term is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.9
#: Most entities that can lie within ``CONTEXT`` of one term, as the shortest takes five characters.
CROWD = 2 * CONTEXT // 5
#: Contexts that a task gathers before it looks for equal ones.
GATHERED = 1 << 16
#: Bits of the filter that finds judged terms in all texts.
FILTER_BITS = 20

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{3,}")
DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_ip(value: str) -> bool:
    parts = [part.lstrip("0") for part in value.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the personal data in a text, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    if DIGIT.search(text):
        for kind, pattern, valid in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
            if kind != "phone" or "+" in text:
                found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def _contexts(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The terms near each entity that are no personal data themselves."""
    hidden = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in hidden]
    for _, start, end in spans:
        terms, words = [], []
        for low, high in ((max(0, start - CONTEXT), start), (end, min(len(text), end + CONTEXT))):
            for m in TERM.finditer(text, low, high):
                whole = (m.start() > low or low in (0, end)) and (m.end() < high or high in (len(text), start))
                at = np.searchsorted(starts, m.end())
                if whole and not any(m.start() < e and s < m.end() for s, e in hidden[max(0, at - 4) : at]):
                    terms.append(m)
                    words.append(m[0].lower())
        context = hash_text(" ".join(words))
        entity = hash_text(text[start:end].lower())
        for m, word in zip(terms, words):
            yield {"entity": entity, "context": context, "term": word, "start": m.start(), "end": m.end()}


def hash_text(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text.encode()) - 2**63


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
NEAR = pa.struct(
    [("entity", pa.int64()), ("context", pa.int64()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
)
SPAN_SQL = "array<struct<kind:string,start:int,end:int>>"
NEAR_SQL = "array<struct<entity:long,context:long,term:long,start:int,end:int>>"


def _term_keys(terms: list[str]) -> np.ndarray:
    return find_words(pa.array(terms, pa.string()), NOT_ALPHANUMERIC, lower=True).keys().view(np.int64)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        n_words, spans, near = [], [], []
        for text in texts.to_pylist():
            n_words.append(len(text.split()))
            found = personal_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), span)) for span in found])
            near.append(list(_contexts(text, found)))
        keys = iter(_term_keys([x["term"] for terms in near for x in terms]).tolist())
        for terms in near:
            for x in terms:
                x["term"] = next(keys)
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), rows.column("version"), pa.array(n_words, pa.int64()),
             pa.array(spans, pa.list_(SPAN)), pa.array(near, pa.list_(NEAR))],
            ["id", "version", "n_words", "spans", "near"],
        )


def _term_contexts(most: np.ndarray) -> Callable:
    """The different contexts of each judged term in the texts of a task.

    ``most`` says, by the first bits of a term's hash, beyond how many contexts it can't reveal
    anything.  Past that the exact number no longer matters, so a task goes up to one more and
    then leaves the term out.
    """

    def limits(terms: np.ndarray) -> np.ndarray:
        return most[(terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]

    def merged(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Different pairs of term and context, as far as they matter, and the terms that need no more."""
        pairs = np.concatenate(parts)
        pairs = pairs[np.lexsort(pairs.T[::-1])]
        pairs = pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[: len(pairs)]]
        first = np.append(True, pairs[1:, 0] != pairs[:-1, 0])[: len(pairs)]
        at = np.arange(len(pairs))
        rank, limit = at - np.maximum.accumulate(np.where(first, at, 0)), limits(pairs[:, 0])
        return pairs[rank <= limit], pairs[rank == limit, 0]

    def batch(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"term": pairs[:, 0].view(np.int64), "context": pairs[:, 1].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, held, new = np.zeros(0, np.uint64), np.zeros((0, 2), np.uint64), []
        for _, texts in text_slices(batches):
            found = find_words(texts, NOT_ALPHANUMERIC, lower=True)
            keys = found.keys()
            at = np.flatnonzero(limits(keys))
            at = at[~np.isin(keys[at], common)]
            of = np.searchsorted(found.first, at, "right") - 1
            low = np.maximum(at - CONTEXT_WORDS, found.first[of])
            high = np.minimum(at + CONTEXT_WORDS + 1, found.first[of + 1])
            new.append(np.column_stack([keys[at], window_keys(keys, low, high)]))
            if sum(map(len, new)) >= GATHERED:
                held, enough = merged([held, *new])
                common, new = np.union1d(common, enough), []
                if len(held) >= 8 * GATHERED:
                    yield batch(held)
                    held = held[:0]
        yield batch(merged([held, *new])[0])

    return run


def private_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What to hide in every text: id, ``version`` (a hash of the text) and ``spans``.

    A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code
    points.  The kinds ``email``, ``ip``, ``card`` and ``phone`` come first, each by
    start; then ``general`` and ``removed`` terms, by start.

    A null text counts as empty and has no spans.  Rows that are equal in id
    and text get equal results.  Other columns are not looked at.  An empty
    table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("version")
    )
    found = stored(
        texts.mapInArrow(_find, f"id long, version long, n_words long, spans {SPAN_SQL}, near {NEAR_SQL}"), "personal-data"
    )
    near = found.select("id", "version", F.explode("near").alias("x")).select("id", "version", "x.*")
    contexts = near.select("entity", "term", "context").distinct()
    entities = near.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    pairs = stored(
        contexts.groupBy("entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= LEAST_CONTEXTS),
        "entity-terms",
    )
    total = found.agg(F.sum("n_words")).first()[0] or 0
    information = -F.log(F.col("n_entity") / F.lit(float(max(total, 2))))
    # With more contexts than this, a term's disclosure stays below the threshold.
    most = F.ceil(F.col("n_both") * F.exp((1 - GENERALISE) * information)) + 1
    # Words that entities everywhere have around them show too many contexts already and need no search.
    around = contexts.groupBy("term").agg((F.count_distinct("context") / CROWD).alias("n_around"))
    pairs = pairs.join(entities, "entity").withColumn("most", most).join(around, "term").where("n_around <= most")
    pairs = stored(pairs.drop("n_around"), "judged-terms")
    cells = (
        pairs.groupBy(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("cell"))
        .agg(F.max(F.least("most", F.lit(2**62))).cast("long").alias("most"))
        .toArrow()  # at most 2**FILTER_BITS rows
    )
    limits = np.zeros(1 << FILTER_BITS, np.int64)
    limits[cells.column("cell").to_numpy()] = cells.column("most").to_numpy()
    terms = (
        texts.select("text")
        .mapInArrow(_term_contexts(limits), "term long, context long")
        .distinct()
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    revealing = (
        pairs.join(terms, "term")
        .withColumn("given", F.log(F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))))
        .withColumn("disclosure", 1 + F.col("given") / information)
        .where(F.col("disclosure") >= GENERALISE)
        .select("entity", "term", "disclosure")
    )
    hidden = (
        near.join(revealing, ["entity", "term"])
        .groupBy("id", "version", "start", "end")
        .agg(F.max("disclosure").alias("disclosure"))
        .withColumn("kind", F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("general"))
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("terms"))
        .withColumn("terms", F.transform("terms", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))
    )
    # A null id is as good as any other to tell texts apart.
    hidden = hidden.withColumnsRenamed({"id": "hidden_id", "version": "hidden_version"})
    same = F.col("id").eqNullSafe(F.col("hidden_id")) & (F.col("version") == F.col("hidden_version"))
    return found.join(hidden, same, "left").select(
        F.col("id").alias(id_column),
        "version",
        F.concat("spans", F.coalesce("terms", F.array().cast(SPAN_SQL))).alias("spans"),
    )


def _hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            done, parts = 0, []
            for span in sorted(spans or [], key=lambda x: (x["start"], -x["end"])):
                if span["end"] <= done:
                    continue
                parts += [text[done : max(done, span["start"])], "" if span["kind"] == "removed" else f"[{span['kind']}]"]
                done = span["end"]
            texts.append("".join([*parts, text[done:]]) if parts else text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["spans"])


def hide_private(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, and revealing terms generalised or removed.

    All columns and rows stay; a null text stays null.  Rows with a null id are treated like others.
    """
    spans = (
        private_spans(docs, id_column, text_column)
        .where(F.size("spans") > 0)
        .groupBy(F.col(id_column).alias("_id"), F.col("version").alias("_version"))
        .agg(F.first("spans").alias("_spans"))
    )
    named = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_column]
    joined = docs.join(
        spans, docs[id_column].eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text_column]) == spans["_version"]), "left"
    ).select(*named, F.col(text_column).alias("text"), F.col("_spans").alias("spans"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema if f.name != "spans")
    back = {c: "text" if c == text_column else f"c{i}" for i, c in enumerate(docs.columns)}
    return joined.mapInArrow(_hide, fields).select(*(F.col(b).alias(c) for c, b in back.items()))
