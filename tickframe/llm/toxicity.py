"""Toxicity scores of texts whose words may be disguised.

Writers hide insults behind digits and signs, repeated letters and spacing.
A disguised word is read as a noisy channel: every character stands for
itself or for letters it looks like, repeats may collapse and separators may
vanish or stand between words.  The Viterbi algorithm finds the likeliest letters under a character
language model that is counted over the whole collection.

The score comes from words and beginnings of words that labelled toxic texts
use more than others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import NOT_ALPHANUMERIC, SPACES, byte_class, find_words, text_slices

#: Most labelled texts that are learned from.
LEARNED_TEXTS = 20_000
#: Least log-likelihood ratio of a sign (a word or the beginning of one); chance reaches it about once in ten million words.
EVIDENCE = 28
#: Least weight of a sign: toxic texts use it some 20 times as often as others.
#: Weaker ones add up in long texts, whatever these say.
LEAST_WEIGHT = 3
#: Bytes of the beginnings of words that are signs.
BEGINNINGS = (4, 5, 6)
#: Characters of a disguised word that are decoded at once; longer words are read in overlapping stretches.
STRETCH = 40

#: Letters that a character may stand for, besides itself.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h",
}
#: Log probabilities of a look-alike, of a left-out separator and of a collapsed repeat.
ALIKE, LEFT_OUT, COLLAPSED = -1.0, -0.5, -0.5

#: Letters of the language model: 0 between words, a to z, and 27 for all others.
LETTERS = 28
_letter = np.zeros(256, np.int64)
_letter[97:123] = _letter[65:91] = np.arange(1, 27)
_letter[128:] = 27

_IS_LETTER = byte_class((65, 90), (97, 122), (128, 255))
_IS_SIGN = np.isin(np.arange(256), [ord(c) for c in LOOKS_LIKE])
_ENDS_WORD = byte_class((48, 57)) | np.isin(np.arange(256), [ord(c) for c in "@$"])
#: Bytes that begin a character.
_BEGINS = ~byte_class((0x80, 0xBF))
_REPEATS = re.compile(r"(.)\1{3,}")


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all runs of four letters."""
    total = np.zeros(LETTERS**4, np.int64)
    for _, texts in text_slices(batches):
        raw = np.frombuffer(b"\n".join([b"", *texts.cast(pa.binary()).to_pylist(), b""]), np.uint8)
        x = _letter[raw]
        x = x[np.append(True, (x[1:] > 0) | (x[:-1] > 0))]
        runs = ((x[:-3] * LETTERS + x[1:-2]) * LETTERS + x[2:-1]) * LETTERS + x[3:]
        total += np.bincount(runs, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"run": seen, "n": total[seen]})


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after three others, smoothed by shorter contexts."""
    counts = counts.reshape((LETTERS,) * 4).astype(float)
    p = np.full(LETTERS, 1 / LETTERS)
    for known in range(4):
        n = counts.sum(axis=tuple(range(3 - known)))
        p = (n + 5 * p) / (n.sum(axis=-1, keepdims=True) + 5)
    return np.log(p).reshape(-1, LETTERS)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised word, or several words, by the Viterbi algorithm."""
    best: dict[int, tuple[float, str]] = {0: (0.0, "")}
    word = word.lower()
    at = 0
    while at < len(word):
        c = word[at]
        run = 1
        while at + run < len(word) and word[at + run] == c:
            run += 1
        at += run
        if c.isalpha():
            choices = [(c * run, 0.0)] if run < 3 else []
            choices += [(c * n, COLLAPSED) for n in (1, 2) if n < run]
        else:
            choices = [(x * n, run * ALIKE) for x in LOOKS_LIKE.get(c, "") for n in {1, min(run, 2)}]
            if not c.isdigit():
                choices += [("", LEFT_OUT), (" ", 0.0)]
            choices = choices or [("", LEFT_OUT * run)]
        then: dict[int, tuple[float, str]] = {}
        for state, (score, text) in best.items():
            for letters, cost in choices:
                value, to = score + cost, state
                for x in letters:
                    code = ord(x) - 96 if "a" <= x <= "z" else 27 * (x != " ")
                    value += model[to, code]
                    to = to % LETTERS**2 * LETTERS + code
                if to not in then or value > then[to][0]:
                    then[to] = value, text + letters
        best = then
    return max((score + model[state, 0], text) for state, (score, text) in best.items())[1]


def _stretches(word: str) -> Iterator[str]:
    """A word with at most three repeats in a row, cut into overlapping stretches if it is long."""
    word = _REPEATS.sub(r"\1\1\1", word)
    for low in range(0, max(1, len(word) - STRETCH // 2), STRETCH // 2):
        yield word[low : low + STRETCH]


def _spelled(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Runs of three or more single letters or look-alikes with anything between them, as in "i.d.i 0 t"."""
    raw = find_words(texts).raw
    space = SPACES[raw]
    alone = _IS_SIGN[raw]  # signs count as letters between spaces only, as they end sentences too
    alone[1:] &= space[:-1]
    alone[:-1] &= space[1:]
    inside = _IS_LETTER[raw] | _ENDS_WORD[raw] | alone
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    characters, letters = (np.append(0, np.cumsum(flags)) for flags in (_BEGINS[raw], _IS_LETTER[raw]))
    begin = np.append(0, np.cumsum([len(t) + 1 for t in texts.cast(pa.binary()).to_pylist()]))
    of = np.searchsorted(begin, start, "right") - 1
    single = characters[end] - characters[start] == 1
    joined = single[1:] & single[:-1] & (of[1:] == of[:-1])
    for low, high in np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8))).reshape(-1, 2):
        if high - low >= 2 and letters[end[high]] > letters[start[low]]:
            yield int(of[low]), "".join(raw[start[low] : end[high]].tobytes().decode().split())


def disguised(texts: pa.Array) -> tuple[list[int], list[str]]:
    """Words that may hide others, by look-alikes, repeats or separated letters, each with the index of its text."""
    found = find_words(texts, SPACES)
    x = found.raw
    letter, inside = _IS_LETTER[x], ~SPACES[x]
    odd = np.zeros(len(x) + 1, np.int64)
    odd[1:-1] = _IS_SIGN[x[:-1]] & letter[1:]
    odd[2:] |= _ENDS_WORD[x[1:]] & letter[:-1]
    odd[3:] |= (x[:-2] == x[1:-1]) & (x[1:-1] == x[2:]) & letter[2:]
    odd = np.cumsum(odd * np.append(0, inside))
    words = np.flatnonzero(odd[found.end] > odd[found.start])
    own = (np.searchsorted(found.first, words, "right") - 1).tolist()
    hidden = [(i, x[found.start[w] : found.end[w]].tobytes().decode()) for i, w in zip(own, words)]
    pairs = [(i, stretch) for i, word in [*hidden, *_spelled(texts)] for stretch in _stretches(word)]
    return [i for i, _ in pairs], [stretch for _, stretch in pairs]


@dataclass
class ToxicityModel:
    """Letters, signs with their weights, and the curve from weight to score."""

    letters: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    offset: float = -3.0

    def score(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * weight + self.offset, -50, 50)))


def _signs(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct sign, also of restored words."""
    hidden = [""] * len(texts)
    read: dict[str, str] = {}
    for of, word in zip(*disguised(texts)):
        if word not in read:
            read[word] = restore(word, letters)
        hidden[of] += f" {read[word]}"
    own, keys = [], []
    for source in (texts, pa.array(hidden, pa.string())):
        found = find_words(source, NOT_ALPHANUMERIC, lower=True)
        of = np.repeat(np.arange(len(source)), np.diff(found.first))
        size = found.end - found.start
        own.append(of)
        keys.append(found.keys())
        for n in BEGINNINGS:
            longer = size > n
            own.append(of[longer])
            keys.append(found.prefix_keys(n)[longer])
    return np.concatenate(own), np.concatenate(keys)


def _sign_counts(letters) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            toxic = rows.column("toxic").to_numpy() > 0
            of, keys = _signs(texts, letters.value)
            order = np.lexsort((of, keys))
            of, keys = of[order], keys[order]
            new = np.append(True, (of[1:] != of[:-1]) | (keys[1:] != keys[:-1]))[: len(of)]
            signs, at = np.unique(keys[new], return_inverse=True)
            hit = toxic[of[new]]
            yield pa.RecordBatch.from_pydict({
                "sign": signs.view(np.int64),
                "toxic": np.bincount(at[hit], minlength=len(signs)),
                "clean": np.bincount(at[~hit], minlength=len(signs)),
            })

    return run


def _weigh(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Weight of the distinct signs in each text, on a logarithmic scale."""
    total = np.zeros(len(texts))
    if not len(model.signs):
        return total
    of, keys = _signs(texts, model.letters)
    at = np.minimum(np.searchsorted(model.signs, keys), len(model.signs) - 1)
    hit = model.signs[at] == keys
    pairs = np.unique(of[hit] * len(model.signs) + at[hit])
    np.add.at(total, pairs // len(model.signs), model.weights[pairs % len(model.signs)])
    return np.log1p(total)


def _score(model, column: str, name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, column):
            scores = model.value.score(_weigh(texts, model.value))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*rows.schema.names, name])

    return run


def _fit_curve(weight: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak prior.

    Steps that would make the fit worse are halved, as texts that separate
    cleanly would otherwise throw the method off.
    """
    x = np.column_stack([weight, np.ones(len(weight))])
    prior = w = np.array([0.5, -3.0])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - toxic * z).sum() + 0.05 * ((w - prior) ** 2).sum())

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (toxic - p) - 0.1 * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() <= 1e-9:
            break
    return float(max(w[0], 0.0)), float(w[1])


def _excess(seen: Column, usual: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / usual)).otherwise(0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """A model from all texts (for the language model) and from labelled ones.

    At most ``LEARNED_TEXTS`` labelled texts are used, chosen by a hash of their
    id: four fifths to weigh the signs, the rest to fit the score.  Null labels
    and labels without a text don't count.  Without toxic or without clean
    texts the model gives every text the same low score.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = np.zeros(LETTERS**4, np.int64)
    runs = texts.select("text").mapInArrow(_count_letters, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    counts[runs.column("run").to_numpy()] = runs.column("n").to_numpy()  # at most LETTERS**4 rows
    model = ToxicityModel(letter_model(counts), np.zeros(0, np.uint64), np.zeros(0))
    letters = spark.sparkContext.broadcast(model.letters)
    chosen = (
        labels.where(F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("id"), (F.col(label_column) > 0).cast("int").alias("toxic"))
        .withColumn("order", F.xxhash64("id"))
        .orderBy("order", "id", "toxic")
        .limit(LEARNED_TEXTS)
        .withColumn("fits", F.pmod("order", F.lit(5)) == 0)
    )
    learned = texts.join(F.broadcast(chosen), "id").select("text", "toxic", "fits")
    signs = (
        learned.where("not fits")
        .mapInArrow(_sign_counts(letters), "sign long, toxic long, clean long")
        .groupBy("sign")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    size = learned.where("not fits").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not size[0] or not size[1]:
        return model
    share = (F.col("toxic") + 0.5) / (size[0] + 1.0), (F.col("clean") + 0.5) / (size[1] + 1.0)
    usual = (F.col("toxic") + F.col("clean")) / float(size[0] + size[1])
    evidence = sum(
        _excess(F.col(c), usual * n) + _excess(n - F.col(c), n - usual * n) for c, n in (("toxic", size[0]), ("clean", size[1]))
    )
    best = (
        signs.withColumn("weight", F.log(share[0] / share[1]))
        .withColumn("evidence", 2 * evidence)
        .where((F.col("weight") > LEAST_WEIGHT) & (F.col("evidence") > EVIDENCE))
        .select("sign", "weight")
        .toArrow()  # each needs several of the learned texts
    )
    keys = best.column("sign").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model.signs, model.weights = keys[order], best.column("weight").to_numpy()[order]
    weigh = spark.sparkContext.broadcast(model)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_weigh(texts, weigh.value)), rows.column("toxic")], ["weight", "toxic"])

    held = learned.where("fits").select("text", "toxic").mapInArrow(weights, "weight double, toxic int").toArrow()
    if len(held):
        model.slope, model.offset = _fit_curve(held.column("weight").to_numpy(), held.column("toxic").to_numpy())
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text; higher means likelier toxic.

    A null or empty text gets the score of a text without any sign.  Very long
    texts and words are read whole, and repeated rows score alike.  All rows and columns stay; an earlier column with the name of the score is replaced.
    """
    docs = docs.drop(score_column)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(
        _score(docs.sparkSession.sparkContext.broadcast(model), text_column, score_column), f"{fields}, `{score_column}` double"
    )
