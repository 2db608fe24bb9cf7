"""Documents packed into token sequences of bounded length.

Packing is vector bin packing.  A sequence has room for tokens, for documents and
for attention cost (the sum of the squared piece lengths); a piece fits only if all
three allow it.  Of the pieces that fit, the one is placed that leaves the
smallest weighted residual norm, or that has the largest weighted dot product
with the room left.  Pieces of one length are interchangeable, so each step
looks at lengths, not at pieces.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import sorted_groups, text_slices

#: Pieces that one task packs together.  Each such group wastes part of a
#: sequence at most.
PACKED_TOGETHER = 32768
#: Bytes of the words and ids that a worker remembers, and what each entry takes besides.
KNOWN_BYTES, ENTRY_BYTES = 640 << 20, 110
#: Lower-case letters that no normalization changes, then punctuation other than an apostrophe.
COMMON_WORD = re.compile(r"([a-zß-öø-ÿа-яё]+)([!-&(-/:-@\[-`{-~]*)")


class Spelling(dict):
    """How a tokenizer spells letters before it merges them, for ``str.translate``."""

    def __init__(self, tokenizer) -> None:
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: int) -> str:
        self[letter] = spelt = "".join(part for part, _ in self.split(chr(letter)))
        return spelt


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit numbers, remembered once found.

    Tokenizers that drop white space encode a text as its words one after
    another.  Others (tested when it is made) get whole texts.  If the
    tokenizer also ignores case, a word of common letters goes straight to its
    merges, which takes a third of the time.
    """

    def __init__(self, definition: str, most: int = KNOWN_BYTES) -> None:
        from tokenizers import Tokenizer

        self.held, self.most = 0, most
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self._ids("One two.\n") == self._ids("One") + self._ids("two.")
        self.plain = False
        if self.by_word and self.tokenizer.pre_tokenizer:
            self.merges, self.spelling = self.tokenizer.model, Spelling(self.tokenizer)
            self.plain = all(self._ids(x.upper() + ",") == self._merged(x) + self._ids(",") for x in ("two", "déjà", "слово"))

    def _ids(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids := self.tokenizer.encode(text, add_special_tokens=False).ids)}I", *ids)

    def _merged(self, letters: str) -> bytes:
        spelt = letters if letters.isascii() else letters.translate(self.spelling)
        ids = [token.id for token in self.merges.tokenize(spelt)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if self.held >= self.most:
            self.clear()
            self.held = 0
        text = word.decode()
        found = self.plain and COMMON_WORD.fullmatch(text.lower())
        if not found:
            ids = self._ids(text)
        elif found[1] == text:
            ids = self._merged(text)
        else:
            ids = self[found[1].encode()]
            if found[2]:
                ids += self[found[2].encode()]
        self[word] = ids
        self.held += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._ids(text.decode())
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[int, WordEncoder] = {}


def _tokenize(definition, length: int, end_id: int, known_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(definition.value.encode())
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(definition.value, known_bytes))
        end = np.array([end_id], "<u4").tobytes()
        for rows, texts in text_slices(batches):
            of, piece, ids = [], [], []
            for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
                all_ids = encoder.encode(text) + end
                cuts = range(0, len(all_ids), 4 * length)
                of += [row] * len(cuts)
                piece += range(len(cuts))
                ids += [all_ids[at : at + 4 * length] for at in cuts]
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(of)),
                    pa.array(piece),
                    pa.array(piece.astype(np.int64) * length),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids"],
            )

    return run


def token_pieces(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = 2048, end_id: int = 0,
    known_bytes: int = KNOWN_BYTES,
) -> DataFrame:
    """The token ids of every text in pieces: id, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer`` is the path of a tokenizer definition that the driver reads.
    A text's ids end with ``end_id``.  Only texts of more than ``length`` ids
    are cut.  ``ids`` holds little-endian unsigned 32-bit numbers.  A null or
    empty text is its end id alone; repeated rows give repeated pieces.
    A worker remembers words in up to ``known_bytes`` of memory, which saves time.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(_tokenize(definition, length, end_id, known_bytes), "id long, piece int, start long, length long, ids binary")
        .withColumnRenamed("id", id_column)
    )


def best_fit(
    lengths: np.ndarray,
    tokens: int,
    documents: int,
    attention: int,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1),
    by: str = "residual",
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``by`` is ``residual`` (smallest norm of the room left) or ``dot`` (largest
    dot product of need and room); ``weights`` are those of tokens, documents
    and attention cost.
    """
    order = np.argsort(lengths, kind="stable")
    kinds, first, left = np.unique(lengths[order], return_index=True, return_counts=True)
    need = np.column_stack([kinds / tokens, np.full(len(kinds), 1 / documents), kinds.astype(float) ** 2 / attention])
    if len(need) and need.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    w = np.array(weights)
    # Longer pieces need more of everything, so those that fit are the first ones.
    own = need**2 @ w if by == "residual" else np.zeros(len(need))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while len(kinds):
        room, at = np.ones(3), 0
        while len(kinds):
            fits = min(kinds.searchsorted(tokens - at, "right"), need[:, 2].searchsorted(room[2] + 1e-9, "right"))
            if not fits or need[0, 1] > room[1] + 1e-9:
                break
            # The squared norm of room - need, without the part that all pieces share.
            value = need[:fits] @ (room * w * (2 if by == "residual" else 1)) - own[:fits]
            best = int(value.argmax())
            left[best] -= 1
            piece = order[first[best] + left[best]]
            sequence[piece], offset[piece] = number, at
            at += int(kinds[best])
            room = room - need[best]
            if not left[best]:
                kinds, first, left, need, own = (np.delete(x, best, axis=0) for x in (kinds, first, left, need, own))
        number += 1
    return sequence, offset


def _pack(tokens: int, documents: int, attention: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["packed_with"]):
            sequence, offset = best_fit(table.column("length").to_numpy(), tokens, documents, attention)
            sequence += table.column("packed_with")[0].as_py() << 32
            out = table.drop_columns(["packed_with"])
            out = out.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from out.to_batches()

    return run


def pack_pieces(pieces: DataFrame, tokens: int = 2048, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each is placed.

    ``pieces`` needs a ``length`` of 1 to ``tokens``; its other columns are kept.
    Every sequence holds at most ``tokens`` tokens, ``documents`` pieces and an
    ``attention`` cost (the sum of squared lengths), without gaps from offset
    0 on.  The last two default to values that any full sequence keeps to.
    An empty table gives an empty result.
    """
    number = "_piece_number"  # rows may be equal, so each gets a number of its own
    pieces = stored(pieces.withColumn(number, F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // PACKED_TOGETHER))
    placed = (
        pieces.select(number, "length", F.pmod(F.xxhash64(number), F.lit(groups)).alias("packed_with"))
        .repartition(groups, "packed_with")
        .sortWithinPartitions("packed_with", "length")
        .mapInArrow(
            _pack(tokens, documents or tokens, attention or tokens * tokens),
            f"{number} long, length long, sequence_id long, offset long",
        )
    )
    return pieces.join(placed.drop("length"), number).drop(number)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence: ``sequence_id``, ``length`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
    )
