"""Packing tokenized documents into sequences of a fixed length by cutting-stock patterns.

A document longer than a sequence fills whole sequences first; what remains of it is one
piece. The pieces' lengths form a histogram of a fixed number of classes, and a linear
program over cutting patterns (how many pieces of each class share a sequence) finds how
often to use which pattern. Only that histogram and the patterns exist on the driver:
their size is bounded by the number of classes. Pieces find their place by their rank
within their class, which Spark computes without bringing a class together.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from itertools import pairwise
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerflow.llm.batches import map_column, resident, save

REMEMBERED = 700_000  # chunks of text whose ids a worker remembers
WORDS_AT_ONCE = 64  # new words encoded as one text
CLASS_WIDTH = 16  # tokens: lengths are rounded up to a multiple of this for the plan
RANK_ROWS = 20_000  # pieces ranked together in one window partition


class ChunkTokenizer:
    """Token ids of whole texts from remembered ids of their space-separated chunks.

    Exact for tokenizers that split at white space, drop it, and part words from punctuation,
    underscores included.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        # Characters of the special tokens stay where they are: such a token must not be cut.
        special = {c for token in parts.get("added_tokens") or () for c in token["content"]}
        self.stops = "".join(c for c in punctuation if c not in special)
        suffix = parts["model"].get("end_of_word_suffix")
        self.letters: dict[str, bool] = {}
        self.last_of_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.last_of_word[[i for token, i in self.tokenizer.get_vocab(False).items() if token.endswith(suffix)]] = True

    def ends_word(self, char: str) -> bool:
        """Whether punctuation after ``char`` is parted from it: it must still be a letter or digit once normalized.

        Some letters become a plain letter and a mark, which would go with the punctuation.
        """
        if char not in self.letters:
            normalizer = self.tokenizer.normalizer
            plain = normalizer.normalize_str(char) if normalizer else char
            self.letters[char] = plain[-1:].isalnum()
        return self.letters[char]

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of new chunks; a word before punctuation is encoded without it."""
        words = {c: w for c in chunks if (w := c.rstrip(self.stops)) and w != c and self.ends_word(w[-1])}
        new = chunks.difference(words).union(words.values(), {c[len(w) :] for c, w in words.items()}).difference(self.known)
        letters = [c for c in new if c.isalpha()]
        for start in range(0, len(letters), 10_000):
            self.learn_words(letters[start : start + 10_000])
        others = list(new.difference(self.known))
        for start in range(0, len(others), 10_000):
            part = others[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, [array("I", e.ids).tobytes() for e in encoded], strict=True))
        self.known.update({c: self.known[w] + self.known[c[len(w) :]] for c, w in words.items()})

    def learn_words(self, words: list[str]) -> None:
        """Remember words of letters alone, encoded many at a time and cut after each word's last id.

        A word has at least one such id. Where a line holds more of them than words, the tokenizer
        parts one of its words, and none of the line is remembered.
        """
        lines = [words[at : at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        for line, found in zip(lines, encoded, strict=True):
            ids = np.array(found.ids, np.uint32)
            ends = (4 * np.flatnonzero(self.last_of_word[ids]) + 4).tolist()
            if len(ends) == len(line):
                data = ids.tobytes()
                self.known.update(zip(line, [data[a:b] for a, b in pairwise([0, *ends])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as native unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # str.split() also cuts at four control characters that are no white space to the tokenizer.
        chunks = [[t] if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        new = set().union(*chunks).difference(self.known)
        self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, row)) for row in chunks]
        for chunk in new:
            if len(chunk) > 64:
                del self.known[chunk]
        return ids


def quiet_tokenizer(definition: str) -> ChunkTokenizer:
    """A tokenizer without threads of its own: Spark already uses every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkTokenizer(definition)


def cut_texts(
    docs: DataFrame, definition: str, end_id: int, capacity: int = 4096, text: str = "text",
    keep: tuple[str, ...] = ("doc_id",), with_ids: bool = True,
) -> DataFrame:
    """The pieces of every document: ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``ids``.

    ``definition`` is the JSON of a tokenizer that drops white space. A document's ids are its
    text's and ``end_id``; a null text counts as empty and gives the end id alone. ``ids`` holds
    a piece's ids as little-endian unsigned 32-bit numbers, ``ids_crc32`` their checksum.
    Without ``with_ids`` that column is null, which spares sending it to the JVM.
    """
    end = np.array([end_id], "<u4").tobytes()

    def compute(texts: list[str]):
        rows = []
        for ids in resident(quiet_tokenizer, definition).encode(texts):
            ids += end
            cuts = range(0, len(ids), 4 * capacity)
            parts = [ids[at : at + 4 * capacity] for at in cuts]
            rows.append([
                {"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4, "ids": part if with_ids else None}
                for at, part in zip(cuts, parts, strict=True)
            ])
        return (rows,)

    piece = "start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint, ids: binary"
    return map_column(docs, text, compute, f"pieces array<struct<{piece}>>", keep).select(*keep, F.inline("pieces"))


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``room``: an unbounded knapsack."""
    worth = np.zeros(room + 1)
    choice = np.full(room + 1, -1)
    for space in range(1, room + 1):
        n = np.searchsorted(sizes, space, side="right")
        if n:
            totals = values[:n] + worth[space - sizes[:n]]
            pick = int(totals.argmax())
            if totals[pick] > worth[space - 1]:
                worth[space], choice[space] = totals[pick], pick
                continue
        worth[space] = worth[space - 1]
    counts = np.zeros(len(sizes), int)
    space = room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            counts[choice[space]] += 1
            space -= sizes[choice[space]]
    return float(worth[room]), counts


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """(pattern, times used) that place exactly ``demand`` pieces of each size (ascending).

    Column generation: the linear program starts with one pattern per size; its prices go to
    the knapsack, which returns the pattern that would save most, until no pattern can bring
    the bound more than ``gap`` closer. Patterns are used a whole number of times; the few
    pieces left by rounding down fill further sequences, longest first.
    """
    size = len(sizes)
    per = room // sizes
    patterns = [np.eye(size, dtype=int)[i] * per[i] for i in range(size)]
    inverse = np.diag(1.0 / per)
    used = demand / per
    while True:
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, room)
        if worth <= 1 + gap:
            break
        step = inverse @ pattern
        ratios = np.full(size, np.inf)
        np.divide(used, step, out=ratios, where=step > 1e-9)
        leaving = int(ratios.argmin())
        amount = ratios[leaving]
        used = np.maximum(used - amount * step, 0)
        used[leaving] = amount
        row = inverse[leaving] / step[leaving]
        inverse -= np.outer(step, row)
        inverse[leaving] = row
        patterns[leaving] = pattern
    plan = [(p, int(times + 1e-6)) for p, times in zip(patterns, used, strict=True) if times + 1e-6 >= 1]
    left = demand - sum((p * times for p, times in plan), np.zeros(size, int))
    # Rounding errors of the program could overshoot a demand by a piece: take such patterns back.
    for i, (pattern, times) in enumerate(plan):
        while times and (left < 0).any() and (pattern[left < 0] > 0).any():
            left, times = left + pattern, times - 1
        plan[i] = pattern, times
    while left.any():
        pattern, space = np.zeros(size, int), room
        while (fitting := np.flatnonzero((left > 0) & (sizes <= space))).size:
            largest = fitting[-1]
            n = min(left[largest], space // sizes[largest])
            pattern[largest] += n
            left[largest] -= n
            space -= n * sizes[largest]
        plan.append((pattern, 1))
    return [(p, n) for p, n in plan if n]


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (the tokens before it in its sequence).

    Needs columns ``length`` (1 to ``capacity``) and ``row``, a number of its own for each
    piece; ``pieces`` should be a stored table. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / CLASS_WIDTH).cast("int"))
    # Ranks within a class: numbered in buckets of its rows, after the buckets before them.
    total = pieces.count()
    bucketed = sized.withColumn("_bucket", F.col("row") % (total // RANK_ROWS + 1))
    in_bucket = bucketed.groupBy("_class", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_class").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = in_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    ranked = (
        bucketed.withColumn("_rank", F.row_number().over(Window.partitionBy("_class", "_bucket").orderBy("row")) - 1)
        .join(before, ["_class", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    histogram = {r["_class"]: r["n"] for r in sized.groupBy("_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = np.array(sorted(histogram), int)
    plan = cutting_plan(sizes, np.array([histogram[c] for c in sizes], int), capacity // CLASS_WIDTH) if total else []
    places, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in plan:
        for at in np.flatnonzero(pattern):
            c, each = int(sizes[at]), int(pattern[at])
            places.append((c, ranks[c], ranks[c] + each * times, each, sequence))
            ranks[c] += each * times
        sequence += times
    # At most a few rows for each pattern, of which there are no more than classes and rounded rests.
    table = spark.createDataFrame(places, "_class int, _from bigint, _to bigint, _each bigint, _first bigint")
    order = Window.partitionBy("sequence_id").orderBy("_class", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.join(F.broadcast(table), "_class")
        .where("_rank >= _from and _rank < _to")
        .withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
        .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)).cast("bigint"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_texts(docs: DataFrame, definition: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """The pieces of all ``docs`` (see :func:`cut_texts`, without ``ids``) with their places."""
    pieces = cut_texts(docs, definition, end_id, capacity, with_ids=False).drop("ids")
    stored = save(pieces.withColumn("row", F.monotonically_increasing_id()), "packing")
    return pack(stored, capacity).drop("row")
