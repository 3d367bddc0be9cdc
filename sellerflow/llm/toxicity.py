"""Toxicity scores of texts whose insults may be disguised.

Writers hide words by look-alike characters, spaces between letters and repeated letters. Such a
stretch is read as a noisy copy of plain text: a lattice offers for every character what it may
stand for, and a Viterbi search finds the reading that a character model of the corpus finds
most likely. Words, plain or restored, are then weighed by how much more often they occur in
texts labelled toxic, and a logistic model turns a text's weights into a score. Words in scripts
other than Latin are weighed as they stand.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.batches import map_column, resident, save
from sellerflow.llm.logistic import fit_logistic

Model = tuple[np.ndarray, dict[bytes, float], np.ndarray, frozenset[bytes]]  # as train() gives it
SYMBOLS = 27  # a to z and the gap between words
# What a character may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SUBSTITUTE, DROP_GAP, DROP_REPEAT = 1.5, 0.7, 0.7  # cost of each step of the noisy channel, in nats
LABELLED_ROWS = 10_000  # most labelled texts of each class to learn from
LEAST = 3  # toxic texts that a word must occur in to get a weight, and clean ones to count as plain
FREE = 2.0  # log-odds below which a word is no evidence
REMEMBERED = 700_000
NOTHING = b"", 0.0  # what is remembered of a word without weight


OTHER = 127
LETTER_RUNS = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=1)
def folding() -> np.ndarray:
    """Code point to ASCII: lower case, no accents; 0 for what is not seen, OTHER for letters of other scripts."""
    table = np.full(0x110000, ord("~"), "u1")
    table[0x20000:0x40000] = OTHER  # ideographs
    for code in range(0x20000):
        char = chr(code)
        if code < 128:
            table[code] = ord(char.lower()) if code > 32 else 32
        elif unicodedata.category(char) in ("Mn", "Cf"):
            table[code] = 0
        elif char.isspace():
            table[code] = 32
        elif "a" <= (plain := unicodedata.normalize("NFKD", char)[:1].lower()) <= "z":
            table[code] = ord(plain)
        elif char.isalpha():
            table[code] = OTHER
    # Cyrillic and Greek letters that look like Latin ones, and Latin ones that are no accented others.
    for char, plain in zip("аеорсухіѕјοανßæœøłđð", "aeopcyxisjoavsaooldd", strict=True):
        table[ord(char)] = ord(plain)
    return table


def fold(text: str) -> bytes:
    """The text in lower-case ASCII, one byte a character, invisible characters left out."""
    codes = np.frombuffer(text.encode("utf-32-le"), "u4")
    return folding()[codes].tobytes().replace(b"\0", b"")


def other_words(text: str, folded: bytes) -> set[bytes]:
    """The text's words with letters of other scripts; ideographs, written without spaces, in pairs."""
    if OTHER not in folded:
        return set()
    found = {word for word in LETTER_RUNS.findall(text.lower()) if OTHER in fold(word)}
    runs = [word for word in found if len(word) > 2 and max(word) >= "\u2e80"]
    return {word.encode() for word in found.union(run[i : i + 2] for run in runs for i in range(len(run) - 1))}


LETTERS = np.array([c - 96 if 97 <= c <= 122 else 0 for c in range(256)], "i4")
GAPS = bytes(c if 97 <= c <= 122 else 32 for c in range(256))


def count_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each four symbols follow one another in all texts: an array of SYMBOLS**4 numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**4, "i8")
        for batch in batches:
            for value in batch.column(0).to_pylist():
                codes = LETTERS[np.frombuffer(b"   " + fold(value) + b" ", "u1")]
                codes = codes[np.r_[True, True, True, (codes[3:] > 0) | (codes[2:-1] > 0)]]  # one gap between words
                fours = ((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS + codes[3:]
                np.add.at(total, fours, 1) if len(fours) < 50_000 else np.add(total, np.bincount(fours, minlength=len(total)), out=total)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"four": seen, "n": total[seen]})

    counts = docs.select(F.coalesce(text, F.lit("")).alias("text")).mapInArrow(count, "four bigint, n bigint")
    total = np.zeros(SYMBOLS**4)
    for four, n in counts.groupBy("four").agg(F.sum("n")).collect():  # no more rows than the alphabet allows
        total[four] = n
    return total


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """-log P(symbol | three before) with the probability given two before as a prior."""
    fours = counts.reshape(-1, SYMBOLS)
    threes = counts.reshape(SYMBOLS, -1, SYMBOLS).sum(axis=0) + 0.1
    shorter = threes / threes.sum(axis=1, keepdims=True)
    prior = np.tile(shorter, (SYMBOLS, 1))
    return -np.log((fours + 4 * prior) / (fours.sum(axis=1, keepdims=True) + 4)).astype("f4")


def restore(noisy: bytes, costs: np.ndarray, all_letters: bool = False) -> bytes:
    """The likeliest plain text behind a folded stretch, in letters and single spaces.

    With ``all_letters`` every sign that may stand for a letter does.
    """
    square = SYMBOLS * SYMBOLS
    # By the last three symbols: the cost of the best reading so far, and the reading.
    readings: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for char in noisy.decode():
        letters = char if "a" <= char <= "z" else LOOKS_LIKE.get(char, "")
        following: dict[int, tuple[float, tuple]] = {}

        def offer(state: int, cost: float, reading: tuple) -> None:
            if state not in following or cost < following[state][0]:
                following[state] = cost, reading

        for state, (cost, reading) in readings.items():
            for letter in letters:
                code = ord(letter) - 96
                price = 0 if letter == char else SUBSTITUTE
                offer(state % square * SYMBOLS + code, cost + price + float(costs[state, code]), (reading, letter))
                if code == state % SYMBOLS:
                    offer(state, cost + price + DROP_REPEAT, reading)
            if not ("a" <= char <= "z" or all_letters and letters):
                offer(state, cost + (SUBSTITUTE if letters else DROP_GAP), reading)
                if state % SYMBOLS:
                    offer(state % square * SYMBOLS, cost + float(costs[state, 0]), (reading, " "))
        readings = following
    _, reading = min(((cost + float(costs[state, 0]), reading) for state, (cost, reading) in readings.items()), key=lambda r: r[0])
    letters = []
    while reading:
        reading, letter = reading
        letters.append(letter)
    return "".join(reversed(letters)).encode()


# Single letters (or look-alikes) kept apart by single signs.
SPACED = re.compile(rb"(?<![a-z0-9@$!|])[a-z0-9@$!|](?:[ ._*~-][a-z0-9@$!|](?![a-z0-9@$!|])){3,}")
DISGUISED = re.compile(rb"[a-z][0-9@$!|+(]+[a-z]|^[0-9@$!|+(]+[a-z]{2}|[a-z]{2}[0-9@$|+]+$|([a-z])\1\1")


class Reader:
    """Reads texts as sets of words, restoring disguised ones."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs
        self.readings: dict[bytes, list[bytes]] = {}

    def read(self, token: bytes) -> list[bytes]:
        """The words in a stretch without spaces, or in a spaced-out word."""
        known = self.readings.get(token)
        if known is None:
            if len(self.readings) > REMEMBERED:
                self.readings.clear()
            known = token.translate(GAPS).split()
            bare = token.strip(b".,;:!?\"'()[]{}*&%#~-_ ")
            if DISGUISED.search(bare) or SPACED.fullmatch(bare):
                known = known + restore(bare, self.costs).split()
            if len(token) < 64:
                self.readings[token] = known
        return known

    def tokens(self, text: str) -> set[bytes]:
        """The text's different stretches without spaces, and its words written letter by letter."""
        folded = fold(text)
        tokens = set(folded.split())
        tokens.update(m[0] for m in SPACED.finditer(folded) if len(set(m[0])) > 4)
        return tokens

    def words(self, text: str) -> set[bytes]:
        return {word for token in self.tokens(text) for word in self.read(token)} | other_words(text, fold(text))


# Neighbouring fragments of words, whatever parts them.
FRAGMENT = rb"[a-z0-9@$!|+(]"
FRAGMENTS = re.compile(rb"(?<!%b)%b{1,4}+(?:[^a-z0-9@$!|+(]{1,3}+%b{1,4}+(?!%b))+" % ((FRAGMENT,) * 4))
PARTS = re.compile(FRAGMENT + rb"+")
# Each sign as a letter it may stand for, with l as i, for which the same signs stand.
OUTLINE = bytes(ord(LOOKS_LIKE.get(chr(c), chr(c))[0].replace("l", "i")) for c in range(256))
NO_LETTERS = bytes(c for c in range(256) if not 97 <= c <= 122)
NO_SIGNS = bytes(c for c in NO_LETTERS if chr(c) not in LOOKS_LIKE)
REPEATS = re.compile(rb"(.)\1+")


def outline(token: bytes) -> bytes:
    """What all disguises of a word by look-alike and repeated characters have in common."""
    return REPEATS.sub(rb"\1", token.translate(OUTLINE, NO_SIGNS))


class Scorer(Reader):
    """Weighs texts. Only what may hide a word with a weight, by its outline, is restored."""

    def __init__(self, costs: np.ndarray, weights: dict[bytes, float], logistic: np.ndarray, common: frozenset[bytes] = frozenset()):
        super().__init__(costs)
        self.weights, self.logistic, self.common = weights, logistic, common
        self.heaviest: dict[bytes, tuple[bytes, float]] = {}
        self.starts = {outline(w) for w in weights if len(w) > 3 and w.isascii()}
        self.lengths = sorted({len(start) for start in self.starts})
        self.together = 2 * max(self.lengths, default=0)  # fragments that may make up one word
        self.short = {w.translate(OUTLINE) for w in weights if len(w) < 4}
        self.short_outlines = {outline(w) for w in self.short}

    def read(self, token: bytes) -> list[bytes]:
        """The words in a stretch, with those that it may hide."""
        words = token.translate(GAPS).split()
        if b" " in token:
            return words + restore(token, self.costs).split()
        for bare in {token, token.lstrip(b"(")}:
            plain = bare.strip(NO_LETTERS)
            if plain in self.common or plain == bare and not REPEATS.search(bare):
                continue
            for drawn in {outline(bare), outline(bare.translate(None, NO_LETTERS))}:
                if drawn in self.short_outlines or any(drawn[:n] in self.starts for n in self.lengths):
                    words += restore(bare, self.costs).split() + restore(bare, self.costs, all_letters=True).split()
                    break
        return words

    def tokens(self, text: str) -> set[bytes]:
        """The text's different stretches without spaces, and fragments that may make up a word with a weight."""
        folded = fold(text)
        tokens = set(folded.split())
        for run in FRAGMENTS.finditer(folded):
            parts = PARTS.findall(run[0])
            if self.common.issuperset(parts):
                continue
            for i in range(len(parts) - 1):
                near = parts[i : i + self.together]
                drawn, own = outline(b"".join(near)), len(outline(near[0]))
                if any(n > own and drawn[:n] in self.starts for n in self.lengths) or any(
                    b"".join(near[:n]).translate(OUTLINE) in self.short for n in (2, 3)
                ):
                    tokens.add(b" ".join(near))
        return tokens

    def weigh(self, token: bytes) -> tuple[bytes, float]:
        """The weightiest word of a token, and its weight."""
        weighed = [(self.weights.get(w, 0.0), w) for w in self.read(token)]
        weight, word = max(weighed, default=(0.0, b""))
        return (word, weight) if weight else NOTHING

    def score(self, text: str) -> float:
        heaviest = self.heaviest
        if len(heaviest) > REMEMBERED:
            heaviest.clear()
        found = {word: self.weights[word] for word in other_words(text, fold(text)) & self.weights.keys()}
        for token in self.tokens(text):
            known = heaviest.get(token)
            if known is None:
                known = heaviest[token] = self.weigh(token)
            if known[1]:
                found[known[0]] = known[1]
        return float(1 / (1 + np.exp(-(self.logistic @ evidence(list(found.values()))))))


def evidence(weights: list[float]) -> np.ndarray:
    """What the logistic model sees of a text: a constant, its highest weight and how much all others add."""
    highest = max(weights, default=0.0)
    return np.array([1.0, highest, np.log1p(sum(weights) - highest)])


def train(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> Model:
    """(letter costs, weight by word, logistic model, common words) from ``docs`` and ``labels``.

    The character model counts all of ``docs``. Weights rest on at most LABELLED_ROWS labelled
    texts of each class, of those where ``may_learn`` (over doc_id) holds, which also bounds the
    model's size; a text whose labels disagree counts as toxic. Without labelled texts of both classes all weights are zero.
    """
    costs = letter_costs(count_letters(docs))
    usable = labels.where("doc_id is not null and toxic is not null")
    usable = (usable if may_learn is None else usable.where(may_learn)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # bounded by LABELLED_ROWS
    sizes = {y: max(1, min(LABELLED_ROWS, totals.get(y, 0))) for y in (0, 1)}

    def read(texts: list[str]):
        reader = resident(new_reader, costs.tobytes())
        return ([sorted(w.decode() for w in reader.words(t)) for t in texts],)

    stored = save(map_column(sample, "text", read, "words array<string>", ("toxic",)), "toxicity")

    def count(label: int) -> DataFrame:
        """In how many of the label's texts each word occurs."""
        return stored.where(F.col("toxic") == label).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    # Bound on the binomial chance that so many of a word's texts are toxic ones. More texts
    # bring more words to be mistaken about, so the chance must be below one in their number.
    both = count(1).where(F.col("n") >= LEAST).join(count(0).withColumnRenamed("n", "clean"), "word", "left").fillna(0, ["clean"])
    share, n, c = sizes[1] / (sizes[0] + sizes[1]), F.col("n"), F.col("clean")
    sure = n * F.log(n / (n + c) / share) + F.when(c > 0, c * F.log(c / (n + c) / (1 - share))).otherwise(0.0)
    telling = both.where(n / (n + c) > share).withColumn("sure", sure).where(F.col("sure") >= float(np.log(sizes[0] + sizes[1])))
    seen = {r["word"]: (r["n"], r["clean"]) for r in telling.collect()}  # words of the bounded sample
    plain = count(0).where((F.col("n") >= LEAST) & (F.length("word") > 1))
    common = frozenset(r["word"].encode() for r in plain.collect())

    def weigh(word: str, own_toxic: int = 0, own_clean: int = 0) -> float:
        if word not in seen:
            return 0.0
        a = (seen[word][0] - own_toxic + 0.1) / (sizes[1] + 1)
        b = (seen[word][1] - own_clean + 0.5) / (sizes[0] + 1)
        return max(0.0, float(np.log(a / b)) - FREE)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as it looks by the counts of all others."""
        for batch in batches:
            rows = [
                evidence([weigh(w, y, 1 - y) for w in words]).tolist()
                for y, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "seen": pa.array(rows, pa.list_(pa.float64()))})

    rows = stored.mapInArrow(observe, f"toxic {dict(stored.dtypes)['toxic']}, seen array<double>").collect()  # the bounded sample
    weights = {word.encode(): w for word in seen if (w := weigh(word)) > 0}
    if len({r["toxic"] for r in rows}) < 2:
        return costs, {}, np.array([-3.0, 0.0, 0.0]), common
    y = np.array([r["toxic"] for r in rows], float)
    share = np.where(y == 1, totals[1] / sizes[1], totals[0] / sizes[0])  # as in all labelled texts
    return costs, weights, fit_logistic(np.array([r["seen"] for r in rows]), y, share), common


def new_reader(costs: bytes) -> Reader:
    return Reader(np.frombuffer(costs, "f4").reshape(-1, SYMBOLS))


def new_scorer(costs: bytes, weights: tuple, logistic: bytes, common: frozenset[bytes]) -> Scorer:
    return Scorer(np.frombuffer(costs, "f4").reshape(-1, SYMBOLS), dict(weights), np.frombuffer(logistic), common)


def packed_model(model: Model) -> tuple[bytes, tuple, bytes, frozenset[bytes]]:
    """A model of :func:`train` as :func:`new_scorer` takes it."""
    costs, weights, logistic, common = model
    return costs.tobytes(), tuple(weights.items()), logistic.tobytes(), common


def score_texts(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score`` (0 to 1) of every text under a model of :func:`train`; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(packed_model(model))

    def compute(texts: list[str]):
        scorer = resident(new_scorer, *sent.value)
        return ([scorer.score(t) for t in texts],)

    return map_column(docs, "text", compute, "score double", keep)
