"""SentencePiece BPE encoding and decoding with a table of each prefix's last token.

The BPE encoding of a text has two useful properties. The encoding of a prefix that ends at
a token boundary is the start of the whole encoding, and a token sequence is an encoding
exactly if each two neighbours, joined, encode to themselves. So every prefix of a word has
one possible last token: of the vocabulary's pieces that end there, the one whose left
neighbour (the last token of the shorter prefix) it can stand beside. An automaton lists
the pieces that end at each place; the ids are then read off backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from sellerflow.llm.batches import map_column

SPACE = "▁"
# Words and token pairs a worker remembers before it starts afresh: bounds its memory.
REMEMBERED = 600_000
OUTSIDE = -1


def separable_words(pieces: Iterable[str]) -> re.Pattern:
    """A pattern that cuts a text into parts no piece reaches across, to be encoded alone.

    A part is a run of letters and digits, or of other characters, with the spaces before it.
    Letters that the vocabulary joins to punctuation count as punctuation; if a piece holds a
    space after another character, the whole text is one part.
    """
    loose = ""
    while True:
        words = re.compile(rf"(?s){SPACE}*[^\W_{loose}]+|{SPACE}*(?:[_{loose}]|[^\w{SPACE}])+|{SPACE}+")
        mixed = [piece for piece in pieces if len(words.findall(piece)) > 1]
        more = {c for piece in mixed for c in piece if c.isalnum()} - set(loose)
        if not mixed:
            return words
        if not more or any(SPACE in piece.lstrip(SPACE) for piece in mixed):
            return re.compile("(?s).+")
        loose += "".join(sorted(more))


class PieceModel:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.normalize = processor.normalize
        self.end_id = processor.eos_id()
        self.pieces = {i: processor.id_to_piece(i) for i in plain}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surfaces = [b""] * size
        for piece, i in self.ids.items():
            self.surfaces[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([b])
        self.endings = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.endings.add_word(piece, (len(piece), i))
        self.endings.make_automaton()
        self.words = separable_words(self.ids)
        self.encoded: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: join the best-scored neighbours, leftmost first, while any join."""
        parts = list(text)
        while len(parts) > 1:
            scored = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scored)
            if best == -np.inf:
                break
            at = scored.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side (``left`` OUTSIDE: nothing there joins)."""
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        pair = [self.pieces[i] for i in (left, right) if i != OUTSIDE]
        self.fits[left, right] = known = self.merged("".join(pair)) == pair
        return known

    def word_ids(self, word: str) -> bytes:
        """Ids of a word as native 32-bit numbers."""
        fits = self.fits
        # By prefix length: the id and the length of its last token. A character outside the
        # vocabulary is a token of its own that joins nothing, like the start of the word.
        last, lengths = [OUTSIDE] * (len(word) + 1), [1] * (len(word) + 1)
        found = -1
        for at, (length, token) in self.endings.iter(word):  # by end, longest first
            if at != found:
                left = last[at + 1 - length]
                fit = fits.get((left, token))
                if fit or fit is None and self.compatible(left, token):
                    last[at + 1], lengths[at + 1], found = token, length, at
        ids = array("i")
        at = len(word)
        while at:
            if last[at] == OUTSIDE:
                ids.extend([self.byte_ids[b] for b in reversed(word[at - 1].encode())])
            else:
                ids.append(last[at])
            at -= lengths[at]
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without an end id."""
        known, parts = self.encoded, []
        for word in self.words.findall(self.normalize(text)):
            ids = known.get(word)
            if ids is None:
                if len(known) > REMEMBERED:
                    known.clear()
                ids = self.word_ids(word)
                if len(word) < 64:
                    known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), "i4")

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; the space put before the first word is taken off."""
        surfaces = self.surfaces
        return b"".join([surfaces[i] for i in ids]).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(model: bytes) -> PieceModel:
    """One model per worker process, whatever number of tasks it runs."""
    return PieceModel(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``ids`` (the text's tokens and an end id) and ``decoded`` (the text those ids spell).

    ``model`` is the content of a SentencePiece BPE model file. A null text counts as empty
    and gives the end id alone; repeated rows give repeated results.
    """

    def compute(texts: list[str]):
        pieces = loaded(model)
        end = np.array([pieces.end_id], "i4")
        ids = [np.concatenate([pieces.encode(t), end]) for t in texts]
        starts = np.cumsum([0, *map(len, ids)]).astype("i4")
        values = np.concatenate(ids) if ids else np.empty(0, "i4")
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(values)), [pieces.decode(i.tolist()) for i in ids]

    return map_column(docs, text, compute, "ids array<int>, decoded string", keep)
