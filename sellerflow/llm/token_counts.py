"""Counting the tokens of a unigram model without encoding each text.

The best segmentation of a word is found left to right: the best score of each prefix follows
from those of shorter prefixes. Words that begin alike share that work. Distinct words, sorted,
walk a trie depth first: the scores of the prefix a word shares with the one before it are kept,
and only the branch below is computed. A text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from math import log
from os.path import commonprefix

import sentencepiece
from pyspark.sql import DataFrame

from sellerflow.llm.batches import map_column
from sellerflow.llm.pieces import separable_words

REMEMBERED = 1_000_000
UNKNOWN = -20.0  # log-probability of a byte outside the vocabulary


class UnigramCounter:
    """Token counts of the most probable segmentation under ``scores`` (log-probability by piece)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.words = separable_words(scores)
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Add the counts of new distinct words."""
        scores, longest = self.scores, self.longest
        previous, best, tokens = "", [0.0], [0]  # of each prefix of the branch: score and tokens
        for word in sorted(words):
            shared = len(commonprefix((previous, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, count = best[end - 1] + UNKNOWN * size, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None and (total := best[start] + score) > top:
                        top, count = total, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            previous = word

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, spaces written as the vocabulary writes them."""
        split = [self.words.findall(t) for t in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        self.learn({w for words in split for w in words}.difference(self.counts))
        counts = self.counts
        return [sum([counts[w] for w in words]) for words in split]


@lru_cache(maxsize=2)
def loaded(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, UnigramCounter]:
    """The vocabulary of a SentencePiece model with probabilities by Zipf's law of its order."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        processor.id_to_piece(i)
        for i in range(processor.get_piece_size())
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))
    ]
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return processor, UnigramCounter({piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)})


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``n_tokens`` of every text under a unigram model with the vocabulary of ``model``.

    Piece r of the vocabulary has a probability in proportion to 1 / r. Null and empty texts
    have no tokens; characters outside the vocabulary count one token a byte.
    """

    def compute(texts: list[str]):
        processor, counter = loaded(model)
        return (counter.count([processor.normalize(t) for t in texts]),)

    return map_column(docs, text, compute, "n_tokens bigint", keep)
