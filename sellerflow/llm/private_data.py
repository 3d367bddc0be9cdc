"""Personal data in texts, found by labelers that vote and a classifier trained on their votes.

Patterns propose spans. Three labelers judge each one: a strict form, a gazetteer, and words of
the context before it. None needs to be right; expectation-maximisation estimates how reliable
each is for each kind of data from how often they agree, and so how likely each pattern of votes
is to mark personal data. A logistic classifier over votes and shape learns from those
probabilities and decides. Everything that runs over texts is made of Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.batches import save
from sellerflow.llm.logistic import fit_logistic

CONTEXT = 40  # characters before a span in which the context labeler looks
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


class Kind(NamedTuple):
    """How to find one kind of data: all patterns are Java's."""

    sign: str  # a text without a match of this has none
    pattern: str  # proposes spans: the leftmost ones that do not overlap
    form: str  # strict form, for the first labeler
    listed: str  # known domains, codes and prefixes, for the second
    context: str  # words that announce it, for the third
    base: bool  # whether every span that passes ``valid`` is reported


# Endings of mail domains, calling codes and card prefixes in wide use.
DOMAINS = "com|org|net|edu|gov|io|info|biz|de|fr|es|it|uk|nl|eu|ch|at|be|pl|ru|cn|jp|in|br|ca|au|us|mx|ar"
CALLING = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|351|353|358|420|971|972"
KINDS = {
    "email": Kind(
        "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$", rf"(?i)\.(?:{DOMAINS})$", r"(?i)mail|contact|write|reach|kontakt|correo|courriel", True,
    ),
    "ip": Kind(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"^[1-9]", r"^(?!0\.|127\.|255\.)", r"(?i)\bip\b|host|server|address|login|client|from", True,
    ),
    "card": Kind(
        r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9]){12,}+",
        r"^(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})$",
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", r"(?i)card|visa|master|amex|credit|pay|karte|tarjeta|carte", True,
    ),
    "phone": Kind(
        r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
        r"^\+[0-9]{1,3}[ ().-]?[0-9]", rf"^\+(?:{CALLING})", r"(?i)call|phone|tel|fon|mobil|fax|contact|whatsapp", True,
    ),
    "social": Kind(
        r"[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^[0-7]", r"(?i)\bssn\b|social|security|tax", False,
    ),
    "local_phone": Kind(
        r"[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+.-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        r"^\(?[2-9][0-9]{2}\)?[ .-]+[2-9]", r"^\(?[2-9]", r"(?i)call|phone|tel|fon|mobil|fax|contact|whatsapp", False,
    ),
}
BASE_KINDS = tuple(kind for kind, how in KINDS.items() if how.base)
LABELERS = ("form", "listed", "context")
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits holds."""
    number = F.split(F.reverse(digits), "")
    doubled = F.transform(number, lambda d, i: F.when(i % 2 == 1, F.try_element_at(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(span: Column) -> Column:
    """What a span must fulfil beyond its pattern: number ranges, digit counts, check digits."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(span["kind"] == "card", F.when(count.between(13, 19), luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", count.between(9, 15))
        .otherwise(True)
    )


def proposed(text: Column, kind: str) -> Column:
    """The spans that the kind's pattern matches, with places in code points.

    Spark's functions return matches without places. The stretches between them, which
    ``split`` returns for the same pattern, have the lengths that give the places.
    """
    how = KINDS[kind]
    matches = F.arrays_zip(
        F.split(text, how.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(how.pattern), F.lit(0)).alias("value")
    )
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, pair: Column) -> Column:
        gap, value = pair["gap"], pair["value"]
        start = done["at"] + F.length(gap)
        end = start + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before"))
        return F.when(value.isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    present = text.contains(how.sign) if how.sign == "@" else text.rlike(how.sign)
    return F.when(present, found).otherwise(none)


def judged(span: Column) -> Column:
    """The span with its labelers' votes (1 for, 0 against; context abstains with -1) and a key for them."""
    vote = lambda labeler, value: F.coalesce(
        *[F.when(span["kind"] == kind, value.rlike(getattr(how, labeler)).cast("int")) for kind, how in KINDS.items()]
    )
    votes = [vote("form", span["value"]), vote("listed", span["value"]), F.when(vote("context", span["before"]) == 1, 1).otherwise(-1)]
    apart = (~F.right(span["before"], F.lit(1)).rlike("[A-Za-z0-9_]")).cast("int")  # stands apart from what precedes it
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        F.concat_ws(" ", span["kind"], *votes, apart).alias("key"),
    )


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each row of votes marks a true span, by expectation-maximisation.

    Labelers err independently, each at its own rate for true and for false spans; a vote of -1
    says nothing. Starts from the majority.
    """
    said = votes >= 0
    true = (np.where(said, votes, 0).sum(axis=1) + 0.5) / (said.sum(axis=1) + 1)
    for _ in range(rounds):
        share = (counts @ true + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for i in range(votes.shape[1]):
            yes, some = (votes[:, i] == 1) * counts, said[:, i] * counts
            right = (yes @ true + 2) / (some @ true + 2.5)
            wrong = (yes @ (1 - true) + 0.5) / (some @ (1 - true) + 2.5)
            ratio = np.where(votes[:, i] == 1, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
            odds += np.where(said[:, i], ratio, 0)
        last, true = true, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(true - last).max() < 1e-9:
            break
    return true


def classifier(counts: dict[str, int]) -> dict[str, float]:
    """Probability of a true span for each key of :func:`judged`, from how often each occurs."""
    if not counts:
        return {}
    keys = sorted(counts)
    parts = [key.split() for key in keys]
    number = np.array([counts[k] for k in keys], float)
    votes = np.array([[int(v) for v in p[1:4]] for p in parts])
    kinds = np.array([p[0] for p in parts])
    soft = np.zeros(len(keys))
    for kind in set(kinds):
        soft[kinds == kind] = reliabilities(votes[kinds == kind], number[kinds == kind])
    shape = np.array([[int(p[4])] for p in parts])
    seen = np.column_stack([np.ones(len(keys)), votes == 1, shape, *[kinds == k for k in KINDS]]).astype(float)
    # Each kind weighs alike, however common; so do not drown rare ones.
    weight = number / np.array([number[kinds == k].sum() for k in kinds]) * 1000
    chance = 1 / (1 + np.exp(-(seen @ fit_logistic(seen, soft, weight))))
    return dict(zip(keys, chance.tolist(), strict=True))


def find_private_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``spans``: an array of (kind, start, end, probability) of personal data in every text.

    Spans of the base kinds stay whatever the classifier says; others need a probability of a
    half. Places count code points from 0, the end exclusive; spans go by kind, then start. Null
    and empty texts have none, and every input row gives one row.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[F.transform(F.filter(proposed(whole, kind), valid), judged) for kind in KINDS])
    stored = save(docs.select(*keep, spans.alias("_spans")), "private-data")
    counts = stored.select(F.explode("_spans.key").alias("key")).groupBy("key").count().collect()  # as many as votes differ
    chances = classifier({r["key"]: r["count"] for r in counts})
    table = F.create_map(*[F.lit(x) for item in chances.items() for x in item]) if chances else F.lit(None).cast("map<string,double>")
    scored = F.transform("_spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), table[s["key"]].alias("probability")))
    sure = F.filter(scored, lambda s: s["kind"].isin(*BASE_KINDS) | (s["probability"] >= 0.5))
    return stored.select(*keep, sure.alias("spans"))
