"""Licence notices by ordered signature rules and sentences of the licence texts.

A text is first reduced to its words in lower case. Rules are regular expressions over the
words: each licence's names in each form of notice. A rule is tried only on texts that hold its
form's sign and one of its licence's keywords. Where matches overlap, one that lies within another of the same or a higher
priority is dropped.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from sellerflow.llm.batches import map_column

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Label: (keywords, of which every name holds one, parted by |; names as patterns over words).
LICENSES = {
    "mit": ("mit", "mit|mit x11|expat mit"),
    "apache-1.1": ("apache", "apache (?:software )?(?:license )?(?:version )?1 1"),
    "apache-2": ("apache", "apache|apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    "gpl-2": ("2", "(?:gnu )?gpl ?v?2(?: 0)?|gnu general public license (?:version |v)?2(?: 0)?"),
    "gpl-3": ("3", "(?:gnu )?gpl ?v?3(?: 0)?|gnu general public license (?:version |v)?3(?: 0)?"),
    "lgpl-2.1": ("2 1", "(?:gnu )?lgpl ?v?2 1|gnu lesser general public license (?:version |v)?2 1"),
    "lgpl-3": ("3", "(?:gnu )?lgpl ?v?3(?: 0)?|gnu lesser general public license (?:version |v)?3(?: 0)?"),
    "agpl-3": ("3", "(?:gnu )?agpl ?v?3(?: 0)?|gnu affero general public license (?:version |v)?3(?: 0)?"),
    "bsd-2-clause": ("bsd", "bsd 2 clause|2 clause bsd|simplified bsd|freebsd"),
    "bsd-3-clause": ("bsd", "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd"),
    "bsd": ("bsd", "bsd|bsd style"),
    "mpl-1.1": ("1 1", "mpl 1 1|mozilla public license (?:version |v)?1 1"),
    "mpl-2": ("2", "mpl 2(?: 0)?|mozilla public license (?:version |v)?2(?: 0)?"),
    "epl-1": ("1", "epl 1(?: 0)?|eclipse public license (?:version |v)?1(?: 0)?"),
    "epl-2": ("2", "epl 2(?: 0)?|eclipse public license (?:version |v)?2(?: 0)?"),
    "cddl-1": ("1", "cddl 1(?: [01])?|common development and distribution license (?:version )?1(?: [01])?"),
    "cpl-1": ("1", "cpl 1(?: 0)?|common public license (?:version )?1(?: 0)?"),
    "isc": ("isc", "isc"),
    "zlib": ("zlib", "zlib|zlib libpng"),
    "libpng": ("libpng", "libpng"),
    "bsl-1": ("boost", "boost software(?: license)?(?: version)?(?: 1(?: 0)?)?"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "artistic-2": ("artistic", "artistic(?: license)? 2(?: 0)?"),
    "artistic-1": ("artistic", "perl artistic|artistic(?: license)? 1(?: 0)?"),
    "python-2": ("python", "python(?: software foundation)?|psf python"),
    "php-3": ("php", "php(?: license)?(?: version)? 3(?: 01)?"),
    "ruby": ("ruby", "ruby"),
    "postgresql": ("postgresql", "postgresql"),
    "openssl": ("openssl", "openssl"),
    "ofl-1.1": ("open font", "sil open font(?: license)?(?: version)?(?: 1 1)?"),
    "eupl-1.2": ("1 2", "eupl(?: v)? ?1 2|european union public (?:licence|license) (?:version |v)?1 2"),
    "odbl-1": ("odbl|open database", "odbl|open database(?: license)?(?: v?1 0)?"),
    "ms-pl": ("microsoft", "microsoft public"),
    "ms-rl": ("microsoft", "microsoft reciprocal"),
    "upl-1": ("universal", "universal permissive(?: license)?(?: v?1 0)?"),
    "afl-3": ("academic", "academic free(?: license)?(?: v?3 0)?"),
    "ecl-2": ("educational", "educational community(?: license)?(?: version)?(?: 2 0)?"),
    "bsl-1.1": ("business source", "business source(?: license)?(?: 1 1)?"),
    "sspl-1": ("server side", "server side public(?: license)?(?: version 1)?"),
    "elastic-2": ("elastic", "elastic(?: license)? 2(?: 0)?"),
    "cc0": ("cc0", "cc0|cc0 1 0(?: universal)?"),
    "cc-by": ("cc by|creative commons", "cc by(?: [234] [05])?|creative commons attribution(?: [234] [05])?(?: international)?"),
    "cc-by-sa": ("sa", "cc by sa(?: [234] [05])?"),
    "cc-by-share-alike": ("alike", "creative commons attribution share ?alike(?: [234] [05])?(?: international)?"),
    "cc-by-nd": ("nd", "cc by nd(?: [234] [05])?"),
    "cc-by-nc": ("nc", "cc by nc(?: [234] [05])?"),
    "cc-by-nc-sa": ("nc sa", "cc by nc sa(?: [234] [05])?"),
    "cc-by-nc-nd": ("nc nd", "cc by nc nd(?: [234] [05])?"),
}
LICENSE = "(?:license|licence)"
# Forms of notice: (confidence, which is also the priority; sign that every match holds; pattern around a name).
FORMS = (
    (0.99, "spdx", "spdx license identifier (?:{name})"),
    (0.95, " under ", "(?:licensed|released|distributed|available|published|provided|shared) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: " + LICENSE + ")?"),
    (0.90, "licen", "(?:subject to|covered by|governed by|see|read) the (?:{name}) " + LICENSE),
    (0.80, "licen", LICENSE + " (?:is |type |name )?(?:{name})"),
    (0.70, "licen", "(?:{name}) " + LICENSE),
)
# Names that are everyday words, with those of their names that the two weakest forms may hold.
EVERYDAY = {"ruby": "ruby programming language", "python-2": "python software foundation|psf python"}
PHRASE_CONFIDENCE = 0.95
# Label: characteristic words of the licence's own text or its standard header.
GNU_HEADER = "general public license as published by the free software foundation"
SIGNATURES = {
    "gpl-2": (f"gnu {GNU_HEADER} either version 2", f"gnu {GNU_HEADER} version 2", "gnu general public license version 2 june 1991"),
    "gpl-3": (f"gnu {GNU_HEADER} either version 3", f"gnu {GNU_HEADER} version 3", "gnu general public license version 3 29 june 2007"),
    "lgpl-2": (f"gnu library {GNU_HEADER} either version 2", f"gnu library {GNU_HEADER} version 2"),
    "lgpl-2.1": (f"gnu lesser {GNU_HEADER} either version 2 1", f"gnu lesser {GNU_HEADER} version 2 1"),
    "lgpl-3": (f"gnu lesser {GNU_HEADER} either version 3", f"gnu lesser {GNU_HEADER} version 3"),
    "agpl-3": (f"gnu affero {GNU_HEADER} either version 3", f"gnu affero {GNU_HEADER} version 3"),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted",
    ),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "bsd-2-clause": ("other materials provided with the distribution this software is provided by",),
    "bsd-3-clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "bsd-4-clause": ("all advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "apache-2": ("www apache org licenses license 2 0",),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "zlib": ("altered source versions must be plainly marked as such and must not be misrepresented as being the original software",),
    "bsl-1": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "wtfpl": ("you just do what the fuck you want to",),
}
SIGNATURE_CONFIDENCE = 0.9


class Rule(NamedTuple):
    label: str
    sign: str
    keywords: tuple[str, ...]
    confidence: float
    pattern: re.Pattern


class Notice(NamedTuple):
    start: int
    end: int
    label: str
    confidence: float
    phrase: bool


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """Every licence in every form of notice, the surest forms first."""
    found = []
    for confidence, sign, form in FORMS:
        for label, (keywords, names) in LICENSES.items():
            names = EVERYDAY.get(label, names) if confidence < 0.9 else names
            found.append(Rule(label, sign, tuple(keywords.split("|")), confidence, re.compile(f" {form.format(name=names)}(?= )")))
    return found


# ASCII letters in lower case, digits, and bytes of other characters make words; the rest parts them.
WORDS = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))


def notices(text: str) -> tuple[int, list[Notice]]:
    """How many words the text has, and its licence notices as ranges of words.

    All places of the PHRASES are kept, whatever they overlap.
    """
    words = text.encode().translate(WORDS).split()
    joined = f" {b' '.join(words).decode()} "
    found = []
    for phrase, label in PHRASES.items():
        at = joined.find(f" {phrase} ")
        while at >= 0:
            found.append((at, at + len(phrase) + 1, label, PHRASE_CONFIDENCE, True))
            at = joined.find(f" {phrase} ", at + 1)
    for label, phrases in SIGNATURES.items():
        for phrase in phrases:
            at = joined.find(f" {phrase} ")
            while at >= 0:
                found.append((at, at + len(phrase) + 1, label, SIGNATURE_CONFIDENCE, False))
                at = joined.find(f" {phrase} ", at + 1)
    signs = {sign for sign in {sign for _, sign, _ in FORMS} if sign in joined}
    for rule in rules() if signs else ():
        if rule.sign in signs and any(k in joined for k in rule.keywords):
            found += [(m.start(), m.end(), rule.label, rule.confidence, False) for m in rule.pattern.finditer(joined)]
    # By start, the longest and surest first: what lies within an earlier one of at least its priority goes.
    kept, open_ = [], []
    for start, end, label, confidence, phrase in sorted(found, key=lambda f: (f[0], -f[1], -f[3])):
        open_ = [o for o in open_ if o[1] > start]
        if phrase or not any(end <= o[1] and confidence <= o[3] for o in open_):
            kept.append((start, end, label, confidence, phrase))
            open_.append(kept[-1])
    result, at, word = [], 0, 0
    for start, end, label, confidence, phrase in kept:
        word += joined.count(" ", at, start)
        at = start
        result.append(Notice(word, word + joined.count(" ", start, end), label, confidence, phrase))
    return len(words), result


def find_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``n_words`` and ``notices`` (start and end word, label, confidence, whether a fixed phrase).

    Words are runs of ASCII letters, digits and non-ASCII characters. Null and empty texts have
    no words; every input row gives one row.
    """

    def compute(texts: list[str]):
        results = [notices(t) for t in texts]
        return [n for n, _ in results], [[n._asdict() for n in found] for _, found in results]

    notice = "start: bigint, end: bigint, label: string, confidence: double, phrase: boolean"
    return map_column(docs, text, compute, f"n_words bigint, notices array<struct<{notice}>>", keep)
