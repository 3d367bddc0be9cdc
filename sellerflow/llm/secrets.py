"""Finding credentials: keywords by automaton, anchored patterns at the hits, embedded checksums.

An Aho-Corasick automaton finds in one pass every place where a credential of some kind could
begin. Only there a pattern of that kind is tried, anchored at the place. Kinds whose tokens
carry a checksum or a decodable header are accepted only if it holds.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from sellerflow.llm.batches import map_column

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(found: re.Match) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the random part before them."""
    random, check = found[1], found[2]
    number = 0
    for c in check:
        number = number * 62 + BASE62.index(c)
    return number == zlib.crc32(random.encode())


def header_decodes(found: re.Match) -> bool:
    """Whether a JSON web token's first part is a JSON object naming its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(found[1] + "=" * (-len(found[1]) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A private key from its first line to its last. Without a last line it ends with its base64: header
# lines, long pieces, and one short piece that ends its line or doesn't look like a word. Line ends
# may be escaped, and lines quoted, as in source code.
KEY_LINE = r"(?:[A-Z0-9]+\x20)*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
KEY_GAP = r"""(?:\\[rn]|\+(?=\s)|[\s\\"',;>|\#*])*+"""
PRIVATE_KEY = rf"""(?x)
    -----BEGIN\x20{KEY_LINE}
    (?: (?s:(?!-----(?:BEGIN|END)\x20).)*+ -----END\x20{KEY_LINE}
    |   (?: {KEY_GAP} (?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):(?:(?!\\[rn])[^\n])*+ )*+
        (?: {KEY_GAP} [A-Za-z0-9+/=]{{24,}}+ )*+
        (?: {KEY_GAP} (?: [A-Za-z]*[0-9+/=][A-Za-z0-9+/=]* | [A-Za-z]+(?=[^\S\n]*(?:["'\\\n]|\Z)) ) )?+
    )"""
# Kind: (keywords in lower case, pattern anchored at a keyword, test of the match), in order of output.
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"), ASSIGN, lambda m: len(m[1]) >= 8),
    "access": (("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ((), r"[0-9a-f]{32,}", lambda m: True),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", checksum_holds),
    "npm": (("npm_",), r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", checksum_holds),
    "jwt": (("eyj",), r"(eyJ[A-Za-z0-9_-]+)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", header_decodes),
    "private_key": (("-----begin ",), PRIVATE_KEY, lambda m: True),
    "slack": (("xoxb-", "xoxa-", "xoxp-", "xoxr-", "xoxs-"), r"xox[baprs]-[0-9]{8,}-[A-Za-z0-9-]{16,}", lambda m: True),
    "stripe": (("sk_live_", "rk_live_"), r"[sr]k_live_[A-Za-z0-9]{20,}", lambda m: True),
    "google": (("aiza",), r"AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])", lambda m: True),
}
BASE_KINDS = ("assign", "access", "hex")


class SecretFinder:
    def __init__(self):
        self.patterns = {kind: re.compile(pattern) for kind, (_, pattern, _) in KINDS.items()}
        self.keywords = ahocorasick.Automaton()
        for kind, (words, _, _) in KINDS.items():
            for word in words:
                self.keywords.add_word(word, (len(word), kind))
        self.keywords.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) in code points, by start, then in the order of KINDS.

        The leftmost matches of a kind that do not overlap; one that fails its test still uses
        up its characters. Matches of different kinds may overlap.
        """
        order = list(KINDS)
        spans = [(m.start(), order.index("hex"), m.end()) for m in self.patterns["hex"].finditer(text)]
        used = dict.fromkeys(KINDS, 0)
        # Lower-casing the UTF-8 bytes changes A to Z alone, so places stay the same.
        for last, (length, kind) in self.keywords.iter(text.encode().lower().decode()):
            start = last + 1 - length
            if start >= used[kind] and (found := self.patterns[kind].match(text, start)):
                used[kind] = found.end()
                if KINDS[kind][2](found):
                    spans.append((start, order.index(kind), found.end()))
        return [(start, end, order[kind]) for start, kind, end in sorted(spans)]


@lru_cache(maxsize=1)
def finder() -> SecretFinder:
    return SecretFinder()


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``secrets``: an array of (kind, start, end) of every credential in the text.

    Places count code points from 0, the end is exclusive. Null and empty texts give an empty
    array; every input row gives one row.
    """

    def compute(texts: list[str]):
        find = finder().find
        return ([[{"kind": k, "start": s, "end": e} for s, e, k in find(t)] for t in texts],)

    return map_column(docs, text, compute, "secrets array<struct<kind: string, start: int, end: int>>", keep)


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with every credential replaced by ``mask``; overlapping ones by a single mask."""
    parts, at = [], 0
    for start, end, _ in finder().find(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
