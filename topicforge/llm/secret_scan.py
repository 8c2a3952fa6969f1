"""Finding and masking credentials in whole texts.

An Aho-Corasick automaton looks for the fixed words that credentials begin
with, in one pass whatever their number. Only where such a word stands is the
kind's regular expression tried, anchored at that place. Kinds that carry a
checksum are reported only if it holds. Bare hexadecimal keys have no fixed
word and are found as runs of digits.

Positions are code points, the end exclusive. Matches of a kind never overlap:
the leftmost wins, and a match that is too short still uses up its text.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SPANS = "array<struct<kind:string, start:long, end:long>>"
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_tail(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the random part, in base 62."""
    body, tail, value = match[1], match[2], 0
    for char in tail:
        value = value * 62 + _BASE62.index(char)
    return value == zlib.crc32(body.encode())


@dataclass(frozen=True)
class Kind:
    """A sort of credential: the words it begins with, its pattern, and what
    a match must fulfil."""

    name: str
    words: tuple[str, ...]
    pattern: str
    valid: Callable[[re.Match], bool]


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[1]) >= 6),
    Kind("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Kind("hex", (), r"[0-9a-f]{24,}", lambda m: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])", _crc_tail),
    Kind("npm", ("npm_",), r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])", _crc_tail),
)


@functools.cache
def _scanner():
    """The automaton over lower-cased words, and each kind's pattern."""
    import ahocorasick

    words: dict[str, list[int]] = {}
    for k, kind in enumerate(KINDS):
        for word in kind.words:
            words.setdefault(word.lower(), []).append(k)
    automaton = ahocorasick.Automaton()
    for word, kinds in words.items():
        automaton.add_word(word, (len(word), kinds))
    automaton.make_automaton()
    return automaton, [re.compile(kind.pattern, re.ASCII) for kind in KINDS]


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` of a text, by start and then by kind."""
    automaton, patterns = _scanner()
    found, over = [], [0] * len(KINDS)

    def tried(k: int, match: re.Match) -> None:
        over[k] = match.end()
        if KINDS[k].valid(match):
            found.append((match.start(), k, match.end()))

    lowered = text.encode().lower().decode()  # A to Z only, so positions stay
    for start, kinds in sorted((last + 1 - length, kinds) for last, (length, kinds) in automaton.iter(lowered)):
        for k in kinds:
            if start >= over[k] and (match := patterns[k].match(text, start)):
                tried(k, match)
    for k, kind in enumerate(KINDS):
        if not kind.words:
            for match in patterns[k].finditer(text):
                tried(k, match)
    return [(KINDS[k].name, start, end) for start, k, end in sorted(found)]


def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text or "")])


def masked(text: str) -> str:
    """``text`` with each stretch covered by spans replaced by a mark that
    names the first kind found there."""
    out, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else masked(text))


def secret_spans(text: Column | str) -> Column:
    """Column of the spans found in ``text``: an array of ``(kind, start,
    end)``, empty for null and empty texts."""
    return pandas_udf(_spans, SPANS)(text)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row, repeated rows and null ids included.
    Other columns are not carried, so none can clash."""
    return docs.select(id_col, secret_spans(text_col).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with credentials in ``text_col`` masked. Null
    texts stay null."""
    return docs.withColumn(text_col, pandas_udf(_masked, "string")(text_col))
