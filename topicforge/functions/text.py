"""Text expressions: cleaning, tokenising, stop-word removal, category links."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by cleaning: anything that is not a Unicode letter,
# Unicode number or Unicode white space. Underscore is not a letter or a
# number, so it goes too.
NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}\s]+"

# A token is a maximal run of ASCII lower-case letters, digits and
# underscores of at least four characters (Java's ASCII \w after
# lower-casing, with the default minimum token length of 4).
TOKEN_PATTERN = r"[a-z0-9_]{4,}"

# A category membership link in wiki markup: the name runs from the colon
# to the first '|' or ']'; an optional '|sort key' follows. The prefix is
# case-sensitive, so '[[category:' and '[[:Category:' are not memberships.
CATEGORY_LINK_PATTERN = r"\[\[Category:([^\]|]+)(?:\|[^\]]*)?\]\]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Delete every character that is not a letter, number or white space
    (underscores included), then turn tabs into spaces.

    Case, accents, digits and runs of spaces are kept and nothing is trimmed,
    so ``e-mail`` becomes ``email``. Null stays null and cleaning is
    idempotent.
    """
    return F.translate(F.regexp_replace(_col(c), NOT_WORD_OR_SPACE, ""), "\t", " ")


def tokenize(c: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case the text and return, in order and with repeats, every
    match of ``pattern`` (by default runs of ``[a-z0-9_]`` of length >= 4).

    Null text counts as empty and gives ``[]``. Accented letters are not
    token characters, so ``Müller`` yields ``ller``.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(pattern), 0)


def remove_stopwords(tokens: str | Column, stopwords: Iterable[str]) -> Column:
    """Keep the tokens that are not in ``stopwords``, in order, repeats kept.

    ``stopwords`` must already be lower-cased. The optimizer turns the
    membership test into a hash-set lookup (``INSET``).
    """
    words = sorted(set(stopwords))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def category_links(c: str | Column) -> Column:
    """Names of every ``[[Category:NAME]]`` / ``[[Category:NAME|KEY]]`` link,
    in order of appearance with repeats, the sort key dropped. Null text
    gives ``[]``."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(CATEGORY_LINK_PATTERN), 1)


def clean_categories(c: str | Column) -> Column:
    """Extract the category links of a wiki text and clean each name."""
    return F.transform(category_links(c), clean_text)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove ``prefix`` from the start of the value when present."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)
