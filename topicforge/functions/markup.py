"""Plain text from wiki markup."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_HIDDEN = re.compile(r"<!--.*?-->|<ref(?:\s[^<>]*)?/>|<ref(?:\s[^<>]*)?>.*?</ref\s*>", re.DOTALL | re.IGNORECASE)
_BRACES = re.compile(r"\{\{|\}\}|\{\||\|\}(?!\})")
_LINK = re.compile(r"\[\[((?:(?!\[\[|\]\]).)*)\]\]", re.DOTALL)
_UNSEEN_TARGET = re.compile(r"\s*(?:category|file|image)\s*:", re.IGNORECASE)
_TAG = re.compile(r"</?[a-z][^<>]*>", re.IGNORECASE)
_ENTITY = re.compile(r"&(?:#\d+|#x[0-9a-f]+|\w+);", re.IGNORECASE)


def _without_templates(text: str) -> str:
    """``text`` without templates ``{{...}}`` and tables ``{|...|}``, however deeply
    nested. A brace pair that is never closed is plain text."""
    kept, opened, start = [], [], 0
    for found in _BRACES.finditer(text):
        sign = found[0]
        kept.append(text[start:found.start()])
        start = found.end()
        if sign in ("{{", "{|"):
            opened.append((sign, len(kept)))
            kept.append(sign)
            continue
        own = next((k for k in reversed(range(len(opened))) if opened[k][0] == ("{{" if sign == "}}" else "{|")), None)
        if own is None:
            kept.append(sign)
        else:
            del kept[opened[own][1]:]
            del opened[own:]
    return "".join(kept) + text[start:]


def _link_text(link: re.Match) -> str:
    target, bar, label = link[1].partition("|")
    return "" if _UNSEEN_TARGET.match(target) else label if bar else target


def plain_text(markup: str) -> str:
    """What a reader sees of wiki markup, without headings' structure: comments,
    references, templates, tables, and links to categories and files vanish, other
    links leave their label or target, other tags their content."""
    text = _without_templates(_HIDDEN.sub("", markup))
    while (simpler := _LINK.sub(_link_text, text)) != text:  # the innermost links first
        text = simpler
    return _ENTITY.sub(lambda entity: html.unescape(entity[0]), _TAG.sub("", text))


@pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def lead_text(markup: str | Column) -> Column:
    """The plain text of the lead section: all before the first line that starts
    with ``==``. Only that part is sent to Python."""
    return _plain(F.split(markup, "(?dm)^==", 2)[0])
