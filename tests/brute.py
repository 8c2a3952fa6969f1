"""Plain-Python statements of what the jobs compute, used as test oracles.

They read the tables with pyarrow and use ``json``, ``re`` and
``xml.etree`` row by row, independently of the Spark code under test.
"""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_object(line):
    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_str(v):
    return v if isinstance(v, str) or v is None else None


def documents(data_dir: str) -> dict[int, dict]:
    out = {}
    for r in rows(data_dir, "abstract_lines"):
        o = parse_object(r["line"])
        if o is not None:
            out[r["line_id"]] = {"title": as_str(o.get("title")), "text": as_str(o.get("text"))}
    return out


def corrupt(data_dir: str) -> dict[int, str]:
    return {r["line_id"]: r["line"] for r in rows(data_dir, "abstract_lines")
            if parse_object(r["line"]) is None}


def clean(s):
    if s is None:
        return None
    kept = "".join(ch for ch in s if ch.isalpha() or ch.isnumeric() or ch.isspace()
                   if not ("\x1c" <= ch <= "\x1f"))
    return kept.replace("\t", " ")


def tokens(text):
    return re.findall(r"[a-z0-9_]+", (text or "").lower())


def long_tokens(text):
    return [t for t in tokens(text) if len(t) >= 4]


def stopwords(data_dir: str) -> set[str]:
    return {r["word"].lower() for r in rows(data_dir, "stopword_lines") if r["word"] is not None}


def terms_of(text, stop):
    return [t for t in long_tokens(text) if t not in stop]


def doc_terms(data_dir: str) -> dict[int, list[str]]:
    stop = stopwords(data_dir)
    return {k: terms_of(d["text"], stop) for k, d in documents(data_dir).items()}


def ranked(counter: Counter) -> list[tuple[int, str, int]]:
    order = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))
    return [(i, t, n) for i, (t, n) in enumerate(order)]


def categorized(data_dir: str) -> dict[int, list]:
    out = {}
    for r in rows(data_dir, "category_lines"):
        o = parse_object(r["line"])
        if o is not None:
            c = o.get("categories")
            out[r["line_id"]] = c if isinstance(c, list) else None
    return out


def category_counter(data_dir: str) -> Counter:
    c = Counter()
    for cats in categorized(data_dir).values():
        for x in cats or []:
            if x is not None:
                c[x] += 1
    return c


def xml_root(record: str, tag: str):
    try:
        e = ET.fromstring(record)
    except ET.ParseError:
        return None
    return e if e.tag == tag else None


def articles(data_dir: str) -> dict[int, tuple]:
    out = {}
    for r in rows(data_dir, "abstract_records"):
        e = xml_root(r["record"], "doc")
        if e is None:
            continue
        t = e.find("title")
        title = None if t is None else "".join(t.itertext())
        if title is not None and title.startswith("Wikipedia: "):
            title = title[len("Wikipedia: "):]
        a = e.find("abstract")
        text = "" if a is None else "".join(a.itertext())
        out[r["rec_offset"]] = (title, text)
    return out


def pages(data_dir: str) -> dict[int, dict]:
    out = {}
    for r in rows(data_dir, "page_records"):
        e = xml_root(r["record"], "page")
        if e is None:
            continue
        t = e.find("revision/text")
        out[r["rec_offset"]] = {
            "title": e.findtext("title"),
            "ns": int(e.findtext("ns")) if e.findtext("ns") is not None else None,
            "text": "" if t is None else "".join(t.itertext()),
            "is_redirect": e.find("redirect") is not None,
        }
    return out


def category_names(text: str) -> list[str]:
    """Scan for '[[Category:NAME]]' or '[[Category:NAME|KEY]]' links."""
    out, i, prefix = [], 0, "[[Category:"
    while True:
        i = text.find(prefix, i)
        if i < 0:
            return out
        j = i + len(prefix)
        k = j
        while k < len(text) and text[k] not in "|]":
            k += 1
        name = text[j:k]
        end = k
        if end < len(text) and text[end] == "|":
            while end < len(text) and text[end] != "]":
                end += 1
        if name and text.startswith("]]", end):
            out.append(name)
        i = j


def cosine(a, b):
    if len(a) != len(b):
        return None
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


def distance(a, b):
    if len(a) != len(b):
        return None
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))
