"""Byte-pair encoding of short pieces of text by a tokenizer file.

The ``tokenizers`` library reads every file and encodes every text, but spends most
of its time around the merging itself. ``tiktoken`` merges several times faster and
gives the same ids where a file's merges are numbered in order. Two kinds of files
are recognised: plain byte-level ones, and lower-casing ones whose vocabulary marks
the ends of words. Pieces with special tokens, and in the second kind characters
beyond Latin-1, still go to the first library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

Encode = Callable[[list[str]], list[list[int]]]

#: The pattern by which byte-level tokenizers find the parts to merge.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode's letters and numbers in Latin-1.
_LATIN = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾"}
#: Stands for the end of a word; pieces that hold it go to the library.
_END = "\0"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1
    characters stand for themselves, the other bytes for letters from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


def library_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _ranks(model: dict, suffix: str) -> dict[bytes, int] | None:
    """The vocabulary by bytes, if the merges are numbered in their order."""
    letters, vocab = byte_letters(), model["vocab"]
    merged = [vocab.get("".join(pair if isinstance(pair, list) else pair.split(" "))) for pair in model["merges"]]
    first = len(letters) * (2 if suffix else 1)
    if model["type"] != "BPE" or model.get("ignore_merges") or merged != list(range(first, first + len(merged))):
        return None

    def written(token: str) -> bytes:
        ends = suffix and token.endswith(suffix)
        return bytes(map(letters.__getitem__, token.removesuffix(suffix) if ends else token)) + (_END.encode() if ends else b"")

    return {written(token): i for token, i in vocab.items() if i < first + len(merged)}


def piece_encoder(path: str, special: bool = True) -> Encode:
    """A function that gives the ids of pieces of text. ``special`` tells whether the
    strings of special tokens become those tokens or are plain text."""
    from tiktoken import Encoding

    @functools.cache
    def library():
        """Read when a piece needs it first: many texts never do, and it takes much memory."""
        tokenizer = library_tokenizer(path)
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def slow(pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in library().encode_batch_fast(pieces, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    model, normal, before = told["model"], told["normalizer"], told["pre_tokenizer"] or {}
    suffix = model.get("end_of_word_suffix") or ""
    names = [x["content"] for x in told["added_tokens"]]
    odd = "|".join(map(re.escape, names)) if special and names else "(?!)"
    if not suffix and normal is None and before.get("type") == "ByteLevel" and before["use_regex"] \
            and not before["add_prefix_space"] and (ranks := _ranks(model, "")):
        merge = Encoding("plain", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return _either(re.compile(odd), lambda pieces: list(map(merge, pieces)), slow)

    kinds = [x["type"] for x in (normal or {}).get("normalizers", [])], [x["type"] for x in before.get("pretokenizers", [])]
    if suffix and kinds == (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) and (ranks := _ranks(model, suffix)):
        split = before["pretokenizers"][0]
        if split["invert"] and split["behavior"] == "Removed" and not before["pretokenizers"][1]["use_regex"]:
            pattern = split["pattern"]["Regex"]
            for name, letters in _LATIN.items():
                pattern = pattern.replace(name, letters)
            words, gap = re.compile(pattern), _END + "\n"
            merge = Encoding("ended", pat_str=r"[^\s\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

            def ended(pieces: list[str]) -> list[list[int]]:
                # All pieces at once; NUL and line break stand between them.
                marked = words.sub(r"\g<0>" + _END, f" {gap} ".join(pieces).lower())
                return list(map(merge, marked.split(f" {_END}{gap} ")))

            return _either(re.compile(rf"(?i:{odd})|[^\t\n\r -~¡-ÿ]"), ended, slow)
    return slow


def _either(odd: re.Pattern, fast: Encode, slow: Encode) -> Encode:
    """``fast``, but ``slow`` for pieces in which ``odd`` occurs."""
    def encode(pieces: list[str]) -> list[list[int]]:
        places = [i for i, piece in enumerate(pieces) if odd.search(piece)]
        if not places:
            return fast(pieces) if pieces else []
        left = set(places)
        found = dict(zip(places, slow([pieces[i] for i in places])))
        rest = [i for i in range(len(pieces)) if i not in left]
        found |= zip(rest, fast([pieces[i] for i in rest]) if rest else [])
        return [found[i] for i in range(len(pieces))]

    return encode
