"""Tokenize the distinct pieces of texts once instead of every text whole."""

from __future__ import annotations

import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from feedpulse.llm.text import KEPT

#: Pieces that one Python worker remembers (about 200 MB); its memory is emptied when full.
REMEMBERED = 1_000_000

@lru_cache(maxsize=2)
def load_tokenizer(content: str) -> Tokenizer:
    """A tokenizer from the content of its JSON file, kept by the worker between tasks."""
    return Tokenizer.from_str(content)


KEPT.append(load_tokenizer.cache_clear)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def special_strings(tokenizer: Tokenizer) -> dict[str, int]:
    return {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}


class ByteAlphabet(dict):
    """For str.translate: the characters that byte-level models use for each character's bytes."""

    def __missing__(self, code: int) -> str:
        self[code] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


ALPHABET = ByteAlphabet()
#: Lower-casing these depends on their neighbours or gives more than letters.
ODD_CAPITALS = re.compile("[\u0130\u03a3]")


def encode_pieces(tokenizer: Tokenizer, pieces: list[str], lower: bool = False) -> list[list[int]]:
    """Ids of each piece encoded alone.

    A piece of letters only, with or without a space before it, is one pre-token, so it goes
    to the tokenizer's merges directly, and so does one with a comma or full stop behind it,
    which is a pre-token of its own; others take the tokenizer's whole way. ``lower`` says
    that the tokenizer lower-cases and composes characters first.
    """
    merge = tokenizer.model.tokenize
    marks = {m: tokenizer.encode(m, add_special_tokens=False).ids for m in ",."}
    out = []
    for piece in pieces:
        word = piece[:-1] if piece[-1:] in marks else piece
        if (word[1:] if word[:1] == " " else word).isalpha() and not (
            lower and not word.isascii() and (ODD_CAPITALS.search(word) or not is_normalized("NFC", word))
        ):
            word = word.lower() if lower else word
            ids = [t.id for t in merge(word.translate(ALPHABET) if word[:1] == " " or not word.isascii() else word)]
            out.append(ids if len(word) == len(piece) else ids + marks[piece[-1]])
        else:
            out.append(tokenizer.encode(piece, add_special_tokens=False).ids)
    return out
