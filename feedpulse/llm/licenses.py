"""Licence labels of documents from notice phrases and SPDX identifier tags."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from feedpulse.llm.text import PLAIN_TABLE

#: Notice phrases, as plain lower-case words, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
}
TAG = "spdx license identifier"
TAG_START = re.compile(r"spdx-license-identifier[ \t]*:", re.I)
#: The same words as in the plain line that is searched for phrases.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
TOKEN = re.compile(r"[()]|[^\s()]+")
#: The next token of the same line; the end of a comment or sentence is not part of it.
NEXT_TOKEN = re.compile(r"[^\S\r\n]*([()]|(?:(?!\*/|-->|\*\)|#}|[.,;:]+(?!\S))[^\s()])+)")
#: Labels that let derived works be closed; an exception ("with") opens the others to linking.
PERMISSIVE = {"mit", "apache", "bsd", "isc", "zlib", "unlicense", "cc0", "cc-by"}
#: Other families that a tag may name; any other word behind a tag is no licence and gives no label.
RESTRICTED = {
    "agpl", "artistic", "bsl", "cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "cc-by-sa", "cddl", "cecill",
    "epl", "eupl", "gfdl", "gpl", "lgpl", "mpl", "ms-pl", "ms-rl", "ofl", "openssl", "osl", "php", "psf", "python", "ruby", "wtfpl",
}
BINDS = {"or": 1, "and": 2, "with": 3}
#: How sure one find makes us that the text is under that licence.
TAG_WEIGHT, PHRASE_WEIGHT = 0.9, 0.6


def label_of(identifier: str) -> str:
    """The licence family of an SPDX identifier: versions and clause counts removed."""
    name = re.sub(r"-(only|or-later)$|\+$", "", identifier.lower())
    return re.sub(r"-v?\d[\w.]*(-clause\w*)?$", "", name)


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """(labels, permissive) of a licence expression, or None if it is malformed.

    ``and`` needs both sides to be permissive, ``or`` one of them; ``with`` adds an
    exception to the licence on its left and makes it usable. An unknown identifier has no
    label and is not permissive. Operators are ordered by a shunting yard: with binds
    tightest, then and, then or.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, free_right), (left, free_left) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, True))
        else:
            values.append((left | right, free_left and free_right if operator == "and" else free_left or free_right))

    operand_next = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if word == "(" or word not in BINDS and word != ")":
            if not operand_next:
                return None
            if word == "(":
                waiting.append(word)
                continue
            values.append(({label_of(word)} & (PERMISSIVE | RESTRICTED), label_of(word) in PERMISSIVE))
            operand_next = False
        elif operand_next:
            return None
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        else:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def leading_expression(text: str, start: int = 0) -> str:
    """The longest well-formed licence expression at ``start``; other text may follow it on the line."""
    at, end, depth, operand_next = start, start, 0, True
    while token := NEXT_TOKEN.match(text, at):
        word, at = token[1].lower(), token.end()
        if operand_next != (word == "(" or word not in BINDS and word != ")") or word == ")" and not depth:
            break
        depth += (word == "(") - (word == ")")
        operand_next = word == "(" or word in BINDS
        if not operand_next and not depth:
            end = at
    return text[start:end]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple[int, list[int], list[str], list[str], bool | None, float]:
    """(words, starts of base phrases, their labels, all labels, permissive, score) of one text."""
    words = (text or "").encode().translate(PLAIN_TABLE).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    starts, tags, base, labels, doubt, free = [], [], set(), set(), 1.0, None
    counted = passed = 0  # words up to the last find, whose end never lies behind the next one's
    for end, phrase in phrases.iter(line):
        passed += line.count(" ", counted, end)
        counted = end
        start = passed - phrase.count(" ") - 1
        if phrase == TAG:
            tags.append(start)
            continue
        if phrase in BASE_PHRASES:
            starts.append(start)
            base.add(BASE_PHRASES[phrase])
        labels.add(BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase])
        doubt *= 1 - PHRASE_WEIGHT
    places = [word.start() for word in WORD.finditer(text)] if tags else []
    for tag in tags:
        if (mark := TAG_START.match(text, places[tag])) and (value := evaluate(leading_expression(text, mark.end()))) and value[0]:
            labels |= value[0]
            free = value[1] if free is None else free and value[1]
            doubt *= 1 - TAG_WEIGHT
    return len(words), sorted(starts), sorted(base), sorted(labels), free, 1 - doubt


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: licence labels with the places of the base notice phrases.

    An Aho-Corasick automaton over the text's plain words finds notice phrases and
    identifier tags; the longest expression behind a tag is parsed and evaluated. ``permissive``
    is null without a readable tag. Null and empty texts have no words and no labels.
    """
    kind = docs.schema[id].dataType.simpleString()
    names = ["n_words", "places", "base_labels", "labels", "permissive", "score"]
    strings = pa.list_(pa.string())
    types = [pa.int64(), pa.list_(pa.int64()), strings, strings, pa.bool_(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _automaton()
        for batch in batches:
            rows = [scan(value.as_py(), phrases) for value in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], [id, *names])

    shape = f"`{id}` {kind}, n_words bigint, places array<bigint>, base_labels array<string>, labels array<string>, permissive boolean, score double"
    return docs.select(id, text).mapInArrow(run, shape)
