"""Token counts per document, merging only what is not one whole token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from feedpulse.llm.pieces import REMEMBERED, encode_pieces, load_tokenizer, read_tokenizer, special_strings
from feedpulse.llm.text import KEPT

#: Stands for "encode the whole text"; larger than any count.
WHOLE_TEXT = 1 << 50
SPACE = re.compile(r"\s")


class TokenCounter:
    """Counts tokens of byte-level BPE texts.

    ``whole`` holds the vocabulary strings that encode alone as exactly one token, proven
    once by encoding each. A text falls apart at its spaces and line breaks, since the split
    pattern keeps a single space with the word behind it. Pieces found in ``whole`` count
    one; the tokenizer merges each other piece once and its count is remembered. Longer runs
    of white space and special strings join pieces, so texts with them are encoded whole.
    """

    def __init__(self, content: str):
        self._tokenizer = load_tokenizer(content)
        self._special = list(special_strings(self._tokenizer))
        strings = [self._tokenizer.decode([i], skip_special_tokens=False) for i in range(self._tokenizer.get_vocab_size())]
        strings = [s for s in strings if s[:1] == " " and len(s) > 1 and not re.search(r"\s|\ufffd", s[1:])]
        self.whole = {s[1:]: 1 for s, ids in zip(strings, encode_pieces(self._tokenizer, strings), strict=True) if len(ids) == 1}
        self._counts = dict(self.whole)

    def _encode(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _learn(self, pieces: list[str]) -> None:
        # a line break starts a piece of its own; any other piece had a space before it
        apart = [p for p in pieces if (p[1:] if p[:1] == "\n" else p) and not SPACE.search(p, p[:1] == "\n") and not any(s in p for s in self._special)]
        self._counts.update(dict.fromkeys(pieces, WHOLE_TEXT))
        self._counts.update(zip(apart, map(len, encode_pieces(self._tokenizer, [p if p[0] == "\n" else f" {p}" for p in apart])), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, equal to encoding it whole."""
        cut = [text.replace("\n", " \n").split(" ") for text in texts]
        if len(self._counts) > REMEMBERED:
            self._counts = dict(self.whole)
        firsts = [pieces.pop(0) for pieces in cut]
        self._learn(list(set().union(*cut).difference(self._counts)))
        out = []
        for text, first, pieces in zip(texts, firsts, cut, strict=True):
            n = sum(map(self._counts.__getitem__, pieces))
            out.append(self._encode(text) if n >= WHOLE_TEXT else n + (self._encode(first) if first else 0))
        return out


@lru_cache(maxsize=1)
def _counter(content: str) -> TokenCounter:
    return TokenCounter(content)


KEPT.append(_counter.cache_clear)


def count_document_tokens(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: UTF-8 bytes and tokens of the whole text (null: empty, no tokens).

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; its content is
    sent to the tasks. Repeated document rows each give a row.
    """
    content = read_tokenizer(tokenizer_file)
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [value or "" for value in part.column(1).to_pylist()]
                sizes = [len(t.encode()) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(counter.count(texts), pa.int64())],
                    [id, "n_bytes", "n_tokens"],
                )

    return docs.select(id, text).mapInArrow(run, f"`{id}` {kind}, n_bytes bigint, n_tokens bigint")
