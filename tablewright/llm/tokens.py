"""Token counts and token ids of whole texts, exactly as a ``tokenizers`` file gives them.

A text is cut into units at places where no token can cross. Each worker remembers the
units that it has met, so that the library only merges those that are new to it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.frames import annotate
from tablewright.llm.text_arrays import slices
from tablewright.llm.workers import give_back, kept_by_worker, task

# Unicode's white space, as in the splitting pattern of byte-level vocabularies.
WHITE = "\t-\r \x85\xa0  -     　"
# A word with the space before it, or white space up to such a space.
UNIT = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
# A worker forgets its units when it has so many.
REMEMBERED = 1_500_000
# The library's results are much larger than the ids in them, so few are held at a time.
TOGETHER = 4096
# Units that repeat within a slice are merged once.
LARGE_SLICE = 1 << 21


def _added(tokenizer: Tokenizer) -> re.Pattern | None:
    """Finds the special strings, which the library looks for before anything else."""
    special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return re.compile("|".join(special), re.IGNORECASE) if special else None


def single_tokens(tokenizer_json: str) -> list[str]:
    """The vocabulary's strings that, as a text of their own, are one unit and one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    texts = [t for t in texts if UNIT.fullmatch(t)]
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1]


def splits_at_words(tokenizer_json: str) -> bool:
    """Whether the file splits texts with the plain byte-level pattern, which UNIT follows."""
    parts = json.loads(tokenizer_json)
    split = parts["pre_tokenizer"] or {}
    return (
        parts["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
    )


class TokenCounter:
    """Counts the tokens of texts. Units that are one token are known from the start."""

    def __init__(self, tokenizer_json: str, single: list[str] | None) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = _added(self.tokenizer)
        self.single = None if single is None else dict.fromkeys(single, 1)
        self.known = dict(self.single or {})

    def merge(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        whole = [self.single is None or bool(self.added and self.added.search(t)) for t in texts]
        units = [[] if w else UNIT.findall(t) for t, w in zip(texts, whole, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.single or {})
        new = list(set(chain.from_iterable(units)).difference(self.known))
        self.known.update(zip(new, self.merge(new), strict=True))
        get = self.known.__getitem__
        return [self.merge([t])[0] if w else sum(map(get, u)) for t, w, u in zip(texts, whole, units, strict=True)]


@kept_by_worker
def _counter(tokenizer_json: str, single: tuple[str, ...] | None) -> TokenCounter:
    return TokenCounter(tokenizer_json, single)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> tuple[DataFrame, str]:
    """``documents`` with a struct column of ``n_bytes`` (UTF-8) and ``n_tokens``, and its name.

    No begin, end or padding tokens are added and nothing is cut off; special strings inside
    texts are treated as the library does by default. Null counts as empty: 0 and 0. A file
    that splits texts in another way than at words goes through the library text by text.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    single = tuple(single_tokens(source)) if splits_at_words(source) else None
    shared = documents.sparkSession.sparkContext.broadcast((source, single))

    def count(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        texts = pc.fill_null(rows.column("text"), "")
        return pc.binary_length(texts), pa.array(_counter(*shared.value).count(texts.to_pylist()), pa.int64())

    return annotate(documents, "n_bytes long, n_tokens long", count, slice_bytes=LARGE_SLICE, uses=_counter)


class TokenEncoder:
    """Token ids of texts, for tokenizers to which white space only parts words."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = _added(self.tokenizer)
        self.parted = not self.tokenizer.encode(" \t\r\n\v\f ", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.number: dict[str | bytes, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def units(self, text: str) -> list[str | bytes]:
        """The text in parts that no token crosses."""
        # bytes.split() parts at ASCII white space only, str.split() at more than that.
        return text.encode().split() if self.parted and not (self.added and self.added.search(text)) else [text]

    def learn(self, units: list[str | bytes]) -> None:
        """Remember the ids of new units, all in one array."""
        made = []
        for at in range(0, len(units), TOGETHER):
            texts = [u if isinstance(u, str) else u.decode() for u in units[at : at + TOGETHER]]
            made += [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.number.update(zip(units, range(len(self.number), len(self.number) + len(units)), strict=True))
        self.lengths = np.r_[self.lengths, np.fromiter(map(len, made), np.int64, len(made))]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(made), np.uint32)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of each text's."""
        if len(self.number) > self.remembered:
            self.forget()
        units = [self.units(t) for t in texts]
        self.learn(list(set(chain.from_iterable(units)).difference(self.number)))
        total = sum(map(len, units))
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(units)), np.int64, total)
        lengths = self.lengths[numbers]
        begins = (np.cumsum(self.lengths) - self.lengths)[numbers]
        ends = np.cumsum(lengths)
        made = int(ends[-1]) if total else 0
        ids = self.ids[np.repeat(begins - (ends - lengths), lengths) + np.arange(made)]
        return ids, np.r_[0, ends][np.r_[0, np.cumsum([len(u) for u in units])]]


@kept_by_worker
def _encoder(tokenizer_json: str, remembered: int) -> TokenEncoder:
    made = TokenEncoder(tokenizer_json, remembered)
    give_back()  # what reading the file took
    return made


def token_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, length: int, remembered: int = REMEMBERED
) -> DataFrame:
    """Token ids of every document, ``end_id`` last, cut into pieces of at most ``length``.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A document that fits is
    one piece. Null and empty texts have ``end_id`` alone. A worker remembers the ids of
    ``remembered`` units, which saves time and takes about 150 bytes for each.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast(source)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            ids, offsets = _encoder(shared.value, remembered).encode(pc.fill_null(rows.column("text"), "").to_pylist())
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            pieces = -(-np.diff(offsets) // length)
            row = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
            begins = offsets[row] + piece * length
            ends = np.minimum(begins + length, offsets[row + 1])
            bounds = pa.py_buffer(np.r_[begins[:1], ends] * 4)
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, bounds, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * length, pa.int64()),
                    pa.array(ends - begins, pa.int64()),
                    data.cast(pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        task(encode, _encoder), f"doc_id {kind}, piece int, start long, length long, ids binary"
    )
