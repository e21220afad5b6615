"""Tokens of two tokenizers side by side: which of them cover the same text.

One tokenizer works on bytes, the other on pieces with byte fallback. A token of one overlaps
tokens of the other; tokens that overlap, directly or through others, form a group, and groups
begin and end at the same byte for both. To find them, every token points to the token that
reaches farthest right of those it overlaps. Pointers are followed in jumps that double, for all
texts of a slice at once, until each token knows the last token of its group.

How often two ids overlap in the whole corpus says how well they correspond. The most frequent
pairs are counted where texts are read; all others are joined, so that every link gets its count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tablewright.llm.frames import annotate, free_name, stored
from tablewright.llm.tokens import splits_at_words
from tablewright.llm.workers import kept_by_worker, task

# Counts of at most so many pairs of ids are sent to every task; others are joined.
SHARED = 1 << 20
# How byte-level tokenizers part texts before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts take the slower way, which has no limit for a run of white space.
LONG = 1 << 18
# A task sends counts on when it has so many links.
HELD = 1 << 22
FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


class ByteTokens:
    """Ids of a byte-level tokenizer. Special strings inside texts are plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        vocabulary = model["vocab"]
        value = _byte_values()
        self.bytes = [b"\xff"] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            if all(c in value for c in entry):
                self.bytes[number] = bytes(map(value.__getitem__, entry))
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        self.ranked = None
        # Where ids are in the order of merges, they say all that merging needs.
        if splits_at_words(tokenizer_json) and merged == sorted(merged):
            learned = {*merged, *(i for i, x in enumerate(self.bytes) if len(x) == 1)}
            ranks = {self.bytes[i]: i for i in sorted(learned)}
            self.ranked = Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.ranked is None or len(text) > LONG:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int64)
        return self.ranked.encode_to_numpy(text, disallowed_special=())


def _byte_values() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The text that a piece stands for: U+2581 is a space and ``<0xHH>`` one byte."""
    value = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(value[1], 16)]) if value else piece.replace("▁", " ").encode()


class Aligner:
    """Tokens of two tokenizers (a: bytes, b: pieces), and tables of the bytes of each id."""

    def __init__(self, tokenizer_json: str, pieces: bytes) -> None:
        self.a = ByteTokens(tokenizer_json)
        self.b = SentencePieceProcessor(model_proto=pieces)
        size = self.b.get_piece_size()
        # No text has this byte, so a text with an unknown piece is never equal to its pieces.
        self.b_bytes = [b"\xff" if self.b.is_unknown(i) else piece_bytes(self.b.id_to_piece(i)) for i in range(size)]
        self.a_length, self.b_length = (np.array([len(x) for x in t], np.int64) for t in (self.a.bytes, self.b_bytes))
        digits = len(str(max(size, len(self.a.bytes))))
        numbers = np.array([str(i).encode() for i in range(max(size, len(self.a.bytes)))], f"S{digits}")
        self.digits = numbers.view(np.uint8).reshape(-1, digits)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a and their offsets by text, then those of b; none where the tokens' bytes differ from the text's."""
        kept_a, kept_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            a = self.a.encode(" " + text)
            data = b" " + text.encode()
            whole = b"".join(map(self.a.bytes.__getitem__, a.tolist())) == data
            same = bool(text) and whole and b"".join(map(self.b_bytes.__getitem__, b)) == data
            kept_a.append(a if same else a[:0])
            kept_b.append(np.array(b if same else [], np.int64))
        return *_flat(kept_a), *_flat(kept_b)


def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(parts).astype(np.int64), np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of a and of b, the token of b that ends its group.

    Both cover the same bytes; ``ends`` are where tokens end. A token points to the one that
    reaches farthest right of those it overlaps, a token of b to itself where both end there.
    """
    n = len(a_ends)
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    itself = a_ends[to_a] == b_ends
    pointer = np.r_[n + to_b, np.where(itself, n + np.arange(len(b_ends)), to_a)]
    while True:
        jumped = pointer[pointer]
        if np.array_equal(jumped, pointer):
            return pointer[:n] - n, pointer[n:] - n
        pointer = jumped


def align(aligner: Aligner, texts: list[str]) -> tuple[pa.Array, ...]:
    """The columns of :data:`FIELDS` for these texts."""
    a, a_offsets, b, b_offsets = aligner.encode(texts)
    a_ends, b_ends = np.cumsum(aligner.a_length[a]), np.cumsum(aligner.b_length[b])
    n_a, n_b = np.diff(a_offsets), np.diff(b_offsets)
    if not len(a):
        none = pa.array(np.zeros(len(texts), np.int64))
        return none, none, none, none, pa.array([""] * len(texts)), pa.array([b""] * len(texts), pa.binary())
    a_last, b_last = last_of_group(a_ends, b_ends)
    is_last = b_last == np.arange(len(b))
    groups = np.r_[0, np.cumsum(is_last)][b_offsets]

    # Each stretch between two ends, of either kind, is where one token of a meets one of b.
    cuts = np.sort(np.r_[a_ends, b_ends], kind="stable")
    cuts = cuts[np.r_[True, cuts[1:] != cuts[:-1]]]
    links = (a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]).astype("<i8")
    text_ends = np.r_[0, b_ends][b_offsets[1:]]
    link_offsets = np.r_[0, np.searchsorted(cuts, text_ends, "right")]

    # Ids as text, a group's tokens of a before those of b, each with the mark that follows it.
    width = aligner.digits.shape[1]
    written = np.zeros((len(a) + len(b), width + 1), np.uint8)
    first_b = np.r_[0, np.flatnonzero(is_last) + 1][np.cumsum(is_last) - is_last]
    a_place = np.arange(len(a)) + first_b[a_last]
    b_place = np.arange(len(b)) + np.searchsorted(a_last, b_last, "right")
    written[a_place, :width], written[b_place, :width] = aligner.digits[a], aligner.digits[b]
    written[a_place, width] = np.where(np.r_[a_last[1:] != a_last[:-1], True], ord("|"), ord(","))
    written[b_place, width] = np.where(is_last, ord(";"), ord(","))
    written[(a_offsets + b_offsets)[1:][n_b > 0] - 1, width] = 0
    sizes = np.r_[0, np.cumsum((written != 0).sum(1))][a_offsets + b_offsets]
    written = written[written != 0]
    return (
        pa.array(n_a),
        pa.array(n_b),
        pa.array(np.diff(groups)),
        pa.array(np.diff(link_offsets)),
        pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(written)]),
        pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer((link_offsets * 8).astype(np.int64)), pa.py_buffer(links)]
        ),
    )


@kept_by_worker
def _aligner(tokenizer_json: str, pieces: bytes) -> Aligner:
    return Aligner(tokenizer_json, pieces)


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> tuple[DataFrame, str]:
    """``documents`` with a struct column of the aligned tokens of each text, and its name.

    The struct has ``n_a`` and ``n_b``, the tokens of the two files' tokenizers; ``n_groups``;
    ``groups``, the ids of each as ``a1,a2|b1;a3|b2``; ``n_links``, the pairs of overlapping
    tokens, and ``links``, their ids (``a`` above ``b`` in little-endian 64-bit numbers). Texts
    begin with a space for both. A text that is null or empty, or that a tokenizer changes
    so that its tokens do not spell it, has no tokens.
    """
    files = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    shared = documents.sparkSession.sparkContext.broadcast(files)

    def run(rows: pa.RecordBatch) -> tuple[pa.Array, ...]:
        return align(_aligner(*shared.value), pc.fill_null(rows.column("text"), "").to_pylist())

    return annotate(documents, FIELDS, run, uses=_aligner)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, n, best`` of all pairs of ids in ``links``: how often, and whether none is more frequent for ``b``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total(held: list[np.ndarray]) -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        held, size = [], 0
        for batch in batches:
            for links in batch.column("links"):
                held.append(np.frombuffer(links.as_buffer(), "<i8"))
                size += len(held[-1])
                if size > HELD:
                    yield total(held)
                    held, size = [], 0
        if size:
            yield total(held)

    counts = aligned.select("links").mapInArrow(task(count), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counts = stored(counts.withColumn("b", b))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def frequent_links(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pair, n, best`` of at most SHARED pairs, the most frequent ones, sorted by ``pair``."""
    size = F.floor(F.log2("n") * 16)
    least, held = 0, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > SHARED:
            least = row["size"] + 1
            break
    top = counts.where(size >= least).toArrow().sort_by("pair")
    return tuple(top.column(c).to_numpy() for c in ("pair", "n", "best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A link's count is how many links of all rows have its two ids. ``count_sum`` adds them up,
    and ``n_best`` counts the links whose ``b`` has no more frequent one. ``aligned`` is read
    twice, so it should be a stored table.
    """
    counts = count_links(aligned)
    shared = aligned.sparkSession.sparkContext.broadcast(frequent_links(counts))

    def look_up(rows: pa.RecordBatch) -> tuple[pa.Array, ...]:
        pairs, n, best = shared.value
        links = [np.frombuffer(x.as_buffer(), "<i8") for x in rows.column("links")]
        links, offsets = _flat(links)
        at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
        here = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
        sums = [np.r_[0, np.cumsum(np.where(here, x[at], 0) if len(pairs) else here)] for x in (best, n)]
        rare = pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(~here)][offsets], pa.int32()), pa.array(links[~here])
        )
        return *[pa.array(np.diff(x[offsets]).astype(np.int64)) for x in sums], rare

    number = free_name(aligned, "number")
    found, name = annotate(aligned, "n_best long, count_sum long, rare array<long>", look_up, sized_by="links")
    rows = stored(found.drop("links").withColumn(number, F.monotonically_increasing_id()))
    rare = rows.select(number, F.explode(f"{name}.rare").alias("pair")).groupBy(number, "pair").agg(F.count("*").alias("times"))
    more = (
        rare.join(counts, "pair")
        .groupBy(number)
        .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("best"), F.sum(F.col("times") * F.col("n")).alias("n"))
        .select(F.col(number).alias("own"), F.col("best").alias("more_best"), F.col("n").alias("more_sum"))
    )
    kept = [c for c in aligned.columns if c != "links"]
    return rows.join(more, F.col(number) == F.col("own"), "left").select(
        *kept,
        (F.col(f"{name}.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col(f"{name}.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
