"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row for each hashed n-gram and one column
for each language. Tasks add up the rows of a text's n-grams with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import annotate
from tablewright.llm.text_arrays import mix, slices
from tablewright.llm.workers import task

UNKNOWN = "und"
BUCKET_BITS = 16
SIZES = (1, 2, 3)
# N-grams are looked up for so many characters at a time.
STRETCH = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray  # log share of each language's documents
    weights: np.ndarray  # log P(n-gram | language), by bucket and language


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of all n-grams of lower-cased texts, with the row of each."""
    rows = [t.lower() for t in texts.to_pylist()]
    codes = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(rows)), [len(t) for t in rows])
    for at in range(0, len(codes), STRETCH):
        part = codes[at : at + STRETCH + max(SIZES) - 1].astype(np.uint64)
        own = owner[at : at + len(part)]
        rolling = np.zeros(len(part), np.uint64)
        for size in range(1, max(SIZES) + 1):
            n = min(len(part) - size + 1, STRETCH)
            if n <= 0:
                break
            rolling = rolling[:n] * np.uint64(0x110001) + part[size - 1 : size - 1 + n] + np.uint64(1)
            if size in SIZES:
                whole = own[:n] == own[size - 1 : size - 1 + n]
                yield (mix(rolling) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[whole], own[:n][whole]


def fit_language_model(labelled: DataFrame, documents_per_language: int = 10_000) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text and a ``lang``.

    About ``documents_per_language`` documents of each language are read, all of them where
    there are fewer; a hash of the id picks them. Without labelled rows the model knows no
    language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1 << BUCKET_BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, documents_per_language / sizes[k])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    number = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for rows in slices(batches):
            langs = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
            for buckets, own in _ngrams(rows.column("text")):
                total += np.bincount((langs[own] << BUCKET_BITS) + buckets, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    counts = labelled.where(draw < share[F.col("lang")]).mapInArrow(task(count), "cell long, n long")
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(languages) << BUCKET_BITS)
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    total = total.reshape(len(languages), -1) + 0.5
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(
        languages,
        np.log(prior / prior.sum()),
        np.log(total / total.sum(1, keepdims=True)).T.astype(np.float32).copy(),
    )


def predict_language(documents: DataFrame, model: LanguageModel) -> tuple[DataFrame, str]:
    """``documents`` with a struct column of ``lang_pred`` and ``score``, and its name.

    The score is the posterior probability of the predicted language. A text that is null or
    has no letter is ``und`` with score 1; so is every text, with score 0, if the model knows
    no language. Equal scores go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        known = shared.value
        texts = pc.fill_null(rows.column("text"), "")
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        if not known.languages:
            return pa.array([UNKNOWN] * len(texts)), pa.array(np.where(letters, 0.0, 1.0))
        total = np.tile(known.prior, (len(texts), 1))
        for buckets, own in _ngrams(texts):
            if len(own):
                first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                total[own[first]] += np.add.reduceat(known.weights[buckets], first, axis=0, dtype=np.float64)
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        names = np.array([*known.languages, UNKNOWN], object)
        return pa.array(names[np.where(letters, best, -1)], pa.string()), pa.array(np.where(letters, score, 1.0))

    return annotate(documents, "lang_pred string, score double", predict)


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told; same columns.

    If the model knows no language, these are all that have a letter.
    """
    scored, found = predict_language(documents, model)
    has_letters = (F.col(f"{found}.lang_pred") != UNKNOWN) | (F.col(f"{found}.score") == 0)
    return scored.where(has_letters).select(*documents.columns)
