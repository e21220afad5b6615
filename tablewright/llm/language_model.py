"""Scores of texts under a log-bilinear neural language model learned from the corpus.

The vocabulary has two levels. The most frequent words are classes of their own; all other words
that occur often enough are sorted by their endings and cut into classes of bounded size, so that
more words make more classes. The model predicts a token's class from the classes before it, and
then the word among those of its class, from the same context. Both are trained by
noise-contrastive estimation, which needs no sums over all words; scoring does these sums with
matrix products, so that probabilities add up to one. The rare words of a class share one place in
it, by their counts. Counts and training cover every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import annotate, stored
from tablewright.llm.text_arrays import LOWER, SPACED_WORDS, find_words, flat_bytes, hash_words, slices
from tablewright.llm.workers import task

# The end of a text is a token too.
END = np.uint64(0x5EED)
# The most frequent words are classes of their own; the others have at most so many members.
WORDS, MEMBERS = 128, 512
# So many words at most are learned one by one, if they occur so often.
LEARNED, LEAST = 1 << 16, 4
# Counts of at most so many words are sent to every task; others are joined.
SHARED = 1 << 19
CONTEXT = 5
WIDTH = 16
BATCH = 2048
NOISE = 64
# Rows of scores worked on at once: with those of a class of MEMBERS they stay in a core's cache.
ROWS = 256
# Texts are handled in slices of so many bytes: each class should occur many times in one.
SLICE = 1 << 21
# Each round of training reads its part of the training documents, all rounds together every one.
ROUNDS = 2
RATE = 0.1
INNER_RATE = 0.3
INNER_STEP = 1 << 17


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with END after each text, their endings, and the offsets of each text's."""
    data, offsets = flat_bytes(texts)
    starts, ends = find_words(data, offsets, SPACED_WORDS)
    places = np.searchsorted(starts, offsets)[1:]
    last = LOWER[data[ends - 1]].astype(np.int64)
    before = np.where(ends - starts > 1, LOWER[data[ends - 2]].astype(np.int64), 0)
    words = np.insert(hash_words(data, starts, ends), places, END)
    return words, np.insert(last << 8 | before, places, 0), np.r_[0, places + np.arange(1, len(places) + 1)]


def count_words(training: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            words, endings, counts = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(words)
            words = words[order]
            first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            return words[first], endings[order][first], np.add.reduceat(counts[order], first)

        held, size = [], 0
        for rows in slices(batches):
            words, endings, _ = tokens(rows.column("text"))
            held.append(total([(words, endings, np.ones(len(words), np.int64))]))
            size += len(held[-1][0])
            if size > 1 << 22:
                held = [total(held)]
                size = len(held[0][0])
                if size > 1 << 21:
                    yield batch(*held[0])
                    held, size = [], 0
        if held:
            yield batch(*total(held))

    def batch(words: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.astype(np.int64)), pa.array(endings), pa.array(counts)], ["word", "ending", "n"]
        )

    counts = training.select("text").mapInArrow(task(count), "word long, ending long, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the more frequent words, and the class and place of all."""

    words: np.ndarray  # hashes, sorted
    counts: np.ndarray
    places: np.ndarray  # the word's own row of the model, or that of its class for rare words
    of_ending: np.ndarray  # place of a word beyond these, by its ending
    firsts: np.ndarray  # where the places of each class begin, and the end
    place_tokens: np.ndarray
    place_words: np.ndarray  # rare words that share the place; 0 for a word's own
    tokens: int
    distinct: int

    @property
    def is_shared(self) -> np.ndarray:
        """Which places rare words share: the last of every class that has learned words."""
        shared = np.zeros(self.firsts[-1], bool)
        shared[self.of_ending] = True
        return shared

    @property
    def classes(self) -> int:
        return len(self.firsts) - 1

    def class_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, places, "right") - 1

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and counts; a count of -1 says that the word is not among these."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        here = self.words[at] == words
        return np.where(here, self.places[at], self.of_ending[endings]), np.where(here, self.counts[at], -1)


def sums_by_key(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each key below ``size`` the sum of the rows of ``values`` that have it, once for each time.

    A row has one key or several. Keys and rows are few enough to sort them as one number.
    """
    n = np.int32(len(values))
    pairs = np.sort((keys.reshape(n, -1).astype(np.int32) * n + np.arange(n, dtype=np.int32)[:, None]).ravel())
    keys = pairs // n
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    total = np.zeros((size, values.shape[1]), np.float32)
    total[keys[starts]] = np.add.reduceat(values.take(pairs - keys * n, 0), starts)
    return total


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-scores)), in place."""
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= 0.5
    return scores


def with_ones(rows: np.ndarray) -> np.ndarray:
    """``rows`` with a last column of ones, which a bias is multiplied by."""
    return np.c_[rows, np.ones(len(rows), np.float32)]


def log_shares(context: np.ndarray, weights: np.ndarray, own: np.ndarray) -> np.ndarray:
    """log of the share that exp(score) of column ``own`` has among all columns, by row."""
    out, ones = np.empty(len(own), np.float32), np.ones(weights.shape[1], np.float32)
    for i in range(0, len(own), ROWS):
        scores = context[i : i + ROWS] @ weights
        mine = scores[np.arange(len(scores)), own[i : i + ROWS]]
        out[i : i + ROWS] = mine - np.log(np.exp(scores, out=scores) @ ones)
    return out


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Everything here has a fixed bound: SHARED words, and one row for each ending."""
    least, held = 1, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += row["count"]
        if held > SHARED:
            least = row["n"] + 1
            break
    top = counts.where(F.col("n") >= least).toArrow()
    words = top.column("word").to_numpy().astype(np.uint64)
    order = np.argsort(words)
    words, n, ending = words[order], top.column("n").to_numpy()[order], top.column("ending").to_numpy()[order]
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    totals, kinds = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    at = by_ending.column("ending").to_numpy()
    totals[at], kinds[at] = by_ending.column("n").to_numpy(), by_ending.column("words").to_numpy()
    all_tokens, distinct = int(totals.sum()), int(kinds.sum())

    frequent = np.lexsort((words, -n))
    single, learned = frequent[:WORDS], frequent[WORDS : WORDS + LEARNED]
    learned = learned[n[learned] >= LEAST]
    learned = learned[np.lexsort((words[learned], ending[learned]))]
    np.subtract.at(totals, ending[np.r_[single, learned]], n[np.r_[single, learned]])
    np.subtract.at(kinds, ending[np.r_[single, learned]], 1)
    # Classes of learned words, each with one more place for the rare words with such endings.
    groups = max(1, -(-len(learned) // (MEMBERS - 1)))
    cuts = np.linspace(0, len(learned), groups + 1).astype(np.int64)
    firsts = np.r_[np.arange(len(single)), len(single) + cuts + np.arange(groups + 1)]
    own_class = np.repeat(np.arange(groups), np.diff(cuts))
    rare = firsts[len(single) + 1 :] - 1
    of_ending = rare[np.minimum(np.searchsorted(ending[learned[cuts[1:-1]]], np.arange(1 << 16), "right"), groups - 1)]
    places = of_ending[ending]
    places[single] = np.arange(len(single))
    places[learned] = len(single) + np.arange(len(learned)) + own_class
    place_tokens = np.bincount(of_ending, totals, firsts[-1])
    place_words = np.bincount(of_ending, kinds, firsts[-1])
    place_tokens[places[single]], place_tokens[places[learned]] = n[single], n[learned]
    return Vocabulary(words, n, places, of_ending, firsts, place_tokens, place_words, all_tokens, distinct)


class Model:
    """P(class | the CONTEXT classes before) is proportional to exp(mean(inputs) . output + bias).

    So is P(place | its class and the same context), with a row of ``inner`` for every place.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        draw = np.random.default_rng(1)
        frequency = np.add.reduceat(vocabulary.place_tokens, vocabulary.firsts[:-1]) + 1
        self.classes, self.firsts = vocabulary.classes, vocabulary.firsts
        self.frequency = (frequency / frequency.sum()).astype(np.float32)
        self.inputs = draw.normal(0, 0.5, (self.classes + 1, WIDTH)).astype(np.float32)
        self.outputs = np.zeros((self.classes, WIDTH), np.float32)
        self.bias = np.log(self.frequency)
        places = vocabulary.place_tokens + 0.5
        self.inner = np.zeros((len(places), WIDTH), np.float32)
        share = places / np.repeat(np.add.reduceat(places, self.firsts[:-1]), np.diff(self.firsts))
        self.inner_noise = share.astype(np.float32)  # within each class
        self.inner_bias = np.log(self.inner_noise)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.outputs, self.bias, self.inner, self.inner_bias]

    def copy(self) -> Model:
        own = Model.__new__(Model)
        own.__dict__.update(self.__dict__)
        own.inputs, own.outputs, own.bias, own.inner, own.inner_bias = (p.copy() for p in self.parameters)
        return own

    def context(self, before: np.ndarray) -> np.ndarray:
        total = self.inputs.take(before[:, 0], 0)
        for i in range(1, CONTEXT):
            total += self.inputs.take(before[:, i], 0)
        total /= CONTEXT
        return total

    def runs(self, places: np.ndarray) -> Iterator[tuple[slice, int, int]]:
        """Parts of the sorted ``places`` that lie in one class of several, with the class's places."""
        edges = np.searchsorted(places, self.firsts)
        for i in np.flatnonzero((np.diff(self.firsts) > 1) & (np.diff(edges) > 0)):
            yield slice(edges[i], edges[i + 1]), self.firsts[i], self.firsts[i + 1]

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """log P of each place: that of its class, plus that of the place in it."""
        context = with_ones(self.context(before))
        out = log_shares(context, np.c_[self.outputs, self.bias].T, classes)
        order = np.argsort(places, kind="stable")
        context, places = context.take(order, 0), places[order]
        inside = np.zeros(len(places), np.float32)
        weights = np.c_[self.inner, self.inner_bias]
        for run, first, last in self.runs(places):
            inside[run] = log_shares(context[run], weights[first:last].T, places[run] - first)
        out[order] += inside
        return out

    def train(self, before: np.ndarray, symbols: np.ndarray, squares: list[np.ndarray], draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation for classes, with step sizes by past gradients."""
        noise = draw.choice(self.classes, NOISE, p=self.frequency / self.frequency.sum(dtype=np.float64))
        context = with_ones(self.context(before))
        weights = np.c_[self.outputs, self.bias - np.log(NOISE * self.frequency)]
        own, others = weights.take(symbols, 0), weights[noise]
        # Gradient of the log-likelihood of telling data from noise, by score.
        true = sigmoid(-np.einsum("ij,ij->i", context, own))[:, None]
        false = sigmoid(context @ others.T)
        back = (true * own - false @ others)[:, :-1] / CONTEXT
        out = sums_by_key(symbols, true * context, self.classes)
        np.subtract.at(out, noise, false.T @ context)
        used = sums_by_key(before, back, self.classes + 1)
        for value, square, step in zip(self.parameters[:3], squares, (used, out[:, :-1], out[:, -1]), strict=True):
            step /= len(symbols)
            square += step * step
            value += RATE * step / np.sqrt(square + 1e-8)

    def train_inner(self, before: np.ndarray, places: np.ndarray, squares: list[np.ndarray]) -> None:
        """One such step for the places within their classes.

        Every place of the class is noise, weighted by how often it would be drawn: a few draws
        would miss most of the rarer words and weigh too much on the others.
        """
        order = np.argsort(places, kind="stable")
        places, context = places[order], with_ones(self.context(before.take(order, 0)))
        drawn = NOISE * self.inner_noise
        weights = np.c_[self.inner, self.inner_bias - np.log(drawn)]
        error = sigmoid(-np.einsum("ij,ij->i", context, weights.take(places, 0)))[:, None]
        starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        change = np.zeros_like(weights)
        change[places[starts]] = np.add.reduceat(context * error, starts)
        change[self.firsts[:-1][np.diff(self.firsts) == 1]] = 0
        for run, first, last in self.runs(places):
            # As sigmoid(x) is (1 + tanh(x / 2)) / 2, the sums need one pass over the scores.
            half = weights[first:last].T / 2
            false = np.tile(context[run].sum(0), (last - first, 1))
            for i in range(run.start, run.stop, ROWS):
                part = context[i : min(i + ROWS, run.stop)]
                scores = part @ half
                false += np.tanh(scores, out=scores).T @ part
            change[first:last] -= drawn[first:last, None] / 2 * false
        for value, square, step in zip((self.inner, self.inner_bias), squares, (change[:, :-1], change[:, -1]), strict=True):
            square += step * step
            value += INNER_RATE * step / np.sqrt(square + 1)


def windows(symbols: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
    """The CONTEXT symbols before each token; ``start`` where the text has not begun."""
    place = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    padded = np.r_[np.full(CONTEXT, start), symbols]
    return np.stack(
        [np.where(place >= i, padded[CONTEXT - i : CONTEXT - i + len(symbols)], start) for i in range(1, CONTEXT + 1)], 1
    )


def training_parts(training: DataFrame) -> list[DataFrame]:
    """The texts that each round of training reads."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    return [training.where(part == number).select("text") for number in range(ROUNDS)]


def train_model(training: DataFrame, vocabulary: Vocabulary) -> Model:
    """Every task trains a copy on its documents; the copies' mean starts the next round."""
    model = Model(vocabulary)
    context = training.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    schema = "n long, " + ", ".join(f"p{i} binary" for i in range(len(model.parameters)))

    def pack(n: int, values: list[np.ndarray]) -> pa.RecordBatch:
        data = [pa.array([v.astype(np.float32).tobytes()], pa.binary()) for v in values]
        return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), *data], ["n", *[f"p{i}" for i in range(len(data))]])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for rows in batches:
            for row in rows.to_pylist():
                n += row["n"]
                values = [np.frombuffer(row[f"p{i}"], np.float32) * float(row["n"]) for i in range(len(model.parameters))]
                total = values if total is None else [a + b for a, b in zip(total, values, strict=True)]
        if n:
            yield pack(n, [v / n for v in total])

    for number, part in enumerate(training_parts(training)):
        start = context.broadcast(model)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = start.value.copy()
            squares = [np.zeros_like(p) for p in own.parameters]
            draw = np.random.default_rng(number)
            seen = 0
            for rows in slices(batches, size=SLICE):
                words, endings, offsets = tokens(rows.column("text"))
                places, _ = known.value.look_up(words, endings)
                symbols = known.value.class_of(places)
                before = windows(symbols, offsets, own.classes)
                order = draw.permutation(len(symbols))
                for i in range(0, len(order), BATCH):
                    own.train(before[order[i : i + BATCH]], symbols[order[i : i + BATCH]], squares[:3], draw)
                for i in range(0, len(order), INNER_STEP):
                    part = slice(i, i + INNER_STEP)
                    own.train_inner(before[part], places[part], squares[3:])
                seen += len(symbols)
            if seen:
                yield pack(seen, own.parameters)

        # Means of means, in a few tasks, and then of these, so that the driver gets one row however many tasks train.
        copies = part.mapInArrow(task(fit), schema).repartition(16).mapInArrow(task(mean), schema)
        for row in copies.repartition(1).mapInArrow(task(mean), schema).toArrow().to_batches():
            model.inputs, model.outputs, model.bias, model.inner, model.inner_bias = (
                np.frombuffer(row.column(i + 1)[0].as_py(), np.float32).reshape(p.shape)
                for i, p in enumerate(model.parameters)
            )
    return model


def score_documents(documents: DataFrame, training: DataFrame) -> tuple[DataFrame, int]:
    """For every row of ``documents``, scores by what ``training`` teaches; and its tokens.

    Columns: those of ``documents`` but ``text``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``base_score`` (log10 probability by word counts alone, half a count added to
    every word and to one unknown word) and ``score`` (by the model). Null counts as empty: a
    text of its end alone. Without training documents every score is that of unknown words.
    """
    counts = stored(count_words(training))
    if counts.isEmpty():
        nothing = documents.sparkSession.createDataFrame([(0, 0, 1)], "word long, ending long, n long")
        vocabulary = read_vocabulary(nothing)
        vocabulary.tokens = vocabulary.distinct = 0
    else:
        vocabulary = read_vocabulary(counts)
    model = train_model(training, vocabulary)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    fields = "n_tokens long, n_known long, base_score double, score double, rare array<long>"

    def score(rows: pa.RecordBatch) -> tuple[pa.Array, ...]:
        known, trained = shared.value
        words, endings, offsets = tokens(rows.column("text"))
        places, n = known.look_up(words, endings)
        classes = known.class_of(places)
        here = n >= 0
        # The count of a rare word comes later; until then only what it is divided by.
        share = np.where(here, np.log10(np.maximum(n, 0) + 0.5), 0.0)
        base = share - np.log10(known.tokens + 0.5 * (known.distinct + 1))
        together = np.log10(known.place_tokens + 0.5 * (known.place_words + 1))
        own = trained.log_probabilities(windows(classes, offsets, known.classes), classes, places) / np.log(10)
        own = own + np.where(known.is_shared[places], share - together[places], 0.0)
        rare_offsets = np.r_[0, np.cumsum(~here)][offsets]
        rare = pa.ListArray.from_arrays(pa.array(rare_offsets, pa.int32()), pa.array(words[~here].astype(np.int64)))
        sums = [np.add.reduceat(x, offsets[:-1]) for x in (here.astype(np.int64), base, own)]
        return pa.array(np.diff(offsets)), *map(pa.array, sums), rare

    scored, found = annotate(documents, fields, score, slice_bytes=SLICE)
    others = [c for c in documents.columns if c != "text"]
    rows = stored(
        scored.select(F.struct(*others).alias("row"), f"{found}.*").withColumn("number", F.monotonically_increasing_id())
    )
    rare = rows.select("number", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    more = rare.groupBy("number").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")
    )
    more_score = F.coalesce("more", F.lit(0.0))
    return rows.join(more, "number", "left").select(
        "row.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more_score).alias("base_score"),
        (F.col("score") + more_score).alias("score"),
    ), vocabulary.tokens
