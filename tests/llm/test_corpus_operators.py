"""Corpus operators against plain versions, on a few made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import (
    contamination,
    exact_dedup,
    jaccard_join,
    language,
    language_model,
    packing,
    repeats,
    secrets,
    sharding,
    tokens,
)
from tablewright.llm.text_arrays import mix
from tablewright.llm.workers import task

SCHEMA = "doc_id long, text string, lang string, n_words string, found int"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeionrst", k=draw.randint(2, 7))) for _ in range(n)]


def made_up_texts() -> list[str | None]:
    """Copies, near copies, loops, shared passages, odd white space, nothing at all."""
    base, passage = prose(1, 120), " ".join(prose(2, 40))
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "Ünïcode  ça va bien <|endoftext|> ok", "ab" * 300]
    texts += [" ".join(base), "  ".join(base), " ".join(base).upper()]
    for i in range(12):
        words = list(base)
        words[7 * i] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(prose(10 + i, 60)) + " " + passage + " " + " ".join(prose(30 + i, 60)) for i in range(5)]
    return [*texts, " ".join(prose(50, 9000)), passage, None]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names the operators use too."""
    rows = [(i, t, "xx" if i % 2 else None, "own", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_exact_duplicates(documents, texts, nothing):
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts.items()}
    found = by_id(exact_dedup.exact_duplicates(documents))
    for i, text in plain.items():
        equal = [j for j, other in plain.items() if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, min(equal), len(equal), i == min(equal), digest)
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(plain.values()))
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_one_row_of_each_group_is_kept_though_rows_repeat(spark):
    # Made-up rows: whole copies of a row, with an id and without.
    rows = [(3, "a"), (3, "a"), (5, "a"), (None, "b"), (None, "b"), (4, "c")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"]) == [(0, 2), (3, 3), (4, 1)]
    assert len(found) == len(rows)


@pytest.mark.parametrize(("block", "few"), [(4, 1), (4, 2), (2048, 32)])
def test_near_duplicates(documents, texts, nothing, monkeypatch, block, few):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(jaccard_join.near_duplicates(documents))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i]) for i in texts
    }
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_texts_of_one_template_are_ruled_out(spark):
    template = prose(70, 160)
    texts = [" ".join(template + prose(100 + i, 40)) for i in range(30)]
    near = " ".join([*template, *prose(100, 40)[:-2]])
    rows = [(i, 1, i, text) for i, text in enumerate(texts)]
    schema = "doc long, cluster long, group long, text string"
    assert jaccard_join.with_possible_partner(spark.createDataFrame(rows, schema)).count() == 0
    possible = jaccard_join.with_possible_partner(spark.createDataFrame([*rows, (99, 1, 99, near)], schema))
    assert {0, 99} <= {r["doc"] for r in possible.collect()}


def test_open_nodes_meet_in_pairs_of_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 50)
    group = {i: 0 if i < 300 else i for i in range(600)}
    nodes = spark.createDataFrame([(i, 1, g) for i, g in group.items()], "doc long, cluster long, group long")
    tasks: dict[tuple, list] = {}
    for row in jaccard_join.pairs_of_blocks(nodes).collect():
        tasks.setdefault((row["low"], row["high"]), []).append((row["doc"], row["part"]))
    assert max(map(len, tasks.values())) < 3 * 50
    met = [
        (a, b)
        for (low, high), members in tasks.items()
        for (a, p), (b, q) in combinations(sorted(members), 2)
        if low == high or p != q
    ]
    assert sorted(met) == [(a, b) for a, b in combinations(group, 2) if b >= 300]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, jaccard_join.drop_near_duplicates])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    a, b, c, d, e = (" ".join(prose(i, 60)) for i in range(60, 65))
    # Made-up rows: ids that are missing, shared by different texts, or repeated with their text.
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, e)]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, a), (2, b), (3, c), (0, d), (0, e)])


def test_repeated_passages(documents, texts, nothing):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        expected[i] = bytes(x for at, x in enumerate(data) if at not in gone)
    assert {i: bytes(r["kept"]) for i, r in by_id(repeats.remove_repeats(documents)).items()} == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeated_passages_of_rows_without_an_id_of_their_own(spark):
    passage, other, more = (" ".join(prose(i, 40)) for i in (2, 3, 4))
    # Made-up rows: different texts without an id, others that share one, and a copy of a row.
    rows = [(None, passage), (None, other), (7, passage), (7, more), (7, more), (8, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    assert kept == sorted([(0, passage), (0, other), (7, ""), (7, more), (7, ""), (8, "")])


@pytest.mark.parametrize("block_words", [10, 10_000])
def test_benchmark_passages(spark, documents, texts, nothing, block_words):
    items = {1: " ".join(prose(2, 40)), 2: "One", 3: None, 4: "", 5: " ".join(prose(1, 120)[50:70]), 6: "no such words"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    searched, found = contamination.find_contamination(documents, benchmark, block_words=block_words)
    got = by_id(searched.select("doc_id", f"{found}.*"))
    for i, text in texts.items():
        own, hit, named = words(text), set(), set()
        for item, passage in items.items():
            whole = words(passage)
            size = min(13, len(whole))
            windows = {tuple(whole[j : j + size]) for j in range(len(whole) - size + 1)} if whole else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    named.add(str(item))
        covered = {w for s in got[i]["spans"] for w in range(s["first"], s["last"] + 1)}
        assert (got[i]["n_words"], covered, got[i]["items"]) == (len(own), hit, sorted(named))
    assert contamination.drop_contaminated(nothing, benchmark).count() == 0
    assert contamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_benchmark_passages_are_removed(spark, documents, nothing):
    item, short = prose(70, 30), prose(71, 13)
    long_text = prose(72, 2000)
    rows = [
        (1, f"Before, {' '.join(item).upper()}! After.", "xx"),
        (2, " ".join([*long_text[:900], *short, *long_text[900:]]), None),
        (3, " ".join([*long_text[:5], *item[3:20], "é", *long_text[5:]]), None),
        (4, None, None),
        (5, "", None),
        (None, " ".join(short), "own"),
    ]
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", ", ".join(short)), (None, None)], "item_id string, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string, found string")
    cleaned = contamination.remove_passages(texts, benchmark)
    assert cleaned.columns == texts.columns
    got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    # The second text is long, and its only passage no longer than allowed.
    assert got == {
        1: "Before, ! After.",
        2: rows[1][1],
        3: " ".join([*long_text[:5], "", "é", *long_text[5:]]),
        4: None,
        5: "",
        None: "",
    }
    assert contamination.remove_passages(nothing, benchmark).count() == 0
    assert contamination.remove_passages(documents, benchmark.limit(0)).count() == documents.count()


def test_secrets(spark, nothing):
    # All credentials here are made up for the test.
    draw = random.Random(3)
    random_words = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'é {" ".join(prose(i, 30))} token = "{w}" {"".join(prose(i, 6))}') for i, w in enumerate(random_words)]
    rows += [(100, None), (101, ""), (102, "token=token:abcdefghij"), (103, "é AKIA" + "Q7Z2" * 4 + " PassWord: hunter2hunter2")]
    rows += [(104, "a key " + "".join(draw.choices("0123456789abcdef", k=30)) + " alone")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", secrets.describe("spans").alias("s")).collect()}
    assert spans[100] == spans[101] == spans[102] == ""
    assert spans[103] == "access:2:22,assign:23:47"
    assert spans[104] == "random:6:36"
    text = rows[0][1]
    at = text.index("token")
    assert spans[0] == f"assign:{at}:{at + 49},hex:{at + 9}:{at + 49}"
    assert secrets.find_secrets(nothing).count() == 0


def plain_spans(text):
    """Spans of the patterns, by the regular expressions of Python."""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_secrets_of_any_alphabet(spark):
    # All credentials here are made up for the test.
    draw = random.Random(8)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", lower, lower + digits, lower.upper() + digits]
    alphabets += [lower + lower.upper() + digits, lower + lower.upper() + digits + "+/"]
    texts = {}
    for i in range(700):
        key = "".join(draw.choices(alphabets[i % 7], k=24))
        texts[i] = f"the {key} is new"
    ordinary = range(1000, 3000)
    for i in ordinary:
        join = ["", "_", "-", "/"][i % 4]
        name = join.join(draw.choices(["thing", "other", "with", "account", "reading", "station", "number", "table"], k=5))
        texts[i] = f"{name.upper() if i % 9 == 0 else name} {draw.randrange(10**15, 10**16)} ApiKey='{'x7' * (i % 6)}'"
    found = secrets.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in found.select("doc_id", *[secrets.describe(c).alias(c) for c in ("base", "spans")]).collect()}
    assert all(rows[i]["base"] == plain_spans(text) for i, text in texts.items())
    for kind in range(7):
        caught = [rows[i]["spans"] == "random:4:28" for i in range(kind, 700, 7)]
        assert sum(caught) >= 90, alphabets[kind]
    assert sum("random" in rows[i]["spans"] for i in ordinary) <= len(ordinary) / 200


def test_token_counts_and_pieces(documents, texts, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(folder, name)
        library = Tokenizer.from_file(path)
        ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
        counted, found = tokens.count_tokens(documents, path)
        counts = by_id(counted.select("doc_id", f"{found}.n_tokens"))
        assert {i: r["n_tokens"] for i, r in counts.items()} == {i: len(x) for i, x in ids.items()}
    packed = packing.pack(tokens.token_pieces(documents, path, 1, 512), 512).collect()
    assert packing.pack(tokens.token_pieces(nothing, path, 1, 512), 512).count() == 0
    whole: dict[int, bytes] = {}
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] * 4 == len(whole.get(row["doc_id"], b""))
        whole[row["doc_id"]] = whole.get(row["doc_id"], b"") + bytes(row["ids"])
    assert whole == {i: b"".join(x.to_bytes(4, "little") for x in [*own, 1]) for i, own in ids.items()}
    ends: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) / 512 * 1.1 + 3


def test_language(spark, documents, nothing):
    rows = [(i, " ".join(prose(i, 20)).replace("a", "é" if i % 2 else "u"), "fr" if i % 2 else "en") for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled.where("doc_id < 150"))
    scored, found = language.predict_language(labelled, model)
    right = scored.where(f"doc_id >= 150 and {found}.lang_pred = lang and {found}.score between 0 and 1")
    assert right.count() == 50
    kept = language.keep_identified(documents, model)
    assert kept.columns == documents.columns
    assert kept.count() == documents.where("text rlike '[a-zA-Z]'").count()
    unlearned, found = language.predict_language(labelled, language.fit_language_model(nothing))
    assert unlearned.where(f"{found}.lang_pred != 'und'").count() == 0
    kept = language.keep_identified(documents, language.fit_language_model(nothing))
    assert kept.count() == documents.where("text rlike '[a-zA-Z]'").count()


def test_language_model(spark, documents, texts, nothing):
    draw = random.Random(4)
    vocabularies = [prose(seed, 40) for seed in (7, 8)]
    rows = [(i, " ".join(draw.choices(vocabularies[i % 2], k=200))) for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    scores, total = language_model.score_documents(corpus.where("doc_id >= 300"), corpus.where("doc_id < 300"))
    assert total == 300 * 201
    row = scores.selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert row[2] == 100 * 201 and row[0] > row[1] + 0.1 * row[2]
    scored = by_id(language_model.score_documents(documents, nothing)[0])
    assert {i: r["n_tokens"] for i, r in scored.items()} == {i: len((t or "").encode().split()) + 1 for i, t in texts.items()}


def test_probabilities_of_all_words_add_up_to_one(documents, texts, monkeypatch):
    monkeypatch.setattr(language_model, "MEMBERS", 8)
    monkeypatch.setattr(language_model, "WORDS", 5)
    monkeypatch.setattr(language_model, "LEAST", 2)
    vocabulary = language_model.read_vocabulary(language_model.count_words(documents).cache())
    model = language_model.Model(vocabulary)
    draw = np.random.default_rng(2)
    for value in model.parameters:
        value += draw.normal(0, 1, value.shape)
    places = np.arange(vocabulary.firsts[-1])
    before = np.tile(draw.integers(0, model.classes + 1, language_model.CONTEXT), (len(places), 1))
    assert model.classes > 6 and vocabulary.place_tokens.sum() == vocabulary.tokens
    total = np.exp(model.log_probabilities(before, vocabulary.class_of(places), places)).sum()
    assert abs(total - 1) < 1e-4
    # Words that share a place have its probability by their counts, with one unknown word.
    shared = np.flatnonzero(vocabulary.is_shared)
    of_rare = np.isin(vocabulary.places, shared)
    share = np.bincount(vocabulary.places[of_rare], vocabulary.counts[of_rare] + 0.5, len(places))[shared] + 0.5
    assert np.allclose(share, vocabulary.place_tokens[shared] + 0.5 * (vocabulary.place_words[shared] + 1))


def test_scores_of_few_rows_are_held_at_once():
    single, members = 600, 400
    places = single + members
    vocabulary = language_model.Vocabulary(
        words=np.arange(places, dtype=np.uint64), counts=np.ones(places, np.int64), places=np.arange(places),
        of_ending=np.full(1 << 16, places - 1), firsts=np.r_[np.arange(single + 1), places],
        place_tokens=np.ones(places), place_words=np.ones(places), tokens=places, distinct=places,
    )
    model, draw = language_model.Model(vocabulary), np.random.default_rng(5)
    before = draw.integers(0, model.classes + 1, (8192, language_model.CONTEXT))
    found = draw.integers(0, places, len(before))
    for step in (
        lambda: model.train_inner(before, found, [np.zeros_like(p) for p in model.parameters[3:]]),
        lambda: model.log_probabilities(before, vocabulary.class_of(found), found),
    ):
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 6e6, "scores that leave the processor's cache make every pass over them slow"


def test_base_scores_follow_word_counts(documents, texts):
    training = documents.where("doc_id % 2 = 0")

    def words(text):
        return [w.lower() for w in (text or "").encode().split()] + [None]

    counts = Counter(w for i, t in texts.items() if i % 2 == 0 for w in words(t))
    total = sum(counts.values())
    scores, train_tokens = language_model.score_documents(documents, training)
    assert train_tokens == total
    for i, row in by_id(scores).items():
        own = words(texts[i])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert row["n_known"] == sum(w in counts for w in own) and abs(row["base_score"] - base) < 1e-6 * len(own) + 1e-6


def test_language_model_reads_every_training_document(documents, texts):
    read = [r["text"] for part in language_model.training_parts(documents) for r in part.collect()]
    assert sorted(t or "" for t in read) == sorted(t or "" for t in texts.values())


def test_shards(documents, texts, nothing, tmp_path):
    shards = sharding.assign_shards(documents, 4000)
    found = by_id(shards)
    sizes: dict[str, list[int]] = {}
    for i, row in found.items():
        assert row["n_bytes"] == len((texts[i] or "").encode())
        sizes.setdefault(row["shard"], []).append(row["n_bytes"])
    assert all(sum(x) <= 4000 or max(x) > 4000 for x in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    written = str(tmp_path / "shards")
    # Made-up rows: no id, an id shared by two texts, and a column with the name of the folders.
    rows = documents.selectExpr("if(doc_id < 4, null, doc_id div 2) doc_id", "text", "found shard")
    sharding.write_shards(rows, 4000, written)
    read = documents.sparkSession.read.parquet(written)
    assert read.select(*rows.columns).exceptAll(rows).count() == 0 and read.count() == len(texts)
    assert read.selectExpr("_shard", "octet_length(text) n").groupBy("_shard").agg({"n": "sum", "*": "count"}).where(
        "`sum(n)` > 4000 and `count(1)` > 1"
    ).isEmpty()
    assert sharding.assign_shards(nothing, 4000).count() == 0


def test_mix_is_a_bijection_on_small_numbers():
    assert len(np.unique(mix(np.arange(100_000, dtype=np.uint64)))) == 100_000


def test_tokenizers_keep_to_the_core_of_their_task(spark):
    def setting(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([os.environ.get("TOKENIZERS_PARALLELISM")])], ["parallel"])

    rows = spark.range(1, numPartitions=1).mapInArrow(task(setting), "parallel string").collect()
    assert [r["parallel"] for r in rows] == ["false"]
