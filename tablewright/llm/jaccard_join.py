"""Similarity join of documents by the Jaccard similarity of their word shingles.

Adaptive multi-match prefixes: all documents sort their shingles in one order, rare ones
first. Two sets that are similar enough share at least one shingle among the first few of
each, and at least ``k`` of them when both prefixes are ``k - 1`` longer. A document whose
prefix holds frequent shingles, and so would meet many candidates, gets a longer prefix and
asks for as many more shared shingles before a pair is compared in full.

A prefix is little more than a quarter of a set, so only half of all shingles, those with an
even hash, are counted and come first in the order. A document with enough shingles that no
other has is done with after that count.

Documents with equal sets are one node of the join. Nodes that share enough of their prefixes
form clusters, which are compared in blocks of bounded size, and a block returns only as many
links as connect it. Nodes that one round has connected are not compared again in the next,
which compares what is left as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import free_name, numbered, stored
from tablewright.llm.key_marks import PACKED, bucket_bits, by_bucket, is_marked, pack_keys, repeated_keys
from tablewright.llm.text_arrays import SPACED_WORDS, mix, shingle_hashes, slices, word_hashes
from tablewright.llm.workers import group_task, task
from tablewright.operators.components import connected_components

WORDS = 5
SIMILARITY = (75, 100)  # numerator and denominator of the least similarity
# A document asks for at least so many shared prefix shingles, or this part of what similar
# sets share if that is more; where candidates are many, it asks for two or four times that.
MATCHES = 8
MATCHES_PART = 32
# A task counts its shingles when it has so many.
HELD = 1 << 20
# Shingles that make up more than this part of all, and come more often than this, are not
# counted by document but end the order. There can be no more of them than the part says.
HOT_PART = 1 << 18
HOT_COUNT = 1 << 12
# Nodes in a block of a cluster, and those of them that every block gets in the first round.
BLOCK = 2048
PIVOTS = 128
# Shared shingles are counted for each pair where so few nodes have a shingle in their prefix.
FEW = 32
NO_ID = -(1 << 63)


def shingle_sets(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; none without words."""
    words, offsets = word_hashes(rows.column("text"), SPACED_WORDS)
    hashes, offsets = shingle_hashes(words, offsets, WORDS)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.unique(hashes[begin:end])


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def different_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
    """The sets of many texts at a time by their ids, equal ones once."""
    held, size = {}, 0
    for rows in slices(batches):
        for shingles in shingle_sets(rows):
            own = set_id(shingles)
            if len(shingles) and own not in held:
                held[own] = shingles
                size += len(shingles)
        if size > HELD:
            yield held
            held, size = {}, 0
    if held:
        yield held


def hot_shingles(documents: DataFrame) -> np.ndarray:
    """The shingles that are too frequent to be counted by document, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in different_sets(batches):
            keys, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
            often = counts > 2
            tokens = pa.array([None, *keys[often].view(np.int64).tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([tokens, pa.array(np.r_[counts.sum(), counts[often]])], ["token", "n"])

    counts = stored(documents.mapInArrow(task(count), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    total = counts.where("token is null").select("n").first()
    least = max(HOT_COUNT, total["n"] // HOT_PART if total else 0)
    hot = counts.where((F.col("n") > least) & F.col("token").isNotNull()).select("token").toArrow()
    return np.sort(hot.column("token").to_numpy().view(np.uint64))


def is_hot(shingles: np.ndarray, hot: np.ndarray) -> np.ndarray:
    if not len(hot):
        return np.zeros(len(shingles), bool)
    return hot[np.minimum(np.searchsorted(hot, shingles), len(hot) - 1)] == shingles


def is_early(shingles: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Which shingles are counted by document and come first in the order."""
    return (shingles & np.uint64(1) == 0) & ~is_hot(shingles, hot)


def least_overlap(size: int) -> int:
    """The fewest shingles that a set of this size shares with a similar one."""
    return -(-SIMILARITY[0] * size // SIMILARITY[1])


def fewest_matches(size: int) -> int:
    """The fewest shared prefix shingles that a set of this size asks for."""
    least = least_overlap(size)
    return min(least, max(MATCHES, least // MATCHES_PART))


def prefix_lengths(size: int) -> list[tuple[int, int]]:
    """The prefixes that a set may have: how many matches it asks for, and the length."""
    least = least_overlap(size)
    return [(k, size - least + k) for k in sorted({min(m * fewest_matches(size), least) for m in (1, 2, 4)})]


def shared_shingles(documents: DataFrame, hot: np.ndarray) -> DataFrame:
    """``own, count, token``: early shingles that several sets have, and in how many they are."""
    bits = bucket_bits(documents.sparkSession)
    hot_keys = documents.sparkSession.sparkContext.broadcast(hot)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in different_sets(batches):
            early = [x[is_early(x, hot_keys.value)] for x in sets.values()]
            keys = np.concatenate(early)
            order = np.argsort(keys)
            keys = keys[order]
            owns = np.repeat(np.array(list(sets), np.int64), [len(x) for x in early])[order]
            short = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
            rows = [(bucket, short[at].tobytes(), owns[at].tobytes()) for bucket, at in by_bucket(keys, bits)]
            if rows:
                buckets, packed, sources = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets, pa.int64()), pa.array(packed, pa.binary()), pa.array(sources, pa.binary())],
                    ["bucket", "keys", "owns"],
                )

    def count(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, "<u4") for x in rows.column("keys").to_pylist()])
        owns = np.concatenate([np.frombuffer(x, np.int64) for x in rows.column("owns").to_pylist()])
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        order = order[np.r_[False, same] | np.r_[same, False]]
        keys, owns = keys[order], owns[order]
        order = np.lexsort((owns, keys))
        keys, owns = keys[order], owns[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owns[1:] != owns[:-1])
        keys, owns = keys[new], owns[new]
        _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts = counts[place]
        bucket = np.uint64(rows.column("bucket")[0].as_py() << (64 - bits))
        tokens = (bucket | (keys.astype(np.uint64) << np.uint64(32 - bits))).view(np.int64)
        several = counts > 1
        return pa.table({"own": owns[several], "count": counts[several], "token": tokens[several]})

    packed = documents.mapInArrow(task(pack), "bucket long, keys binary, owns binary")
    return packed.groupBy("bucket").applyInArrow(group_task(count), "own long, count long, token long")


def prefix(size: int, early: int, counts: np.ndarray, tokens: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles of a set's prefix that others may have, and the prefix's length.

    ``early`` of its shingles come first: those that no other set has, then ``tokens`` by their
    ``counts``; ``late`` ones follow. Every longer prefix costs the postings of its shingles; of
    the documents met there, at most one in ``k`` shares ``k`` of them and is compared. The
    cheapest ``k`` is taken.
    """
    order = np.lexsort((tokens, counts))
    alone = early - len(tokens)
    met = np.r_[0, np.cumsum(counts[order])]

    def cost(choice: tuple[int, int]) -> float:
        matches, length = choice
        beyond = max(length - early, 0) * int(counts.max(initial=1))
        return (1 + met[min(max(length - alone, 0), len(tokens))] + beyond) * (1 + size / matches)

    _, length = min(prefix_lengths(size), key=cost)
    return np.r_[tokens[order][: max(length - alone, 0)], late[: max(length - early, 0)]], length


def compare(nodes: pa.Table) -> list[tuple[int, int]]:
    """Links between nodes that are similar enough, as few as connect them.

    Nodes with the same ``group`` are known to be connected. Where there are two values of
    ``part``, nodes are compared only with those of the other part.
    """
    order = np.argsort(nodes.column("part").to_numpy(), kind="stable")
    sets = [x for rows in slices(nodes.select(["text"]).to_batches()) for x in shingle_sets(rows)]
    sets = [sets[i] for i in order]
    nodes = nodes.select(["doc", "group", "part", "rest", "tokens"]).take(order)
    doc, group, part, rest = (nodes.column(k).to_numpy() for k in ("doc", "group", "part", "rest"))
    group = np.unique(group, return_inverse=True)[1]
    border = int((part == part[0]).sum()) % len(part)  # 0 if there is one part
    firsts = [np.array(x, np.int64) for x in nodes.column("tokens").to_pylist()]

    def flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in parts], np.int64)
        whole = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return np.unique(whole, return_inverse=True)[1], np.r_[0, np.cumsum(sizes)], sizes

    prefixes, at, _ = flat(firsts)
    shingles, inside, sizes = flat(sets)
    least, whole = SIMILARITY
    in_prefix = np.zeros(int(prefixes.max(initial=0)) + 1, np.int32)
    in_set = np.zeros(int(shingles.max(initial=0)) + 1, np.int32)
    links = []
    for i in range(border or len(doc) - 1):
        after = border or i + 1
        own = prefixes[at[i] : at[i + 1]]
        in_prefix[own] = 1
        shared = np.add.reduceat(in_prefix[prefixes[at[after] :]], at[after : -1] - at[after])
        in_prefix[own] = 0
        # What two sets share is in both prefixes, or behind the one that ends first.
        near = (shared + np.maximum(rest[i], rest[after :])) * (least + whole) >= least * (sizes[i] + sizes[after :])
        near &= whole * np.minimum(sizes[i], sizes[after :]) >= least * np.maximum(sizes[i], sizes[after :])
        near &= group[after :] != group[i]
        near = np.flatnonzero(near) + after
        if not len(near):
            continue
        own = shingles[inside[i] : inside[i + 1]]
        in_set[own] = 1
        for j in near:
            if group[j] == group[i]:
                continue
            both = int(in_set[shingles[inside[j] : inside[j + 1]]].sum())
            if whole * both >= least * (sizes[i] + sizes[j] - both):
                links.append((int(doc[i]), int(doc[j])))
                group[group == group[j]] = group[i]
        in_set[own] = 0
    return links


def _clusters(nodes: DataFrame) -> DataFrame:
    """``node, component``: clusters outside which no two nodes are similar enough.

    ``nodes`` has the prefix shingles of each that others share (``tokens``), the size ``n`` of
    its set, how many shingles are behind the prefix (``rest``), and how many of the tokens it
    has in common with any similar node at ``least``. Tokens that few nodes have are counted for
    each pair of these, and link it where similar sets would share as many; those of one
    passage mostly lie in the same nodes, and count together. Only a node with enough tokens
    that many nodes have could be similar to another by these alone: they link such nodes.
    """
    postings = nodes.select("doc", "least", F.explode("tokens").alias("token"))
    members = F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("members")
    shared = stored(postings.groupBy("token").agg(F.count("*").alias("size"), members).where("size > 1"))

    frequent = stored(postings.join(shared.where(F.col("size") > FEW), "token").select("doc", "least", "token"))
    held = frequent.groupBy("doc").agg(F.count("*").alias("many"))
    linked = frequent.join(held, "doc").where("many >= least").select("doc", "token")
    first = linked.groupBy("token").agg(F.min("doc").alias("b"))
    stars = linked.join(first, "token").select(F.col("doc").alias("a"), "b")

    similar, whole = SIMILARITY
    passages = shared.where(F.col("size") <= FEW).groupBy("size", "members").agg(
        F.min("token").alias("token"), F.count("*").alias("weight")
    )
    together = (
        nodes.join(held, "doc", "left")
        .fillna(0, "many")
        .select(F.struct("doc", "n", "rest", "many").alias("node"), F.explode("tokens").alias("token"))
        .join(passages, "token")
        .groupBy("token", "weight")
        .agg(F.collect_list("node").alias("nodes"))
        .select("weight", "nodes", F.explode("nodes").alias("a"))
        .select("weight", "a", F.explode("nodes").alias("b"))
        .where("a.doc < b.doc")
        .where(whole * F.least("a.n", "b.n") >= similar * F.greatest("a.n", "b.n"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared"))
    )
    most = F.col("shared") + F.least("a.many", "b.many") + F.greatest("a.rest", "b.rest")
    pairs = together.where(most * (similar + whole) >= similar * (F.col("a.n") + F.col("b.n")))
    return connected_components(stars.union(pairs.select("a.doc", "b.doc")))


def _links(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: links that connect all nodes similar enough, through one another or directly.

    ``nodes`` are as for the clusters, and ``texts`` has what is compared of them. Texts take
    less room than sets of hashes, which are made anew where nodes are compared.
    """

    def link(rows: pa.Table) -> pa.Table:
        a, b = np.array(compare(rows), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    clusters = _clusters(nodes)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = stored(
        clusters.join(sizes, "component").select(
            F.col("node").alias("doc"),
            F.col("component").alias("cluster"),
            "size",
            F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
        )
    )
    groups = members.count() // BLOCK + 1
    # Small clusters share tasks: nodes of different clusters are never similar enough.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(F.col("cluster"))
    pivot = F.pmod(F.xxhash64("doc", "cluster"), F.col("size")) < PIVOTS

    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    blocks = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = members.select(
        "doc",
        F.col("doc").alias("group"),
        F.lit(0).alias("part"),
        (F.col("blocks") == 1).alias("small"),
        task.alias("task"),
        F.explode(blocks).alias("block"),
    )
    links = stored(dealt.join(texts, "doc").groupBy("small", "task", "block").applyInArrow(group_task(link), "a long, b long"))
    split = members.where("blocks > 1").select("doc", "cluster")
    if split.isEmpty():
        return links
    # A large cluster is mostly one component by now. Only nodes outside it meet others.
    found = connected_components(links.join(split.select(F.col("doc").alias("a")), "a"))
    placed = stored(
        split.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(
            "doc", "cluster", F.coalesce("component", "doc").alias("group")
        )
    )
    possible = stored(with_possible_partner(placed.join(texts.select("doc", "text"), "doc")))
    pairs = pairs_of_blocks(possible).join(texts, "doc")
    return links.union(pairs.groupBy("cluster", "low", "high").applyInArrow(group_task(link), "a long, b long"))


def with_possible_partner(nodes: DataFrame) -> DataFrame:
    """``doc, cluster, group`` of the nodes that may be similar to another one of their cluster.

    ``nodes`` has their ``text`` too. What a set shares with a similar one is among the shingles
    that any other set has. With ``s`` of these, a set of ``n`` can be similar only to sets of at
    most ``reach`` shingles. Of two similar sets the smaller one reaches beyond its own size.
    """
    bits = bucket_bits(nodes.sparkSession)
    least, whole = SIMILARITY

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_keys(((x, None) for rows in slices(batches) for x in shingle_sets(rows)), bits)

    packed = nodes.select("text").mapInArrow(task(pack), PACKED)
    several = nodes.sparkSession.sparkContext.broadcast(repeated_keys(packed, bits, tagged=False))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            sizes = [(len(x), int(is_marked(several.value, x).sum())) for x in shingle_sets(rows)]
            n, shared = np.array(sizes, np.int64).reshape(-1, 2).T
            reach = shared * (least + whole) // least - n
            kept = [rows.column(k) for k in ("doc", "cluster", "group")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n), pa.array(reach)], ["doc", "cluster", "group", "n", "reach"])

    measured = stored(nodes.mapInArrow(task(measure), "doc long, cluster long, group long, n long, reach long"))
    smaller = measured.where("reach >= n").groupBy("cluster").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    return (
        measured.join(smaller, "cluster")
        .where("reach >= n or (least <= reach and most >= n)")
        .select("doc", "cluster", "group")
    )


def pairs_of_blocks(nodes: DataFrame) -> DataFrame:
    """``doc, group, part, cluster, low, high``: nodes dealt to tasks, each for one pair of blocks.

    ``nodes`` has ``doc``, ``cluster`` and ``group``, in which nodes are connected. A cluster's
    largest group has blocks of its own, which do not meet each other. All others do, once.
    """
    groups = nodes.groupBy("cluster", "group").count()
    sizes = groups.groupBy("cluster").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).cast("int").alias("others"),
        F.ceil(F.max("count") / BLOCK).cast("int").alias("mains"),
    )
    in_main = F.col("group") == F.col("main")
    number = F.xxhash64("doc")
    part = F.when(in_main, F.col("others") + F.pmod(number, F.col("mains"))).otherwise(F.pmod(number, F.col("others")))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    return (
        nodes.join(sizes.where("others > 0"), "cluster")
        .select("doc", "group", part.cast("int").alias("part"), "cluster", F.explode(F.sequence(F.lit(0), last)).alias("met"))
        .select("doc", "group", "part", "cluster", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high"))
    )


def _components(documents: DataFrame) -> DataFrame:
    """For every row: ``doc, id, n``, the ``class_id`` of its set and the ``first`` of its component.

    ``documents`` has ``doc``, a number that no two rows share, ``id`` and ``text``. ``first`` is the
    ``id`` and ``doc`` of the row with the smallest id; it and ``class_id`` are null without words.
    """
    hot = hot_shingles(documents.select("text"))
    hot_keys = documents.sparkSession.sparkContext.broadcast(hot)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            out = []
            for shingles in shingle_sets(rows):
                is_first = is_early(shingles, hot_keys.value)
                early, longest = int(is_first.sum()), prefix_lengths(len(shingles))[-1][1]
                late = shingles[:0]
                if early < longest:
                    others = shingles[~is_first]
                    late = others[np.argsort(is_hot(others, hot_keys.value), kind="stable")][: longest - early]
                out.append((len(shingles), set_id(shingles), early, longest, late.view(np.int64)))
            n, own, early, longest, late = zip(*out, strict=True)
            numbers = [pa.array(x, pa.int64()) for x in (n, own, early, longest)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), rows.column("id"), *numbers, pa.array(late, pa.list_(pa.int64()))],
                ["doc", "id", "n", "own", "early", "longest", "late"],
            )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            # As flat arrays: the lists hold far too many items for objects.
            lengths = pc.fill_null(pc.list_value_length(rows.column("found")), 0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            found = rows.column("found").flatten()
            counts, shared = (pc.struct_field(found, name).to_numpy() for name in ("count", "token"))
            few = rows.select(["doc", "n", "early", "late"]).to_pylist()
            for row, first, last in zip(few, ends - lengths, ends, strict=True):
                late = np.array(row["late"], np.int64)
                tokens, length = prefix(row["n"], row["early"], counts[first:last], shared[first:last], late)
                # A similar set may be smaller, and so ask for fewer.
                least = fewest_matches(least_overlap(row["n"]))
                if len(tokens) >= least:
                    out.append((row["doc"], row["n"], row["n"] - length, least, tokens))
            if out:
                *numbers, tokens = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, pa.int64()) for x in numbers), pa.array(tokens, pa.list_(pa.int64()))],
                    ["doc", "n", "rest", "least", "tokens"],
                )

    schema = "doc long, id long, n long, own long, early long, longest long, late array<long>"
    described = stored(documents.mapInArrow(task(describe), schema))
    about = [F.any_value(c).alias(c) for c in ("n", "early", "longest", "late")]
    classes = described.where("n > 0").groupBy("own").agg(F.min("doc").alias("doc"), *about)
    found = shared_shingles(documents.select("text"), hot).groupBy("own").agg(
        F.collect_list(F.struct("count", "token")).alias("found")
    )
    nodes = stored(
        classes.join(found, "own", "left")
        .where(F.col("early") - F.coalesce(F.size("found"), F.lit(0)) < F.col("longest"))
        .mapInArrow(task(choose), "doc long, n long, rest long, least long, tokens array<long>")
    )
    shared = nodes.select("doc", F.explode("tokens").alias("token"))
    repeated = shared.groupBy("token").agg(F.count("*").alias("size")).where("size > 1").select("token")
    met = shared.join(repeated, "token").groupBy("doc").agg(F.collect_list("token").alias("tokens"))
    nodes = stored(nodes.drop("tokens").join(met, "doc").where("size(tokens) >= least"))
    texts = stored(nodes.select("doc", "rest", "tokens").join(documents.select("doc", "text"), "doc"))
    components = connected_components(_links(nodes, texts))
    sets = (
        described.where("n > 0")
        .groupBy("own")
        .agg(F.min("doc").alias("node"), F.min(F.struct("id", "doc")).alias("first"))
        .join(components, "node", "left")
        .select("own", "first", F.coalesce("component", "node").alias("component"))
    )
    named = stored(
        sets.select("own", F.col("first.id").alias("class_id"), "component").join(
            sets.groupBy("component").agg(F.min("first").alias("first")), "component"
        )
    )
    return described.select("doc", "id", "n", "own").join(named, "own", "left").select("doc", "id", "n", "class_id", "first")


def _own_id() -> Column:
    """The id as a number; the smallest of all for a row without one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id, n_shingles, component_id, class_id``.

    ``n_shingles`` is the size of the text's set of five-word shingles; a shorter text has its
    whole sequence as one, and a text without words has none and is linked with nothing. Texts
    are linked at a Jaccard similarity of 0.75 or more. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``class_id`` that of the texts with the same set. A row
    without an id counts as the smallest id of all; rows that share an id are texts of their own.
    """
    found = _components(numbered(documents.select(_own_id().alias("id"), "text"), "doc"))
    return found.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("first.id", "id"), F.lit(NO_ID)).alias("component_id"),
        F.nullif(F.coalesce("class_id", "id"), F.lit(NO_ID)).alias("class_id"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row of each component, that with the smallest ``doc_id``; same columns."""
    number = free_name(documents, "number")
    rows = numbered(documents, number)
    found = _components(rows.select(F.col(number).alias("doc"), _own_id().alias("id"), "text"))
    gone = found.where("doc != first.doc").select(F.col("doc").alias(number))
    return rows.join(gone, number, "left_anti").select(*documents.columns)
