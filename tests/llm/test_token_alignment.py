"""Alignment of two tokenizers against a walk through both token lists."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm import token_alignment


def plain_groups(a_ends: list[int], b_ends: list[int]) -> list[int]:
    """For each token of a, then of b, the first common end at or behind it."""
    common = sorted(set(a_ends) & set(b_ends))
    return [min(c for c in common if c >= end) for end in (*a_ends, *b_ends)]


def test_pointers_lead_to_the_end_of_each_group():
    draw = random.Random(8)
    for _ in range(200):
        size = draw.randint(1, 60)
        a_ends, b_ends = (sorted({size, *draw.choices(range(1, size + 1), k=draw.randint(0, size))}) for _ in range(2))
        a_last, b_last = token_alignment.last_of_group(np.array(a_ends), np.array(b_ends))
        assert [b_ends[i] for i in (*a_last, *b_last)] == plain_groups(a_ends, b_ends)


@pytest.mark.parametrize("shared", [1 << 20, 3])
def test_alignment_and_counts(spark, monkeypatch, shared):
    monkeypatch.setattr(token_alignment, "SHARED", shared)
    # Made-up texts: special strings, odd white space, characters beyond both vocabularies.
    texts = ["The house of the king", "the  the\tthe\n", "", None, " ", "<|endoftext|> <s>", "naïve ﬁ 𝔘 漢字 \u00a0x", "a" * 300, "The house of the king"]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned, found = token_alignment.align_tokens(documents, *files)
    rows = aligned.select("doc_id", f"{found}.*").cache()
    scored = {r["doc_id"]: r for r in token_alignment.score_links(rows).collect()}

    library, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    links, expected = {}, {}
    for i, text in enumerate(texts):
        links[i], groups = [], []
        if text:
            whole = (" " + text).encode()
            a = library.encode(" " + text, add_special_tokens=False)
            # In byte-level entries, every character stands for one byte.
            a_ends = np.cumsum([len(x) for x in a.tokens]).tolist()
            b = pieces.encode(text)
            b_ends = np.cumsum([len(token_alignment.piece_bytes(pieces.id_to_piece(x))) for x in b]).tolist()
            assert a_ends[-1] == b_ends[-1] == len(whole)
            spans = [[(s, e, x) for s, e, x in zip([0, *ends], ends, ids, strict=False)] for ends, ids in ((a_ends, a.ids), (b_ends, b))]
            links[i] = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
            start = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                groups.append("|".join(",".join(str(x) for s, e, x in side if start <= s and e <= end) for side in spans))
                start = end
            expected[i] = (len(a.ids), len(b), len(groups), len(links[i]), ";".join(groups))
        else:
            expected[i] = (0, 0, 0, 0, "")
    counts = Counter(pair for own in links.values() for pair in own)
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    for i, row in scored.items():
        assert tuple(row[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups")) == expected[i]
        assert row["count_sum"] == sum(counts[pair] for pair in links[i])
        assert row["n_best"] == sum(counts[pair] == best[pair[1]] for pair in links[i])
    assert len(scored) == len(texts)


def test_no_documents(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned, found = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.score_links(aligned.select("doc_id", f"{found}.*")).count() == 0
