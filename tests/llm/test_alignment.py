"""Token ends of two tokenizers compared with a plain walk over every text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from visitlens.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "a", " a", "a  b\n\n c ", "x<|endoftext|>y <s>", "日本語 🙂🙂", "a▁b", "= " * 900, "=" * 3000,
    "ﬁ ① é é", "a\x00b\x85",
]


def plain(texts):
    """Groups of every text, and how often each pair of ids ends together."""
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B)
    bytes_a, bytes_b = alignment.byte_bpe_bytes(A).to_pylist(), alignment.piece_bytes(B).to_pylist()
    found, pairs = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        spelled = [b"".join(table[i] for i in ids) for ids, table in ((ids_a, bytes_a), (ids_b, bytes_b))]
        if not text or set(spelled) != {f" {text}".encode()}:
            found.append([])
            continue
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((ids_a, bytes_a), (ids_b, bytes_b))]
        groups, left = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, es) if left < e <= end] for ids, es in zip((ids_a, ids_b), ends)])
            left = end
        found.append(groups)
        pairs.update((x[-1], y[-1]) for x, y in groups)
    return found, pairs


@pytest.mark.parametrize("work", [7, 1000, alignment.WORK])
def test_alignment_equals_a_plain_walk(spark, small_dir, work):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(40).collect()]
    texts = ODD + texts + texts[:3]
    df = spark.createDataFrame(
        [(None if i == 3 else i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_a int, batch string"
    )
    expected, pairs = plain(texts)
    highest = defaultdict(int)
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    found = {r.doc_id: r for r in alignment.align_documents(df, A, B, keep_groups=True, work=work).collect()}
    assert len(found) == len(texts)
    for i, groups in enumerate(expected):
        row = found[None if i == 3 else i]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        counts = [pairs[x[-1], y[-1]] for x, y in groups]
        assert row.groups == text
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links, row.count_sum) == (len(groups), len(groups), sum(counts))
        assert row.n_best == sum(n == highest[y[-1]] for n, (_, y) in zip(counts, groups))


def test_merge_cuts_keep_equal_values_together():
    rng = random.Random(3)
    for _ in range(50):
        a, b = (np.array(sorted(rng.sample(range(300), rng.randint(0, 120)))) for _ in range(2))
        cuts = alignment.merge_cuts(a, b, 10)
        left = -1
        for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
            values = [*a[a0:a1], *b[b0:b1]]
            assert len(values) <= 11 and min(values) > left
            left = max(values)
        assert cuts[-1] == (len(a), len(b))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(df, A, B).count() == 0
