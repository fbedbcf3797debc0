"""Encoders, counts, packing, scores, fingerprints and URL rules against plain versions."""

import hashlib
import math
import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from visitlens.llm import counts, packing, pieces, prints, scores, shared, urls
from visitlens.llm.tokens import byte_bpe

ODD = [
    "", "a", " a", "a ", "  a", "a  b", "a \n b", "a\n b", "x<|endoftext|>y", "<s> x </s>", "don't I'LL",
    "a\x1c b", "日本語 テキスト", "\n\n a", "🙂🙂 🙂", "x\u3000 y", "a\x85 b", "aaaaaaaaaaaa bbbb 1234567", "   ",
]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def prose(spark, small_dir):
    return [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_byte_bpe_equals_the_library(prose):
    library, texts = Tokenizer.from_file(model("byte_bpe_50k.json")), ODD + prose
    ids, sizes = byte_bpe(model("byte_bpe_50k.json"))(pa.array(texts))
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_pieces_equal_the_library_and_decode(spark, prose):
    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    texts = ODD + prose + ["a\u2581b"]
    found = pieces.encode_documents(documents(spark, texts), model("piece_bpe_32k.model")).collect()
    for row in found:
        assert row.token_ids == library.encode(texts[row.doc_id])
        assert row.exact == ("\u2581" not in texts[row.doc_id])


def test_token_counts_use_the_cache(spark, prose, tmp_path):
    path, cache = model("piece_bpe_32k.model"), f"{tmp_path}/{uuid.uuid4().hex}"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, *prose, None, prose[0]]
    for _ in range(2):
        found = counts.token_counts(documents(spark, texts), path, cache).collect()
        assert len(found) == len(texts)
        for row in found:
            text = texts[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
    stored = spark.read.parquet(cache)
    assert stored.count() == len({text or "" for text in texts})


def test_packing_places_every_token_once(spark, prose):
    texts = [*ODD, None, *prose, "word " * 5000]
    found = packing.pack(documents(spark, texts).repartition(3), model("byte_bpe_50k.json")).collect()
    encode, docs, sequences = byte_bpe(model("byte_bpe_50k.json")), {}, {}
    for row in found:
        docs.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = np.append(encode(pa.array([text or ""]))[0], 0).astype("<u4")
        at = 0
        for row in sorted(docs[i], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024


def test_scores_equal_plain_counts(spark, prose):
    texts = [*prose, None, "", "  The   the "]
    found = {r.doc_id: r for r in scores.score_documents(documents(spark, texts)).collect()}
    words = [[*(text or "").encode().lower().split(), None] for text in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    count = Counter(w for ws, out in zip(words, held) if not out for w in ws)
    total = sum(count.values())
    for i, ws in enumerate(words):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in ws)
        row = found[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(ws), total)
        assert row.n_known == sum(count[w] > 0 for w in ws)
        assert row.base_score == pytest.approx(base)
    out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_fingerprints_tell_edited_texts(spark, prose):
    texts = [*prose, None, "", "x"]
    found = {r.doc_id: r for r in prints.edit_test(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == prints.fingerprint(text)
        assert 0 <= found[i].near_next <= 1
    long = [r for r in found.values() if r.n_chars > 500]
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rng = random.Random(1)
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/", "block"), ("org", "/fr/", "allow")]
    addresses = [None, "a.net/en/", "x\n://A.net/en/?q#f", "http://net", "http://xnet/", "http://Ä.NET/EN/"]
    for _ in range(200):
        host = ".".join(rng.choices(["a", "b", "net", "org"], k=rng.randint(1, 4)))
        addresses.append(f"http://{host}{rng.choice(['', '/', '/en/1', '/fr/', '/en'])}{rng.choice(['', '?/en/', '#x'])}")
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: r for r in urls.judge_urls(pages, table).collect()}
    assert len(found) == len(addresses)
    for i, url in enumerate(addresses):
        _, mark, rest = (url or "").partition("://")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0]) if mark else ""
        path = re.match(r"[^?#]*", rest[len(host) :])[0] if mark else ""
        fits = [
            (len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)


def test_second_run_encodes_nothing(spark, tmp_path, monkeypatch):
    path, cache = model("piece_bpe_32k.model"), f"{tmp_path}/cache"
    os.makedirs(f"{cache}/tokenizer={counts.tokenizer_version(path)}")  # as a failed first write leaves it
    df = documents(spark, ODD)
    first = sorted(counts.token_counts(df, path, cache).collect())

    def refuse(path):
        return lambda texts: [][len(texts)]

    monkeypatch.setattr(counts, "piece_counts", refuse)
    assert sorted(counts.token_counts(df, path, cache).collect()) == first


def test_range_edges_sample_does_not_grow(spark):
    taken = []
    for rows in (2_000, 200_000):
        df = spark.range(0, rows, 1, 40)
        edges = shared.range_edges(df, "id", 8)
        assert len(edges) == 7 and max(b - a for a, b in zip([0, *edges], [*edges, rows])) < rows / 4
        taken.append(df.sample(min(1.0, 512 / rows), seed=7).count())
    assert max(taken) < 700


def test_empty_tables_stay_empty(spark, tmp_path):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    assert packing.pack(empty, model("byte_bpe_50k.json")).count() == 0
    assert scores.score_documents(empty).count() == 0
    assert prints.edit_test(empty).count() == 0
    assert counts.token_counts(empty, model("piece_bpe_32k.model"), f"{tmp_path}/cache").count() == 0
    assert pieces.encode_documents(empty, model("piece_bpe_32k.model")).count() == 0
