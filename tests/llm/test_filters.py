"""Quality rules, repeated lines, near duplicates and repeated passages against brute force."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visitlens.llm import lines, passages, quality, simhash

DOCS = "doc_id long, text string, lang string, places string, row string, spans string, n_words int, n_chars int"


def documents(spark, texts, first=1):
    """Rows with invented texts and extra columns whose names the operators also use."""
    rows = [(i, t, "en", "p", "r", "s", 7, len(t or "")) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def sentence(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words))


ODD = [None, "", " \n\t", "one", "a b c a b c a b", "é\x0bü\x0c x\r\ny", "x\u00a0y z", "#$ %& a\na\n\na\n", "w " * 3000]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    count, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            inside |= {i, i + 1, i + 2}
    real = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(real), len(real) - len(set(real)), len(inside)


def test_measurements_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("ab #\n", k=200)) for _ in range(30)]
    found = {r.doc_id: r for r in quality.ledger(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        assert tuple(found[i][name] for name in quality.MEASURES) == measured(text)


def test_ablation_counts_each_rule(spark):
    rng = random.Random(6)
    entries = quality.ledger(documents(spark, ["short", "same words here " * 40, "#a " * 60, sentence(rng)]))
    names = quality.POLICIES[2]
    report = {r["rule"]: (r.failing, r.rejected_only_by_it) for r in quality.ablation(entries, names).collect()}
    assert report["too_few_words"] == (1, 1)
    assert report["repeated_phrases"] == (2, 1)
    assert report["symbols"] == (1, 0)
    assert [r.doc_id for r in entries.where(quality.passes(names)).collect()] == [4]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_within(spark, limit):
    rng = random.Random(limit)
    pairs = []
    for _ in range(400):
        a, b = ("".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(2))
        a, b = (a, b) if len(a) >= len(b) else (b, a)
        pairs.append((list(a), list(b), edits(a, b) <= limit))
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>, near boolean")
    assert df.where(lines.edit_distance_within(F.col("a"), F.col("b"), limit) != F.col("near")).count() == 0


def near(a, b):
    """Whether two lines are alike enough for one to go."""
    short, long = sorted((a, b), key=len)
    if len(short) < 20:
        return False
    if len(long) <= 80 and edits(a, b) <= 1:
        return True
    spaced = {len(x) <= 20 * len(x.split(" ")) for x in (a, b)}
    if len(short) < 80 or len(spaced) > 1:
        return False
    words = a.split(" "), b.split(" ")
    return edits(*words) <= (1 if max(map(len, words)) < 48 else 2) if spaced == {True} else edits(a, b) <= 2


def kept_in_order(texts):
    """The texts that stay if each goes that is near one that stays."""
    kept = []
    for text in texts:
        if not any(near(text, other) for other in kept):
            kept.append(text)
    return kept


def changed(rng, units, count):
    """``units`` after ``count`` edits at random places."""
    units = list(units)
    for _ in range(count):
        at = rng.randrange(len(units))
        units[at : at + 1] = rng.choice([[], ["x"], [units[at], "y"]])
    return units


@pytest.mark.parametrize("crowd", [2, 16])
def test_near_lines_go_unless_the_like_of_them_went(spark, monkeypatch, crowd):
    monkeypatch.setattr(lines.near_repeats, "__defaults__", (crowd,))
    monkeypatch.setattr(lines, "ROUNDS", 1000)
    rng = random.Random(crowd)
    texts = [f"order {rng.randrange(200):05d} was sent" for _ in range(40)]
    for size in (4, 12, 40, 47, 48, 60):
        words = sentence(rng, size).split(" ")
        texts += [" ".join(changed(rng, words, rng.randint(0, 4))) for _ in range(9)]
        texts += [" ".join(words[: size // 2]) + " " + sentence(rng, size // 2) for _ in range(6)]
    for size in (19, 20, 21, 79, 80, 81, 200):
        characters = rng.choices("天地人日月山川水火木", k=size)
        texts += ["".join(changed(rng, characters, rng.randint(0, 3))) for _ in range(9)]
    texts += ["=" * size for size in (19, 25, 26, 27, 28, 80, 81, 83, 86, 87)]
    rng.shuffle(texts)
    texts = list(dict.fromkeys(texts))
    expected = kept_in_order(texts)
    assert len(expected) < len(texts) - 40
    found = lines.line_dedup(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == expected


def test_long_chains_are_settled(spark, monkeypatch):
    monkeypatch.setattr(lines, "ROUNDS", 2)
    texts = ["=" * size for size in range(20, 70)]
    kept = [r.text for r in lines.line_dedup(documents(spark, texts)).collect()]
    assert all(any(near(text, other) for other in kept) for text in texts)
    assert not any(near(a, b) for a in kept for b in kept if a != b)


def test_many_lines_of_one_form_leave_one(spark):
    texts = [f"order number {i:05d} was sent to the customer in the morning and arrived in the evening of that day" for i in range(500)]
    texts += [f"{texts[0][:60]} {sentence(random.Random(i), 12)}" for i in range(60)]
    found = [r.text for r in lines.line_dedup(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], *texts[500:]]


def test_line_dedup_keeps_first_lines(spark):
    a, b = "the first line of all lines", "another line that stays here"
    df = documents(spark, [f"{a}\nshort", f"{b}\n{a}\nend", a, None, "", f"{b}!\nlast of the document"])
    found = {r.doc_id: (r.text, r.n_chars) for r in lines.line_dedup(df).collect()}
    assert {i: text for i, (text, _) in found.items()} == {
        1: f"{a}\nshort", 2: f"{b}\nend", 4: None, 5: "", 6: "last of the document",
    }
    assert found[2][1] == len(found[2][0])


def test_short_lines_repeat_exactly(spark):
    df = documents(spark, ["今日は晴れです。\none\n \n", "two\n \n今日は晴れです。\n\nones", "one\nthree"])
    found = {r.doc_id: r.text for r in lines.line_dedup(df).collect()}
    assert found == {1: "今日は晴れです。\none\n \n", 2: "two\n \n\nones", 3: "three"}


def test_fingerprint_hashes_equal_spark(spark):
    text = "One  TWO three\nfour"
    hashes = spark.sql("SELECT xxhash64('one two three') a, xxhash64('two three four') b").first()
    assert simhash.text_fingerprint(text) == hashes.a & hashes.b
    assert simhash.text_fingerprint("") == simhash.text_fingerprint(None) == 0
    assert simhash.text_fingerprint("A b") == spark.sql("SELECT xxhash64('a b')").first()[0]


def test_links_reach_all_within_three_bits(spark):
    rng = random.Random(2)
    values = {0}
    for _ in range(12):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(6):
            values.add(base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if bin((a ^ b) & ((1 << 64) - 1)).count("1") <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_near_dedup_keeps_one_of_each_group(spark):
    rng = random.Random(3)
    text = sentence(rng, 400)
    df = documents(spark, [text, text, text + " end", sentence(rng), None, ""])
    df = df.union(df.where("doc_id = 1"))
    assert {r.doc_id for r in simhash.near_dedup(df).collect()} == {1, 4, 5}


def test_near_dedup_keeps_one_row_with_null_and_repeated_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 200) for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, c), (7, d), (None, d)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.text) for r in simhash.near_dedup(df).collect()), key=str)
    assert found == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)


def test_passages_are_cut_wherever_they_stand(spark):
    rng = random.Random(4)
    shared = sentence(rng, 70)
    own = [sentence(rng, 80) for _ in range(4)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} x {shared}\n{own[3]}", shared, None, "", own[0][:60]]
    found = {r.doc_id: r.text for r in passages.passage_dedup(documents(spark, texts)).collect()}
    assert found[1] == texts[0] and found[4] is None and found[5] == "" and found[6] == texts[5]
    assert len(found[2]) < len(texts[1]) - len(shared) // 2
    assert own[2][:300] in found[2] and own[3][-300:] in found[2]
    assert len(found.get(3, "")) < len(shared) // 2


def test_repeated_spans_equal_a_scan_of_all_chunks(spark):
    rng = random.Random(14)
    passages_seen = [sentence(rng, 60) for _ in range(3)]
    texts = [" ".join(rng.sample(passages_seen, rng.randint(0, 2)) + [sentence(rng, 50)]) for _ in range(12)] + [None, "", "x"]
    seen, expected = {}, {}
    for i, text in enumerate(texts, 1):
        data = (text or "").encode()
        edges = passages.cuts(data).tolist()
        edges = edges if len(edges) >= 3 or not data else [edges[0], edges[-1], edges[-1]]
        own = set()
        for a, b in zip(edges, edges[2:]):
            if seen.setdefault(data[a:b], i) != i or data[a:b] in own:
                expected.setdefault(i, set()).add((a, b))
            own.add(data[a:b])
    df = documents(spark, texts)
    ids = {r.row: r.doc_id for r in df.select("doc_id", passages.row_key("doc_id", "text").alias("row")).collect()}
    found = {ids[r.row]: {tuple(s) for s in r.spans} for r in passages.repeated_spans(df).collect()}
    assert found == expected and len(found) > 4


def test_cuts_depend_on_content_only():
    rng = random.Random(8)
    text = sentence(rng, 300).encode()
    before = {int(x) for x in passages.cuts(text)}
    after = {int(x) - 8 for x in passages.cuts(b"inserts " + text)}
    assert len(before & after) > 0.9 * len(before)


def test_empty_tables_stay_empty(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    for operator in (quality.ledger, lines.line_dedup, simhash.near_dedup, passages.passage_dedup):
        assert operator(empty).count() == 0
