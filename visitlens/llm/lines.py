"""Removal of lines that repeat, exactly or nearly, across documents.

Exact repeats are found by hash. For near repeats each line is cut into one
segment more than the edits allowed, so two lines within that distance share a
segment (the pigeonhole principle). Segments are keyed by line length and
position; a line probes the parts that could match a segment of a line of its
own length or slightly shorter. Candidates are then checked by a banded
bit-parallel edit distance. Short lines are compared by character, long ones by
word. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.shared import SPACE, partitions, row_key, saved, text_key, using

#: From this many characters on, lines are compared by word.
LONG = 80
#: From this many words on, two may differ instead of one.
MANY_WORDS = 48
#: Rounds after which near lines are settled in the order of their hashes.
ROUNDS = 8


def edit_distance_within(longer: Column, shorter: Column, limit: int) -> Column:
    """True where two lists of characters or words are at most ``limit`` edits apart.

    The dynamic-programming table is followed along its diagonal. A band of
    ``2 * limit + 1`` cells is held in the bits of two integers, which mark
    where the distance rises or falls from one row to the next. ``longer`` may
    not be shorter than ``shorter``.
    """
    band = (1 << (2 * limit + 1)) - 1
    long = lambda value: F.lit(value).cast("long")
    right = lambda x, n: F.call_function("shiftright", x, n)
    gap = F.size(longer) - F.size(shorter)

    def following(state: Column, flat: Column) -> Column:
        up = state["up"]
        rises = state["down"].bitwiseOR(F.bitwise_not(flat.bitwiseOR(up)).bitwiseAND(long(band)))
        below = right(flat, F.lit(1))
        return using(
            rises,
            lambda rises: F.struct(
                flat.bitwiseAND(up)
                .bitwiseOR(F.bitwise_not(below.bitwiseOR(rises)).bitwiseAND(long(band)))
                .alias("up"),
                below.bitwiseAND(rises).alias("down"),
                (state["score"] + 1 - right(flat, F.lit(limit)).bitwiseAND(long(1))).alias("score"),
            ),
        )

    def step(a: Column, state: Column, pair: Column) -> Column:
        same = long(0)
        for bit in range(2 * limit + 1):
            hit = F.get(a, pair["at"] + (bit - limit)) == pair["unit"]
            same = same + F.when(hit, long(1 << bit)).otherwise(long(0))
        up, down = state["up"], state["down"]
        flat = lambda same: (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down)
        moved = using(
            same,
            lambda same: using(
                flat(same).bitwiseAND(long(band)), lambda flat: following(state, flat)
            ),
        )
        # Leaving the diagonal can win back no more than the difference in length.
        return F.when(state["score"] > 2 * limit, state).otherwise(moved)

    start = F.struct(
        long(band & ~((1 << limit) - 1)).alias("up"), long(0).alias("down"), long(0).alias("score")
    )
    units = F.transform(shorter, lambda unit, at: F.struct(unit.alias("unit"), at.alias("at")))
    rest = F.call_function("shiftleft", F.call_function("shiftleft", long(1), gap) - 1, F.lit(limit))
    total = using(
        longer,
        lambda a: F.aggregate(
            units,
            start,
            lambda state, pair: step(a, state, pair),
            lambda s: s["score"]
            + F.bit_count(s["up"].bitwiseAND(rest))
            - F.bit_count(s["down"].bitwiseAND(rest)),
        ),
    )
    return (
        F.when(longer == shorter, True)
        .when(gap > limit, False)
        .when(F.size(shorter) == 0, True)
        .otherwise(total <= limit)
    )


def _ways(length: Column, words: Column, min_chars: int) -> Column:
    """How a line of so many characters and words is compared: ``way``, ``edits`` allowed, ``size`` in units.

    Way 0 takes characters and one edit, for lines of up to ``LONG`` of them.
    Longer lines take words: one edit (way 1), or two if the longer line of a
    pair has ``MANY_WORDS`` (way 2). Long lines that hardly have spaces take
    characters and two edits (way 3). Lines at a border take both ways.
    """
    way = lambda number, edits, size: F.struct(
        F.lit(number).alias("way"), F.lit(edits).alias("edits"), size.alias("size")
    )
    short = F.when(length.between(min_chars, LONG), F.array(way(0, 1, length)))
    long = F.when(
        length >= LONG,
        F.when(length > 20 * words, F.array(way(3, 2, length)))
        .when(words >= MANY_WORDS, F.array(way(2, 2, words)))
        .when(words >= MANY_WORDS - 2, F.array(way(1, 1, words), way(2, 2, words)))
        .otherwise(F.array(way(1, 1, words))),
    )
    return F.when(length == LONG, F.concat(short, long)).otherwise(F.coalesce(short, long))


def _with_ways(lines: DataFrame, min_chars: int) -> DataFrame:
    """``lines`` once for each way of comparing their ``text``: with ``context``, ``edits`` and ``size``."""
    spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit("")))
    measured = lines.withColumns({"length": F.length("text"), "words": spaces + 1})
    return measured.withColumn("w", F.explode(_ways(F.col("length"), F.col("words"), min_chars))).select(
        *lines.columns, F.col("w.way").cast("long").alias("context"), "w.edits", "w.size"
    )


def _by_character(way: Column) -> Column:
    return way.isin(0, 3)


def _probes(edits: int) -> Column:
    """Which parts of a line may equal a segment of a line up to ``edits`` units shorter."""
    found = [
        F.struct(F.lit(shorter).alias("shorter"), F.lit(part).alias("part"), F.lit(shift).alias("shift"))
        for shorter in range(edits + 1)
        for part in range(edits + 1)
        for shift in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1)
    ]
    return F.array(*found)


def _parts(texts: DataFrame) -> DataFrame:
    """The parts of every text that may be shared with a near one: ``taken`` units from ``at`` on.

    ``texts`` has ``edits`` and ``size``, its number of units. ``own`` marks a
    text's own segments; the others may equal a segment of a shorter text.
    ``length`` and ``part`` tell which one. Texts too short to be cut share one
    part.
    """
    pieces, size = F.col("edits") + 1, F.col("size")
    short = F.array(F.struct(F.lit(0).alias("shorter"), F.lit(-1).alias("part"), F.lit(0).alias("shift")))
    probes = F.when(F.col("edits") == 1, _probes(1)).otherwise(_probes(2))
    length = size - F.col("p.shorter")
    begin = F.floor(F.col("p.part") * length / pieces).cast("int")
    end = F.floor((F.col("p.part") + 1) * length / pieces).cast("int")
    whole = F.col("p.part") < 0
    return (
        texts.withColumn("p", F.explode(F.when(size <= 2 * F.col("edits"), F.concat(short, probes)).otherwise(probes)))
        .select(
            *texts.columns,
            F.col("p.part").alias("part"),
            F.when(whole, -1).otherwise(length).alias("length"),
            F.when(whole, 0).otherwise(begin + F.col("p.shift")).alias("at"),
            F.when(whole, 0).otherwise(end - begin).alias("taken"),
            ((F.col("p.shorter") == 0) & (F.col("p.shift") == 0)).alias("own"),
        )
        .where((F.col("part") < 0) | ((F.col("length") >= pieces) & (F.col("at") >= 0) & (F.col("at") + F.col("taken") <= size)))
    )


def _text_segments(lines: DataFrame) -> DataFrame:
    """Segment keys (``segment``, ``own``, ``line``) cut from the ``text`` of every line.

    Words are hashed once for each line, and characters are cut from the text
    itself, so the many keys of a line cost little more than one.
    """
    by_character = _by_character(F.col("context"))
    words = F.when(~by_character, F.transform(F.split("text", " "), lambda word: F.xxhash64(word)))
    at, taken = F.col("at"), F.col("taken")
    characters = F.when(by_character, F.col("text"))
    return _parts(lines.withColumns({"words": words, "text": characters})).select(
        F.xxhash64(
            "context", "length", "part", F.substring("text", at + 1, taken), F.slice("words", at + 1, taken)
        ).alias("segment"),
        "own",
        "line",
    )


def _segments(texts: DataFrame) -> DataFrame:
    """Segment keys of every text: ``segment``, ``own``, ``line``, and the ``rest`` of its units.

    ``texts`` has ``line``, ``context`` (what the text shares with others
    already), ``edits``, ``units`` and the ``sketch`` of the whole line.
    """
    at, taken = F.col("at"), F.col("taken")
    return _parts(texts.withColumn("size", F.size("units"))).select(
        F.xxhash64("context", "length", "part", F.slice("units", at + 1, taken)).alias("segment"),
        "own",
        "line",
        "edits",
        "sketch",
        F.concat(F.slice("units", F.lit(1), at), F.slice("units", at + taken + 1, F.col("size"))).alias("rest"),
    )


def _sketch(units: Column) -> Column:
    """64 bits, each telling whether an odd number of units fall on it.

    An edit changes two of them at most, so lines whose sketches differ in more
    than twice the edits allowed are not near.
    """
    bit = lambda unit: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(unit, F.lit(64)).cast("int"))
    return F.aggregate(units, F.lit(0).cast("long"), lambda bits, unit: bits.bitwiseXOR(bit(unit)))


def _near_leaders(texts: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (``line``, ``other``) of near texts, ``other`` coming first, and lines not compared with all.

    Of the texts that share a segment, all are compared with the ``crowd``
    first. Those that resemble none of these go on: what remains of them is cut
    again, until the texts that still meet are few. So large groups of texts
    that are alike, or that have a phrase in common, are not paired in full.
    """
    pairs, skipped = [], []
    units = texts.select("line", F.col("context").alias("way"), "units")
    others = units.select(F.col("line").alias("other"), "way", F.col("units").alias("other_units"))
    active = texts.withColumn("way", F.col("context"))
    while True:
        cut = _segments(active)
        ways = active.select("line", "way").distinct()
        members = saved(
            cut.groupBy("segment", "line").agg(
                F.max("own").alias("own"), F.max("edits").alias("edits"), F.max("sketch").alias("sketch")
            ),
            "segment-members",
        )
        groups = members.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
        groups = saved(groups.where("n > 1 AND own").select("segment", "n"), "segment-sizes")
        order = Window.partitionBy("segment").orderBy("line")
        leaders = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= crowd)
        leaders = leaders.join(groups, "segment", "left_semi")
        met = (
            members.join(
                leaders.select(
                    "segment",
                    F.col("line").alias("other"),
                    F.col("own").alias("other_own"),
                    F.col("sketch").alias("other_sketch"),
                ),
                "segment",
            )
            .where("other < line AND (own OR other_own) AND bit_count(sketch ^ other_sketch) <= 2 * edits")
            .select("line", "other")
            .distinct()
        )
        both = met.join(ways, "line").join(units, ["line", "way"]).join(others, ["other", "way"])
        longer = F.size("units") >= F.size("other_units")
        a = F.when(longer, F.col("units")).otherwise(F.col("other_units"))
        b = F.when(longer, F.col("other_units")).otherwise(F.col("units"))
        # Every edit brings in one new unit at most, which rules most pairs out quickly;
        # replaced units alone are seen by comparing place by place.
        edits = F.when(F.col("way").isin(0, 1), 1).otherwise(2)
        may_be = (F.size(F.array_except(a, b)) <= edits) & (F.size(F.array_except(b, a)) <= edits)
        replaced = F.size(F.filter(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), lambda other: other))
        near = (
            F.when((F.col("way") == 2) & (F.size(a) < MANY_WORDS), False)
            .when(replaced <= edits, True)
            .when(edits == 1, edit_distance_within(a, b, 1))
            .otherwise(edit_distance_within(a, b, 2))
        )
        found = saved(both.where(F.when(may_be, near)).select("line", "other").distinct(), "near-lines")
        pairs.append(found)
        crowded = groups.where(F.col("n") > crowd).select("segment")
        if crowded.isEmpty():
            break
        late = found.select("line").distinct()
        waiting = cut.join(crowded, "segment").join(leaders.select("segment", "line"), ["segment", "line"], "left_anti")
        skipped.append(saved(waiting.select("line").distinct().join(late, "line", "left_semi"), "skipped-lines"))
        active = saved(
            waiting.join(late, "line", "left_anti")
            .join(ways, "line")
            .select("line", F.col("segment").alias("context"), "edits", "sketch", F.col("rest").alias("units"), "way")
            .distinct(),
            "crowded-lines",
        )
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    return union(pairs), union([*skipped, texts.select("line").limit(0)])


def _settled(pairs: DataFrame) -> DataFrame:
    """The ``line`` of all texts to remove, so that each has a near one that stays and no two near ones stay.

    ``pairs`` has ``line`` and ``other``, which comes first. A text without an
    earlier one stays and removes those near it; then the rest is looked at
    again. Long chains are settled in random order, which takes few rounds.
    """
    removed = []
    for step in range(1 << 30):
        if step == ROUNDS:
            swap = F.xxhash64("other") > F.xxhash64("line")
            pairs = pairs.select(
                F.when(swap, F.col("other")).otherwise(F.col("line")).alias("line"),
                F.when(swap, F.col("line")).otherwise(F.col("other")).alias("other"),
            )
        stays = pairs.select("other").distinct().join(pairs.select(F.col("line").alias("other")), "other", "left_anti")
        goes = saved(pairs.join(stays, "other", "left_semi").select("line").distinct(), "removed-lines")
        removed.append(goes)
        pairs = saved(
            pairs.join(goes, "line", "left_anti").join(goes.withColumnRenamed("line", "other"), "other", "left_anti"),
            "open-pairs",
        )
        if pairs.isEmpty():
            break
    found = removed[0]
    for goes in removed[1:]:
        found = found.union(goes)
    return found


def near_repeats(texts: DataFrame, crowd: int = 50) -> DataFrame:
    """The ``line`` of all texts that go because a near one stays, as a rule the first.

    ``texts`` has ``line``, whose order is that of the texts, ``context`` (the
    way of comparing), ``edits``, ``units``, hashes of its characters or words,
    and their ``sketch``.
    """
    found = None
    while True:
        pairs, skipped = _near_leaders(texts, crowd)
        removed = saved(_settled(pairs), "near-repeats")
        found = removed if found is None else found.union(removed)
        # A line may have been compared with too few others, if those that it resembles went.
        if skipped.join(removed, "line", "left_anti").isEmpty():
            return found
        texts = saved(texts.join(removed, "line", "left_anti"), "open-lines")


def repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Lines to remove: ``row`` (key of the document row) and the sorted ``places`` of its lines.

    An exact repeat goes if an equal line comes first in the order of document
    id and position. A near repeat goes if a near line stays. Near are lines
    that differ in one character, and from 80 characters on lines that differ in
    one word, or in two if one has 48 words. Long lines without spaces may
    differ in two characters. Lines under ``min_chars`` characters repeat only
    exactly, and lines without a word never. Null texts have no lines.
    """
    lines = docs.select(
        "doc_id",
        row_key("doc_id", "text").alias("row"),
        F.posexplode(F.split("text", "\n")).alias("place", "text"),
    ).where(F.col("text").rlike(f"[^{SPACE[1:]}"))
    lines = lines.withColumn("key", text_key("text"))
    spot = F.struct("doc_id", "row", "place")
    firsts = saved(
        lines.groupBy("key").agg(F.min(spot).alias("first"), F.count(F.lit(1)).alias("n")), "first-lines"
    )

    # Half of the key names a line while partners are looked for; lines that share it only meet.
    compared = lines.where(F.length("text") >= min_chars)
    named = compared.select(F.col("key.a").alias("line"), "text")
    keys = saved(_text_segments(_with_ways(named, min_chars)), "line-segments")
    shared = saved(
        keys.groupBy("segment")
        .agg(F.min("line").alias("low"), F.max("line").alias("high"), F.max("own").alias("own"))
        .where("own AND low <> high")
        .select("segment"),
        "shared-segments",
    )
    # These tables grow with the corpus, so they are joined by merge at every size.
    wanted = saved(keys.select("segment", "line").join(shared.hint("merge"), "segment").select("line").distinct(), "wanted")
    candidates = (
        compared.select("key", F.col("key.a").alias("line"), "text")
        .join(wanted.hint("merge"), "line")
        .groupBy("line", "key")
        .agg(F.first("text").alias("text"))
        .join(firsts.select("key", "first").hint("merge"), "key")
    )
    # Numbers that ascend in the order of first occurrence.
    ordered = saved(
        candidates.repartitionByRange(partitions(docs), "first")
        .sortWithinPartitions("first")
        .select("key", "text", F.monotonically_increasing_id().alias("line")),
        "candidate-lines",
    )
    units = F.when(_by_character(F.col("context")), F.split("text", "")).otherwise(F.split("text", " "))
    units = _with_ways(ordered, min_chars).select(
        "line", "context", "edits", F.transform(units, lambda unit: F.xxhash64(unit)).alias("units")
    )
    late = near_repeats(saved(units.withColumn("sketch", _sketch(F.col("units"))), "candidate-units"))
    late = ordered.join(late, "line", "left_semi").select("key", F.lit(True).alias("near"))
    judged = firsts.join(late, "key", "left").where((F.col("n") > 1) | F.col("near"))
    return (
        lines.select("key", "doc_id", "row", "place")
        .join(judged, "key")
        .where(F.col("near").isNotNull() | ~spot.eqNullSafe(F.col("first")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )


def line_dedup(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``docs`` without repeated lines; documents that lose every line go.

    Needs ``doc_id`` and ``text``; other columns pass through, and ``n_chars``
    is brought up to date where it exists. Documents without a repeated line,
    null and empty texts included, stay as they are. Rows repeated exactly
    count as one document.
    """
    repeats = repeated_lines(docs, min_chars).withColumnsRenamed(
        {"row": "__row", "places": "__places"}
    )
    lines, places = F.split("text", "\n"), F.col("__places")
    # The lines between one removed place and the next are kept.
    kept = using(
        lines,
        lambda all_lines: F.flatten(
            F.transform(
                F.concat(F.array(F.lit(-1)), places),
                lambda place, i: F.slice(
                    all_lines,
                    place + 2,
                    F.coalesce(F.get(places, i), F.size(all_lines)) - place - 1,
                ),
            )
        ),
    )
    joined = (
        docs.withColumn("__row", row_key("doc_id", "text"))
        .join(repeats.hint("shuffle_hash"), "__row", "left")
        .where(places.isNull() | (F.size(places) < F.size(lines)))
        .withColumn("text", F.when(places.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    )
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        joined = joined.withColumn(
            "n_chars", F.when(places.isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind))
        )
    return joined.select(*docs.columns)
