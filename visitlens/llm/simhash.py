"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints that differ in at most three bits meet half way: one bit away from
the first and two bits away from the second. Every fingerprint therefore emits
the variants around it, and fingerprints that share a variant are linked. A
variant has few fingerprints near it whatever the data, so no group is large,
and all its members are linked through one of them instead of pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.shared import partitions, row_key, saved

MAX_BITS = 3
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased, words end at spaces, tabs and line breaks, and repeated
    shingles count each time. A shorter text is one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, last)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = np.array(hashes[at : at + BLOCK], np.uint64).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *keep: str) -> DataFrame:
    """The columns ``keep`` and the integer ``fingerprint`` of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            values = [text_fingerprint(x.as_py(), shingle_words) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(values, pa.int64())],
                [*batch.schema.names[1:], "fingerprint"],
            )

    kept = docs.select("text", *keep)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:])
    return kept.mapInArrow(run, f"{kinds}, fingerprint bigint")


def _flip(*bits: Column) -> Column:
    flipped = F.col("fingerprint")
    for bit in bits:
        flipped = flipped.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return flipped


def _neighbours(prints: DataFrame, part_bits: int = 16) -> DataFrame:
    """The fingerprints that may have another one within three bits.

    Two such fingerprints differ in at most two bits outside one of the parts
    of ``part_bits`` bits. With that part set to zero, each emits itself and
    its one-bit variants; those that meet nobody are left out.
    """
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("long")

    def keys(part: int) -> Column:
        own = ((1 << part_bits) - 1) << (part * part_bits)
        masked = F.col("fingerprint").bitwiseAND(signed(~own & ((1 << 64) - 1)))
        flips = F.array(*[signed(x) for x in [0, *(1 << i for i in range(64))] if not x & own])
        return F.transform(flips, lambda flip: F.xxhash64(F.lit(part), masked.bitwiseXOR(flip)))

    variants = prints.select(
        "fingerprint",
        F.explode(F.concat(*[keys(part) for part in range(64 // part_bits)])).alias("variant"),
    )
    group = Window.partitionBy("variant")
    return (
        variants.withColumns(
            {"low": F.min("fingerprint").over(group), "high": F.max("fingerprint").over(group)}
        )
        .where("low <> high")
        .select("fingerprint")
        .distinct()
    )


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints within three bits.

    Each fingerprint emits its variants within one bit. Those with an odd
    number of set bits also emit variants two bits away: of a pair that differs
    in three bits one has an odd number, and two of any three bits lie in the
    same half, so pairs of bits within a half are enough.
    """
    near = prints.select(
        "fingerprint",
        F.explode(
            F.concat(
                F.array("fingerprint"),
                F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: _flip(bit)),
            )
        ).alias("variant"),
        F.lit(True).alias("near"),
    )
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(63)),
            lambda i: F.transform(
                F.filter(F.sequence(F.lit(0), F.lit(63)), lambda j: (j > i) & (F.floor(j / 32) == F.floor(i / 32))),
                lambda j: _flip(i, j),
            ),
        )
    )
    far = prints.where(F.bit_count("fingerprint") % 2 == 1).select(
        "fingerprint", F.explode(pairs).alias("variant"), F.lit(False).alias("near")
    )
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre")))
    return (
        near.union(far)
        .withColumn("centre", centre)
        .where(distance.between(1, MAX_BITS))
        .select(F.col("fingerprint").alias("a"), F.col("centre").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``row``, ``fingerprint``, ``component`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most three bits;
    ``component`` is a fingerprint that names the group, ``component_id`` the
    smallest document id that links reach. Documents without words have the
    fingerprint 0 and are linked like any other. ``row`` tells rows apart that
    share an id.
    """
    prints = saved(
        fingerprints(
            docs.select("text", "doc_id", row_key("doc_id", "text").alias("row")),
            shingle_words,
            "doc_id",
            "row",
        ),
        "fingerprints",
    )
    distinct = saved(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    # Each row grows into hundreds, so few small files would keep few tasks busy.
    spread = lambda df: df.select("fingerprint").repartition(partitions(docs), "fingerprint")
    close = saved(_neighbours(spread(distinct)), "close-fingerprints")
    groups = connected_components(fingerprint_links(spread(close)))
    labels = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labels = labels.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labels.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", "row", "fingerprint", "component", "component_id"
    )


def near_dedup(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest id.

    Rows without an id are compared by fingerprint as well and stay only if no
    row of their group has an id. Of rows that share the smallest id one stays,
    and of a row that is repeated exactly one copy.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    keep = (
        near_duplicates(docs, shingle_words)
        .groupBy("component")
        .agg(F.min(order).alias("first"))
        .select(F.col("first.row").alias("__row"))
    )
    keyed = docs.withColumn("__row", row_key("doc_id", "text"))
    kept = keyed.join(keep.hint("shuffle_hash"), "__row")
    return kept.dropDuplicates(["__row"]).select(*docs.columns)
