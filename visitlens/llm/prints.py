"""Context-triggered piecewise hashes: fingerprints that tell how alike two texts are.

A rolling hash cuts a text where its content says so, and each piece gives one
letter. Texts that share long stretches share long runs of letters, so the edit
distance of their fingerprints measures likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.passages import GEAR
from visitlens.llm.shared import partitions, range_edges, range_of, row_key

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SMALLEST, PIECES, SHARED = 3, 64, 7


def _rolling(data: np.ndarray) -> np.ndarray:
    """The gear hash of the last eight bytes at every byte."""
    rolled = GEAR[data]
    for k in (1, 2, 4):
        rolled[k:] += rolled[:-k] << np.uint32(k)
    # The lowest bits depend on few bytes; the highest ones on all eight.
    return rolled >> np.uint32(5)


def _letters(view: memoryview, ends: np.ndarray) -> str:
    edges = ends.tolist()
    if len(edges) > 2 * PIECES:
        # Text that repeats itself is cut everywhere; keep pieces of a least length.
        least, kept = len(view) // PIECES, [0]
        for edge in edges:
            if edge - kept[-1] >= least:
                kept.append(edge)
        edges = kept[1:]
    edges = [0, *edges]
    if edges[-1] < len(view):
        edges.append(len(view))
    digest = xxhash.xxh3_64_intdigest
    return "".join(LETTERS[digest(view[a:b]) & 63] for a, b in zip(edges, edges[1:]))


def fingerprint(text: str) -> str:
    """``size:letters:letters`` at a block size fitting the text's length and at twice that size."""
    data = text.encode("utf-8", "surrogatepass")
    size = SMALLEST
    while size * PIECES < len(data):
        size *= 2
    rolled = _rolling(np.frombuffer(data, np.uint8))
    while True:
        ends = np.flatnonzero(rolled % size == size - 1) + 1
        if size == SMALLEST or len(ends) >= PIECES // 2:
            break
        size //= 2
    twice = ends[rolled[ends - 1] % (2 * size) == 2 * size - 1]
    view = memoryview(data)
    return f"{size}:{_letters(view, ends)}:{_letters(view, twice)}"


def _edits(a: str, b: str) -> int:
    """Edit distance, a column of the table at a time in the bits of an integer."""
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    mask, top = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, score = mask, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(flat | up) & mask, flat & up
        score += bool(rises & top) - bool(falls & top)
        rises = rises << 1 | 1
        up, down = (falls << 1 | ~(flat | rises)) & mask, rises & flat & mask
    return score


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    run = min(SHARED, len(a), len(b))
    runs = {a[i : i + run] for i in range(len(a) - run + 1)}
    if run < 4 or not any(b[i : i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - _edits(a, b) / max(len(a), len(b))


def likeness(a: str, b: str) -> float:
    """From 0 to 1: how alike two fingerprints are, at the block sizes they share.

    Fingerprints without a run of seven letters in common count as unlike.
    """
    if a == b:
        return 1.0
    (size_a, *letters_a), (size_b, *letters_b) = a.split(":"), b.split(":")
    at_a = {int(size_a) << i: letters for i, letters in enumerate(letters_a)}
    at_b = {int(size_b) << i: letters for i, letters in enumerate(letters_b)}
    return max((_alike(at_a[size], at_b[size]) for size in at_a.keys() & at_b.keys()), default=0.0)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``borrowed`` in partitions sorted by descending id.

    Each partition holds one range of ids and ends with the first document of
    the next range (marked ``borrowed``), after the last range that of the
    first. So every document is followed by its neighbour, and no task needs
    more than its own rows. Null ids come last.
    """
    parts = partitions(docs)
    ranked = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        row_key("doc_id", "text").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("rank"),
    )
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("rank"))
    number = range_of(range_edges(ids, "rank", parts))
    ranked = ranked.withColumn("part", number("rank"))
    # One row for each range: its first document, and the range before it.
    order = Window.orderBy(F.desc("part"))
    heads = (
        ranked.groupBy("part")
        .agg(F.max(F.struct("rank", "row")).alias("head"))
        .withColumn("before", F.lag("part").over(order))
        .withColumn("lowest", F.min("part").over(Window.partitionBy()))
        .select("head.rank", "head.row", F.coalesce("before", "lowest").alias("part"))
    )
    borrowed = ranked.drop("part").join(F.broadcast(heads), ["rank", "row"]).dropDuplicates(["rank", "row"])
    both = ranked.withColumn("borrowed", F.lit(False)).unionByName(
        borrowed.withColumn("borrowed", F.lit(True))
    )
    return (
        both.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("borrowed", F.desc("rank"), F.desc("row"))
        .select("doc_id", "text", "borrowed")
    )


def edit_test(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and of versions whose second half comes from a neighbour.

    The last half of each text's characters is replaced by as many from the
    start of the next document in descending order of id, after the last that
    of the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint`` and the likeness of the fingerprint
    to the edited text's (``near_edited``) and to the next document's
    (``near_next``). A null text is empty; a single document follows itself.
    """
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, borrowed in zip(*(column.to_pylist() for column in batch.columns)):
                own = fingerprint(text)
                if last is not None:
                    before, before_text, before_print = last
                    half = len(before_text) // 2
                    edited = before_text[: len(before_text) - half] + text[:half]
                    edited_print = fingerprint(edited)
                    rows.append(
                        (
                            before,
                            len(before_text),
                            hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                            before_print,
                            edited_print,
                            likeness(before_print, edited_print),
                            likeness(before_print, own),
                        )
                    )
                last = None if borrowed else (doc_id, text, own)
            if rows:
                ids, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.column(0).type), *map(pa.array, columns)], names
                )

    names = [
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    ]
    return with_next(docs).mapInArrow(
        run,
        f"doc_id {kind.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
