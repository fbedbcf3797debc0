"""How two tokenizers cut the same texts, compared by where their tokens end.

Both lists of token ends are sorted, so comparing them is a merge. It is cut
into pieces of equal work, however long a text is: on each diagonal of the
merge, a binary search finds how many tokens of either side come first. Pieces
are compared on their own, and groups that a cut runs through are stitched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import by_size, packed, saved, unpacked
from visitlens.llm.tokens import MARK, byte_bpe, byte_bpe_tokens, piece_ids

#: Tokens of both sides in a piece.
WORK = 1 << 17
COUNTS = ("n_a", "n_b", "n_links", "n_best", "count_sum")


def byte_bpe_bytes(path: str) -> pa.Array:
    """The bytes of each id of a byte-level BPE vocabulary; special tokens have none."""
    ranks, special = byte_bpe_tokens(path)
    found = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for token, i in ranks.items():
        found[i] = token
    return pa.array(found, pa.binary())


def piece_bytes(path: str) -> pa.Array:
    """The bytes of each id of a ``sentencepiece`` model; control and unknown pieces have none."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def data(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(MARK, " ").encode()

    return pa.array([data(i) for i in range(model.get_piece_size())], pa.binary())


def _sizes(tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)


def _ends(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _spells(ids: np.ndarray, counts: np.ndarray, tokens: pa.Array, texts: pa.Array) -> np.ndarray:
    """For each text whether its ids' bytes give that text."""
    joined = tokens.take(pa.array(ids))
    offsets = np.frombuffer(joined.buffers()[1], np.int32, len(ids) + 1) if len(ids) else np.zeros(1, np.int32)
    data = memoryview(joined.buffers()[2] or b"")
    edges = offsets[_ends(counts)].tolist()
    return np.array([data[a:b] == text.as_buffer() for a, b, text in zip(edges, edges[1:], texts)], bool)


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> list[tuple[int, int]]:
    """Where to cut two ascending lists so that every part holds about ``work`` values, in merged order.

    Equal values stay together.
    """
    cuts = [(0, 0)]
    for diagonal in range(work, len(a) + len(b), work):
        low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
        while low < high:
            middle = (low + high) // 2
            if a[middle] <= b[diagonal - 1 - middle]:
                low = middle + 1
            else:
                high = middle
        from_b = diagonal - low
        # Of equal values the one in ``a`` comes first.
        from_b += bool(low and from_b < len(b) and a[low - 1] == b[from_b])
        cuts.append((low, from_b))
    if cuts[-1] != (len(a), len(b)):
        cuts.append((len(a), len(b)))
    return cuts


PIECE = "batch bigint, piece int, a binary, b binary, a_from bigint, b_from bigint, first_doc int, first_from bigint"


def _pieces(docs: DataFrame, a_path: str, b_path: str, work: int) -> DataFrame:
    """Pieces of the merge for all documents, each with the documents it touches.

    Documents lie one after the other, ``doc_ends`` being their ends in bytes.
    Those without tokens come in a row of their own, without ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_ids", "doc_ends", *(part.split()[0] for part in PIECE.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = byte_bpe(a_path, special_strings=False), piece_ids(b_path)
        tokens_a, tokens_b = byte_bpe_bytes(a_path), piece_bytes(b_path)
        sizes_a, sizes_b = _sizes(tokens_a), _sizes(tokens_b)
        number = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in by_size(whole, most=1 << 22)):
            texts, ids = pc.fill_null(batch.column(0), ""), batch.column(1)
            spaced = pc.binary_join_element_wise(" ", texts, "")
            (a, n_a), (b, n_b) = encode_a(spaced), encode_b(texts)
            whole = _spells(a, n_a, tokens_a, spaced) & _spells(b, n_b, tokens_b, spaced)
            whole &= pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
            chosen = pa.array(whole)

            def row(doc_ids: pa.Array, doc_ends: np.ndarray, *values) -> pa.RecordBatch:
                lists = [pa.array([x.tolist()], pa.list_(x.type)) for x in (doc_ids, pa.array(doc_ends))]
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 2, pa.int32(), pa.int64()]
                return pa.RecordBatch.from_arrays([*lists, *(pa.array([x], k) for x, k in zip(values, kinds))], names)

            if not whole.all():
                yield row(ids.filter(pc.invert(chosen)), np.zeros(0, np.int64), number, -1, *[None] * 6)
            if whole.any():
                a, b = a[np.repeat(whole, n_a)].astype(np.uint32), b[np.repeat(whole, n_b)].astype(np.uint32)
                ids, ends = ids.filter(chosen), _ends(_sizes(spaced.filter(chosen)))
                ends_a, ends_b = _ends(sizes_a[a]), _ends(sizes_b[b])
                cuts = merge_cuts(ends_a[1:], ends_b[1:], work)
                for piece, ((a0, b0), (a1, b1)) in enumerate(zip(cuts, cuts[1:])):
                    after, last = max(ends_a[a0], ends_b[b0]), max(ends_a[a1], ends_b[b1])
                    first, stop = np.searchsorted(ends, after, "right") - 1, np.searchsorted(ends, last, "left")
                    yield row(
                        ids.slice(first, stop - first), ends[first + 1 : stop + 1], number, piece,
                        packed(a[a0:a1]), packed(b[b0:b1]), ends_a[a0], ends_b[b0], first, ends[first],
                    )
            number += 1

    return docs.select("text", "doc_id").mapInArrow(run, f"doc_ids array<{kind}>, doc_ends array<bigint>, {PIECE}")


class Piece:
    """Tokens of both sides, and the ``links``: places of two tokens that end together."""

    def __init__(self, row: dict, sizes_a: np.ndarray, sizes_b: np.ndarray) -> None:
        self.a, self.b = unpacked(row["a"], np.uint32), unpacked(row["b"], np.uint32)
        self.ends_a = row["a_from"] + np.cumsum(sizes_a[self.a])
        self.ends_b = row["b_from"] + np.cumsum(sizes_b[self.b])
        at = np.searchsorted(self.ends_b, self.ends_a)
        same = at < len(self.b)
        same[same] = self.ends_b[at[same]] == self.ends_a[same]
        self.link_a, self.link_b = np.flatnonzero(same), at[same]
        # One number for each pair of ids.
        self.pairs = self.a[self.link_a].astype(np.int64) << 32 | self.b[self.link_b]

    def written(self, decimals: pa.Array) -> tuple[memoryview, np.ndarray]:
        """All ids group by group, as text, and where each starts in it.

        Groups look like ``a1,a2|b1;``. ``decimals`` has every number with each
        of the marks that may follow it.
        """
        # Tokens of the other side that come before: whole groups only, and the own one for ``b``.
        groups_a, groups_b = (np.zeros(len(x), np.int64) for x in (self.a, self.b))
        groups_a[self.link_a[self.link_a + 1 < len(self.a)] + 1] = 1
        groups_b[self.link_b[self.link_b + 1 < len(self.b)] + 1] = 1
        before_a = np.append(0, self.link_b + 1)[np.cumsum(groups_a)]
        before_b = np.append(self.link_a + 1, len(self.a))[np.cumsum(groups_b)]
        codes = np.zeros(len(self.a) + len(self.b), np.int64)
        marks_a, marks_b = (np.zeros(len(x), np.int64) for x in (self.a, self.b))
        marks_a[self.link_a], marks_b[self.link_b] = 1, 2
        codes[np.arange(len(self.a)) + before_a] = self.a * np.int64(3) + marks_a
        codes[np.arange(len(self.b)) + before_b] = self.b * np.int64(3) + marks_b
        text = decimals.take(pa.array(codes))
        return memoryview(text.buffers()[2]), np.frombuffer(text.buffers()[1], np.int32, len(codes) + 1)


def _pair_counts(pieces: DataFrame, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of ids in order, and how often each is linked.

    Of two tokens that end together one is the end of the other, so the
    vocabularies allow only some hundred thousand pairs, whatever the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                more, n = np.unique(Piece(row, sizes_a, sizes_b).pairs, return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, more]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = pieces.where("a IS NOT NULL").mapInArrow(run, "pair bigint, n bigint")
    totals = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    return totals["pair"].to_numpy(), totals["n"].to_numpy()


def align_documents(
    docs: DataFrame, a_path: str, b_path: str, keep_groups: bool = False, work: int = WORK
) -> DataFrame:
    """How the tokens of two vocabularies line up in every whole text.

    ``a_path`` is a byte-level BPE vocabulary that reads each text after a
    space, ``b_path`` a sentencepiece model, which adds that space itself.
    Special strings are plain text. Where tokens of both end at the same byte,
    the two are linked and a group of tokens ends.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` (equal to it, as every token has a byte), ``n_best`` (links that
    are the commonest in the corpus for their token of ``b``, ties included),
    ``count_sum`` (how often the corpus links the same two ids, summed over the
    links) and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.
    ``keep_groups`` adds that text as ``groups``. Texts that are null or empty,
    or that the tokens of either side don't spell, have no tokens, zeros and
    empty texts. Repeated rows count each time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = saved(_pieces(docs, a_path, b_path, work), "merge-pieces")
    tokens = byte_bpe_bytes(a_path), piece_bytes(b_path)
    sizes = tuple(_sizes(x) for x in tokens)
    pairs, totals = _pair_counts(pieces, *sizes)
    highest = np.zeros(len(tokens[1]), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, totals)

    result = [("doc_id", None), *((name, pa.int64()) for name in COUNTS), ("groups_sha256", pa.string())]
    result += [("groups", pa.string())] * keep_groups
    part = [("batch", pa.int64()), ("doc", pa.int32()), ("piece", pa.int32()), ("closed", pa.bool_())]
    part += [(name, pa.binary()) for name in ("head_a", "head_b", "middle", "tail_a", "tail_b")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimals = pa.array([f"{i}{mark}" for i in range(max(map(len, tokens))) for mark in ",|;"], pa.string())
        for batch in batches:
            id_kind = batch.schema.field("doc_ids").type.value_type
            for row in batch.to_pylist():
                rows = []
                if row["a"] is None:
                    rows = [[doc_id, *[0] * len(COUNTS), *[""] * (1 + keep_groups)] for doc_id in row["doc_ids"]]
                else:
                    piece = Piece(row, *sizes)
                    text, starts = piece.written(decimals)
                    n = totals[np.searchsorted(pairs, piece.pairs)]
                    best = n == highest[piece.b[piece.link_b]]
                    best, summed = _ends(best), _ends(n)
                    doc_ends = np.array(row["doc_ends"])
                    edges = [
                        np.append(0, np.searchsorted(ends, doc_ends, "right")).tolist()
                        for ends in (piece.ends_a, piece.ends_b, piece.ends_a[piece.link_a])
                    ]
                    begun = row["first_from"] >= max(row["a_from"], row["b_from"])
                    ended = doc_ends[-1] == max(piece.ends_a[-1:].max(initial=0), piece.ends_b[-1:].max(initial=0))
                    for i, (doc_id, a0, a1, b0, b1, g0, g1) in enumerate(
                        zip(row["doc_ids"], *(x for edge in edges for x in (edge, edge[1:])))
                    ):
                        counts = [a1 - a0, b1 - b0, g1 - g0, int(best[g1] - best[g0]), int(summed[g1] - summed[g0])]
                        if (i or begun) and (i < len(doc_ends) - 1 or ended):
                            groups = text[starts[a0 + b0] : starts[a1 + b1] - 1]
                            kept = [str(groups, "ascii")] * keep_groups
                            rows.append([doc_id, *counts, hashlib.sha256(groups).hexdigest(), *kept])
                            continue
                        # The first group may have begun in the piece before, the last may go on in the next.
                        head_a, head_b, tail_a, tail_b = a1, b1, a1, b1
                        if g1 > g0:
                            head_a, head_b = piece.link_a[g0] + 1, piece.link_b[g0] + 1
                            tail_a, tail_b = piece.link_a[g1 - 1] + 1, piece.link_b[g1 - 1] + 1
                        rows.append(
                            [doc_id, *counts, *[None] * (1 + keep_groups), row["batch"], row["first_doc"] + i]
                            + [row["piece"], g1 > g0, piece.a[a0:head_a].tobytes(), piece.b[b0:head_b].tobytes()]
                            + [bytes(text[starts[head_a + head_b] : starts[tail_a + tail_b]])]
                            + [piece.a[tail_a:a1].tobytes(), piece.b[tail_b:b1].tobytes()]
                        )
                width = len(result) + len(part)
                columns = zip(*(x + [None] * (width - len(x)) for x in rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k or id_kind) for x, (_, k) in zip(columns, result + part)],
                    [name for name, _ in result + part],
                )

    def stitch(table: pa.Table) -> pa.Table:
        digest, texts, carried = hashlib.sha256(), [], [b"", b""]
        rows = table.sort_by("piece").to_pylist()
        for row in rows:
            carried = [carried[0] + row["head_a"], carried[1] + row["head_b"]]
            if row["closed"]:
                sides = (",".join(map(str, np.frombuffer(x, np.uint32).tolist())) for x in carried)
                text = b";" * bool(texts) + "|".join(sides).encode()
                text += b";" * bool(row["middle"]) + row["middle"][:-1]
                digest.update(text)
                texts = [*texts, text] if keep_groups else [b""]
                carried = [row["tail_a"], row["tail_b"]]
        values = [rows[0]["doc_id"], *(sum(row[name] for row in rows) for name in COUNTS), digest.hexdigest()]
        values += [b"".join(texts).decode()] * keep_groups
        return pa.table(
            [pa.array([x], k or table.schema.field("doc_id").type) for x, (_, k) in zip(values, result)],
            [name for name, _ in result],
        )

    names = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean"}
    declared = lambda fields: ", ".join(f"{name} {names[k] if k else kind}" for name, k in fields)
    compared = saved(pieces.mapInArrow(compare, declared(result + part)), "compared-pieces")
    cut = compared.where("batch IS NOT NULL").groupBy("batch", "doc").applyInArrow(stitch, declared(result))
    found = compared.where("batch IS NULL").select(*[name for name, _ in result]).union(cut)
    return found.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), *[name for name, _ in result[3:]]
    )
