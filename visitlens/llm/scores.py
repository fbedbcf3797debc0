"""Log-probability of documents under a word model with deleted interpolation.

A word's probability mixes its relative frequency after the previous word, its
relative frequency overall and a uniform share. How much each counts depends on
how often the previous word was seen; these weights are learned by
expectation-maximisation on a part of the training documents that is left out
of the frequencies for that purpose.

Texts are held as blocks of word numbers. Each block asks once for every word
and word pair it has; the requests of all blocks are added up by ranges of the
pairs' hashes, and the totals go back to the blocks. Both the requests and the
answers grow with the corpus and no task sees more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import by_size, packed, partitions, saved, unpacked

FIT, MIX, HELD_OUT = 0, 1, 2
BLOCK = "block bigint, role int, tokens bigint, docs binary, sizes binary, words binary, hashes binary"
#: Blocks whose requests one task adds up at a time, on average.
SHARE = 4
#: Steps of a doubling in which probabilities are grouped to learn the weights.
STEPS = 8


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents of one role: ids, words per document, word numbers, word hashes.

    Number 0 is the end of a document, which also stands before its first word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in by_size(whole)):
            for role in (FIT, MIX, HELD_OUT):
                chosen = batch.filter(pc.equal(batch.column(2), role))
                if not chosen.num_rows:
                    continue
                lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(chosen.column(0), "")))
                owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
                words = lists.flatten()
                real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
                coded = words.filter(pa.array(real)).dictionary_encode()
                sizes = np.bincount(owner[real], minlength=chosen.num_rows) + 1
                numbers = np.zeros(sizes.sum(), np.uint32)
                ends = np.cumsum(sizes) - 1
                inner = np.ones(len(numbers), bool)
                inner[ends] = False
                numbers[inner] = coded.indices.to_numpy(zero_copy_only=False) + 1
                hashes = [0, *(xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist())]
                rows = chosen.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
                arrays = (rows, sizes.astype(np.int64), numbers, np.array(hashes, np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.array([role], pa.int32()),
                        pa.array([len(numbers)], pa.int64()),
                        *(pa.array([packed(x)], pa.binary()) for x in arrays),
                    ],
                    [part.split()[0] for part in BLOCK.split(", ")],
                )
                number += 1

    return docs.select("text", "__doc", "__role").mapInArrow(run, BLOCK)


class Block:
    """A block's words and pairs as keys, ready to be asked for and looked up."""

    def __init__(self, row: dict) -> None:
        self.docs = unpacked(row["docs"], np.int64)
        self.sizes = unpacked(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = unpacked(row["words"], np.uint32)
        hashes = unpacked(row["hashes"], np.uint64)
        before = np.zeros_like(self.words)
        before[1:] = self.words[:-1]
        before[self.starts] = 0
        self.before = before
        # Words have even keys, pairs odd ones.
        even, odd = np.uint64((1 << 64) - 2), np.uint64(1)
        mixed = hashes[before] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
        mixed ^= mixed >> np.uint64(29)
        mixed = (mixed + hashes[self.words]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        pairs, self.pair_at, pair_n = np.unique(mixed | odd, return_inverse=True, return_counts=True)
        word_keys = hashes & even
        keys = np.concatenate([word_keys, pairs])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.counts = np.concatenate([np.bincount(self.words, minlength=len(hashes)), pair_n])[self.order]
        self.n_words = len(hashes)

    def found(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Totals of each token's word, of the word before it and of the two together."""
        back = np.empty_like(totals)
        back[self.order] = totals
        words, pairs = back[: self.n_words], back[self.n_words :]
        return words[self.words], words[self.before], pairs[self.pair_at]


def _totals(blocks: DataFrame, shares: int) -> DataFrame:
    """For each block and share of the keys, how often all training blocks have its keys.

    ``fit`` counts the blocks that frequencies are taken from, ``all`` also
    those that the weights are learned on. ``known`` is the share's number of
    distinct training words.
    """
    width = np.uint64((1 << 64) // shares + 1)
    zero = np.uint64(0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                # Only shares that have a key of the block get a request, so there are never more than keys.
                asked, starts = np.unique(block.keys // width, return_index=True)
                slices = list(zip(starts, [*starts[1:], len(block.keys)]))
                counts = block.counts.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(asked.astype(np.int64)),
                        pa.array([row["block"]] * len(asked), pa.int64()),
                        pa.array([row["role"]] * len(asked), pa.int32()),
                        pa.array([packed(np.diff(block.keys[a:b], prepend=zero)) for a, b in slices], pa.binary()),
                        pa.array([packed(counts[a:b]) for a, b in slices], pa.binary()),
                    ],
                    ["share", "block", "role", "keys", "counts"],
                )

    def answer(table: pa.Table) -> pa.Table:
        # The sorted keys are sent as their differences.
        keys = [np.cumsum(unpacked(x.as_py(), np.uint64)) for x in table["keys"]]
        counts = np.concatenate([unpacked(x.as_py(), np.uint32) for x in table["counts"]])
        role = np.repeat(table["role"].to_numpy(), [len(x) for x in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        fit = np.bincount(at[role == FIT], counts[role == FIT], len(distinct))
        every = fit + np.bincount(at[role == MIX], counts[role == MIX], len(distinct))
        known = int(np.count_nonzero(every[distinct & np.uint64(1) == 0]))
        ends = np.cumsum([len(x) for x in keys])[:-1]
        pieces = lambda totals: [packed(x) for x in np.split(totals[at].astype(np.int64), ends)]
        return pa.table(
            {
                "share": table["share"],
                "block": table["block"],
                "fit": pa.array(pieces(fit), pa.binary()),
                "all": pa.array(pieces(every), pa.binary()),
                "known": pa.array([known] * len(table), pa.int64()),
            }
        )

    asked = blocks.mapInArrow(ask, "share bigint, block bigint, role int, keys binary, counts binary")
    return asked.groupBy("share").applyInArrow(
        answer, "share bigint, block bigint, fit binary, all binary, known bigint"
    )


def _looked_up(block: pa.Table, totals: pa.Table, column: str) -> tuple[Block, tuple]:
    found = Block(block.to_pylist()[0])
    parts = totals.sort_by("share")[column].to_pylist()
    return found, found.found(np.concatenate([unpacked(x, np.int64) for x in parts]))


def _level(before: np.ndarray) -> np.ndarray:
    """The class of a context by how often it was seen: 0 for never, then by doublings."""
    return np.frexp(before)[1]


def _weights(levels: dict[int, list[tuple[float, float, float]]], uniform: float) -> np.ndarray:
    """Mixture weights for pair, word and uniform probability at each level.

    ``levels`` has rows (pair probability, word probability, tokens). An unseen
    context has no pairs, so its first weight is 0. Levels without rows take
    those of the level below.
    """
    weights = np.zeros((65, 3))
    weights[0] = 0, 0.9, 0.1
    for level in range(65):
        mix = np.array([0.5, 0.4, 0.1]) if level else weights[0]
        if level not in levels:
            weights[level] = weights[level - 1] if level > 1 else mix
            continue
        pair, word, n = np.array(levels[level]).T
        chances = np.stack([pair, word, np.full(len(n), uniform)], axis=1)
        for _ in range(200):
            shares = chances * mix
            shares *= (n / shares.sum(axis=1))[:, None]
            before, mix = mix, shares.sum(axis=0) / n.sum()
            if np.abs(mix - before).max() < 1e-7:
                break
        # A trace of each part keeps every word possible.
        mix = np.maximum(mix, [1e-6 if level else 0, 1e-6, 1e-6])
        weights[level] = mix / mix.sum()
    return weights


def score_documents(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Log10 probability of every whole text, ``doc_id`` and what it rests on.

    Texts are lower-cased (A-Z), cut at white space and closed by an end token.
    A document whose ``crc32`` of the id, modulo ``folds``, is ``held_out`` is
    scored but not learned from. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (single words, half a count added) and ``score``. Null texts are empty;
    repeated rows count and are scored each time.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))
    role = F.when(fold == held_out, HELD_OUT).when(fold == (held_out + 1) % folds, MIX).otherwise(FIT)
    blocks = saved(
        _blocks(docs.select("text", F.col("doc_id").cast("long").alias("__doc"), role.alias("__role"))),
        "word-blocks",
    )
    sizes = {
        row["role"]: (row["blocks"], row["tokens"])
        for row in blocks.groupBy("role")
        .agg(F.count(F.lit(1)).alias("blocks"), F.sum("tokens").alias("tokens"))
        .collect()
    }
    n_blocks = sum(n for n, _ in sizes.values())
    fit_tokens = max(sizes.get(FIT, (0, 0))[1], 1)
    train_tokens = int(fit_tokens * (FIT in sizes) + sizes.get(MIX, (0, 0))[1])
    shares = max(partitions(docs), n_blocks // SHARE)
    totals = saved(_totals(blocks, shares), "word-totals")
    known = (
        totals.groupBy("share").agg(F.max("known").alias("known")).agg(F.sum("known")).first()[0] or 0
    )
    uniform = 1 / (known + 1)

    def grouped(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({name: pa.array([], kind) for name, kind in group_kinds})
        _, (word, before, pair) = _looked_up(block, answers, "fit")
        steps = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300))), 1)
        rows = np.stack(
            [_level(before), steps(pair / np.maximum(before, 1)), steps(word / fit_tokens)]
        ).astype(np.int64)
        rows, n = np.unique(rows, axis=1, return_counts=True)
        return pa.table({name: pa.array(x) for (name, _), x in zip(group_kinds, [*rows, n])})

    group_kinds = [(name, pa.int64()) for name in ("level", "pair", "word", "n")]
    mixing = blocks.where(F.col("role") == MIX)
    seen = (
        mixing.groupBy("block")
        .cogroup(
            totals.select("share", "block", "fit")
            .join(mixing.select("block"), "block", "left_semi")
            .groupBy("block")
        )
        .applyInArrow(grouped, "level bigint, pair bigint, word bigint, n bigint")
        .groupBy("level", "pair", "word")
        .agg(F.sum("n").alias("n"))
    )
    # At most a few thousand rows for each level, whatever the size of the corpus.
    levels: dict[int, list[tuple[float, float, float]]] = {}
    chance = lambda step: 0.0 if step > 0 else 2.0 ** (step / STEPS)
    for level, pair, word, n in seen.collect():
        levels.setdefault(level, []).append((chance(pair), chance(word), n))
    weights = _weights(levels, uniform)

    def scored(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block, (word, before, pair) = _looked_up(table, answers, "all")
        mix = weights[_level(before)]
        chances = (
            mix[:, 0] * pair / np.maximum(before, 1)
            + mix[:, 1] * word / max(train_tokens, 1)
            + mix[:, 2] * uniform
        )
        base = (word + 0.5) / (train_tokens + 0.5 * (known + 1))
        total = lambda values: np.add.reduceat(values, block.starts)
        n = len(block.docs)
        return pa.table(
            {
                "doc_id": block.docs,
                "held_out": pa.array([table["role"][0].as_py() == HELD_OUT] * n),
                "n_tokens": block.sizes,
                "n_known": total((word > 0).astype(np.int64)),
                "train_tokens": np.full(n, train_tokens, np.int64),
                "base_score": total(np.log10(base)),
                "score": total(np.log10(chances)),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(totals.select("share", "block", "all").groupBy("block"))
        .applyInArrow(
            scored,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
            "train_tokens bigint, base_score double, score double",
        )
    )
