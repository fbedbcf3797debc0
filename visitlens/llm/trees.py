"""The tree of turns that conversations have in common from their start.

A node stands for one sequence of turns; the conversations that begin with it
are its members. Sampled answers, retries and shared system prompts make such
trees, and a trainer that computes each node once saves the rest.

Equal conversations are collapsed first: one of them stands for all, with its
weight, and only its turns go on. Sequences that another one continues are
found by an anti-join, which leaves the leaves. Each remaining sequence then
adds its weight to every prefix it has. Texts are read once, to hash them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import saved

#: The digest of no turns.
ROOT = bytes(16)


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the digest of its conversation up to there (``node``) and before (``parent``).

    ``size`` is the length of its text in bytes, ``before`` that of all texts
    before it, and ``ends`` marks the last turn of a conversation. Rows are read
    in order and one at a time, so a conversation of any length fits.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    ordered = (
        turns.where("conv_id IS NOT NULL")
        .select(
            "conv_id",
            "turn",
            F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
            F.octet_length(text).cast("long").alias("size"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
        .select("conv_id", "digest", "size")
    )
    names = ["conv_id", "node", "parent", "depth", "size", "before", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The latest row waits for the next one, which shows whether its conversation goes on.
        rows: list[list] = []

        def batch_of(done: list[list]) -> pa.RecordBatch:
            kinds = [id_kind, pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done), kinds)], names)

        for batch in batches:
            id_kind = batch.schema.field(0).type
            for conv_id, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
                node, depth, before = ROOT, 0, 0
                if rows and rows[-1][0] == conv_id:
                    rows[-1][-1] = False
                    _, node, _, depth, last_size, before, _ = rows[-1]
                    before += last_size
                after = hashlib.blake2b(node + digest, digest_size=16).digest()
                rows.append([conv_id, after, node, depth + 1, size, before, True])
            if len(rows) > 1:
                yield batch_of(rows[:-1])
            rows = rows[-1:]
        if rows:
            yield batch_of(rows)

    return ordered.mapInArrow(
        run, f"conv_id {kind}, node binary, parent binary, depth bigint, size bigint, before bigint, ends boolean"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the ``node`` at which every conversation (``conv_id``) ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, null first and ties by content. A
    null role or text is empty, and rows without a ``conv_id`` are left out.
    ``conversations`` lists the ids of all conversations where some may have no
    turns; these end at the root. Repeated rows are further turns.

    A node has its digest ``node``, its ``parent``'s, ``depth`` (turns), ``conv_id``
    and ``parent_conv_id`` (the smallest member of the node and of its parent; a
    node's turns are the first ``depth`` ones of that member), ``n_convs``
    (members), ``n_children``, and over the node and all below it: ``n_leaves``
    and ``saved_bytes``, the text that need not be read again for members after
    the first. No conversations give no nodes.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    ends = prefixes.where("ends").select("conv_id", "node", (F.col("before") + F.col("size")).alias("total"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        turnless = ids.join(ends, "conv_id", "left_anti")
        ends = ends.union(turnless.select("conv_id", F.lit(ROOT), F.lit(0).cast("long")))
    ends = saved(ends, "ends")
    sequences = saved(
        ends.groupBy(F.col("node").alias("last")).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.min("total").alias("total")
        ),
        "sequences",
    )
    path = ["conv_id", "node", "parent", "depth", "size", "before"]
    start = sequences.select(
        "conv_id",
        F.lit(ROOT).alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        *[F.lit(0).cast("long").alias(name) for name in path[3:]],
    )
    paths = saved(
        prefixes.select(*path).union(start).join(sequences, "conv_id").withColumn("rest", F.expr("total - before")),
        "paths",
    )
    continued = paths.where("node <> last").select(F.col("node").alias("last")).distinct()
    leaves = sequences.join(continued, "last", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = saved(
        paths.join(leaves, "conv_id", "left")
        .groupBy("node")
        .agg(
            *[F.min(name).alias(name) for name in ("parent", "depth", "size", "conv_id")],
            F.sum("n").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum(F.col("n") * F.col("rest")).alias("read_bytes"),
        ),
        "nodes",
    )
    # A node belongs to the sequence of its smallest member. What a sequence owns is
    # its end, from some turn on, so below a node lies the shorter of that and the rest.
    owned = nodes.groupBy("conv_id").agg(F.sum("size").alias("owned"))
    own = paths.join(owned, "conv_id", "left").groupBy("node").agg(
        F.sum(F.least("rest", F.coalesce("owned", F.lit(0)))).alias("distinct_bytes")
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (
        nodes.join(own, "node")
        .join(children, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "node",
            "parent",
            "depth",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("read_bytes") - F.col("distinct_bytes")).alias("saved_bytes"),
        )
    )
    return tree, ends.select("conv_id", "node")


def id_list_digests(members: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 (``sha256``, hex) of its ``conv_id`` values, ascending and comma-joined.

    The ids of one node may spread over many tasks, which join them to long
    texts. Only these go to a single task, which reads them in order and holds
    one at a time, as the hash must.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = (column.to_pylist() for column in batch.columns)
            starts = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            firsts = batch.take(pa.array(starts, pa.int64()))
            yield pa.RecordBatch.from_arrays([*firsts.columns, pa.array(texts, pa.string())], ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == at:
                    state.update(b",")
                else:
                    if at is not None:
                        done.append((at, state.hexdigest()))
                    at, state = node, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["node", "sha256"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([state.hexdigest()])], ["node", "sha256"])

    kind = members.schema["conv_id"].dataType.simpleString()
    texts = (
        members.select("node", "conv_id")
        .repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(joined, f"node binary, first {kind}, ids string")
    )
    return (
        texts.repartition("node")
        .sortWithinPartitions("node", "first")
        .select("node", "ids")
        .mapInArrow(hashed, "node binary, sha256 string")
    )


def summarized_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_tree` with ``ends_sha256``, a digest of the conversations that end there.

    Where none ends it is the hash of an empty text.
    """
    tree, ends = prefix_tree(turns, conversations)
    digests = id_list_digests(ends).withColumnRenamed("sha256", "ends_sha256")
    empty = F.lit(hashlib.sha256().hexdigest())
    return tree.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", empty))
