"""Allow and block rules for web addresses, found by a sorted sweep.

A host is written from its last label to its first (``net.example.blog.``), so
a rule's host and all its subdomains form one interval of the sorted order.
Pages and rules are sorted together; a sweep keeps the rules whose interval it
is in on a stack and picks the longest that fits each page's path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import partitions, range_edges, range_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host and port of a URL with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class ActiveRules:
    """The rules whose host interval contains the current place of the sweep."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[int, str, str]], list[int]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, []))
        _, rules, sizes = self.stack[-1]
        rules[path] = max(rules.get(path, (0, "", "")), (len(rule), rule, verdict))
        sizes[:] = sorted({*sizes, len(path)}, reverse=True)

    def longest(self, key: str, path: str) -> tuple[int, str, str] | None:
        self.move(key)
        fits = [
            rules[path[:size]]
            for _, rules, sizes in self.stack
            for size in [next((n for n in sizes if n <= len(path) and path[:n] in rules), None)]
            if size is not None
        ]
        return max(fits, default=None)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the page's path starts with the rule's; the longest rule
    wins, and pages without one get ``default``. A null URL has an empty host
    and path. Pages of one host may spread over many tasks: each range of the
    sorted order gets the rules that reach into it.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    parts = partitions(pages)
    keyed = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).withColumn(
        # The hash spreads the pages of one host; it sorts after the host itself.
        "key",
        F.concat(reversed_host(F.col("host")), F.lit("\0"), F.hex(F.xxhash64("page_id"))),
    )
    number = range_of(range_edges(keyed, "key", parts))
    keyed = keyed.withColumn("part", number("key"))
    first = reversed_host(F.col("host"))
    reach = rules.withColumns(
        {"first": number(first), "last": number(F.concat(first, F.lit("\U0010ffff")))}
    )
    spread = reach.select(
        F.lit(None).cast(kind).alias("page_id"),
        "host",
        "path",
        first.alias("key"),
        F.explode(F.sequence("first", "last")).alias("part"),
        "verdict",
    )
    rows = (
        keyed.withColumn("verdict", F.lit(None).cast("string"))
        .unionByName(spread)
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("key")
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active = ActiveRules()
        for batch in batches:
            names = ("key", "host", "path", "verdict")
            found, places = [], []
            columns = (batch.column(name).to_pylist() for name in names)
            for place, (key, host, path, verdict) in enumerate(zip(*columns)):
                if verdict is not None:
                    active.add(key, path, host + path, verdict)
                else:
                    places.append(place)
                    found.append(active.longest(key, path) or (0, None, default))
            chosen = batch.select(["page_id", "host", "path"]).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    *chosen.columns,
                    pa.array([rule for _, rule, _ in found], pa.string()),
                    pa.array([verdict for *_, verdict in found], pa.string()),
                ],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return rows.mapInArrow(
        sweep, f"page_id {kind}, host string, path string, rule string, verdict string"
    )
