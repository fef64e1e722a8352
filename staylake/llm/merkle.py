"""A manifest that proves what a dataset holds: hash trees over all documents, with a proof for each.

Every language has a tree over its documents in order of their ids, and one more tree over the
languages' roots gives the root of the dataset. Eight neighbours have one parent, the hash of theirs.

Trees are built by aligned builders. A builder takes a run of 8^k leaves, starting at a multiple of
8^k, so its nodes depend on no other builder. It appends each node to its log as soon as the node's
children are complete, which is postorder. The roots of the builders are the leaves of the next
round, until one root is left. Where a node lies in a log follows from the sizes of the subtrees
before it (``position``), so a proof reads its siblings from the logs by address, without a search
and without links between nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.labels import fold
from staylake.session import stored

FANOUT = 8
# A builder takes 8^4 leaves: its log has 4,681 nodes, 300 kB.
BUILDER_LEVELS = 4
DIGEST = 64  # characters of a hash

_LOG = "tree long, block long, size long, log string, doc_id array<long>, changed array<string>"
_PATH = "tree long, place long, left array<string>, right array<string>"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree: none for a lone leaf."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def completed(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves`` up to ``levels``, in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        runs[0].append(node)
        level = 0
        while level < levels and (len(runs[level]) == FANOUT or i == len(leaves)):
            node, runs[level], level = digest("".join(runs[level])), [], level + 1
            log.append(node)
            runs[level].append(node)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Where the log has node number ``index`` of ``level``: after all nodes that were complete before it."""
    begin = index * FANOUT**level
    end = min(begin + FANOUT**level, leaves)
    place = index + sum(-(-end // FANOUT**t) for t in range(level))
    above = level + 1
    while FANOUT**above <= begin:
        place += begin // FANOUT**above
        above += 1
    return place


class Log:
    """The finished log of one builder."""

    def __init__(self, log: str, leaves: int, levels: int):
        self.levels = []
        for level in range(levels + 1):
            at = (position(level, i, leaves) * DIGEST for i in range(-(-leaves // FANOUT**level)))
            self.levels.append([log[a : a + DIGEST] for a in at])
        self.root = self.levels[-1][0]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """Per level below the root: the hashes before and after the node in its run, as text."""
        out = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % FANOUT
            out.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1 : first + FANOUT])))
            leaf //= FANOUT
        return out


def folded(node: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a node and its siblings."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def _build(nodes: DataFrame, levels: int) -> DataFrame:
    """One log for each run of 8^levels nodes. ``nodes``: tree, size (of the tree), place, node, doc_id, changed."""
    span = FANOUT**levels

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table.column("size")[0].as_py()
        log = completed(table.column("node").to_pylist(), min(levels, height(size)))
        columns = [table.column(c)[:1] for c in ("tree", "block", "size")]
        lists = [pa.array([table.column(c).to_pylist()], pa.list_(t)) for c, t in (("doc_id", pa.int64()), ("changed", pa.string()))]
        return pa.table([*columns, pa.array(["".join(log)]), *lists], names=["tree", "block", "size", "log", "doc_id", "changed"])

    runs = nodes.withColumn("block", F.floor(F.col("place") / span))
    return stored(runs.groupBy("tree", "block").applyInArrow(build, _LOG), "merkle-log")


def _grow(nodes: DataFrame, most: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all rounds, and the root of each tree (tree, root). No tree has more than ``most`` leaves."""
    span, logs = FANOUT**levels, []
    while True:
        logs.append(_build(nodes, levels))
        root = F.right("log", F.lit(DIGEST))  # the last node that was complete
        if most <= span:
            return logs, logs[-1].select("tree", root.alias("root"))
        most = -(-most // span)
        nodes = logs[-1].select(
            "tree", F.ceil(F.col("size") / span).alias("size"), F.col("block").alias("place"), root.alias("node"),
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("changed"),
        )


def _opened(row: dict, levels: int) -> tuple[Log, int]:
    """The log of a row of ``_build``, and how many leaves it has."""
    leaves = len(row["doc_id"])
    return Log(row["log"], leaves, min(levels, height(row["size"]))), leaves


def _descend(logs: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """The path to the top from each leaf of the last of ``logs``, given that from each root of the first."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                log, leaves = _opened(row, levels)
                path = [log.siblings(k) for k in range(leaves)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["tree"]] * leaves, pa.int64()),
                        pa.array([row["block"] * FANOUT**levels + k for k in range(leaves)], pa.int64()),
                        pa.array([[a for a, _ in p] + row["left"] for p in path], pa.list_(pa.string())),
                        pa.array([[b for _, b in p] + row["right"] for p in path], pa.list_(pa.string())),
                    ],
                    names=["tree", "place", "left", "right"],
                )

    for log in logs:
        paths = log.join(paths.withColumnRenamed("place", "block"), ["tree", "block"]).mapInArrow(expand, _PATH)
    return paths


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (name, doc_id, leaf, changed) with tree, size and place: their tree's number and size, their place in it.

    Rows are range-partitioned and sorted; the counts of each tree's rows in each partition, which are few, give
    every partition the number of rows before it.
    """
    order = ["name", "doc_id", "leaf", "changed"]
    part = F.shiftright("at", 33).alias("part")  # the id holds the partition's number above its rows' numbers
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    sorted_rows = stored(sorted_rows, "merkle-leaves")
    counts = sorted_rows.groupBy("name", part).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("name")
    offsets = counts.select(
        F.col("name").alias("of"), F.col("part").alias("in_part"),
        (F.dense_rank().over(Window.orderBy("name")) - 1).cast("long").alias("tree"),
        F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
    )
    offsets = stored(offsets, "merkle-offsets")
    here = F.col("name").eqNullSafe(F.col("of")) & (part == F.col("in_part"))
    return sorted_rows.join(offsets, here).select(
        "tree", "size", (F.col("at") + F.col("shift")).alias("place"), F.col("leaf").alias("node"), "doc_id", "changed"
    )


def proofs(leaves: DataFrame, levels: int = BUILDER_LEVELS) -> DataFrame:
    """Per leaf: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaves`` has name (of the tree), doc_id, leaf (its hash) and changed (the hash to test instead, or null).
    Leaves stand in order of doc_id, nulls first, and rows that share an id in order of their hashes; trees stand in
    order of their names, null first. proof_sha256 is the hash of all siblings up to the root, and folded_root what
    they give with the tested hash. ``verified`` says whether that is the root. Without rows there is no root, and
    the result is empty. A builder takes 8^levels leaves.
    """
    placed = _placed(leaves)
    trees, largest = placed.agg(F.countDistinct("tree"), F.max("size")).first()
    logs, subroots = _grow(placed, largest or 0, levels)
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("place"), F.col("root").alias("node"),
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("changed"),
    )
    top_logs, top = _grow(tops, trees, levels)
    root = (top.first() or (0, ""))[1]

    nothing = F.array().cast("array<string>")
    ends = top.select("tree", F.lit(0).cast("long").alias("place"), nothing.alias("left"), nothing.alias("right"))
    # The place of a leaf of the top tree is the number of a tree below it, whose root is its only node.
    above = _descend(top_logs[::-1], ends, levels).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right")
    above = _descend(logs[:0:-1], above, levels)

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                log, leaves = _opened(row, levels)
                upper = list(zip(row["left"], row["right"]))
                upper_text, unchanged = "".join(a + b for a, b in upper), folded(log.root, upper)
                hashes, ends = [], []
                for k in range(leaves):
                    path = log.siblings(k)
                    hashes.append(digest("".join(a + b for a, b in path) + upper_text))
                    reached = folded(row["changed"][k] or log.levels[0][k], path)
                    ends.append(unchanged if reached == log.root else folded(reached, upper))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_id"], pa.int64()), pa.array(log.levels[0]), pa.array([row["root"]] * leaves, pa.string()),
                        pa.array([root] * leaves, pa.string()), pa.array(hashes), pa.array(ends),
                    ],
                    names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"],
                )

    blocks = logs[0].join(above.withColumnRenamed("place", "block"), ["tree", "block"]).join(subroots, "tree")
    return blocks.mapInArrow(prove, _PROOF).withColumn("verified", F.col("folded_root") == F.col("root"))


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row: each field's size in bytes and its text, or a dash for null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def small_letters(text: Column) -> Column:
    """The text with A to Z as small letters; other letters stay."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def document_proofs(spark, source_dir: str) -> DataFrame:
    """A proof for every document of its dataset, tested with one third of the texts altered.

    One third of the ids, by hash, are tested with their text in small letters, so what doesn't fit must show.
    """
    documents = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(fold(F.col("doc_id"), 3) == 0, leaf_hash(*fields, small_letters(F.col("text"))))
    leaves = documents.select(
        F.col("lang").alias("name"), F.col("doc_id").cast("long"), leaf_hash(*fields, F.col("text")).alias("leaf"), altered.alias("changed")
    )
    return proofs(leaves)
