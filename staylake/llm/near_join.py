"""Similarity join of documents on word shingles: a prefix join over groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. If all
sets are ordered by one global order, two linked sets must share an element within a short prefix
of each. The order used here puts rare shingles first, so a prefix rarely has anything in common
with another document's. The steps:

1. Documents with equal sets become one (``shingle_sets``, ``representatives``).
2. Shingles meet by hash range, where those held by a single document drop out; what is left of a
   document returns to it with the number of documents that hold each shingle. A document made
   too much of its own shingles to link with anything drops out as well (``shared_shingles``).
3. Documents with equal prefixes and sizes form a group, and only groups are looked up by prefix.
4. Each prefix shingle first names one pivot, the group whose shingles most documents hold (among edited
   copies that is the text they were made from), and every other group meets only the
   pivot. The members of a group are verified against its pivots and against the document that stands for the group. That connects large groups of near copies in linear work (``pivot_pairs``).
5. Pairs that share a prefix shingle but are still in different components are then expanded to
   their members and verified (``pairs_across``). Pairs already connected need no check, since
   only the components are asked for.

Every step is exact but for the hashes that stand for shingles: no list of candidates is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.components import connected_components
from staylake.llm.words import SHINGLE_WORDS, mix, shingle_hashes, text_slices
from staylake.session import stored

SIMILARITY_PERCENT = 80
# A shingle is common when at least this share of all documents holds it. There can be no more
# common shingles than the mean size of a document divided by the share, which bounds what is
# sent to every task, and their places in the order come from the same counts.
COMMON_SHARE = 0.005

# Shingles that one task counts together, on average. There are as many hash ranges as that takes, so within a range
# the 48 bits of a hash that are kept tell shingles apart however many there are in all.
RANGE_SHINGLES = 1 << 21
_LOW_BYTES = 6
_LOW_MASK = np.uint64((1 << 48) - 1)
# Bytes of text whose shingles a task holds at a time.
_SLICE_BYTES = 8 << 20

_PACKED = "bucket int, common boolean, docs binary, sizes binary, counts binary, shingles binary, holders binary"
_PACKED_ARROW = pa.schema(
    [("bucket", pa.int32()), ("common", pa.bool_())]
    + [(c, pa.binary()) for c in ("docs", "sizes", "counts", "shingles", "holders")]
)


def _distinct(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one text after another, and their numbers."""
    hashes, bounds = shingle_hashes(texts, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), counts


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def shingle_sets(documents: DataFrame, text: str, doc_id: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, n_shingles and a 128-bit key that equal sets share (key_a, key_b).

    Rows without doc_id carry candidates for common shingles instead: the hash in key_a and the
    number of documents of one batch that hold it in key_b.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys, sizes = [np.zeros(0, np.uint64)], [[], []], []
            for begin, end in text_slices(batch.column(1), _SLICE_BYTES):
                shingles, counts = _distinct(batch.column(1)[begin:end], size)
                for salt, key in enumerate(keys, 1):
                    key.append(_sums(mix(shingles ^ np.uint64(salt)), counts).view(np.int64))
                sets.append(shingles)
                sizes.append(counts)
            keys, counts = [np.concatenate([np.zeros(0, np.int64), *k]) for k in keys], np.concatenate([np.zeros(0, np.int64), *sizes])
            held = np.concatenate(sets)
            held.sort()
            first = np.flatnonzero(np.r_[True, held[1:] != held[:-1]]) if len(held) else np.zeros(0, np.int64)
            times = np.diff(np.r_[first, len(held)])
            often = times >= max(2, COMMON_SHARE / 2 * batch.num_rows)
            nothing = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column(0).cast(pa.int64()), nothing]),
                    pa.array(np.r_[counts, np.zeros(len(nothing), np.int64)]),
                    pa.array(np.r_[keys[0], held[first[often]].view(np.int64)]),
                    pa.array(np.r_[keys[1], times[often]]),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b"],
            )

    return (
        documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .where("doc_id IS NOT NULL")
        .mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long")
    )


def _unpack(table: pa.Table, common: bool) -> tuple[np.ndarray, ...]:
    """Per shingle of the packed rows: document, its size, the shingle and its holders (if given)."""
    rows = table.filter(pa.compute.equal(table.column("common"), common))
    joined = {c: b"".join(rows.column(c).to_pylist()) for c in ("docs", "sizes", "counts", "shingles", "holders")}
    counts = np.frombuffer(joined["counts"], np.int32)
    low = np.frombuffer(joined["shingles"], np.uint8)
    return (
        np.repeat(np.frombuffer(joined["docs"], np.int64), counts),
        np.repeat(np.frombuffer(joined["sizes"], np.int32), counts),
        low,
        np.frombuffer(joined["holders"], np.int32),
    )


def _pack(bucket, common: bool, docs, sizes, shingles: np.ndarray, holders=None) -> list:
    """One packed row per value of ``bucket``, whose equal values must be adjacent, as must each document's."""
    rows = []
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else []
    for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
        d = docs[a:b]
        first = np.flatnonzero(np.r_[True, d[1:] != d[:-1]])
        rows.append(
            (
                int(bucket[a]),
                common,
                d[first].tobytes(),
                sizes[a:b][first].astype(np.int32).tobytes(),
                np.diff(np.r_[first, b - a]).astype(np.int32).tobytes(),
                shingles[a:b].tobytes(),
                b"" if holders is None else holders[a:b].astype(np.int32).tobytes(),
            )
        )
    return rows


def _record_batch(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in _PACKED_ARROW]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PACKED_ARROW)], schema=_PACKED_ARROW)


def _prefix(n: Column | np.ndarray, percent: int):
    """How many first elements of a set of n must hold one that any linked set shares."""
    least = (n * percent + 99) / 100 if isinstance(n, Column) else (n * percent + 99) // 100
    return n - (F.floor(least) if isinstance(n, Column) else least) + 1


def shared_shingles(
    documents: DataFrame, common: np.ndarray, common_docs: np.ndarray, buckets: int,
    percent: int = SIMILARITY_PERCENT, size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Per document that may link: doc_id, n (size of its set), held, shingles.

    ``shingles`` are those that at least one other document holds, the rarest first, and ``held`` is the
    number of documents that hold each, summed up. A document
    with too few of them to link with any other is left out. ``documents`` has doc_id and text,
    ``common`` the sorted hashes of common shingles and ``common_docs`` how many documents hold each.
    """
    ranges = np.uint64(buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, j - i) for b in batches for i, j in text_slices(b.column(1), _SLICE_BYTES)):
            shingles, counts = _distinct(batch.column(1), size)
            docs, sizes = (np.repeat(x, counts) for x in (batch.column(0).to_numpy(), counts))
            bucket = ((shingles >> np.uint64(32)) % ranges).astype(np.int32)
            is_common = np.isin(shingles, common)
            rows = []
            for flag in (False, True):
                at = np.flatnonzero(is_common == flag)
                # A common shingle needs no counting: it goes straight to where its document is put together.
                to = bucket[at] if not flag else (docs[at] % buckets).astype(np.int32)
                at = at[np.argsort(to.astype(np.uint16) if buckets < 1 << 16 else to, kind="stable")]
                if flag:
                    to = (docs[at] % buckets).astype(np.int32)
                    ids = (bucket[at].astype(np.int64) << 48) | (shingles[at] & _LOW_MASK).astype(np.int64)
                    rows += _pack(to, True, docs[at], sizes[at], ids, common_docs[np.searchsorted(common, shingles[at])])
                else:
                    low = shingles[at].view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES]
                    rows += _pack(bucket[at], False, docs[at], sizes[at], np.ascontiguousarray(low))
            yield _record_batch(rows)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        """Holders of each shingle of one hash range; shingles of one document only drop out."""
        docs, sizes, low, _ = _unpack(table, False)
        wide = np.zeros((len(docs), 8), np.uint8)
        wide[:, :_LOW_BYTES] = low.reshape(-1, _LOW_BYTES)
        shingles = wide.view(np.int64).ravel()
        order = np.argsort(shingles, kind="stable")
        docs, sizes, shingles = docs[order], sizes[order], shingles[order]
        first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]]) if len(docs) else np.zeros(0, np.int64)
        times = np.diff(np.r_[first, len(docs)])
        holders = np.repeat(times, times)
        keep = holders > 1
        docs, sizes, shingles, holders = docs[keep], sizes[keep], shingles[keep], holders[keep]
        shingles |= np.int64(key[0].as_py()) << np.int64(48)
        to = (docs % buckets).astype(np.int32)
        order = np.lexsort((docs, to))
        rows = _pack(to[order], False, docs[order], sizes[order], shingles[order], holders[order])
        own = table.filter(table.column("common")).cast(_PACKED_ARROW)
        return pa.concat_tables([pa.Table.from_batches([_record_batch(rows)]), own])

    def gather(table: pa.Table) -> pa.Table:
        """The shared shingles of each document, rarest first."""
        parts = [_unpack(table, flag) for flag in (False, True)]
        docs, sizes, shingles, holders = (np.concatenate(x) for x in zip(*parts))
        shingles = shingles.view(np.int64)
        order = np.lexsort((shingles, holders, docs))
        docs, sizes, shingles, holders = docs[order], sizes[order], shingles[order], holders[order]
        # A row that repeats a document brings each of its shingles twice.
        new = np.r_[True, (docs[1:] != docs[:-1]) | (shingles[1:] != shingles[:-1])] if len(docs) else np.zeros(0, bool)
        docs, sizes, shingles, holders = docs[new], sizes[new], shingles[new], holders[new]
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, np.int64)
        bounds = np.r_[first, len(docs)]
        n = sizes[first].astype(np.int64)
        lists = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(shingles)).cast(pa.list_(pa.int64()))
        may_link = pa.array(n - np.diff(bounds) < _prefix(n, percent))
        held = np.diff(np.concatenate(([0], np.cumsum(holders, dtype=np.int64)))[bounds])
        return pa.table({"doc_id": docs[first], "n": n, "held": held, "shingles": lists}).filter(may_link)

    return (
        documents.select("doc_id", "text")
        .mapInArrow(deal, _PACKED)
        .groupBy("bucket")
        .applyInArrow(count, _PACKED)
        .groupBy("bucket")
        .applyInArrow(gather, "doc_id long, n long, held long, shingles array<long>")
    )


def _can_reach(percent: int) -> Column:
    """Whether sets a and b, equal up to positions a_at and b_at at most, can still overlap enough."""
    need = F.col("a_n") + F.col("b_n")
    left = F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    return (left * (100 + percent) >= need * percent) & (
        F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
    )


def _side(df: DataFrame, side: str, *keep: str) -> DataFrame:
    return df.select(*keep, *(F.col(c).alias(f"{side}_{c}" if c != "doc" else side) for c in df.columns if c not in keep))


def pivot_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) to verify so that each group is compared with one pivot per prefix shingle."""
    entries = groups.select(F.col("group").alias("doc"), "n", F.posexplode("prefix").alias("i", "shingle"), "own", "held")
    entries = entries.select("doc", "n", (F.col("own") + F.col("i")).alias("at"), "shingle", (-F.col("held")).alias("rank"))
    pivots = entries.groupBy("shingle").agg(F.min(F.struct("rank", "doc", "n", "at")).alias("p"), F.count("*").alias("groups"))
    pivots = pivots.where("groups > 1").select("shingle", F.col("p.doc").alias("b"), F.col("p.n").alias("b_n"), F.col("p.at").alias("b_at"))
    return _side(entries, "a", "shingle").join(pivots, "shingle").where("a <> b").where(_can_reach(percent)).select("a", "b").distinct()


def pairs_across(candidates: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a prefix shingle but are in different components so far.

    Components meet first, one row per shingle and component, so that the documents of one large
    component are never paired with each other.
    """
    entries = candidates.select(
        F.col("doc_id").alias("doc"), "n", F.posexplode("prefix").alias("i", "shingle"), "own"
    ).select("doc", "n", (F.col("own") + F.col("i")).alias("at"), "shingle")
    entries = (
        entries.join(component.withColumnRenamed("node", "doc"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
    )
    split = entries.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    entries = stored(entries.join(split.select("shingle"), "shingle"), "across")
    # What the documents of a component can reach at best rules out most pairs before any document is paired.
    met = entries.groupBy("shingle", "component").agg(
        F.max(F.col("n") - F.col("at")).alias("left"), F.min("n").alias("low"), F.max("n").alias("high")
    )
    sides = [met.select("shingle", *(F.col(c).alias(f"{s}_{c}") for c in ("component", "left", "low", "high"))) for s in "ab"]
    near = (
        (F.least("a_left", "b_left") * (100 + percent) >= (F.col("a_low") + F.col("b_low")) * percent)
        & (F.col("a_high") * 100 >= F.col("b_low") * percent)
        & (F.col("b_high") * 100 >= F.col("a_low") * percent)
    )
    pairs = sides[0].join(sides[1], "shingle").where("a_component < b_component").where(near)
    a_near = (F.least(F.col("a_n") - F.col("a_at"), "b_left") * (100 + percent) >= (F.col("a_n") + F.col("b_low")) * percent) & (
        F.col("b_high") * 100 >= F.col("a_n") * percent
    )
    return (
        pairs.join(_side(entries, "a", "shingle"), ["shingle", "a_component"])
        .where(a_near)
        .join(_side(entries, "b", "shingle"), ["shingle", "b_component"])
        .where(_can_reach(percent))
        .select("a", "b")
        .distinct()
    )


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough. Shingles that only one document holds can't be in both."""
    sides = [sets.select(F.col("doc_id").alias(s), F.col("n").alias(f"{s}_n"), F.col("shingles").alias(f"{s}_set")) for s in "ab"]
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .where(both * 100 >= (F.col("a_n") + F.col("b_n") - both) * percent)
        .select("a", "b")
    )


def near_duplicates(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    percent: int = SIMILARITY_PERCENT,
    size: int = SHINGLE_WORDS,
) -> DataFrame:
    """The similarity component of every document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that can be reached by links, the document's own
    included. A document without words (null or empty text) has no shingles and links with
    nothing. Rows without doc_id are left out; rows that repeat a doc_id and its text are returned as
    often as they come. Other columns of ``documents`` are ignored.
    """
    sets = stored(shingle_sets(documents, text, doc_id, size), "shingle-sets")
    sizes = sets.where("doc_id IS NOT NULL")
    least = COMMON_SHARE * sizes.count()
    often = sets.where("doc_id IS NULL").groupBy("key_a").agg(F.sum("key_b").alias("docs")).where(F.col("docs") >= max(2, least))
    found = np.array([(r.key_a, r.docs) for r in often.collect()], np.int64).reshape(-1, 2)
    common = np.ascontiguousarray(found[:, 0]).view(np.uint64)
    order = np.argsort(common)
    common, common_docs = common[order], np.minimum(found[order, 1], np.iinfo(np.int32).max)

    same = ["n_shingles", "key_a", "key_b"]
    classes = stored(sizes.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "equal-sets")
    buckets = (classes.agg(F.sum("n_shingles")).first()[0] or 0) // RANGE_SHINGLES + 1
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    texts = texts.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    shared = stored(shared_shingles(texts, common, common_docs, buckets, percent, size), "shared-shingles")
    own = F.col("n") - F.size("shingles")
    candidates = shared.select(
        "doc_id", "n", "held", own.alias("own"), F.slice("shingles", F.lit(1), (_prefix(F.col("n"), percent) - own).cast("int")).alias("prefix")
    )
    typical = F.min(F.struct((-F.col("held")).alias("rank"), "doc_id")).alias("typical")
    groups = candidates.groupBy("n", "own", "prefix").agg(typical)
    groups = groups.select("n", "own", "prefix", F.col("typical.doc_id").alias("group"), (-F.col("typical.rank")).alias("held"))
    groups = stored(groups, "prefix-groups")
    members = candidates.join(groups.drop("held"), ["n", "own", "prefix"]).select("doc_id", "group")
    to_pivots = pivot_pairs(groups, percent).withColumnRenamed("a", "group").join(members, "group").select(F.col("doc_id").alias("a"), "b")
    to_groups = members.where("doc_id <> group").toDF("a", "b")
    links = stored(verified(to_pivots.union(to_groups), shared, percent), "links")
    found = connected_components(links)
    across = verified(pairs_across(candidates, found, percent), shared, percent)
    components = connected_components(links.union(across)).select(F.col("node").alias("first"), F.col("component").alias("reached"))

    resolved = classes.join(components, "first", "left").select(*same, F.coalesce("reached", "first").alias("component_id"))
    found = sizes.where("n_shingles > 0").join(resolved, same).select("doc_id", "n_shingles", "component_id")
    # Texts without words have equal keys but no class: they would all meet in one task of the join.
    return found.union(sizes.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def document_components(spark, source_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet"))
