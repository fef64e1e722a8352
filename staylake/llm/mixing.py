"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document gets a fixed random number from its id. A source's share is taken by a threshold on
that number: documents below it are in the mix. The threshold comes from histograms: sizes are
summed by source and by the leading bits of the number, the sums run up to the source's target,
and only the bucket that the target falls into is divided again by the next bits. A larger target
keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import stored

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# The mix holds this many times the words of all sources, and no document more often than MAX_REPEATS.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

BITS_PER_LEVEL = 12
LEVELS = 4


def number_of_words(text: Column) -> Column:
    """Words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _random(doc_id: Column) -> Column:
    """A fixed random number of BITS_PER_LEVEL * LEVELS bits for each id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - BITS_PER_LEVEL * LEVELS)


def _source_key(source: Column) -> Column:
    """A key that sorts sources by code point, with null as the last one."""
    return F.struct(source.isNull().alias("none"), F.coalesce(source.cast("string"), F.lit("")).alias("name"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (columns source_key, size): source_size and target.

    The sources in order take the weights in turn. No target exceeds max_repeats times its
    source's size; what a source can't take is shared among the others by weight. That comes to
    one rate for all: a target is weight * rate or the source's limit, whichever is less.
    """
    in_order = Window.orderBy("source_key")
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    everything = Window.partitionBy()
    full = F.sum("most").over(by_room) - F.col("most")  # sources that reach their limit before this one
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    rate = (F.sum("source_size").over(everything) * F.lit(float(total_share)) - full) / open_weight
    return (
        sources.withColumn("rate", rate)
        .withColumn("rate", F.max("rate").over(everything))
        .select("source_key", "source_size", F.least(F.col("weight") * F.col("rate"), F.col("most")).alias("target"))
    )


def mix_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: source_size, target, repeats and below.

    Each document is taken ``repeats`` times, and once more if its random number is less than
    ``below``. ``sizes`` has source_key, size and number.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("repeats", repeats.cast("int")).select(
        "*", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("open"), F.lit(0).cast("long").alias("bucket")
    )
    for level in range(1, LEVELS + 1):
        state = stored(state, "mix-thresholds")
        shift = BITS_PER_LEVEL * (LEVELS - level)
        within = sizes.join(state.select("source_key", "bucket"), "source_key").where(
            F.shiftright("number", shift + BITS_PER_LEVEL) == F.col("bucket")
        )
        sums = within.groupBy("source_key", F.shiftright("number", shift).alias("part")).agg(F.sum("size").alias("words"))
        up_to = F.sum("words").over(Window.partitionBy("source_key").orderBy("part"))
        # The first part that reaches the open amount is divided further; the parts before it are taken whole.
        reached = (
            sums.withColumn("up_to", up_to)
            .join(state.select("source_key", "open"), "source_key")
            .where("up_to >= open")
            .groupBy("source_key")
            .agg(F.min(F.struct("part", (F.col("up_to") - F.col("words")).alias("before"), "words")).alias("cut"))
        )
        state = state.join(reached, "source_key", "left").select(
            "source_key", "source_size", "target", "repeats",
            (F.col("open") - F.coalesce("cut.before", F.lit(0))).alias("open"),
            F.coalesce("cut.part", F.shiftleft("bucket", BITS_PER_LEVEL)).alias("bucket"),
            F.coalesce("cut.words", F.lit(0)).alias("words"),
        )
    # What is left is one document (or several of one id): it goes in if that comes nearer to the target.
    return stored(
        state.select(
            "source_key", "source_size", "target", "repeats",
            (F.col("bucket") + F.when(F.col("open") * 2 > F.col("words"), 1).otherwise(0)).alias("below"),
        ),
        "mix-thresholds",
    )


def mixed(
    documents: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
    weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS,
) -> DataFrame:
    """``documents`` with the columns size, source_size, target and copies, the times the mix takes the document.

    Columns of those names are replaced. Documents of size 0 and of null sources take part like any
    other; rows that repeat a doc_id share its random number and so are taken alike. The result
    depends only on the ids, sources and sizes, so reruns agree.
    """
    added = {"size", "source_size", "target", "copies"}
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    keyed = documents.select(
        F.struct(*kept).alias("row"), size.alias("size"),
        _source_key(F.col(source)).alias("source_key"), _random(F.col(doc_id)).alias("number"),
    )
    sizes = stored(keyed.select("source_key", "number", "size"), "mix-sizes")
    thresholds = mix_thresholds(sizes, source_targets(sizes, weights, total_share, max_repeats))
    copies = F.col("repeats") + F.when(F.col("number") < F.col("below"), 1).otherwise(0)
    # The thresholds are a stored table of one row a source: Spark reads its size and broadcasts it if small.
    return keyed.join(thresholds, "source_key").select("row.*", "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark, source_dir: str) -> DataFrame:
    """How many words of each document the standard mix takes, repeats counted."""
    documents = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet").select("doc_id", "source", "text")
    sized = documents.select("doc_id", "source", number_of_words(F.col("text")).alias("words"))
    return mixed(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
