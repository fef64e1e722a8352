"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run`` stores each result and
hands the stored table to the next stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.decontamination import without_benchmark
from staylake.llm.labels import fold
from staylake.llm.language import UNDETERMINED, language_samples, with_language
from staylake.llm.mixing import mixed, number_of_words
from staylake.llm.near_join import near_duplicates
from staylake.llm.sharding import balanced_shards, byte_size
from staylake.session import stored


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` beside the whole row, which comes back untouched from operators that add columns of their own."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go.

    Without any document to learn a language from, all texts with a letter stay. Repeated rows are judged alike.
    """
    samples = language_samples(docs.where(fold(F.col("doc_id"), 3) != 1))
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = with_language(_packed(docs, "text"), samples, ["document"]).where(F.col("lang_pred") != UNDETERMINED)
    return told.select("document.*")


def first_of_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id, or any one if none has an id.

    Different texts all stay, also if they share a doc_id or have none.
    """
    total, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if ids == total:
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:  # only a stored number tells rows apart
        rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none; repeated rows are judged alike."""
    return without_benchmark(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The standard mix of sources, each document repeated as often as it is taken.

    Documents without a source count as a source of their own. Rows that share an id are taken alike.
    """
    chosen = mixed(_packed(docs, "doc_id", "source", "text"), number_of_words(F.col("text")))
    return chosen.select("document", F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("taken")).select("taken.*")


def shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All rows with their size in bytes, their shard and their slot in it; null texts have one byte.

    Columns of ``docs`` named shard or slot are replaced. One named size stays, and the bytes are left out.
    """
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    cut = balanced_shards(_packed(docs, "doc_id", "text"), byte_size(F.col("text")), "doc_id")
    return cut.select(*kept, *(["size"] if "size" not in docs.columns else []), "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near_duplicates", first_of_duplicates),
    ("decontamination", free_of_benchmarks),
    ("source_mix", source_mix),
    ("sharding", shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, source_dir)


def language_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each stage leaves of each source and language: documents, words, and their shares of what the stage leaves in all.

    Step 0 are the documents as they came. Null sources and languages are groups of their own; documents that the mix repeats count as often.
    """
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    # Texts pass the stages unchanged, so their words are counted once and the number goes along.
    docs = docs.withColumn("_words", number_of_words(F.col("text")))
    parts = []
    for step, (name, stage) in enumerate([("documents", None), *STAGES]):
        if stage is not None:
            docs = stored(stage(spark, docs, source_dir), f"report-{name}")
        sums = docs.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum("_words").alias("words"))
        parts.append(sums.select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "*"))
    of_step = Window.partitionBy("step")
    shares = [F.try_divide(F.col(c), F.sum(c).over(of_step)).alias(f"share_of_{c}") for c in ("documents", "words")]
    return reduce(DataFrame.union, parts).select("*", *shares)
