"""Contiguous shards of near-equal byte size, cut by global prefix sums.

The rows' order values and sizes, without the rows, are range-partitioned and sorted, and each partition
runs up its own sizes. The totals of the partitions, one row each, then give every partition the sum of
all before it. With that it is known how many bytes precede each row overall, and the shards are cut at
equal distances. The rows themselves travel once, to the places found for their value and size. No step
sees all rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.session import stored

SHARDS = 16


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and one for the separator after it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number and what precedes each row in it: rows and bytes. The size comes first."""
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column(0).to_numpy(zero_copy_only=False)
        ends = total + np.cumsum(sizes)
        columns = [np.full(len(sizes), part, np.int32), rows + np.arange(len(sizes)), ends - sizes]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, columns)], names=[*batch.schema.names, "_part", "_row", "_before"]
        )
        if len(sizes):
            rows, total = rows + len(sizes), int(ends[-1])


def balanced_shards(rows: DataFrame, size: Column, order_by: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with the columns size, shard (0 to shards - 1) and slot, its place in the shard from 0.

    Shards follow the order of ``order_by``, nulls first, and then of size; rows equal in both lie in any
    order. A row goes to the shard that holds its middle byte, so a shard's size differs from the equal
    share by at most one row at each end, and a row larger than a share can leave a neighbour empty.
    Columns named size, shard or slot are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("size", "shard", "slot")]
    key = F.struct(F.col(order_by).alias("value"), size.cast("long").alias("size")).alias("_key")
    ranged = rows.select(key).repartitionByRange("_key").sortWithinPartitions("_key").select("_key.size", "_key")
    schema = T.StructType([*ranged.schema, *map(T.StructField, ("_part", "_row", "_before"), (T.IntegerType(), T.LongType(), T.LongType()))])
    ordered = stored(ranged.mapInArrow(_running, schema), "shard-order")

    totals = ordered.groupBy("_part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before, overall = Window.orderBy("_part"), Window.partitionBy()
    offsets = totals.select(
        "_part",
        (F.sum("rows").over(before) - F.col("rows")).alias("rows_before"),
        (F.sum("bytes").over(before) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(overall).alias("all_bytes"),
    )
    places = ordered.join(F.broadcast(offsets), "_part").select(  # one row for each partition
        "_key", "size", "all_bytes", (F.col("rows_before") + F.col("_row")).alias("_row"), (F.col("bytes_before") + F.col("_before")).alias("_before")
    )
    shard = F.least(F.floor((F.col("_before") + F.col("size") / 2) / F.col("all_bytes") * shards), F.lit(shards - 1)).cast("int")
    starts = places.groupBy(shard.alias("shard")).agg(F.min("_row").alias("_start"))

    # Rows of one value and size take the places from the first one on.
    first = places.groupBy("_key").agg(*(F.min(c).alias(c) for c in ("_row", "_before", "all_bytes")))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key")) - 1
    placed = rows.select(key, F.struct(*kept).alias("row")).withColumn("_nth", nth).join(first, "_key").select(
        "row", "_key.size", "all_bytes", (F.col("_row") + F.col("_nth")).alias("_row"), (F.col("_before") + F.col("_nth") * F.col("_key.size")).alias("_before")
    )
    return placed.withColumn("shard", shard).join(F.broadcast(starts), "shard").select(  # one row for each shard
        "row.*", "size", "shard", (F.col("_row") - F.col("_start")).alias("slot")
    )


def document_shards(spark, source_dir: str) -> DataFrame:
    """The shard and slot of every document, with the checksum of its text."""
    text = F.col("text")
    documents = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet").select(
        "doc_id", byte_size(text).alias("bytes"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")
    )
    return balanced_shards(documents, F.col("bytes"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
