"""Labelled rows to learn from, and folds of documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts with a label of 0 or 1: doc_id, text, label; at most ``limit`` of them, chosen by a hash of the id.

    ``labels`` has doc_id and the column ``label``; null labels and ids without a document are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where("label IN (0, 1) AND doc_id IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    # At most ``limit`` ids and labels are sent to the tasks that read the texts.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
