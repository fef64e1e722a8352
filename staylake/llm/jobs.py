"""Jobs over a folder of tables whose operators write files in between."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.token_files import read_token_files, write_token_files
from staylake.session import scratch_path


def document_tokens(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum.

    ``tokenizer`` is a tokenizer file; by default the 50k byte-level one in the folder TOKENIZER_DIR.
    """
    path = scratch_path(spark, "token-files")
    documents = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    write_token_files(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
