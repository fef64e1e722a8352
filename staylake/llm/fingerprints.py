"""Document fingerprints that add up: a homomorphic hash of a text's multiset of paragraphs.

A fingerprint is a vector of numbers modulo 2 to the 32, and each paragraph adds its own numbers to it.
So the order of paragraphs doesn't matter, a paragraph can be added to or taken from a
fingerprint without the rest of the text, and the fingerprints of two parts add up to that of
the whole. The vector has three parts:

* LANES numbers tell texts apart: a paragraph adds 32 bits to each, from a hash that begins with the lane's
  number, so no lane follows from another. Two different multisets agree only if all of them do.
* LIKENESS_LANES numbers measure how much differs: to each, every sentence of a paragraph adds a random number of
  a distribution with such heavy tails (Cauchy's) that a sum of n of them is typically n times as large as one. So
  the median difference of two texts grows with the number of sentences that only one of them has, however
  long the texts are and however often a sentence is repeated.
* The last number counts the sentences.

All of it is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 16
LIKENESS_LANES = 64
_MODULUS = 1 << 32
# The random numbers for likeness are kept in steps of 1 / _UNIT. Summed up, n of them have a median size of n * _TYPICAL.
_UNIT = 64
_DROPPED_BITS = 25  # 2 to the 31 divided by _UNIT
_TYPICAL = 1.5708 * _UNIT
# Boundaries that cut the range of ids into parts of near-equal numbers of documents.
MAX_BOUNDS = 256
# A sentence ends with one of these signs and a space, or with its line.
_SENTENCE_ENDS = ".!?…"
# These end a sentence without a space.
_FULL_WIDTH_ENDS = "。！？"


def _lanes(parts: Column, n: int, lane) -> Column:
    """``lane(parts, i)`` for i from 0 up to n, modulo 2 to the 32."""
    # The array of one element binds the parts to a variable, so they are computed once, not for every lane.
    numbers = F.sequence(F.lit(0), F.lit(n - 1))
    return F.transform(
        F.array(parts), lambda bound: F.transform(numbers, lambda i: lane(bound, i).bitwiseAND(F.lit(_MODULUS - 1)))
    )[0]


def _lines(text: Column) -> Column:
    """The lines of a text, blank ones left out."""
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")


def _sentences(text: Column) -> Column:
    """The sentences of a text; none goes on across a line's end."""
    for end in _SENTENCE_ENDS:
        text = F.replace(text, F.lit(f"{end} "), F.lit(f"{end}\n"))
    for end in _FULL_WIDTH_ENDS:
        text = F.replace(text, F.lit(end), F.lit(f"{end}\n"))
    return _lines(text)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; all zero for null and empty texts.

    Paragraphs are the lines of the text, blank ones left out.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = _lines(text)
    nothing = F.lit(0).cast("long")

    def exact(paragraphs: Column, i: Column) -> Column:
        return F.aggregate(paragraphs, nothing, lambda total, p: total + F.xxhash64(i, p).bitwiseAND(F.lit(_MODULUS - 1)))

    def heavy_tailed(hashes: Column, i: Column) -> Column:
        # For x between -1 and 1, 1 / x - x is close to Cauchy's distribution. Here x is a whole number, 2 to the 31 times as large.
        return F.aggregate(
            F.transform(hashes, lambda h: F.hash(i, h).bitwiseOR(F.lit(1))),
            nothing,
            lambda total, x: total + F.call_function("div", F.lit(_UNIT << 31), x) - F.shiftright(x, _DROPPED_BITS),
        )

    sentences = F.transform(_sentences(text), lambda s: F.xxhash64(s))
    return F.concat(
        _lanes(paragraphs, LANES, exact), _lanes(sentences, LIKENESS_LANES, heavy_tailed), F.array(F.size(sentences).cast("long"))
    )


def added(a: Column, b: Column) -> Column:
    """The fingerprint of two parts together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_MODULUS - 1)))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the part ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_MODULUS - 1)))


def likeness(a: Column, b: Column) -> Column:
    """The share of sentences in both texts among those in either, repeats counted: 1 for equal texts, 0 for unlike ones.

    This is an estimate. Its standard error is 0.1 for texts that have nothing in common, and less the more they share.
    """
    half = F.lit(_MODULUS // 2)
    apart = F.zip_with(
        F.slice(a, LANES + 1, LIKENESS_LANES),
        F.slice(b, LANES + 1, LIKENESS_LANES),
        lambda x, y: F.abs((x - y + half).bitwiseAND(F.lit(_MODULUS - 1)) - half),
    )

    def share(sizes: Column, in_a: Column, in_b: Column) -> Column:
        differing = (sizes[LIKENESS_LANES // 2 - 1] + sizes[LIKENESS_LANES // 2]) / F.lit(2 * _TYPICAL)
        both = F.greatest(F.lit(0.0), F.least(F.round((in_a + in_b - differing) / 2), in_a, in_b))
        return F.when(in_a + in_b == 0, F.lit(1.0)).otherwise(both / (in_a + in_b - both))

    in_a, in_b = (F.element_at(v, -1).cast("double") for v in (a, b))
    known = F.array(F.struct(F.sort_array(apart).alias("sizes"), in_a.alias("in_a"), in_b.alias("in_b")))
    return F.transform(known, lambda k: share(k["sizes"], k["in_a"], k["in_b"]))[0]


def as_text(vector: Column) -> Column:
    """The fingerprint as a string of hexadecimal digits, eight a lane."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def _id_range(ids: DataFrame, doc_id: str, parts: int) -> Column:
    """The number of the range that an id falls into, of about ``parts`` ranges with as many documents each."""
    shares = [i / min(parts, MAX_BOUNDS) for i in range(1, min(parts, MAX_BOUNDS))]
    bounds = sorted(set(ids.agg(F.percentile_approx(doc_id, shares or [0.5])).first()[0] or []))
    value = F.col(doc_id)
    known = F.lit(bounds).cast("array<bigint>")
    i = F.size(F.filter(known, lambda b: b < value))
    finer = -(-parts // MAX_BOUNDS)
    if finer == 1 or len(bounds) < 2:
        return i.cast("long")
    low, high = F.get(known, i - 1), F.get(known, i)
    within = F.floor((value - low) / (high - low + 1) * finer)
    return i * F.lit(finer).cast("long") + F.coalesce(within, F.lit(0))


def with_next(rows: DataFrame, doc_id: str, *columns: str, **derived: Column) -> DataFrame:
    """``rows`` with each of ``columns`` also taken from the next row (next_<column>), by descending id.

    ``derived`` columns are added to the rows and taken from the next one too, so each is computed only once.

    After the last row comes the first again. Rows are sorted within ranges of ids, never all
    together; each range also gets a copy of the row that follows its last one.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_range", _id_range(rows, doc_id, parts))
    tops = dealt.groupBy("_range").agg(F.max(doc_id).alias("_top"))
    everything = Window.partitionBy()
    follows = tops.select(
        F.coalesce(F.lag("_top").over(Window.orderBy("_range")), F.max("_top").over(everything)).alias("_top"),
        F.col("_range").alias("_to"),
    )
    copies = (
        dealt.join(F.broadcast(follows), F.col(doc_id) == F.col("_top"))  # one row for each range
        .withColumn("_range", F.col("_to"))
        .drop("_top", "_to")
        .withColumn("_copy", F.lit(True))
    )
    order = Window.partitionBy("_range").orderBy("_copy", F.desc(doc_id), *columns)
    both = dealt.withColumn("_copy", F.lit(False)).unionByName(copies).repartition("_range").withColumns(derived)
    return (
        both.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in (*columns, *derived)))
        .where("NOT _copy")
        .drop("_range", "_copy")
    )


def document_fingerprints(spark, source_dir: str) -> DataFrame:
    """Every document's fingerprint, that of an edited text, and how like they are.

    The edit puts the beginning of the next document, by descending doc_id, in place of the text's second half.
    """
    documents = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(documents, "doc_id", "text", own=fingerprint(F.col("text"))).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own"
    )
    return rows.withColumn("changed", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
