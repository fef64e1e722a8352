"""Parsing landed CSV files into typed bronze rows, entirely with Spark built-ins.

Landed files arrive as rows of ``(file_name, arrived_at, line_no, line)``; a file is the set of
rows with one ``file_name`` and its entity is the folder before the first ``/``. The same parser
serves batch loads, validation reports and the streaming ingest. Real files are brought into that
shape by :func:`file_records`.

Parsing rules:

* One trailing CR is dropped from each line; empty lines are skipped.
* Line 1 is the header; columns are matched by name, in any order.
* Fields are split on commas; a double-quoted field may hold commas, and ``""`` inside it stands
  for one quote. Spaces are kept.
* The NULL tokens below become NULL. A short record is padded with NULLs.
* Integers accept integral decimals (``3.0``); money becomes ``decimal(18,2)``; dates are ISO.
* A record with extra fields, a header with an unknown name, or a value that cannot be cast fails
  its whole file: none of the file's rows is produced, and the failure is reported per file.

Plan shape: one scan, a projection that splits fields with ``regexp_extract_all`` (JVM-side, in
codegen), a join of records to their file's header (one row per file, so AQE broadcasts it from
its measured size; a file holding a large share of the rows is never a hot join key on the
build side), and a grouped per-file status with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.schemas import BRONZE
from staylake.session import stored

# Field texts read as NULL (the common spreadsheet and dataframe spellings of a missing value).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# One CSV field after its leading comma: a quoted field or an unquoted run. Lines are matched with
# a comma prepended, so every match consumes a delimiter; a pattern that can match empty text at
# the start of the line would make the regex engine skip the character after it.
# The repeats are possessive: they never give text back, so a field of any length needs no stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# Every field that is complete, for Python; the match stops before a quoted field without its closing quote.
_COMPLETE = r'(?:,(?:"[^"]*(?:""[^"]*)*"(?!")[^,]*|(?!")[^,]*))*'


def entity_of(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", 1)


def landed_lines(landing: DataFrame, entity: str | None = None) -> DataFrame:
    """``file_name, entity, line_no, text`` with one trailing CR dropped; optionally one entity."""
    df = landing if entity is None else landing.where(F.col("file_name").startswith(f"{entity}/"))
    return df.select(
        "file_name",
        entity_of(F.col("file_name")).alias("entity"),
        "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("text"),
    )


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def fields_of(text: Column) -> Column:
    """CSV fields of one line as an array of strings, quotes removed and ``""`` unescaped."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), _unquote)


def _null_token(v: Column) -> Column:
    return F.when(v.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(v)


# Every bronze column name with its type; a name has the same type in every table using it.
COLUMN_TYPES: dict[str, T.DataType] = {f.name: f.dataType for schema in BRONZE.values() for f in schema.fields}


def _typed_columns(records: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Typed values ``<name>`` and problem flags ``_bad_<name>`` for the given column names.

    ``records`` carries ``fields`` (the record's texts) and ``header`` (the file's names). Each
    step is its own projection, so the field lookup, the NULL-token test and the intermediate
    decimal of an integer are each computed once per value, not once per reference.
    """
    texts = records.select(
        *keep,
        *[
            _null_token(
                F.when(
                    F.array_position("header", n) > 0,
                    F.try_element_at("fields", F.array_position("header", n).cast("int")),
                )
            ).alias(f"_t_{n}")
            for n in names
        ],
    )
    staged = texts.select(
        *keep,
        *[F.col(f"_t_{n}") for n in names],
        *[
            F.col(f"_t_{n}").try_cast("decimal(38,10)").alias(f"_d_{n}")
            for n in names
            if isinstance(COLUMN_TYPES[n], T.IntegerType)
        ],
    )
    values = []
    for n in names:
        t, dtype = F.col(f"_t_{n}"), COLUMN_TYPES[n]
        if isinstance(dtype, T.StringType):
            value = t
        elif isinstance(dtype, T.IntegerType):
            d = F.col(f"_d_{n}")
            value = F.when(d == F.floor(d), d.try_cast("int"))
        elif isinstance(dtype, T.DateType):
            # A cast alone would also take a year, a short month or a date with a time.
            value = F.when(t.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), t.try_cast(dtype))
        else:
            value = t.try_cast(dtype)
        values.append(value.alias(n))
    typed = staged.select(*keep, *[F.col(f"_t_{n}") for n in names], *values)
    return typed.select(
        *keep,
        *names,
        *[(F.col(f"_t_{n}").isNotNull() & F.col(n).isNull()).alias(f"_bad_{n}") for n in names],
    )


def _bad_total(names: list[str]) -> Column:
    total = F.lit(0)
    for n in names:
        total = total + F.when(F.col(f"_bad_{n}"), 1).otherwise(0)
    return total


def _records_with_header(lines: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    """Data records with their ``fields`` and their file's ``header`` and column checks."""
    known = F.array(*[F.lit(c) for c in columns])
    records = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    headers = lines.where(F.col("line_no") == 1).select("file_name", fields_of(F.col("text")).alias("header"))
    with_header = records.select("file_name", *extra, fields_of(F.col("text")).alias("fields")).join(headers, "file_name")
    return with_header.select(
        "*",
        F.size(F.filter("header", lambda h: ~F.array_contains(known, h))).alias("unknown_columns"),
        F.size(F.filter(known, lambda c: ~F.array_contains(F.col("header"), c))).alias("missing_columns"),
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_header"),
    )


def parsed_records(landing: DataFrame, entity: str) -> DataFrame:
    """Every data record of the entity's files, typed, with per-record problem flags.

    Columns: file_name, line_no, the bronze columns, ``n_fields``, ``n_header``, ``bad_values``
    (count of uncastable non-NULL fields) and the file's ``unknown_columns``/``missing_columns``.
    """
    cols = BRONZE[entity].fieldNames()
    joined = _records_with_header(landed_lines(landing, entity), cols, ["line_no"])
    keep = ["file_name", "line_no", "n_fields", "n_header", "unknown_columns", "missing_columns"]
    typed = _typed_columns(joined, cols, keep)
    return typed.select(
        "file_name",
        "line_no",
        *cols,
        "n_fields",
        "n_header",
        _bad_total(cols).alias("bad_values"),
        "unknown_columns",
        "missing_columns",
    )


def _per_entity(entities: list[str], build) -> Column:
    """``CASE entity WHEN e THEN build(e) ... END`` over the given entities."""
    expr = None
    for e in entities:
        test = F.col("entity") == F.lit(e)
        expr = F.when(test, build(e)) if expr is None else expr.when(test, build(e))
    return expr


def file_validation(landing: DataFrame, entity: str | None = None) -> DataFrame:
    """Per landed file: records, short/long records, unknown/missing columns, bad values, status.

    One pass over the landed lines for every entity at once (the entity's column list is picked
    per row), so the landing table is scanned once and aggregated once, not once per entity.
    A file in a folder without a declared bronze table fails: none of its columns is known.
    """
    entities = [entity] if entity else list(BRONZE)
    lines = landed_lines(landing, entity)
    known = F.coalesce(
        _per_entity(entities, lambda e: F.array(*[F.lit(c) for c in BRONZE[e].fieldNames()])), F.array().cast("array<string>")
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", "entity", fields_of(F.col("text")).alias("header")
    ).select(
        "file_name",
        "entity",
        "header",
        F.size(F.filter("header", lambda h: ~F.array_contains(known, h))).alias("unknown_columns"),
        F.size(F.filter(known, lambda c: ~F.array_contains(F.col("header"), c))).alias("missing_columns"),
    )
    records = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    with_header = records.select("file_name", fields_of(F.col("text")).alias("fields")).join(
        headers.select("file_name", "entity", "header"), "file_name"
    )
    names = sorted({c for e in entities for c in BRONZE[e].fieldNames()})
    joined = with_header.select(
        "file_name",
        "entity",
        "fields",
        "header",
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_header"),
    )
    typed = _typed_columns(joined, names, ["file_name", "entity", "n_fields", "n_header"])
    per_record = typed.select(
        "file_name",
        "n_fields",
        "n_header",
        _per_entity(entities, lambda e: _bad_total(BRONZE[e].fieldNames())).alias("bad_values"),
    )
    stats = per_record.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_fields") < F.col("n_header")).alias("short_records"),
        F.count_if(F.col("n_fields") > F.col("n_header")).alias("long_records"),
        F.sum("bad_values").alias("bad_values"),
    )
    out = headers.join(stats, "file_name", "left").select(
        "file_name",
        "entity",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("short_records", F.lit(0)).cast("bigint").alias("short_records"),
        F.coalesce("long_records", F.lit(0)).cast("bigint").alias("long_records"),
        F.col("unknown_columns").cast("int").alias("unknown_columns"),
        F.col("missing_columns").cast("int").alias("missing_columns"),
        F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"),
    )
    ok = (F.col("long_records") == 0) & (F.col("unknown_columns") == 0) & (F.col("bad_values") == 0)
    return out.withColumn("status", F.when(ok, F.lit("pass")).otherwise(F.lit("fail")))


def csv_ingest(landing: DataFrame, entity: str = "bookings_raw", with_file_name: bool = False) -> DataFrame:
    """Typed bronze rows of the entity's landed files; files that fail validation give no rows."""
    cols = BRONZE[entity].fieldNames()
    records = parsed_records(landing, entity)
    failed = (
        records.groupBy("file_name")
        .agg(
            F.max(F.col("n_fields") > F.col("n_header")).alias("long"),
            F.max(F.col("bad_values") > 0).alias("bad"),
            F.max(F.col("unknown_columns") > 0).alias("unknown"),
        )
        .where(F.col("long") | F.col("bad") | F.col("unknown"))
        .select("file_name")
    )
    good = records.join(failed, "file_name", "left_anti")
    return good.select(*(["file_name"] if with_file_name else []), *cols)


# Real files -----------------------------------------------------------------------------------
def file_lines(reader, path: str | list[str]) -> DataFrame:
    """The lines of files ``<folder>/<entity>/<file>`` with what orders them: file_name, file_size,
    block_start, data. ``reader`` is ``spark.read`` or ``spark.readStream``.

    Large files are split over tasks; no task holds a whole file.
    """
    # File paths come URL-encoded, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.substring_index("_metadata.file_path", "/", -2), F.lit("+"), F.lit("%2B")))
    return reader.format("text").option("lineSep", "\n").load(path).select(
        name.alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("data"),
    )


def in_file_order(lines: DataFrame) -> DataFrame:
    """Lines of :func:`file_lines` with all lines of a file in one partition, in the order of the file."""
    numbered = lines.withColumn("position", F.monotonically_increasing_id())
    return numbered.repartition("file_name").sortWithinPartitions("file_name", "block_start", "position")


def _parts(lines: DataFrame) -> DataFrame:
    """Runs of consecutive lines as one row each: file_name, block_start, part_no, text, and what they do to quotes.

    Whether a run starts inside a quoted field isn't known yet, so both cases are tried: ``open_after`` and ``records``
    tell whether a field is open behind the run and how many records ended in it if it starts outside of quotes,
    ``open_after_open`` and ``records_open`` if it starts inside.
    """

    # Defined inside so that it ships to the workers by value, with no import of this package.
    def join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        import pandas as pd

        complete = re.compile(_COMPLETE)

        def passed(run: list[str], is_open: bool) -> tuple[bool, int]:
            records = 0
            for line in run:
                if '"' in line:
                    text = (',"' if is_open else ",") + line
                    is_open = complete.match(text).end() < len(text)
                    records += not is_open
                elif not is_open and line not in ("", "\r"):
                    records += 1
            return is_open, records

        current, number = None, 0
        for batch in batches:
            out = []
            keys, texts = list(zip(batch["file_name"], batch["block_start"])), batch["line"].tolist()
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                number = number + 1 if keys[a] == current else 0
                current, run = keys[a], texts[a:b]
                out.append((*current, number, "\n".join(run), *passed(run, False), *passed(run, True)))
            yield pd.DataFrame(out, columns=names)

    schema = (
        "file_name string, block_start bigint, part_no int, text string, "
        "open_after boolean, records bigint, open_after_open boolean, records_open bigint"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return lines.select("file_name", "block_start", F.make_valid_utf8("data").alias("line")).mapInPandas(join_lines, schema)


def _part_starts(parts: DataFrame) -> DataFrame:
    """For each part whether it starts inside a quoted field (``is_open``) and how many records end before it (``before``).

    A part closes or opens quotes whatever came before, or swaps the two cases, or changes nothing. So the state behind
    it is that of the last part of the first kind, swapped as often as parts since then swap. One file's parts meet in
    one task, but only as these few numbers for some thousand lines each.
    """
    order = Window.partitionBy("file_name").orderBy("block_start", "part_no")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fixed = F.col("open_after") == F.col("open_after_open")
    swaps = F.sum(F.when(F.col("open_after") & ~F.col("open_after_open"), 1).otherwise(0)).over(so_far)
    counted = parts.drop("text").withColumn("swaps", swaps)
    last = F.last(F.when(fixed, F.col("open_after").cast("int") + F.col("swaps")), ignorenulls=True).over(so_far)
    after = counted.withColumn("after", (F.coalesce(last, F.lit(0)) + F.col("swaps")) % 2 == 1)
    begun = after.withColumn("is_open", F.lag("after", 1, False).over(order))
    ended = F.when(F.col("is_open"), F.col("records_open")).otherwise(F.col("records"))
    return begun.select("file_name", "block_start", "part_no", "is_open", (F.sum(ended).over(so_far) - ended).alias("before"))


def file_records(lines: DataFrame) -> DataFrame:
    """Lines of :func:`file_lines` as the parser takes them: ``file_name, line_no, line``, one row per record.

    A quoted field may hold line breaks, so a line that ends inside one is joined to the next. Blank
    lines between records are left out, so record 1 is the header.

    A large file is read by as many tasks as it has splits, and its lines aren't shuffled: each task sums up what its
    lines do to quotes, and running totals of that tell every split whether it starts inside a quoted field. Only
    records that cross from one run of lines to the next are put together afterwards, each by itself. The lines and
    the records are stored under the shared folder, so however often the result is used, the files are read once.
    """

    # Defined inside so that it ships to the workers by value, with no import of this package.
    def split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        import pandas as pd

        complete = re.compile(_COMPLETE)
        # The part being read, the records ended so far, the lines of an open record, and whether it began in an earlier part.
        part, number, pending, is_open, begun_before = None, 0, [], False, False
        for batch in batches:
            out = []
            columns = (batch[c] for c in ("file_name", "block_start", "part_no", "is_open", "before", "line"))
            for name, block, part_no, opened, before, line in zip(*columns):
                if (name, block, part_no) != part:
                    if pending:
                        out.append((part[0], number + 1, "\n".join(pending), *part[1:]))
                    part, number, pending, is_open, begun_before = (name, block, part_no), before, [], opened, opened
                if is_open or '"' in line:
                    text = (',"' if is_open else ",") + line
                    pending.append(line)
                    is_open = complete.match(text).end() < len(text)
                    if is_open:
                        continue
                    line, pending = "\n".join(pending), []
                elif line in ("", "\r"):
                    continue
                number += 1
                out.append((name, number, line, *(part[1:] if begun_before else (None, None))))
                begun_before = False
            yield pd.DataFrame(out, columns=names).astype({"block_start": "Int64", "part_no": "Int32"})
        if pending:
            yield pd.DataFrame([(part[0], number + 1, "\n".join(pending), *part[1:])], columns=names)

    schema = "file_name string, line_no bigint, line string, block_start bigint, part_no int"
    names = [field.split()[0] for field in schema.split(", ")]
    parts = stored(_parts(lines), "file-parts")
    placed = parts.select("file_name", "block_start", "part_no", "text").join(
        stored(_part_starts(parts), "file-part-starts"), ["file_name", "block_start", "part_no"]
    )
    in_order = placed.select("file_name", "block_start", "part_no", "is_open", "before", F.explode(F.split("text", "\n")).alias("line"))
    records = stored(in_order.mapInPandas(split_records, schema), "file-records")
    pieces = records.where(F.col("part_no").isNotNull()).groupBy("file_name", "line_no")
    joined = pieces.agg(F.array_sort(F.collect_list(F.struct("block_start", "part_no", "line"))).alias("pieces"))
    return records.where(F.col("part_no").isNull()).select("file_name", "line_no", "line").union(
        joined.select("file_name", "line_no", F.array_join("pieces.line", "\n"))
    )


def entity_folders(spark: SparkSession, landing_root: str, entities: Iterable[str] = tuple(BRONZE)) -> list[str]:
    """The entities' folders under ``landing_root``, as far as they exist."""
    paths = [spark._jvm.org.apache.hadoop.fs.Path(f"{landing_root.rstrip('/')}/{e}") for e in entities]
    conf = spark._jsc.hadoopConfiguration()
    return [p.toString() for p in paths if p.getFileSystem(conf).exists(p)]
