"""Jobs over landed ';'-separated record files, one row per file.

Every line is a record, blank lines and header lines included. Fields are
the line split on ';' as ``String.split`` does: each ';' separates, empty
fields stay except trailing ones, and nothing is unquoted, trimmed or typed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.user import map_values, with_supplied
from wordloom.operators.columns import enumerate_fields
from wordloom.operators.counts import head
from wordloom.operators.files import file_checks
from wordloom.session import materialize, run_dir, save_table
from wordloom.sources.files import file_lines, with_fields
from wordloom.sources.tables import load_table, spread

log = logging.getLogger("wordloom.jobs")

SEPARATOR = ";"
HEAD_RECORDS = 2
# The constant label mapped_values attaches to every record.
STOCK_LABEL = "STOCK"


def record_lines(spark: SparkSession, tables_dir: str, first: int | None = None) -> DataFrame:
    """path, line_no, line, fields for every line of every record file (or
    for each file's first lines only)."""
    files = spread(load_table(spark, tables_dir, "record_files").select("path", "content"))
    return with_fields(file_lines(files, first=first), SEPARATOR)


def record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field: path, line_no, pos (0-based), field."""
    records = record_lines(spark, tables_dir)
    return enumerate_fields(records, "fields", keep=("path", "line_no"), value="field")


def record_preview(spark: SparkSession, tables_dir: str, n: int = HEAD_RECORDS) -> DataFrame:
    """The first n records of the folder: rec, path, line_no, fields.

    Files are taken in ascending binary order of path and lines in file
    order, so the result does not depend on how the scan was split. Only
    each file's first n lines can qualify, so only those become rows. At
    INFO level each field of the records is logged.
    """
    records = record_lines(spark, tables_dir, first=n)
    first = head(records, n, order_by=("path", "line_no"), rank="rec").select(
        "rec", "path", "line_no", "fields"
    )
    if log.isEnabledFor(logging.INFO):
        for row in first.orderBy("rec").collect():
            for pos, field in enumerate(row["fields"]):
                log.info("record %d field %d: %s", row["rec"], pos, field)
    return first


def record_head_per_file(spark: SparkSession, tables_dir: str, n: int = HEAD_RECORDS) -> DataFrame:
    """The first n records of each file: path, line_no, fields."""
    records = record_lines(spark, tables_dir, first=n)
    return records.select("path", "line_no", "fields")


def record_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records have each number of fields: n_fields, records, files."""
    widths = record_lines(spark, tables_dir).select(
        "path", F.size("fields").cast("int").alias("n_fields")
    )
    per_file = widths.groupBy("n_fields", "path").agg(F.count(F.lit(1)).alias("records"))
    return per_file.groupBy("n_fields").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field position: pos, present, empty, distinct_values.

    Counted per (pos, value) first, so the distinct count is a plain count
    of the second aggregate.
    """
    fields = record_fields(spark, tables_dir)
    per_value = fields.groupBy("pos", "field").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("pos").agg(
        F.sum("n").cast("bigint").alias("present"),
        F.coalesce(F.sum(F.when(F.col("field") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
    )


def records_rejoined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's fields joined with ',' in order: path, line_no, joined."""
    records = record_lines(spark, tables_dir)
    return records.select("path", "line_no", F.array_join("fields", ",").alias("joined"))


def mapped_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value functions on record names: path, line_no, name, name_upper, label.

    Records with at least two fields; the name is the second field. The
    upper case is Spark's locale-independent full mapping ('ß' to 'SS'), and
    the label comes from a supplier called once.
    """
    records = record_lines(spark, tables_dir).filter(F.size("fields") >= 2)
    named = records.select("path", "line_no", F.get("fields", 1).alias("name"))
    upper = map_values(named, "name", F.upper, "name_upper", native=True)
    return with_supplied(upper, "label", lambda: STOCK_LABEL)



def record_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the record folder before it is split into fields, one row
    per file: path, n_bytes, has_bom, valid_utf8, endings and same_as (the
    smallest other path with byte-identical content). A record file that is
    a copy of another would count its records twice."""
    return file_checks(load_table(spark, tables_dir, "record_files"))


# Typed records ---------------------------------------------------------------

TYPED_COLUMNS = ("id", "name", "town", "amount", "date", "note")


def trimmed_fields(line: str = "line") -> Column:
    """A record's fields without spaces around them; empty ones at the end are dropped."""
    fields = F.transform(F.split(line, SEPARATOR, -1), lambda field: F.trim(field))
    ends = F.transform(fields, lambda field, i: F.when(field != "", i + 1).otherwise(0))
    return F.slice(fields, F.lit(1), F.array_max(ends))


def typed_records(lines: DataFrame) -> DataFrame:
    """Read every line as a typed record: the other columns, id, name, town, amount,
    date, note, reason.

    ``reason`` is the first rule that the line breaks, and null for a good record:
    'blank', 'too_many_fields', 'bad_id' (1 to 18 digits), 'bad_amount' (1 to 16
    digits, a comma and 2 digits) or 'bad_date' (a real day, yyyy-MM-dd). Missing
    fields are null, and only the id must be there. A bad record has no values.
    """
    keep = [c for c in lines.columns if c != "line"]
    split = lines.withColumn("fields", trimmed_fields())
    texts = {name: F.nullif(F.get("fields", F.lit(i)), F.lit("")) for i, name in enumerate(TYPED_COLUMNS)}
    read = split.select(*lines.columns, F.size("fields").alias("n_fields"), *[text.alias(name) for name, text in texts.items()])
    fits = lambda name, pattern: F.coalesce(F.col(name).rlike(rf"\A(?:{pattern})\z"), F.lit(False))
    day = F.expr("try_cast(date AS date)")
    reason = (
        F.when(F.col("n_fields") == 0, "blank")
        .when(F.col("n_fields") > len(TYPED_COLUMNS), "too_many_fields")
        .when(~fits("id", "[0-9]{1,18}"), "bad_id")
        .when(F.col("amount").isNotNull() & ~fits("amount", "[0-9]{1,16},[0-9]{2}"), "bad_amount")
        .when(F.col("date").isNotNull() & ~(fits("date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}") & day.isNotNull()), "bad_date")
    )
    values = {
        "id": F.expr("try_cast(id AS bigint)"),
        "amount": F.expr("try_cast(replace(amount, ',', '.') AS decimal(18,2))"),
        "date": day,
    }
    good = [F.when(F.col("reason").isNull(), values.get(c, F.col(c))).alias(c) for c in TYPED_COLUMNS]
    return read.withColumn("reason", reason).select(*keep, *good, "reason")


def records_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the record files into a typed table, and what doesn't fit it into a
    quarantine table with the line and the reason.

    Returns a row per line of both: file_id, line_no, id, name, town, amount, date,
    note, reason.
    """
    files = spread(load_table(spark, tables_dir, "record_files").select("file_id", "content"))
    lines = file_lines(files, keep=("file_id",))
    read = materialize(typed_records(lines.withColumn("text", F.col("line"))), "typed_records")
    good = save_table(read.filter("reason is null").drop("text", "reason"), "records/typed")
    bad = save_table(read.filter("reason is not null").select("file_id", "line_no", "text", "reason"), "records/quarantine")
    return good.unionByName(bad.drop("text"), allowMissingColumns=True)


def merge_deliveries(records: DataFrame, table: str) -> None:
    """Put the good records of delivered files into ``table``, a partition for each
    file. A file that is merged again replaces its own records."""
    writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_id").parquet(table)


def newest_records(records: DataFrame) -> DataFrame:
    """The newest record of each id and how many were delivered. Later files are
    newer, then larger file ids, then later lines."""
    newest = F.max(F.struct("modified", "file_id", "line_no", *TYPED_COLUMNS[1:])).alias("newest")
    found = records.groupBy("id").agg(newest, F.count(F.lit(1)).alias("deliveries"))
    return found.select("id", *[f"newest.{c}" for c in (*TYPED_COLUMNS[1:], "file_id", "line_no")], "deliveries")


def records_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table with the current record of each id, from all files delivered so far:
    id, name, town, amount, date, note, file_id, line_no, deliveries."""
    files = load_table(spark, tables_dir, "record_files")
    lines = file_lines(spread(files.select("file_id", "modified", "content")), keep=("file_id", "modified"))
    good = typed_records(lines).filter("reason is null").drop("reason")
    table = run_dir(spark, "records/delivered")
    merge_deliveries(good, table)
    return newest_records(spark.read.schema(good.schema).parquet(table))
