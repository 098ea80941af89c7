"""Staged uploads and the sales export's CSV dialect.

An upload is one row of the staged-files table: a file name, an upload time and the file's
bytes. The dialect: bytes are ISO-8859-1; each record ends at a CR; the first record is a
header; an empty piece after the last CR is no record; fields are separated by commas and
may be enclosed in double quotes, with a doubled quote standing for one; an unquoted empty
field is null and a quoted empty field the empty string; nothing is trimmed. Fields map by
position to the eight raw invoice columns.

A record is malformed when it is not exactly eight well-formed fields (wrong count, an
unterminated or stray quote) or when a non-empty numeric field is not a number of its
type. All of it is expressed with Spark's string and regular-expression functions, so
parsing runs inside generated JVM code, one task per group of uploads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import local_time
from tillroll.operators.joins import broadcast_if_small

# One field: a quoted text with doubled quotes inside, or unquoted text without commas or
# quotes. The record is matched with a comma put in front, so every match carries its
# leading comma and none is empty (an empty match would make the scan skip a character,
# losing the field after an empty first field). The quoted form is an
# unrolled loop with possessive quantifiers: Java's regex engine would otherwise recurse
# once per character and overflow its stack on a long note.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RAW_FIELDS = [
    ("InvoiceNo", "string"),
    ("StockCode", "string"),
    ("Description", "string"),
    ("Quantity", "bigint"),
    ("InvoiceDate", "string"),
    ("UnitPrice", "double"),
    ("CustomerID", "double"),
    ("Country", "string"),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]


def _with_position(uploads: DataFrame) -> DataFrame:
    """Adds ``_position``, which tells rows apart that are alike: the place in the file they are read from, else in their partition."""
    try:
        return uploads.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_position"))
    except AnalysisException:  # not read from files
        return uploads.withColumn("_position", F.monotonically_increasing_id())


def latest_uploads(staged_files: DataFrame, file_names: Iterable[str] | None = None) -> DataFrame:
    """One row per file name: its upload with the latest ``staged_at``.

    Upload rows listed twice are identical, so any of them serves. Names, times and positions
    decide which rows are superseded; only these few are sent to the tasks that read the
    files' contents, which stay where they are read.
    """
    uploads = staged_files
    if file_names is not None:
        uploads = uploads.where(F.col("file_name").isin(list(file_names)))
    return _first_rows(uploads, ["file_name"], [F.desc("staged_at")])


def distinct_uploads(staged_files: DataFrame) -> DataFrame:
    """Every upload, earlier ones of a file name included, with rows listed twice taken once."""
    return _first_rows(staged_files, ["file_name", "staged_at"], [])


def _first_rows(uploads: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    placed = _with_position(uploads)
    superseded = (
        placed.select("file_name", "staged_at", "_position")
        .withColumn("_age", F.row_number().over(Window.partitionBy(*keys).orderBy(*order, "_position")))
        .where("_age > 1")
        .select("_position")
    )
    return placed.join(broadcast_if_small(superseded), "_position", "left_anti").select("file_name", "staged_at", "content")


def _text(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def record_count(content: Column) -> Column:
    """Records after the header when splitting at every CR with no quote handling.

    The number of CRs, less one when the text ends with a CR (that final empty piece is no
    record). A header-only file and an LF-ended file count 0. No array is built.
    """
    text = _text(content)
    crs = F.length(text) - F.length(F.replace(text, F.lit("\r"), F.lit("")))
    return (crs - F.when(text.endswith("\r"), 1).otherwise(0)).cast("bigint")


def split_records(uploads: DataFrame) -> DataFrame:
    """One row per record of each upload: ``file_name``, ``staged_at``, ``record_number``, ``record``.

    ``record_number`` is 1-based after the header. Uploads without records give no row.
    """
    pieces = F.split(_text(F.col("content")), "\r", -1)
    n_records = F.greatest(
        F.size(pieces) - 1 - F.when(F.element_at(pieces, -1) == "", 1).otherwise(0), F.lit(0)
    )
    bodies = uploads.select("file_name", "staged_at", F.slice(pieces, 2, n_records).alias("records"))
    return bodies.select(
        "file_name", "staged_at", F.posexplode("records").alias("pos", "record")
    ).select("file_name", "staged_at", (F.col("pos") + 1).cast("bigint").alias("record_number"), "record")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _parse_fields(fields: Column) -> Column:
    """The typed raw columns and the ``malformed`` flag of one record's extracted fields."""
    well_formed = F.size(fields) == 8
    typed = {}
    bad_number = F.lit(False)
    for i, (name, kind) in enumerate(RAW_FIELDS):
        v = _unquote(F.try_element_at(fields, F.lit(i + 1)))
        if kind == "string":
            typed[name] = v
            continue
        pattern = INTEGER_PATTERN if kind == "bigint" else DECIMAL_PATTERN
        present = v.isNotNull() & (v != "")
        parsed = F.when(present & v.rlike(pattern), v.try_cast(kind))
        typed[name] = parsed.cast(kind)
        bad_number = bad_number | (present & parsed.isNull())
    return F.struct(
        *[typed[name].alias(name) for name in RAW_COLUMNS],
        F.coalesce(~well_formed | bad_number, F.lit(True)).alias("malformed"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add the eight typed raw columns and a ``malformed`` flag to a frame with a ``record`` column.

    The fields are extracted once per record and bound to a lambda variable, so a filter on
    ``malformed`` pushed below the projection costs one extraction, not one per field. A
    record is well formed when it splits into eight fields that, joined again with commas,
    give back the record exactly (so no stray quote or text was skipped).
    """
    record = F.col("record")
    extracted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    packed = F.array(F.struct(extracted.alias("fields"), record.alias("record")))

    def build(row: Column) -> Column:
        fields = row["fields"]
        exact = F.array_join(fields, ",") == row["record"]
        parsed = _parse_fields(fields)
        return parsed.withField("malformed", parsed["malformed"] | ~F.coalesce(exact, F.lit(False)))

    parsed = F.try_element_at(F.transform(packed, build), F.lit(1)).alias("_parsed")
    with_struct = records.select(*records.columns, parsed)
    return with_struct.select(
        *records.columns, *[F.col(f"_parsed.{name}").alias(name) for name in RAW_COLUMNS], F.col("_parsed.malformed")
    )


def parsed_uploads(staged_files: DataFrame, file_names: Iterable[str] | None = None) -> DataFrame:
    """Every record of the chosen latest uploads, parsed, with its ``malformed`` flag."""
    return parse_records(split_records(latest_uploads(staged_files, file_names)))


def unless_malformed(parsed: DataFrame) -> DataFrame:
    """The same records, but a malformed one fails the read.

    The check sits in a filter over the full record text, so it runs whatever columns a
    consumer selects: a count alone still validates every field of every record.
    """
    place = [F.lit("malformed record "), F.col("record_number").cast("string"), F.lit(" in "), F.col("file_name")]
    error = F.raise_error(F.concat(*place, F.lit(": "), F.col("record")))
    return parsed.where(F.when(F.col("malformed"), error).otherwise(F.lit(True)))


def scan_invoice_csv(staged_files: DataFrame, file_names: Iterable[str] | None = None) -> DataFrame:
    """Typed, positional read of the chosen uploads; any malformed record fails the read."""
    return unless_malformed(parsed_uploads(staged_files, file_names)).select(*RAW_COLUMNS)


class EmptyStageError(RuntimeError):
    """The chosen staged files hold no records at all."""


def count_staged_records(staged_files: DataFrame, file_names: Iterable[str] | None = None) -> DataFrame:
    """Records per chosen file (latest upload), counted before any table is touched.

    Raises ``EmptyStageError`` when the counts add up to zero: the usual causes are a wrong
    encoding, LF instead of CR line endings, or a compressed upload.
    """
    counts = latest_uploads(staged_files, file_names).select(
        "file_name", record_count(F.col("content")).alias("record_count")
    )
    total = counts.agg(F.sum("record_count")).first()[0]
    if not total:
        raise EmptyStageError(
            "the chosen staged files hold 0 records; check the encoding (ISO-8859-1), the line "
            "endings (records must end with CR, not LF) and that the files are not compressed"
        )
    return counts.orderBy("file_name")


def load_audit(
    staged_files: DataFrame, load_time, file_names: Iterable[str] | None = None
) -> DataFrame:
    """Outcome of loading each chosen file: status, rows parsed and loaded, first error, time.

    A file with any malformed record loads nothing ('LOAD_FAILED'); its first malformed
    record in file order is reported. Header-only and LF-ended files are 'LOADED' with 0.
    """
    when = load_time if isinstance(load_time, Column) else local_time(load_time)
    return audited(latest_uploads(staged_files, file_names), when)


def audited(uploads: DataFrame, load_time: Column) -> DataFrame:
    """Outcome of loading each upload on its own; see ``load_audit``. uploads: distinct by name and time."""
    keys = ["file_name", "staged_at"]
    per_file = parse_records(split_records(uploads)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_parsed"),
        F.count_if("malformed").alias("bad"),
        F.min(F.when(F.col("malformed"), F.struct("record_number", "record"))).alias("first_bad"),
    )
    joined = uploads.select(*keys).join(per_file, keys, "left")
    parsed = F.coalesce(F.col("row_parsed"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("bad"), F.lit(0)) > 0
    return joined.select(
        "file_name",
        F.when(failed, F.lit("LOAD_FAILED")).otherwise(F.lit("LOADED")).alias("status"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(parsed).alias("row_count"),
        parsed.alias("row_parsed"),
        F.col("first_bad.record").alias("first_error_message"),
        load_time.cast("timestamp_ntz").alias("last_load_time"),
    )


def quarantine_bad_records(staged_files: DataFrame, file_names: Iterable[str] | None = None) -> DataFrame:
    """Every malformed record of the chosen latest uploads, with its file and position."""
    return (
        parsed_uploads(staged_files, file_names)
        .where(F.col("malformed"))
        .select("file_name", "record_number", "record")
    )
