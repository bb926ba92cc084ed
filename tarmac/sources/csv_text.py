"""Parse delivered comma-separated text lines into typed raw flight rows.

Lines arrive as rows of text (``csv_lines``: file, line number, line).  Each
data line is parsed on its own with built-in string expressions: one
trailing carriage return removed, split on commas outside double quotes,
quotes removed, empty fields null, then typed with ``try_cast`` so a bad
number is a null, not a failed job.  A line is rejected when it does not
have exactly 18 fields or its first field is not a ``YYYY-MM-DD`` date.

The parse needs no header and no other line of the file, so it is a plain
per-row projection: it runs in any order, in batch or in a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import RAW_CSV_COLUMNS, RAW_TO_FACT

N_FIELDS = len(RAW_CSV_COLUMNS)

# Split on commas that are followed by an even number of double quotes,
# i.e. commas outside a quoted field.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field):
    """Strip one pair of surrounding quotes (undoubling inner quotes); empty -> null."""
    quoted = field.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def _typed(text, dtype):
    name = dtype.simpleString()
    if name == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if name == "string":
        return text
    return text.try_cast(name)


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (array of raw field text) and ``_n_fields``."""
    clean = F.regexp_replace(F.col(line_col), r"\r\z", "")
    # The quote-aware pattern costs a scan per comma; most lines hold no quote at all.
    fields = F.when(clean.contains('"'), F.split(clean, _SPLIT_OUTSIDE_QUOTES, -1)).otherwise(
        F.split(clean, ",", -1)
    )
    return lines.withColumn("_fields", fields).withColumn(
        "_n_fields", F.size("_fields")
    )


def reject_reason():
    """Why a split data line is rejected, null when it is accepted."""
    first = unquote(F.col("_fields")[0])
    date_ok = first.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(
        first, "yyyy-MM-dd"
    ).isNotNull()
    return F.when(F.col("_n_fields") != N_FIELDS, F.lit("field_count")).when(
        ~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date")
    )


def typed_columns():
    """Typed fact-named columns from ``_fields``; the label goes through a double first."""
    cols = []
    for i, (raw_name, dtype) in enumerate(RAW_CSV_COLUMNS):
        text = unquote(F.col("_fields")[i])
        value = _typed(text, dtype)
        if raw_name == "IsDelayed15":
            value = value.try_cast("int")
        cols.append(value.alias(RAW_TO_FACT[raw_name]))
    return cols


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (``line_no`` > 0) with their split fields and a reject reason column."""
    data = lines.filter(F.col("line_no") > 0)
    return split_fields(data).withColumn("reason", reject_reason())


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows keyed by line_id, rejected lines with file, line number and reason)."""
    classified = classify_lines(lines)
    good = classified.filter(F.col("reason").isNull()).select("line_id", *typed_columns())
    bad = classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "line"
    )
    return good, bad
