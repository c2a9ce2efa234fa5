"""Parsing raw delivered CSV lines into ``(ID, ATTRIBUTES)`` records.

Every rule is a native expression over one line, so parsing is a narrow map
that works the same on a batch table or a stream: one trailing carriage return
is removed, a byte-order mark before line 1 is dropped, empty and header lines
are skipped, and a line is good exactly when it is two CSV fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_LINE = "ID,ATTRIBUTES"
BOM = "\ufeff"  # byte-order mark

# One CSV field: quoted (a doubled quote stands for one quote) or unquoted (no quote, no comma).
_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
# A good line is exactly two fields; \z is the absolute end of the text.
GOOD_LINE = rf"^{_FIELD},{_FIELD}\z"


def clean_line(line: str | Column = "line", line_no: str | Column = "line_no") -> Column:
    """The line without one trailing CR and, on line 1, without a leading BOM."""
    text = F.col(line) if isinstance(line, str) else line
    num = F.col(line_no) if isinstance(line_no, str) else line_no
    no_cr = F.regexp_replace(text, r"\r\z", "")
    return F.when(num == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def _field(text: Column, quoted: int, bare: int) -> Column:
    value = F.concat(
        F.replace(F.regexp_extract(text, GOOD_LINE, quoted), F.lit('""'), F.lit('"')),
        F.regexp_extract(text, GOOD_LINE, bare),
    )
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (cleaned), ``skip`` (empty or header) and ``good`` (two valid fields)."""
    text = clean_line("line", "line_no")
    staged = lines.withColumn("text", text)
    return staged.withColumn("skip", (F.col("text") == F.lit("")) | (F.col("text") == F.lit(HEADER_LINE))).withColumn(
        "good", F.col("text").rlike(GOOD_LINE)
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, bad)``: good lines as file_name, line_no, ID, ATTRIBUTES (empty
    fields null, nothing trimmed) and bad lines as file_name, line_no, line."""
    staged = classify_lines(lines).where(~F.col("skip"))
    records = staged.where(F.col("good")).select(
        "file_name", "line_no", _field(F.col("text"), 1, 2).alias("ID"), _field(F.col("text"), 3, 4).alias("ATTRIBUTES")
    )
    bad = staged.where(~F.col("good")).select("file_name", "line_no", "line")
    return records, bad


def parse_and_quarantine(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Parsed records; bad lines are written to ``quarantine_path`` when given."""
    records, bad = parse_lines(lines)
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return records
