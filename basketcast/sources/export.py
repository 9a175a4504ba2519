"""The flat purchase export as CSV files.

All values are quoted and quotes doubled, so that commas, quotes, backslashes, line breaks and outer spaces in texts come
back as they were.  A file whose texts may hold line breaks is read by one task, so exports come in many files.  Dates stay text
until ``with_dates``; the load has rules of its own for rows whose dates are not real ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketcast.functions.columns import iso_date
from basketcast.sources.schemas import SCHEMAS

FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ROWS_PER_FILE = 1_000_000
BROKEN_LINE = "broken_line"


def write_export_csv(export: DataFrame, path: str) -> None:
    export.write.options(**FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Export rows by their declared schema; empty texts are null.

    A line that does not fit the schema is kept in ``broken_line``, which is null for all others.
    """
    schema = StructType([*SCHEMAS["purchase_export"].fields, StructField(BROKEN_LINE, StringType())])
    rows = spark.read.schema(schema).options(**FORMAT, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN_LINE).csv(path)
    return rows.withColumns({f.name: F.nullif(F.col(f.name), F.lit("")) for f in SCHEMAS["purchase_export"] if f.dataType == StringType()})


def with_dates(export: DataFrame, strict: bool = False) -> DataFrame:
    """The export with both dates as dates; text that is not a real date written yyyy-MM-dd becomes null.

    With ``strict`` such a purchase date is an error.
    """
    purchase_date = F.to_date("purchase_date", "yyyy-MM-dd") if strict else iso_date("purchase_date")
    return export.withColumns({"signup_date": iso_date("signup_date"), "purchase_date": purchase_date})
