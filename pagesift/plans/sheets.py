"""Loading wide sheets of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagesift.operators import sheets
from pagesift.operators.snapshot import wide_column_names

SHEET_SCHEMA = T.StructType(
    [T.StructField("crawl_id", T.LongType()), T.StructField("row_no", T.LongType()), *(T.StructField(c, T.StringType()) for c in wide_column_names())]
)


def import_wide_sheets(spark: SparkSession, sheets_path: str, out_path: str) -> DataFrame:
    """Read stored sheets (crawl_id, row_no and the 132 columns as text), write their
    typed records to ``out_path`` and return them as written."""
    records = sheets.typed_records(spark.read.schema(SHEET_SCHEMA).parquet(sheets_path))
    records.write.parquet(out_path)
    return spark.read.parquet(out_path)
