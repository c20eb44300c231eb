"""CSV exports for BI tools.

Each export is a folder named like the file, holding comma-separated part
files with one header line each. Exports are written to new folders only:
a rerun writes a new export run next to the earlier ones instead of deleting
them, and a marker log names the newest run. NULL is an empty field, empty text is
``""``, quotes inside fields are doubled, dates are ISO, and leading or
trailing spaces are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False) -> int:
    """Write ``df`` as CSV to the new folder ``path``; return the number of data rows written.

    ``order_by`` sorts the output, over as many part files as its size asks
    for; the files in name order hold the rows in order. ``single_file`` puts
    all rows in one part file, for results of bounded size only. The row count
    is taken by reading the written files back, which also proves they parse.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    out.write.mode("error").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema).count()


# On read, an unquoted empty field is null and a quoted one ("") is empty text.
# The parser reports an unquoted empty field as the configured null token, so
# a token that never occurs in text keeps the two apart.
_READ_NULL_TOKEN = "\u0000"


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read an export back with its report schema; null and empty text stay distinct."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", _READ_NULL_TOKEN)
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )
