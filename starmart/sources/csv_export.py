"""Exporting a result as comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str, header: list[str] | None = None, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output at ``path``.

    ``header`` names the columns in the file, by default as in ``df``. Texts
    are written exactly, with outer spaces and line breaks.

    Fields holding a comma or a double quote are quoted with inner quotes
    doubled; other fields are bare; NULL is an empty field. There is one
    file per partition; ``single_file`` is for short reports.
    """
    out = df.toDF(*(header or df.columns))
    out = out.coalesce(1) if single_file else out
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV written by ``export_csv``; an empty field is NULL."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def _field(value: Column) -> Column:
    """A field's text: quoted if it holds a comma, a quote or a line break; NULL is empty."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def write_report(report: DataFrame, path: str, header: list[str], order: list[Column]) -> None:
    """Write a report as one CSV file under a header given as fields, replacing earlier output at ``path``.

    The header may have more fields than the report has columns. Records come
    in the given order. One task sorts and writes them, so this is for
    reports, which are short; ``export_csv`` writes large results.
    """
    names = report.sparkSession.createDataFrame([(",".join(map(_quoted, header)),)], "value string")
    body = report.select(F.struct(F.lit(1), *[c.alias(f"_{i}") for i, c in enumerate(order)]).alias("_at"), F.concat_ws(",", *map(_field, map(F.col, report.columns))).alias("value"))
    top = names.select(F.lit(None).cast(body.schema["_at"].dataType).alias("_at"), "value")
    one = body.union(top).repartition(1).sortWithinPartitions(F.col("_at").asc_nulls_first())
    one.select("value").write.mode("overwrite").text(path, lineSep="\n")


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') else text


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The exact text of every record (``record``) of a written report, the header's included."""
    files = spark.read.text(path, wholetext=True)
    # A line break ends a record unless it stands between quotes.
    record = r'((?:[^"\n]++|"[^"]*+")*+)\n'
    return files.select(F.explode(F.regexp_extract_all("value", F.lit(record), F.lit(1))).alias("record"))
