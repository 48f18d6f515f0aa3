"""Sinks: JSON topics as partitioned text folders, and the raw log archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_json(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write each row as one JSON document per line, the file form of a message topic, compressed as names repeat in every line."""
    if partition_by:
        out = df.select(F.col(partition_by), F.to_json(F.struct(*[c for c in df.columns if c != partition_by])).alias("value"))
        out.write.partitionBy(partition_by).text(path, compression="gzip")
    else:
        df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.text(path, compression="gzip")


#: Starts the two characters that stand for a line break within a line, or for itself.
ESCAPE = "\x1b"
ESCAPED = [(ESCAPE, ESCAPE + "e"), ("\n", ESCAPE + "n"), ("\r", ESCAPE + "r")]


def archived_line(line: Column) -> Column:
    """The line as one line of a text file. Only lines with a line break or an escape character change."""
    for text, written in ESCAPED:
        line = F.replace(line, F.lit(text), F.lit(written))
    return line


def write_text_archive(rows: DataFrame, path: str) -> None:
    """Write `line` into text files partitioned by `ingest_date` under a new folder, one line each."""
    rows.select("ingest_date", archived_line(F.col("line")).alias("line")).write.partitionBy("ingest_date").text(path)


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows (ingest_date, line) of an archive, each line as it was."""
    line = F.col("value")
    for text, written in reversed(ESCAPED):
        line = F.replace(line, F.lit(written), F.lit(text))
    return spark.read.text(path).select("ingest_date", line.alias("line"))
