"""Raw ';'-delimited shipment files: read as text with file and line lineage.

Files are read in splits, so a large one is spread over many tasks. Lines are
numbered within their split, and the counts of the splits before it are added,
so every row keeps the path of its file and its line number (header = line 1).
A quoted cell may hold line breaks. Whether a line begins inside such a cell
depends on the quote marks of all lines before it, so splits pass on how they
end, and the lines of such a record are put together again. The record has the
number of its first line.
Values are parsed with ``from_csv`` against an explicit all-text schema;
nothing is inferred.
"""

from __future__ import annotations

import math
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.ranking import along_groups

# Raw file value columns, in file order (all read as text).
RAW_VALUE_COLUMNS = (
    "carrier", "vessel", "port_of_loading", "port_of_discharge", "port_of_discharge_country", "incoterm",
    "transit_time", "frequency", "etd", "atd", "eta", "ata", "volume_booked", "confirmed_volume",
    "charged_volume", "month", "operateur",
)

#: Lines that one task compares with each other or sorts, about.
LINES_TOGETHER = 200_000


def _ends_in_quotes(line: Column, sep: str) -> Column:
    """Whether a quoted cell is still open after the line, if none was before it."""
    start = f"(^|{re.escape(sep)})"
    return F.regexp_replace(line, start + r'"(?:[^"]|"")*"', "$1").rlike(start + '"')


def _records(spark: SparkSession, path: str, glob: str, sep: str) -> DataFrame:
    """``source_path``, ``line_no`` and ``line`` for each record of each file under ``path``."""
    text = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_order"),
    )
    # a line leaves things as they are, turns them around, or sets them whatever was before
    alone, inside = _ends_in_quotes(F.col("line"), sep).cast("int"), _ends_in_quotes(F.concat(F.lit('"'), "line"), sep).cast("int")
    lines = lines.withColumns({"_turns": (alone > inside).cast("int"), "_sets": F.when(alone == inside, alone)})
    in_order = Window.partitionBy("source_path", "_split").orderBy("_order")
    lines = lines.withColumns({"_within": F.row_number().over(in_order), "_turned": F.sum("_turns").over(in_order)})
    lines = lines.withColumn("_set", F.last(F.col("_sets").bitwiseXOR(F.col("_turned") % 2), ignorenulls=True).over(in_order))
    splits = lines.groupBy("source_path", "_split").agg(F.max("_within").alias("_n"), F.max("_turned").alias("_t"), F.max_by("_set", "_within").alias("_s"))
    by_split = Window.partitionBy("source_path").orderBy("_split")
    splits = splits.withColumn("_all", F.sum("_t").over(by_split))
    splits = splits.withColumn("_g", F.last(F.col("_s").bitwiseXOR((F.col("_all") - F.col("_t")) % 2), ignorenulls=True).over(by_split))
    ahead = by_split.rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.lag("_g").over(by_split), F.lit(0)).bitwiseXOR(F.coalesce(F.lag("_all").over(by_split), F.lit(0)) % 2)
    splits = splits.select("source_path", "_split", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"), begin.alias("_open"))
    lines = lines.join(splits, ["source_path", "_split"])
    after = F.coalesce("_set", "_open").bitwiseXOR(F.col("_turned") % 2)
    lines = lines.withColumn("_after", after).withColumns({"_inside": F.coalesce(F.lag("_after").over(in_order), "_open"), "line_no": F.col("_within") + F.col("_before")})
    single = lines.filter("_inside = 0 and _after = 0").select("source_path", "line_no", "line")
    parts = lines.filter("_inside = 1 or _after = 1").select("source_path", "line_no", "line", F.when(F.col("_inside") == 0, F.col("line_no")).alias("first"))
    parts = along_groups(parts, ["source_path"], [F.asc("line_no")], ["first"])
    whole = parts.groupBy("source_path", F.col("first").alias("line_no")).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("l"))
    return single.unionByName(whole.select("source_path", "line_no", F.array_join(F.transform("l", lambda x: x["line"]), "\n").alias("line")))


def read_delimited(spark: SparkSession, path: str, glob: str = "*.csv", sep: str = ";") -> DataFrame:
    """All files under ``path`` as text rows with ``source_path``, ``source_file`` (its last part) and ``line_no``."""
    body = _records(spark, path, glob, sep).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    ddl = ", ".join(f"`{c}` STRING" for c in RAW_VALUE_COLUMNS)
    options = {"sep": sep, "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}
    parsed = body.select("source_path", "line_no", F.from_csv("line", ddl, options).alias("r"))
    name = F.element_at(F.split("source_path", "/"), -1).alias("source_file")
    return parsed.select("source_path", name, "line_no", *[F.col(f"r.{c}") for c in RAW_VALUE_COLUMNS])


def parts_of(lines: DataFrame) -> int:
    """Parts to cut ``lines`` into, so that the memory of a task doesn't grow with them."""
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines.count() / LINES_TOGETHER))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One copy of each identical row (a file delivered twice); lines typed twice stay twice.

    Equal lines are brought together first, in parts of bounded size. Otherwise
    each task would first keep all lines that it reads in memory.
    """
    return raw.repartition(parts_of(raw), *raw.columns).dropDuplicates()


def ingest_new_files(spark: SparkSession, path: str, target: str, glob: str = "*.csv", sep: str = ";") -> DataFrame:
    """Append the lines of files not yet in ``target`` and return all lines there.

    The lines themselves say which files are loaded, by full path. There is no
    second record that could disagree with them after a stop.
    """
    lines = os.path.join(target, "lines")
    new = read_delimited(spark, path, glob, sep)
    try:
        seen = spark.read.parquet(lines).select("source_path").distinct()
        new = new.join(seen, "source_path", "left_anti")
    except AnalysisException as exc:  # first run: nothing loaded yet
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    new.write.mode("append").parquet(lines)
    return spark.read.parquet(lines)
