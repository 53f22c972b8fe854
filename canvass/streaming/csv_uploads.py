"""Import uploaded CSV files as a stream, each file key once.

For each micro-batch of files the handler

1. checks every file and writes the decision to a log, with the reasons
   against it, its uploader and its time;
2. reads the lines of admitted files in one pass and writes feed rows and
   unreadable lines side by side.

Both outputs have one folder per micro-batch, which a replay overwrites. The
log is also the memory of file keys already imported.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canvass.operators import uploads as up
from canvass.schemas import UPLOAD_FILES, VOTE_RETURNS

DECISIONS = ("file_id bigint, upload_file string, uploaded_by string, uploaded_at timestamp, checksum string, "
             "missing_columns array<string>, reasons array<string>, admitted boolean, epoch bigint")
_TYPES = {f.name: f.dataType.simpleString() for f in VOTE_RETURNS.fields} | {"file_id": "bigint"}
LINES = (", ".join(f"{c} {_TYPES[c]}" for c in up.UPLOAD_ROW)
         + ", line_no int, line string, problem string, epoch bigint, readable boolean")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)


class CsvImport:
    """``foreachBatch`` handler that imports files into a folder."""

    def __init__(self, root: str):
        self.log, self.lines = f"{root}/decisions", f"{root}/lines"

    def __call__(self, files: DataFrame, epoch: int) -> None:
        spark = files.sparkSession
        earlier = self.decisions(spark).where((F.col("epoch") < epoch) & F.col("admitted"))
        decided = up.decide(up.check_files(files), earlier).withColumn("epoch", F.lit(epoch).cast("bigint"))
        self._write(decided, self.log, "epoch")
        admitted = self.decisions(spark).where((F.col("epoch") == epoch) & F.col("admitted")).select("file_id")
        lines = up.read_lines(files.join(admitted, "file_id", "left_semi"))
        readable = F.col("problem").isNull()
        self._write(lines.withColumns({"line": F.when(~readable, F.col("line")), "readable": readable,
                                       "epoch": F.lit(epoch).cast("bigint")}), self.lines, "epoch", "readable")

    @staticmethod
    def _write(rows: DataFrame, path: str, *folders: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))

    def decisions(self, spark: SparkSession) -> DataFrame:
        """The log: one row per file with what speaks against it."""
        return _stored(spark, self.log, DECISIONS)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return self.decisions(spark).where("NOT admitted").drop("admitted", "epoch")

    def _counted(self, spark: SparkSession) -> DataFrame:
        """Lines of the files that count. A file that comes in late but was sent first replaces the later one."""
        first = (self.decisions(spark).where("admitted").groupBy("upload_file")
                 .agg(F.min(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id")))
        return _stored(spark, self.lines, LINES).join(first.select("file_id"), "file_id", "left_semi")

    def rows(self, spark: SparkSession) -> DataFrame:
        """All imported feed rows."""
        return self._counted(spark).where("readable").select(up.UPLOAD_ROW)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Lines that could not be read, with their place and the reason."""
        return self._counted(spark).where("NOT readable").select("file_id", "upload_file", "line_no", "line", "problem")


def start_import(spark: SparkSession, inbox: str, checkpoint: str, handler: CsvImport,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Import all that lies in ``inbox`` (``upload_files`` rows as Parquet) and has not been imported yet."""
    reader = spark.readStream.schema(UPLOAD_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (reader.parquet(inbox).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
