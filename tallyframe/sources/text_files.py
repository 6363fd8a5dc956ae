"""Read text files into DataFrames, one row per line or per file. Folders are read recursively."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.filesystem import HadoopPath, require_input
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage
from tallyframe.sources.tables import file_stream


def scan_lines(
    spark: SparkSession, *paths: str, line_end: str | None = None
) -> DataFrame:
    """Scan UTF-8 files into unnumbered lines: file, line, _split and _position.

    Lines are delimited by ``line_end``, which defaults to LF, CRLF or CR. _split is the start
    offset of the line's input split, and _position orders the lines within that split.
    """
    text_df = _recursive_reader(spark).text(
        [require_input(spark, path) for path in paths], lineSep=line_end
    )
    return text_df.select(
        _file(),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_position"),
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Replace _split and _position with a 1-based line_no. The input must contain every line.

    Lines are numbered within each split and then offset by the line counts of the file's earlier
    splits. Split boundaries depend on the current cluster size, so the rows are materialized first.
    """
    staged = stage(scanned)
    splits = staged.groupBy("file", "_split").agg(
        F.count("*").alias("lines"), F.max("_position").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy("file").orderBy("_split")) - F.col(
        "last"
    )
    offsets = stage(splits.select("file", "_split", offset.alias("_shift")))
    with_offsets = lookup_join(staged, offsets, ["file", "_split"])
    return with_offsets.withColumn("line_no", F.expr("_position + _shift")).drop(
        "_split", "_position", "_shift"
    )


def read_lines(
    spark: SparkSession, *paths: str, line_end: str | None = None
) -> DataFrame:
    """Return file, line_no (1-based) and line (no terminator). Large files are read in parallel."""
    lines = number_lines(scan_lines(spark, *paths, line_end=line_end))
    return lines.select("file", "line_no", "line")


def first_lines(scanned: DataFrame) -> DataFrame:
    """Return each file's first line (file, line) from its first split in ``scan_lines`` output."""
    first_line = F.min_by("line", "_position").alias("line")
    return scanned.filter(F.col("_split") == 0).groupBy("file").agg(first_line)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty files without opening them, returning file and its unescaped path."""
    listing = (
        _recursive_reader(spark).format("binaryFile").load(require_input(spark, path))
    )
    return listing.select(_file(), "path")


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List zero-byte files, which Spark's scans skip, returning file and an empty content."""
    non_empty_files = list_files(spark, path)
    jvm = spark._jvm
    # Build the Dataset directly from Spark's file index so the paths never leave the JVM.
    java_paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        non_empty_files._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        java_paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalized_uri = F.regexp_replace("value", "^([^:]+):///", "$1:/").alias("file")
    all_files = DataFrame(java_dataset.toDF(), spark).select(normalized_uri)
    return all_files.join(non_empty_files, "file", "left_anti").withColumn(
        "content", F.lit("")
    )


def relative_path(spark: SparkSession, path: str) -> Column:
    """Return the file column relative to ``path``, or to its base folder if it is a file or glob."""
    depth = HadoopPath(spark, path).folder_depth()
    encoded_path = F.regexp_replace(
        "file", f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row (file, content) per UTF-8 file, including empty files."""
    text_df = _recursive_reader(spark).text(require_input(spark, path), wholetext=True)
    return _select_file_and_content(text_df).unionByName(list_empty_files(spark, path))


def stream_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream one row per file, like ``read_whole_files`` but excluding empty files."""
    reader = file_stream(spark).option("recursiveFileLookup", True)
    return _select_file_and_content(
        reader.text(require_input(spark, path), wholetext=True)
    )


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _file() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _select_file_and_content(text_df: DataFrame) -> DataFrame:
    return text_df.select(_file(), F.col("value").alias("content"))
