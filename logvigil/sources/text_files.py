"""Read plain text files as rows with their source file and line number."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logvigil.operators.joins import lookup_join
from logvigil.operators.ordering import add_running_totals

# Writer options. At its default level, gzip costs several times as much as formatting the lines.
FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, file_column: str
) -> DataFrame:
    """Read all files under ``path`` as one row per line, with its file path and split offset."""
    return reader.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias(file_column),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def number_lines(
    scan: DataFrame, file_column: str, by_content: bool = False
) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``line_id``, both 0-based, to a raw file scan.

    Files are read in multiple splits. The first pass counts the lines in each split. The second
    numbers lines within each split and offsets them by the preceding splits' counts. Lines are not
    copied, sorted or shuffled, and their numbers do not depend on split boundaries.

    ``by_content`` appends a hash of each file's first line to its name. This distinguishes files
    that reuse a name, as in log rotation, but stays the same when a file is appended to.
    """
    split_keys = [file_column, "split_start"]
    data_columns = scan.drop(*split_keys).columns
    lines = _with_fixed_splits(
        scan.withColumn("place", F.monotonically_increasing_id())
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"),
        F.min("place").alias("first"),
        F.min_by(F.xxhash64(*data_columns) if by_content else F.lit(0), "place").alias(
            "opening"
        ),
    )
    split_stats = add_running_totals(
        split_stats, [], split_keys, sums={"lines_up_to": F.col("lines")}
    )
    first_id = F.col("lines_up_to") - F.col("lines")
    file_window = Window.partitionBy(file_column).orderBy("split_start")
    split_offsets = split_stats.select(
        *split_keys,
        (first_id - F.col("first")).alias("shift"),
        F.first(first_id).over(file_window).alias("first_id_of_file"),
        F.hex(F.first("opening").over(file_window)).alias("fingerprint"),
    )
    file_name = (
        F.concat_ws("#", file_column, "fingerprint")
        if by_content
        else F.col(file_column)
    )
    line_id = F.col("place") + F.col("shift")
    line_no = line_id - F.col("first_id_of_file")
    return lookup_join(lines, split_offsets, split_keys).select(
        line_id.alias("line_id"),
        file_name.alias(file_column),
        line_no.alias("line_no"),
        *data_columns,
    )


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin a scan's input splits so that every read has the same partitioning.

    Spark recomputes splits for each query from the cores currently available, whereas a scan's RDD
    keeps its splits. The RDD stays in the JVM, and strings are cast to binary to preserve invalid
    UTF-8.
    """
    spark = scan.sparkSession
    string_columns = [name for name, dtype in scan.dtypes if dtype == "string"]
    binary_jdf = scan.withColumns(
        {name: F.col(name).cast("binary") for name in string_columns}
    )._jdf
    pinned = DataFrame(
        spark._jsparkSession.createDataFrame(binary_jdf.javaRDD(), binary_jdf.schema()),
        spark,
    )
    return pinned.withColumns(
        {name: F.col(name).cast("string") for name in string_columns}
    )
