"""Read CSV feeds, parsing each data line into typed columns or rejecting it with a reason.

Source fields are never quoted: lines are split on every comma, fields map to columns by position,
and empty fields are null. Files are read as splittable text because Spark's CSV reader would
silently skip lines of control characters, treat the first non-blank line as the header, and accept
values that are invalid for the target tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import files
from tallyhouse.sources.feeds import Feed

#: A folder named ``file_name=x.csv`` contains the part files of ``x.csv``, each with a header.
PARTS_FOLDER_PREFIX = "file_name="

#: Matches hidden CSV files, which Spark excludes from file listings and therefore cannot read.
_HIDDEN_FILE_GLOB = "[_.]*.{csv,csv.gz,csv.bz2,csv.zst}"

#: Maximum input split size. Kept small because each split is one task and parsing is expensive.
_MAX_SPLIT_BYTES = 32 << 20

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + "(?: [0-2][0-9]:[0-5][0-9]:[0-5][0-9](?:[.][0-9]{3})?)?",
}


def find_feed_paths(spark: SparkSession, feed: Feed, extract_root: str) -> list[str]:
    """Return the file and folder paths for a feed in an extract."""
    return files.glob_paths(spark, f"{extract_root}/{feed.path}{{,.csv*,_*.csv*}}")


def find_hidden_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the names of CSV files under ``paths`` that Spark ignores (``_`` or ``.`` prefix)."""
    hidden_paths = [
        file
        for path in paths
        for file in files.glob_recursive(spark, path, _HIDDEN_FILE_GLOB)
    ]
    return [file.rpartition("/")[2] for file in hidden_paths]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``line_text``, skipping headers and empty or space-only lines."""
    return select_data_lines(scan_files(spark, paths))


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line as input for :func:`select_data_lines` or :func:`select_all_lines`."""
    text_df = _clone_session_without_split_packing(spark).read.text(
        list(paths), recursiveFileLookup=True
    )
    raw_lines = text_df.select(*_scanned_columns())
    # The union uses the session of its left input, while the scan keeps its own configuration.
    return create_small_dataframe(spark, [], raw_lines.schema).union(raw_lines)


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream a landing folder like :func:`scan_files`. Pass each micro-batch on unmodified."""
    text_df = (
        _clone_session_without_split_packing(spark)
        .readStream.options(**options)
        .text(folder)
    )
    return text_df.select(*_scanned_columns())


def select_all_lines(raw_lines: DataFrame) -> DataFrame:
    """Select ``file_name``, ``modified_at``, ``line_text`` and an ``is_first`` header flag."""
    # The low 33 bits of the id are the row index within the partition, which holds one split.
    is_first = f"opens_file AND monotonically_increasing_id() % {2**33} = 0"
    return raw_lines.selectExpr("* EXCEPT (opens_file)", f"{is_first} AS is_first")


def select_data_lines(raw_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``file_name``, ``line_text`` and extra columns from non-header, non-blank lines."""
    lines = select_all_lines(raw_lines).filter("NOT is_first AND trim(line_text) <> ''")
    return lines.select("file_name", "line_text", *extra_columns)


def _clone_session_without_split_packing(spark: SparkSession) -> SparkSession:
    """Clone the session and configure its file scans to read one split per partition."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(
            f"spark.sql.files.{setting}", min(max_partition_bytes, _MAX_SPLIT_BYTES)
        )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _scanned_columns() -> list[Column]:
    return [
        _file_name(),
        F.expr(
            "CAST(_metadata.file_modification_time AS timestamp_ntz) AS modified_at"
        ),
        F.col("value").alias("line_text"),
        F.expr("_metadata.file_block_start = 0 AS opens_file"),
    ]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file_name`` and ``arrived_at`` (modification time) without reading the files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    arrived_at = F.min("modificationTime").cast("timestamp_ntz")
    return listing.groupBy(_file_name()).agg(arrived_at.alias("arrived_at"))


def _file_name() -> Column:
    """Return a column with the base name of each row's source file."""

    def url_decode(expr: str) -> str:
        return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"

    parent_folder = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    # Decode twice: Spark reports paths as URIs, and partition folder names are already escaped.
    logical_name = url_decode(
        url_decode(f"substr({parent_folder}, {len(PARTS_FOLDER_PREFIX) + 1})")
    )
    physical_name = url_decode("_metadata.file_name")
    is_part_file = f"startswith({parent_folder}, '{PARTS_FOLDER_PREFIX}')"
    return F.expr(f"if({is_part_file}, {logical_name}, {physical_name})").alias(
        "file_name"
    )


def parse_lines(
    lines: DataFrame, feed: Feed, split_sql: str = "split(line_text, ',', -1)"
) -> DataFrame:
    """Parse ``line_text``, adding the feed's typed columns and a rejection ``reason``.

    ``reason`` is null for valid lines. Otherwise it names the first failed check:
    ``field_count``, ``bad_value`` (a malformed or out-of-range number or date) or
    ``too_long``. Typed columns are undefined for malformed lines. ``split_sql`` is the
    SQL expression that returns a line's fields in the feed's column order.
    """
    fields = {
        name: f"get(_fields, {position})" for position, name in enumerate(feed.columns)
    }
    casts = [
        f"try_cast(if({fields[name]} = '', NULL, {fields[name]}) AS {data_type}) AS `{name}`"
        for name, data_type in feed.columns.items()
    ]
    type_checks = [
        _is_valid_field(fields[name], f"`{name}`", data_type)
        for name, data_type in feed.columns.items()
        if data_type != "string"
    ]
    too_long_checks = [
        f"length(`{name}`) > {feed.text_width}" for name in feed.text_columns
    ]
    reason_sql = f"""
        CASE WHEN size(_fields) <> {len(fields)} THEN 'field_count'
             WHEN NOT ({" AND ".join(type_checks) or "true"}) THEN 'bad_value'
             WHEN {" OR ".join(too_long_checks) or "false"} THEN 'too_long' END"""
    # Single-row generators stop predicate pushdown from re-evaluating these expressions, and give
    # each step its own codegen method that is small enough for the JVM to compile.
    return (
        lines.selectExpr("*", f"explode(array({split_sql})) AS _fields")
        .selectExpr("*", f"inline(array(struct({', '.join(casts)})))")
        .selectExpr(
            *lines.columns, *feed.columns, f"explode(array({reason_sql})) AS reason"
        )
    )


def _is_valid_field(raw_field: str, parsed_value: str, data_type: str) -> str:
    """Build a SQL predicate that a field is empty, or casts and matches its type's format.

    A cast alone would accept ``2020`` as a date. Integers that round-trip to the same string
    skip the regex match, which avoids the slowest step for most lines.
    """
    matches_format = f"{raw_field} RLIKE r'^ *{_TYPE_PATTERNS[data_type]} *\\z'"
    if data_type in ("int", "bigint"):
        matches_format = f"{raw_field} = string({parsed_value}) OR {matches_format}"
    return f"({raw_field} = '' OR {parsed_value} IS NOT NULL AND ({matches_format}))"


def get_accepted_rows(
    parsed_lines: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Return the valid rows, with any extra columns followed by the feed's columns."""
    return parsed_lines.filter("reason IS NULL").select(*extra_columns, *feed.columns)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name and rejection reason."""
    return parsed_lines.filter("reason IS NOT NULL").select(
        "file_name", "reason", "line_text"
    )


def clear_valid_line_text(parsed_lines: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for valid lines, where it duplicates the typed columns."""
    return parsed_lines.withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )
