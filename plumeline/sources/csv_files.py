"""CSV support for lossless round trips and manually maintained config files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    substr,
    translate,
    url_decode,
    when,
)

from plumeline.functions.text import safe_folder_name
from plumeline.operators.skew import lookup
from plumeline.schemas import TAG_MASTER
from plumeline.sources.table import FileFormat

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Nulls are written as empty fields and empty strings as "". By default Spark reads both as null,
# so nullValue is set to a random sentinel that no file contains.
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options=_DIALECT,
    read_options=_DIALECT | {"multiLine": True, "nullValue": uuid.uuid4().hex},
)

CONFIG_HEADER = ",".join(TAG_MASTER.names)

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = r"(?:-?[0-9]+(?:\.[0-9]+)?)?"
_CONFIG_LINE_PATTERN = rf'\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},("{_NUMBER_PATTERN}"|{_NUMBER_PATTERN})\z'

_FILE_NAMES = "_file_names"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``line`` rows from a folder of CSV files or the output of ``write_config_files``.

    Files are read as text because Spark's CSV reader treats what follows an unclosed quote as part of that field.
    """
    lines = spark.read.schema("line string").text(folder)
    if "file" in lines.columns:
        return lookup(
            lines, spark.read.parquet(f"{folder}/{_FILE_NAMES}/list"), ["file"]
        ).select("file_name", "line")
    encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return lines.select(url_decode(encoded_name).alias("file_name"), "line")


def write_config_files(lines: DataFrame, folder: str) -> None:
    """Write lines as UTF-8 text, partitioned by file so that a large file can span multiple part files.

    Not every file name is a valid folder name, so the original names are stored in a hidden lookup table.
    """
    line = translate("line", "\r\n", "  ")
    # A byte order mark at the start of a part file would be stripped. Prepending an empty line is harmless.
    line = when(line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )
    file_key = concat(lit("_"), safe_folder_name("file_name")).alias("file")
    sorted_lines = lines.withColumn("file", file_key).sortWithinPartitions(
        "file", "line_id"
    )
    sorted_lines.select("file", line.alias("line")).write.partitionBy("file").text(
        folder
    )
    lines.select(file_key, "file_name").distinct().write.parquet(
        f"{folder}/{_FILE_NAMES}/list"
    )


def parse_config_lines(lines: DataFrame) -> DataFrame:
    """Parse tag settings from CSV lines, skipping empty lines and headers.

    A line is ``valid`` if it has four fields with well-formed quoting and the last is empty or a plain number.
    Malformed lines are kept verbatim in ``bad_line``, because a guessed threshold is worse than a missing one.
    """
    line = col("line")
    records = lines.where(~line.isin("", CONFIG_HEADER)).withColumn(
        "valid", line.rlike(_CONFIG_LINE_PATTERN)
    )
    # A line that doesn't match yields empty fields, which become null like any other empty field.
    fields = records.withColumns(
        {
            name: regexp_extract(line, _CONFIG_LINE_PATTERN, group)
            for group, name in enumerate(TAG_MASTER.names, 1)
        }
    )
    return fields.select(
        "file_name",
        "valid",
        *(
            _unquote(col(field.name)).cast(field.dataType).alias(field.name)
            for field in TAG_MASTER
        ),
        when(~col("valid"), line).alias("bad_line"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
