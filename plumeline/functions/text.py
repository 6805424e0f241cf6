"""String expressions for IDs, tag names and error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

from plumeline.functions.clock import exact_epoch_seconds
from plumeline.functions.columns import ColumnOrName, as_column


def epoch_text(ts: ColumnOrName) -> Column:
    """Format epoch seconds, trimming trailing zeros but keeping at least one decimal: ``1705277400.0``, ``1705277400.25``."""
    trimmed = rtrim(exact_epoch_seconds(ts).cast("string"), lit("0"))
    return concat(trimmed, when(trimmed.endswith("."), "0").otherwise(""))


def reading_id(ts: ColumnOrName = "ts") -> Column:
    """Build the row ID used by the dashboard, or return null if any component is null.

    Plant, type and tag are concatenated without a delimiter, so IDs can collide. Never use it as a key.
    """
    return concat("plant", "type", "tag", lit("|"), epoch_text(ts))


def quantity_of(tag: ColumnOrName = "tag") -> Column:
    """Extract the text after the last dot (``SO2`` from ``STK-12.SO2``), or null if there is no dot."""
    tag = as_column(tag)
    return when(tag.contains("."), substring_index(tag, ".", -1))


def station_of(tag: ColumnOrName = "tag") -> Column:
    """Extract the text before the last dot (``STK-12`` from ``STK-12.SO2``), or null if there is no dot."""
    return left(tag, length(tag) - length(quantity_of(tag)) - 1)


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))


def normalise_error(error: ColumnOrName = "error") -> Column:
    """Mask the numbers in an error message, so that similar errors group together."""
    return regexp_replace(error, "[0-9]+", "#")


def safe_folder_name(text: ColumnOrName) -> Column:
    """Build a short, filesystem-safe name with a hash suffix to avoid collisions."""
    prefix = regexp_replace(left(text, lit(40)), r"[^\w-]", "_")
    return concat(prefix, lit("-"), md5(text))
