"""Read from and append to a relational database over JDBC. The caller supplies the connection settings.

JDBC converts timestamps through the JVM time zone, which shifts any that fall in a daylight saving (DST) gap.
If that zone has such gaps, timestamps are written as strings and cast by the database, and are corrected on
read using the hour and minute the database reports. Executors are assumed to use the driver's time zone.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from plumeline.functions.clock import DAY, MINUTE, period_number, plus_seconds
from plumeline.operators.rows import normalize_missing
from plumeline.session import is_local_mode

SETTINGS_PREFIX = "spark.plumeline.jdbc."

_DERBY_URL_PREFIX = "jdbc:derby:"
_BATCH_SIZE = 10_000
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` and additional ``options`` for Spark's JDBC source, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_in_memory: bool = False
    ) -> "Database":
        """Create a ``Database`` from the session's ``spark.plumeline.jdbc.*`` settings.

        With ``or_in_memory``, a local session that has no URL configured falls back to a new in-memory
        database. It is intended for trial runs and is visible only to this process.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(spark, options.pop("url"), options)
        if not (or_in_memory and is_local_mode(spark)):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(spark, f"{_DERBY_URL_PREFIX}memory:{uuid.uuid4().hex};create=true")

    def read(
        self, table: str, partition_column: str | None = None, slices: int = 8
    ) -> DataFrame:
        """Read a table or parenthesized subquery in up to ``slices`` range partitions of ``partition_column``.

        The column must be a timestamp, date or string. The first and last ranges are unbounded and the first
        includes nulls, so each row belongs to exactly one partition.
        """
        predicates = (
            self._ranges(table, self._quoted(partition_column), slices)
            if partition_column
            else None
        )
        df = self._fetch(table, predicates)
        minute_aliases = {
            name: f"minute_{i}" for i, name in enumerate(self._times_at_risk(df))
        }
        if not minute_aliases:
            return df
        minutes_sql = ", ".join(
            f"60 * {{fn HOUR({self._quoted(name)})}} + {{fn MINUTE({self._quoted(name)})}} AS {self._quoted(alias)}"
            for name, alias in minute_aliases.items()
        )
        corrected_timestamps = {
            name: plus_seconds(
                name,
                -pmod((period_number(name, MINUTE) - col(alias)) * MINUTE, lit(DAY)),
            )
            for name, alias in minute_aliases.items()
        }
        with_minutes_df = self._fetch(
            f"(SELECT whole.*, {minutes_sql} FROM (SELECT * FROM {table}) whole) timed",
            predicates,
        )
        return with_minutes_df.withColumns(corrected_timestamps).drop(
            *minute_aliases.values()
        )

    def append(
        self,
        df: DataFrame,
        table: str,
        replacing: Sequence[str] = (),
        connections: int = 8,
        clearing: str | None = None,
    ) -> None:
        """Atomically append ``df`` to ``table``, creating the table if it doesn't exist.

        Existing rows that match a new row on the ``replacing`` columns are deleted in the same transaction,
        so passing a key performs an upsert. Rows that match the SQL predicate ``clearing`` are also deleted.

        Spark tasks commit independently, so they write to a staging table that is then copied in one statement.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        timestamp_columns = self._times_at_risk(df)
        staged_df = df.withColumns(
            {name: col(name).cast("string") for name in timestamp_columns}
        )
        column_list = ", ".join(map(self._quoted, df.columns))
        select_list = ", ".join(
            (
                self._text_as_time(name)
                if name in timestamp_columns
                else self._quoted(name)
            )
            for name in df.columns
        )
        statements = [f"DELETE FROM {table} WHERE {clearing}"] if clearing else []
        if replacing:
            match_condition = " AND ".join(
                f"(staged.{key} = {table}.{key} OR staged.{key} IS NULL AND {table}.{key} IS NULL)"
                for key in map(self._quoted, replacing)
            )
            source = (
                f"(SELECT {select_list} FROM {staging_table})"
                if timestamp_columns
                else staging_table
            )
            statements.append(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {source} staged WHERE {match_condition})"
            )

        self.load(df.limit(0), table)
        self.load(staged_df.limit(0), staging_table)
        try:
            self._fill_exactly(staged_df, staging_table, connections)
            self.execute(
                *statements,
                f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def load(self, df: DataFrame, table: str, connections: int = 8) -> None:
        """Batch insert using at most ``connections`` connections. Faster than :meth:`append`, but not atomic."""
        if self._times_at_risk(df) and not df.isEmpty():
            self.append(df, table, connections=connections)
            return
        options = {
            "batchsize": str(_BATCH_SIZE),
            "numPartitions": str(connections),
            **self.options,
        }
        normalize_missing(df).write.jdbc(
            self.url, table, mode="append", properties=options
        )

    def between(self, column: str, start: date, end: date) -> str:
        """Return a SQL predicate for ``column`` between ``start`` and ``end``, inclusive."""
        return f"{self._quoted(column)} BETWEEN {_to_jdbc_literal(start)} AND {_to_jdbc_literal(end)}"

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _fill_exactly(
        self, df: DataFrame, staging_table: str, connections: int
    ) -> None:
        """Load the staging table and verify its row count, retrying on a mismatch.

        If an executor is lost just after committing, the retried task inserts duplicate rows.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self.load(df, staging_table, connections)
            if (
                self.read(
                    f"(SELECT COUNT(*) AS filled FROM {staging_table}) counted"
                ).first()[0]
                == expected_count
            ):
                return
            self.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"{staging_table} did not receive exactly {expected_count} rows in {_MAX_LOAD_ATTEMPTS} attempts"
        )

    def _fetch(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_BATCH_SIZE),
            **self.options,
        }
        if self.url.startswith(_DERBY_URL_PREFIX):
            # Spark stores strings in Derby as CLOBs, which Derby cannot compare.
            options["pushDownPredicate"] = "false"
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _times_at_risk(self, df: DataFrame) -> list[str]:
        if self.spark._jvm.java.time.ZoneId.systemDefault().getRules().isFixedOffset():
            return []
        return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]

    def _text_as_time(self, name: str) -> str:
        column = self._quoted(name)
        char_expr = f"CAST({column} AS CHAR(26))"
        if self.url.startswith(_DERBY_URL_PREFIX):
            # Derby's CAST converts through the JVM time zone, but its TIMESTAMP function doesn't.
            return f"TIMESTAMP({char_expr}) AS {column}"
        dialect_type = self._dialect().getJDBCType(
            self.spark._jvm.org.apache.spark.sql.types.DataTypes.TimestampNTZType
        )
        timestamp_type = (
            dialect_type.get().databaseTypeDefinition()
            if dialect_type.isDefined()
            else "TIMESTAMP"
        )
        return f"CAST({char_expr} AS {timestamp_type}) AS {column}"

    def _ranges(self, table: str, column: str, slices: int) -> list[str] | None:
        """Return range predicates that split the table into partitions of roughly equal size."""
        ((_, dtype),) = self._fetch(f"(SELECT {column} FROM {table}) sliced").dtypes
        bounds = (self._text_cuts if dtype == "string" else self._time_cuts)(
            table, column, slices
        )
        if not bounds:
            return None
        inner_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def _text_cuts(self, table: str, column: str, slices: int) -> list[str]:
        """Compute partition bounds for a string column in the database, since they depend on its collation."""
        from_clause = f"FROM {table} WHERE {column} IS NOT NULL"
        total_count = int(
            self._fetch(f"(SELECT COUNT(*) AS n {from_clause}) counted").first()[0]
        )
        bound_queries = (
            f"(SELECT {column} {from_clause} ORDER BY {column} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY) picked"
            for offset in sorted({total_count * i // slices for i in range(1, slices)})
        )
        return [
            self._dialect().compileValue(bound)
            for query in bound_queries
            for (bound,) in self._fetch(query).collect()
        ]

    def _time_cuts(self, table: str, column: str, slices: int) -> list[str]:
        """Compute date or timestamp partition bounds from daily row counts, so outliers don't skew the ranges."""
        daily_stats = self._fetch(
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {table}"
            f" WHERE {column} IS NOT NULL GROUP BY CAST({column} AS DATE)) days"
        ).collect()
        total_count, cumulative_count, bounds = (
            sum(count for *_, count in daily_stats),
            0,
            set(),
        )
        for min_ts, max_ts, count in sorted(daily_stats):
            fractions = (
                (total_count * i / slices - cumulative_count) / count
                for i in range(1, slices)
            )
            bounds.update(
                min_ts + (max_ts - min_ts) * fraction
                for fraction in fractions
                if 0 <= fraction < 1
            )
            cumulative_count += count
        return [_to_jdbc_literal(bound) for bound in sorted(bounds)]

    def _quoted(self, name: str) -> str:
        return self._dialect().quoteIdentifier(name)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _to_jdbc_literal(value: date) -> str:
    return (
        f"{{ts '{value.isoformat(' ')}'}}"
        if isinstance(value, datetime)
        else f"{{d '{value}'}}"
    )
