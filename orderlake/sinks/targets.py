"""Publishing targets: where base tables and reports are written.

A target stores named tables. ``JdbcTarget`` writes to a database schema through
Spark's JDBC writer, in batches, with one connection per write task. ``FolderTarget``
keeps each table as Parquet in a shared folder, for lakes and for local runs.

Both write a table's new rows aside and put them in place in one step at the end, so a
write that fails halfway leaves the table as it was.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sinks.versions import Versions


def _check_lengths(df: DataFrame, max_lengths: dict[str, int] | None) -> DataFrame:
    """Fail the write when a string is longer than its declared length.

    The check is a ``raise_error`` inside the projection, so it runs in the write tasks
    themselves with no extra pass over the data.
    """
    if not max_lengths:
        return df
    checked = []
    for name in df.columns:
        limit = max_lengths.get(name)
        if limit is None:
            checked.append(F.col(name))
            continue
        too_long = F.length(F.col(name)) > F.lit(limit)
        checked.append(F.when(too_long, F.raise_error(
            F.concat(F.lit(f"value of {name} longer than {limit} characters: "), F.col(name))))
            .otherwise(F.col(name)).alias(name))
    return df.select(*checked)


# SQLSTATE values by which databases report an unknown table: the standard's, then those of
# PostgreSQL, Db2, Derby and SQL Server.
NO_SUCH_TABLE = frozenset({"42S02", "42P01", "42704", "42X05", "S0002"})


def sql_states(error: Exception) -> set[str]:
    """SQLSTATE values of the database errors behind an error raised by Spark."""
    cause, states = getattr(error, "java_exception", None) or getattr(error, "_origin", None), set()
    while cause is not None:
        with suppress(Py4JError):  # only database errors have a state
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states


class Target:
    """A place that stores named tables."""

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              max_lengths: dict[str, int] | None = None) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError

    def exists(self, spark: SparkSession, table: str) -> bool:
        raise NotImplementedError

    def create_if_absent(self, spark: SparkSession, table: str, schema: StructType,
                         max_lengths: dict[str, int] | None = None) -> bool:
        """Create an empty table with ``schema`` unless it exists; True if created."""
        if self.exists(spark, table):
            return False
        self.write(spark.createDataFrame([], schema), table, "errorifexists", max_lengths)
        return True


@dataclass
class FolderTarget(Target):
    """Tables as Parquet below ``<root>/<TABLE>`` in a shared file system.

    A replaced table keeps its last version beside the new one (see ``Versions``), so tables are to be
    read through ``read``. Rows are appended to the published version; Spark moves the files of all
    tasks there when the last one has ended, and each task's only once.
    """

    root: str

    def versions(self, spark: SparkSession, table: str) -> Versions:
        return Versions(spark, f"{self.root.rstrip('/')}/{table}")

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              max_lengths: dict[str, int] | None = None) -> None:
        versions = self.versions(df.sparkSession, table)
        current, checked = versions.current(), _check_lengths(df, max_lengths)
        if current and mode == "errorifexists":
            raise ValueError(f"table {table} exists")
        if current and mode == "append":
            checked.write.mode("append").parquet(current)
            return
        place = versions.spare()
        checked.write.mode("overwrite").parquet(place)
        versions.publish(place)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        current = self.versions(spark, table).current()
        if not current:
            raise FileNotFoundError(f"no table {table} in {self.root}")
        return spark.read.parquet(current)

    def exists(self, spark: SparkSession, table: str) -> bool:
        return self.versions(spark, table).current() is not None


@dataclass
class JdbcTarget(Target):
    """Tables in a database schema, written by Spark's JDBC writer.

    ``properties`` carries user, password, driver and driver-specific options such as
    ``sslConnection``; they come from the caller, never from this package.
    ``batch_size`` rows go in one insert batch and ``num_partitions`` caps the number of
    concurrent connections, so a large table does not open one per task.

    Rows first go to a table of their own, named ``<table>_NEW``. Spark may repeat a task whose rows a
    database already holds; if that table then has too many rows, the write fails. Otherwise one
    transaction moves the rows: it runs ``replace`` or ``append``, in which ``{table}``, ``{new}`` and
    ``{columns}`` stand for the names. By default a replaced table keeps its definition and grants. For
    tables whose columns change, a database that can rename within a transaction takes, for example,
    ``("DROP TABLE {table}", "ALTER TABLE {new} RENAME TO ORDER_SUMMARY")``.
    """

    url: str
    schema: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 200
    num_partitions: int | None = None
    append: tuple[str, ...] = ("INSERT INTO {table} ({columns}) SELECT {columns} FROM {new}", "DROP TABLE {new}")
    replace: tuple[str, ...] = ("DELETE FROM {table}", "INSERT INTO {table} ({columns}) SELECT {columns} FROM {new}", "DROP TABLE {new}")

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _options(self, table: str) -> dict[str, str]:
        options = {"url": self.url, "dbtable": self.qualified(table),
                   "batchsize": str(self.batch_size)}
        if self.num_partitions:
            options["numPartitions"] = str(self.num_partitions)
        options.update(self.properties)
        return options

    def write_options(self, table: str, max_lengths: dict[str, int] | None = None) -> dict[str, str]:
        """Options handed to Spark's JDBC writer for ``table``."""
        options = self._options(table)
        if max_lengths:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR({limit})" for name, limit in max_lengths.items())
        return options

    def save(self, df: DataFrame, table: str, mode: str, max_lengths: dict[str, int] | None) -> None:
        """Hand ``df`` to Spark's JDBC writer."""
        df.write.format("jdbc").options(**self.write_options(table, max_lengths)).mode(mode).save()

    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run the statements in one transaction."""
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"], True, jvm.java.lang.Thread.currentThread().getContextClassLoader())
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              max_lengths: dict[str, int] | None = None) -> None:
        spark, new, sent = df.sparkSession, f"{table}_NEW", Observation()
        if mode == "errorifexists":
            self.save(_check_lengths(df, max_lengths), table, mode, max_lengths)
            return
        self.save(_check_lengths(df, max_lengths).observe(sent, F.count(F.lit(1)).alias("rows")), new, "overwrite", max_lengths)
        stored = self.read(spark, new).count()
        if stored != sent.get["rows"]:
            raise RuntimeError(f"{new} holds {stored} rows instead of {sent.get['rows']}, since tasks were repeated; {table} is unchanged")
        if not self.exists(spark, table):
            self.save(df.limit(0), table, "errorifexists", max_lengths)
        names = {"table": self.qualified(table), "new": self.qualified(new), "columns": ", ".join(f'"{c}"' for c in df.columns)}
        self.execute(spark, [s.format(**names) for s in (self.append if mode == "append" else self.replace)])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self._options(table)).load()

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Whether the table is there. Any failure but "no such table" is raised, so that a
        timeout or a missing grant is never taken for an absent table."""
        try:
            self.read(spark, table).schema
            return True
        except Exception as error:
            if sql_states(error) & NO_SUCH_TABLE:
                return False
            raise
