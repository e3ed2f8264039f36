"""Serving tables in a relational database, accessed over JDBC.

The SQL is compatible with PostgreSQL and Apache Derby. Timestamps are stored without a time zone,
so Spark's JVMs should run in UTC.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.schemas import TableSpec
from doorward.session import is_local_mode
from doorward.sources.files import Folder

JDBC_URL_SETTING = "spark.doorward.jdbcUrl"

# Backoff in seconds before each retry of a transaction that failed due to lock contention.
RETRY_PAUSES = (0.1, 0.5, 2, 5, 15)
# SQLSTATE class for deadlocks, lock timeouts and serialization failures.
_ROLLBACK_SQLSTATE_CLASS = "40"

# Serialize a job's transactions per database, since concurrent DDL and identity inserts block each other.
_locks: dict[str, threading.RLock] = {}

Result = TypeVar("Result")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, properties and maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def is_postgresql(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    @property
    def options(self) -> dict[str, str]:
        """Connection properties plus the driver class, which Java cannot discover in a JAR added by Spark."""
        return {
            **({"driver": "org.postgresql.Driver"} if self.is_postgresql else {}),
            **self.properties,
        }


def get_configured_database(spark: SparkSession, folder: str) -> Database:
    """Return the database configured by ``spark.doorward.jdbcUrl``.

    If unset, local mode falls back to an embedded Derby database in ``folder``. Other processes
    cannot open an embedded database, so the setting is required on a cluster.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        return Database(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach."
        )
    derby_home = Folder(spark, folder).make_local()
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_home}/derby.log"
    )
    return Database(f"jdbc:derby:{derby_home}/database;create=true")


class Transaction:
    """Runs statements that Spark's JDBC source cannot issue. Not used to transfer table data."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters: str):
        """Execute a statement and return the first column of the first result row, if any."""
        statement = self._connection.prepareStatement(sql)
        try:
            for index, parameter in enumerate(parameters, start=1):
                statement.setString(index, parameter)
            if not statement.execute():
                return None
            result = statement.getResultSet()
            return result.getObject(1) if result.next() else None
        finally:
            statement.close()

    def create_if_absent(self, table: str, definition: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        matching_tables = metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        )
        is_absent = not matching_tables.next()
        matching_tables.close()
        if is_absent:
            self.execute(f"CREATE TABLE {table} ({definition})")
        return is_absent


class DatabaseTable:
    """A JDBC serving table, created with its constraints if it does not exist.

    Executors write to a staging table in parallel, then a single transaction moves the rows to the
    target table. Tasks retried after executor loss therefore add no duplicates, and readers never see
    partial writes. Committed appends are recorded in ``<name>_writes`` so they can be retried safely.
    Transactions rolled back due to a conflict with another writer are retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        spec: TableSpec,
        name: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.spec = spec
        self.name = name or spec.name
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a plain table name.")
        self._transact(self._create)

    def is_new(self) -> bool:
        return self._execute(f'SELECT MAX("id") FROM {self.name}') is None

    def has_write(self, write_id: str) -> bool:
        """Return whether an append with this id was committed. The id may end in a ``*`` wildcard."""
        pattern = re.sub(r"([!%_])", r"!\1", write_id).replace("*", "%")
        return (
            self._execute(
                f"SELECT COUNT(*) FROM {self.name}_writes WHERE write_id LIKE ? ESCAPE '!'",
                pattern,
            )
            > 0
        )

    def is_done(self, write_id: str) -> bool:
        return (
            self._execute(
                f"SELECT COUNT(*) FROM {self.name}_writes WHERE write_id = ?", write_id
            )
            > 0
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by id range. Filters are pushed down to the database."""
        min_id, max_id = (
            self._execute(f'SELECT {agg}("id") FROM {self.name}') or 0
            for agg in ("MIN", "MAX")
        )
        df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            column="id",
            lowerBound=min_id,
            upperBound=max_id + self.database.max_connections,
            numPartitions=self.database.max_connections,
            properties={"fetchsize": "10000", **self.database.options},
        )
        return df.select(
            *[
                F.col(name).cast(data_type)
                for name, data_type in self.spec.stored.items()
            ]
        )

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a new staging table and return its name. Row ids must be unique."""
        staging_table = f"staged_{uuid.uuid4().hex}"
        self._execute(
            f'CREATE TABLE {staging_table} ("id" BIGINT NOT NULL, {self._definitions()})'
        )
        options = {
            "numPartitions": str(self.database.max_connections),
            "batchsize": "10000",
        }
        with self._dropped_on_failure(staging_table):
            rows.select(*self.spec.stored).write.jdbc(
                self.database.url,
                staging_table,
                "append",
                {**options, **self.database.options},
            )
        return staging_table

    def append_staged(self, staging_table: str, write_id: str) -> None:
        """Append the staged rows with new database-generated ids."""

        def append_rows(transaction: Transaction) -> None:
            transaction.execute(f"INSERT INTO {self.name}_writes VALUES (?)", write_id)
            self._move(transaction, staging_table, [*self.spec.columns, "created_at"])

        with self._dropped_on_failure(staging_table):
            self._transact(append_rows)

    def replace_windows(
        self, staging_table: str, start: datetime | None, end: datetime | None
    ) -> None:
        """Replace rows whose ``window_start`` is in ``[start, end]`` with the staged rows, assigning new ids."""
        bounds = {
            op: bound.astimezone(UTC)
            for op, bound in {">=": start, "<=": end}.items()
            if bound
        }
        predicate = " AND ".join(
            ["1 = 1", *(f'"window_start" {op} CAST(? AS TIMESTAMP)' for op in bounds)]
        )

        def replace_rows(transaction: Transaction) -> None:
            parameters = [f"{bound:%Y-%m-%d %H:%M:%S.%f}" for bound in bounds.values()]
            transaction.execute(
                f"DELETE FROM {self.name} WHERE {predicate}", *parameters
            )
            self._move(transaction, staging_table, [*self.spec.columns, "created_at"])

        with self._dropped_on_failure(staging_table):
            self._transact(replace_rows)

    @staticmethod
    def replace_together(staging_tables: Mapping[DatabaseTable, str]) -> None:
        """Atomically replace the tables' contents with staged rows, preserving staged ids and table definitions."""
        if len({table.database.url for table in staging_tables}) != 1:
            raise ValueError("Only tables in one database can be replaced together.")

        def replace_all(transaction: Transaction) -> None:
            for table, staging_table in staging_tables.items():
                table._swap(transaction, staging_table)

        with ExitStack() as cleanup:
            for table, staging_table in staging_tables.items():
                cleanup.enter_context(table._dropped_on_failure(staging_table))
            next(iter(staging_tables))._transact(replace_all)

    def _swap(self, transaction: Transaction, staging_table: str) -> None:
        transaction.execute(f"TRUNCATE TABLE {self.name}")
        self._move(transaction, staging_table, list(self.spec.stored))
        next_id = (
            max(transaction.execute(f'SELECT MAX("id") FROM {self.name}') or 0, 0) + 1
        )
        transaction.execute(
            f'ALTER TABLE {self.name} ALTER COLUMN "id" RESTART WITH {next_id}'
        )

    def _move(
        self, transaction: Transaction, staging_table: str, columns: list[str]
    ) -> None:
        column_list = ", ".join(f'"{name}"' for name in columns)
        # Duplicates only come from rerun tasks. Check first, since deduplicating costs as much as the insert.
        has_duplicates = transaction.execute(
            f'SELECT COUNT(*) - COUNT(DISTINCT "id") FROM {staging_table}'
        )
        source = (
            f"(SELECT DISTINCT * FROM {staging_table}) AS once"
            if has_duplicates
            else staging_table
        )
        transaction.execute(
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {source}"
        )
        transaction.execute(f"DROP TABLE {staging_table}")

    def _create(self, transaction: Transaction) -> None:
        primary_key = '"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
        if transaction.create_if_absent(
            self.name, f"{primary_key}, {self._definitions()}"
        ):
            for time_col in self.spec.clocks:
                transaction.execute(
                    f'CREATE INDEX {self.name}_by_{time_col} ON {self.name} ("{time_col}")'
                )
        transaction.create_if_absent(
            f"{self.name}_writes", "write_id VARCHAR(255) PRIMARY KEY"
        )

    def _definitions(self) -> str:
        # Derby measures string length in UTF-16 code units, and a character may need two.
        units_per_char = 2 if self.database.is_derby else 1
        types = {
            name: f"VARCHAR({units_per_char * length})"
            for name, length in self.spec.max_lengths.items()
        }
        types["count"] = "INTEGER"
        required_columns = [
            f'"{name}" {types.get(name, "TIMESTAMP")} NOT NULL'
            for name in self.spec.columns
        ]
        return ", ".join(
            [*required_columns, '"created_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP']
        )

    @contextmanager
    def _dropped_on_failure(self, staging_table: str) -> Iterator[None]:
        try:
            yield
        except Exception:
            self._execute(f"DROP TABLE {staging_table}")
            raise

    def _execute(self, sql: str, *parameters: str):
        return self._transact(lambda transaction: transaction.execute(sql, *parameters))

    def _transact(self, operation: Callable[[Transaction], Result]) -> Result:
        retry_delays = iter(RETRY_PAUSES)
        while True:
            try:
                with _locks.setdefault(
                    self.database.url, threading.RLock()
                ), self._transaction() as transaction:
                    return operation(transaction)
            except Py4JJavaError as error:
                cause, delay = error.java_exception, next(retry_delays, None)
                is_sql_error = self.spark._jvm.Class.forName(
                    "java.sql.SQLException"
                ).isInstance(cause)
                if delay is None or not (
                    is_sql_error
                    and (cause.getSQLState() or "").startswith(_ROLLBACK_SQLSTATE_CLASS)
                ):
                    raise
                time.sleep(delay)

    @contextmanager
    def _transaction(self) -> Iterator[Transaction]:
        jvm = self.spark._jvm
        options = self.database.options
        if "driver" in options:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                options["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
