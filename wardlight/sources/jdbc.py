"""JDBC access to an external relational database. The caller supplies the URL and credentials."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.wardlight.jdbc."

# Spark type names are used as database column types, except for these overrides.
_DEFAULT_COLUMN_TYPES = {"string": "text"}
_DIALECT_COLUMN_TYPES = {
    "derby": {"string": "varchar(32672)"},
    "postgresql": {"timestamp": "timestamptz"},
}


@dataclass(frozen=True)
class Database:
    """A JDBC client. ``options`` are Spark JDBC options, such as ``user``; ``connections`` is a per-table limit."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Create a client for ``spark.wardlight.jdbc.url``, or return None if it is not set.

        Other settings with the same prefix are passed as JDBC options.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    def column_type(self, spark_type: str) -> str:
        """Map a Spark type to this database's column type."""
        dialect = self.url.split(":")[1]
        return (_DEFAULT_COLUMN_TYPES | _DIALECT_COLUMN_TYPES.get(dialect, {})).get(
            spark_type, spark_type
        )

    def read_query(self, query: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection. Intended for small results."""
        reader = self.spark.read.format("jdbc").options(
            **self.options, url=self.url, query=query
        )
        return _lowercase_column_names(reader.load())

    def read_table(self, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, with predicate pushdown and column pruning.

        Each connection reads one range of the integer ``key`` column, which the database serves from the key's index.
        """
        min_key, max_key = self.read_query(
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        ).first()
        ranges = (key, min_key or 0, max_key or 0, self.connections)
        return _lowercase_column_names(
            self.spark.read.jdbc(
                self.url, table, *ranges, properties=dict(self.options)
            )
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table in parallel. Tasks commit independently, so retries may add duplicates."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.options))

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's current schema."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            names = set()
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
            return names

    def execute(self, statements: Iterable[str]) -> list[int]:
        """Execute statements in a single transaction and return the number of rows affected by each."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    row_counts = [
                        jdbc_statement.executeLargeUpdate(sql) for sql in statements
                    ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            return row_counts

    @contextmanager
    def _connect(self) -> Iterator:
        if "driver" in self.options:
            # A driver loaded through --jars is not visible to DriverManager until Spark registers it.
            registry = getattr(
                self.spark._jvm,
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
            )
            registry.register(self.options["driver"])
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(column.lower() for column in df.columns))
