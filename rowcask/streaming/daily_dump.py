"""Continuous backup of an append-only table to SQL files partitioned by day.

::

    shop.payments-definition.sql
    data/batch-.../day=2024-01-31/    statements written by one micro-batch for one day
    manifest/                         stored table of per-file line counts, checksums and stats
    checkpoint/                       Spark's streaming checkpoint, which tracks consumed input
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegralType, StructType

from rowcask.dump.reader import TUPLE_KEY, extract_tuples, parse_typed_rows
from rowcask.errors import IncompleteDumpError, IntegrityError, OptionError
from rowcask.functions import dump_format
from rowcask.functions.constants import text
from rowcask.functions.ddl import create_table_sql, definition_template
from rowcask.functions.literals import tuple_text
from rowcask.functions.names import quote_name
from rowcask.functions.parsing import first_token, trim_bytes
from rowcask.operators.frames import aggregate
from rowcask.plans.chunks import DEFAULT_CHUNK_SIZE
from rowcask.storage.folder import Folder, escape_glob, unique_name
from rowcask.storage.stored_table import StoredTable

# Input partitions of a batch that share one file per day. Limits both file count and file size.
_INPUTS_PER_FILE = 8

# A file's path relative to ``data``, or the name of the definition file.
_FILE_EXPR = r"regexp_extract(path, '(batch-[^/]*/day=[^/]*/)?[^/]*$', 0) AS file"
_DAY_EXPR = "try_cast(regexp_extract(file, '/day=([^/]*)/') AS date) AS day"
_IS_DATA_FILE = "contains(file, '/')"

_FILE_STATS = (
    "count(tuple_text) AS n_rows",
    "min(key) AS min_key",
    "max(key) AS max_key",
    "sum(crc32(tuple_text)) AS checksum",
)


class DailyDump:
    """A continuous dump of ``schema.table``, stored at ``path``.

    A batch is committed only once the manifest records it with its batch ID, which guarantees
    exactly-once output across restarts. Late data simply adds a file to its day partition; there
    is no streaming state or watermark.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, table: str):
        self._spark = spark
        self._schema = schema
        self._table = table
        self._folder = Folder(spark, path)
        self._manifest = StoredTable(spark, self._folder.path("manifest"))

    def follow(
        self,
        stream_df: DataFrame,
        time_column: str,
        statement_size: int = DEFAULT_CHUNK_SIZE,
    ) -> DataStreamWriter:
        """Return a writer that appends a stream, partitioned by the day of a date or local time.

        Each file starts with its own session settings, so it can be loaded independently.
        """
        if statement_size < 1:
            raise OptionError("the statement size must be at least 1")

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self._manifest.properties().get("last_batch", -1):
                self._append(
                    self._lines_by_day(batch_df, time_column, statement_size), batch_id
                )

        if not self._manifest.parts():
            self._start(stream_df.schema)
        checkpoint = self._folder.path("checkpoint")
        return stream_df.writeStream.foreachBatch(append_batch).option(
            "checkpointLocation", checkpoint
        )

    def tuples(self) -> DataFrame:
        """Return the ``day`` and ``tuple_text`` of every row in the committed files."""
        lines_df = self._read(self._entries()).selectExpr(_FILE_EXPR, "value")
        return extract_tuples(lines_df.where(_IS_DATA_FILE), kept=[_DAY_EXPR])

    def daily_totals(self) -> DataFrame:
        """Return the row count, key range and CRC-32 sum per ``day``. The first column is the key.

        Totals reflect the files at commit time; use :meth:`verify` to detect later corruption.
        The files are rescanned only if the manifest has no totals, as in older dumps.
        """
        if not self._manifest.properties().get("has_totals"):
            keyed_df = self.tuples().selectExpr("*", f"{TUPLE_KEY} AS key")
            return aggregate(keyed_df, ["day"], *_FILE_STATS)
        # Null keys are dumped normally, but here the string 'NULL' fails the cast to bigint.
        min_key = "coalesce(bigint(IF(n_null_keys > 0, 'NULL', NULL)), min_key)"
        return aggregate(
            self._manifest.read().where(_IS_DATA_FILE),
            [_DAY_EXPR],
            "sum(n_rows) AS n_rows",
            f"min({min_key}) AS min_key",
            "max(max_key) AS max_key",
            "sum(checksum) AS checksum",
        )

    def verify(self) -> DataFrame:
        """Check each ``file`` against the manifest and return its ``status``: ``ok``, ``altered``,
        ``unlisted``, or ``missing`` if none of its lines can be read."""
        existing_entries = [
            name for name in self._entries() if self._folder.exists(name)
        ]
        actual_df = _compute_digests(
            self._read(existing_entries, ignoreCorruptFiles="true")
        ).toDF("file", "found")
        status = """CASE WHEN digest IS NULL THEN 'unlisted' WHEN found IS NULL THEN 'missing'
                         WHEN digest = found THEN 'ok' ELSE 'altered' END AS status"""
        return (
            self._manifest.read()
            .join(actual_df, "file", "full")
            .selectExpr("file", status)
        )

    def restore(self, target: StoredTable) -> DataFrame:
        """Overwrite ``target`` from the dump, or raise :class:`IntegrityError` if it is corrupt."""
        if invalid_row := self.verify().where("status <> 'ok'").first():
            raise IntegrityError(
                f"{invalid_row.file} of {self._folder.root} is {invalid_row.status}"
            )
        row_schema = StructType.fromJson(self._manifest.properties()["columns"])
        return target.replace(parse_typed_rows(self.tuples(), row_schema))

    def _start(self, row_schema: StructType) -> None:
        name = (
            dump_format.file_stem(self._schema, self._table)
            + dump_format.DEFINITION_SUFFIX
        )
        definition = definition_template(
            use_database=True, add_drop_table=False
        ).format(
            schema=quote_name(self._schema),
            create_sql=create_table_sql(self._table, row_schema, None),
        )
        if not self._folder.exists(name):
            self._folder.write_bytes(name, definition.encode())
        has_integer_key = isinstance(row_schema[0].dataType, IntegralType)
        self._commit(name, columns=row_schema.jsonValue(), has_totals=has_integer_key)

    def _append(self, lines_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"data/{unique_name(f'batch-{batch_id}')}"
        lines_df.write.partitionBy("day").text(self._folder.path(batch_dir))
        self._commit(batch_dir, last_batch=batch_id)

    def _commit(self, name: str, **properties: object) -> None:
        """Read back a new file or folder and commit its digests to the manifest."""
        lines_df = self._read([name])
        properties = {**self._manifest.properties(), **properties}
        digests_df = (
            _compute_digests_and_stats(lines_df)
            if properties.get("has_totals")
            else _compute_digests(lines_df)
        )
        parts = [*self._manifest.parts(), self._manifest.write_part(digests_df)]
        entries = [*properties.get("entries", []), name]
        self._manifest.commit(
            parts, digests_df.schema, {**properties, "entries": entries}
        )

    def _entries(self) -> list[str]:
        if not (properties := self._manifest.properties()):
            raise IncompleteDumpError(
                f"there is no continuous dump in {self._folder.root}"
            )
        return properties["entries"]

    def _read(self, names: list[str], **options: str) -> DataFrame:
        paths = [escape_glob(self._folder.path(name)) for name in names]
        reader = self._spark.read.options(recursiveFileLookup="true", **options)
        return reader.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS path", "value"
        )

    def _lines_by_day(
        self, df: DataFrame, time_column: str, statement_size: int
    ) -> DataFrame:
        """Render each row as a SQL line, adding INSERT headers and terminators where needed."""
        tuples_df = df.selectExpr(
            f"date({quote_name(time_column)}) AS day",
            f"spark_partition_id() div {_INPUTS_PER_FILE} AS share",
            f"{tuple_text(df.schema)} AS tuple",
        )
        # Set the partition count explicitly: AQE coalesces by size and ignores file open overhead.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        file_window = "OVER (PARTITION BY day, share ORDER BY tuple)"
        numbered_df = tuples_df.repartition(n_partitions, "day", "share").selectExpr(
            "*",
            f"row_number() {file_window} - 1 AS place",
            f"lead(true) {file_window} IS NULL AS is_last",
        )
        settings = dump_format.DATA_FILE_SETTINGS + dump_format.use_statement(
            self._schema
        )
        line_expr = f"""concat(
            IF(place = 0, {text(settings)}, ''),
            IF(place % {statement_size} = 0, {text(dump_format.insert_line(self._table))}, ''),
            tuple,
            IF(is_last OR (place + 1) % {statement_size} = 0, ';', ',')) AS line"""
        return numbered_df.sortWithinPartitions("day", "share", "place").selectExpr(
            "day", line_expr
        )


def _compute_digests(lines_df: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute a ``digest`` and any ``extra_aggs`` over the lines of each ``file``."""
    checksum = "sum(CAST(xxhash64(value) AS decimal(28, 0)))"
    digest = f"struct(count(*) AS n_lines, {checksum} AS hash) AS digest"
    return (
        aggregate(lines_df, ["path"], digest, *extra_aggs)
        .selectExpr(_FILE_EXPR, "*")
        .drop("path")
    )


def _compute_digests_and_stats(lines_df: DataFrame) -> DataFrame:
    """Run :func:`_compute_digests`, adding per-file tuple statistics and ``n_null_keys``."""
    tuple_expr = (
        f"IF(startswith(value, '('), {trim_bytes('value', 0, 1)}, NULL) AS tuple_text"
    )
    key_expr = f"try_cast({first_token('tuple_text')} AS bigint) AS key"
    keyed_df = lines_df.selectExpr("*", tuple_expr).selectExpr("*", key_expr)
    return _compute_digests(
        keyed_df, *_FILE_STATS, "count(tuple_text) - count(key) AS n_null_keys"
    )
