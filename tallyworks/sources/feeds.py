"""Schemas for the delimited feeds, and parsing of their lines into typed records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.functions import fields
from tallyworks.functions.genres import GENRE_COLUMNS
from tallyworks.operators.columns import with_columns_no_pushdown
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.latest import get_latest_per_key
from tallyworks.sources.lines import (
    UTF_8,
    has_raw_lines,
    read_lines,
    stream_lines,
    is_parquet_stream,
    extract_table_lines,
    text_lines,
)
from tallyworks.sources.tables import is_parquet, stream_parquet
from tallyworks.storage.files import find_first_data_file_name
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import Store


@dataclass(frozen=True)
class Feed:
    """The schema and format of one kind of delimited file.

    ``name`` is the feed's target table. If the files have a header row, ``header`` lists the
    source names of the columns in ``schema``.
    """

    name: str
    schema: StructType
    separator: str = ","
    quoted: bool = False
    header: Sequence[str] = ()
    encoding: str = UTF_8

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read typed records from raw files, a Parquet table or the output folder of a load."""
        return self._open(spark, path).select(self.schema.names)

    def read_current(self, spark: SparkSession, path: str) -> DataFrame:
        """Like :meth:`read`, but deduplicate raw lines by id, keeping the last occurrence."""
        records = self._open(spark, path)
        if "line_order" in records.columns:
            return self.last_per_id(records)
        return records.select(self.schema.names)

    def _open(self, spark: SparkSession, path: str) -> DataFrame:
        if (store := Store(spark, path)).version:
            return store.read(self.name)
        if not is_parquet(spark, path):
            return self.records(self.text_lines(spark.read.text(path)))
        table = spark.read.parquet(path)
        if has_raw_lines(table):
            return self.records(extract_table_lines(table, path, self.encoding))
        return table

    def last_per_id(self, records: DataFrame) -> DataFrame:
        """Return the last record in line order for each non-null id (the schema's first column)."""
        key_columns = self.schema.names[:1]
        keyed_records = records.dropna(subset=key_columns).select(
            "line_order", *self.schema.names
        )
        return get_latest_per_key(keyed_records, key_columns, ["line_order"]).drop(
            "line_order"
        )

    def stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        file_format: str | None = None,
    ) -> DataFrame:
        """Stream typed records from the raw or Parquet files that arrive under ``path``.

        A streaming row has no access to its file's header. Raw files with headers are therefore
        returned as lines, and the job must apply :meth:`batch_records` to each micro-batch.
        """
        if is_parquet_stream(spark, path, file_format) and not _has_line_files(
            spark, path
        ):
            records = stream_parquet(spark, path, self.schema, files_per_batch)
            return records.select(self.schema.names)
        line_stream = stream_lines(
            spark, path, files_per_batch, self.encoding, file_format
        )
        if self.header:
            return line_stream
        return self.records(_strip_file_markers(line_stream)).select(self.schema.names)

    def batch_records(self, batch: DataFrame) -> DataFrame:
        """Return the typed records of a :meth:`stream` micro-batch, which contains whole files.

        Any line with two or more of the declared column names as fields is treated as a header.
        """
        if not has_raw_lines(batch):
            return batch
        tokens = self._names(F.lower(fields.strip_bom_and_cr(F.col("raw_line"))))
        matched_names = F.array_intersect(
            tokens, F.lit([name.lower() for name in self.header])
        )
        lines = materialize(
            batch.withColumn("is_first", F.size(matched_names) > 1), "lines"
        )
        return self.records(lines).select(self.schema.names)

    def lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the feed's raw lines, decoded but not parsed."""
        return read_lines(spark, path, self.encoding, bool(self.header))

    def text_lines(self, scan: DataFrame) -> DataFrame:
        """Return the decoded, unparsed lines from a ``scan`` of text files."""
        return text_lines(scan, self.encoding, bool(self.header))

    def records(self, lines: DataFrame) -> DataFrame:
        """Apply :meth:`parse` to the data lines, skipping blank lines and headers.

        Column positions come from each file's header. If the header is missing or has none of the
        expected names, the file is read in schema order.
        """
        if not self.header:
            return self.parse(_drop_blank_lines(lines))
        data = self.data_lines(lines)
        layouts = self._unusual_layouts(lines)
        if layouts.isEmpty():
            return self.parse(data)
        positions = [
            F.coalesce(F.col("layout")[i], F.lit(i)) for i in range(len(self.header))
        ]
        data = join_lookup(data, materialize(layouts, "layouts"), "file_name", "left")
        return self.parse(data, positions).drop("layout")

    def _unusual_layouts(self, lines: DataFrame) -> DataFrame:
        """Return the column positions (-1 if missing) of files that deviate from schema order."""
        names = F.transform("names", F.lower)
        actual = F.array(
            *(F.array_position(names, name.lower()) - 1 for name in self.header)
        )
        expected = F.lit(list(range(len(self.header))))
        layouts = self.headers(lines).select(
            "file_name", actual.cast("array<int>").alias("layout")
        )
        mismatched = layouts.filter(
            (F.array_max("layout") >= 0) & (F.col("layout") != expected)
        )
        return mismatched.groupBy("file_name").agg(F.max("layout").alias("layout"))

    def parse(
        self, lines: DataFrame, positions: Sequence[Column] | None = None
    ) -> DataFrame:
        """Add ``fields`` and the schema's columns to each line. Unparseable values become null."""
        tokenized = lines.withColumn("fields", self.split(F.col("raw_line")))
        raw = dict(
            zip(
                self.schema.names, map(self.field, positions or range(len(self.schema)))
            )
        )
        typed = {
            c.name: fields.parse_as(F.col(c.name), c.dataType) for c in self.schema
        }
        return with_columns_no_pushdown(
            tokenized.withColumns(raw), fields=F.col("fields"), **typed
        )

    def headers(self, lines: DataFrame) -> DataFrame:
        """Return ``file_name`` and column ``names`` for each file with a non-blank first line."""
        first_lines = _drop_blank_lines(_strip_file_markers(lines.filter("is_first")))
        names = self._names(F.col("raw_line"))
        return with_columns_no_pushdown(first_lines, names=names).select(
            "file_name", "names"
        )

    def _names(self, line: Column) -> Column:
        return F.transform(self.split(line), lambda name: F.trim(self.content(name)))

    def data_lines(self, lines: DataFrame) -> DataFrame:
        """Return the non-blank lines after the header, stripped of BOMs and carriage returns."""
        return _drop_blank_lines(_strip_file_markers(lines.filter(~F.col("is_first"))))

    def split(self, line: Column) -> Column:
        """Split a line into an array of raw fields."""
        return (fields.split_quoted if self.quoted else fields.split_plain)(
            line, self.separator
        )

    def content(self, field: Column) -> Column:
        """Return a raw field's value, unquoted if the feed uses quoting."""
        return fields.unquote(field) if self.quoted else field

    def field(self, position: Column | int) -> Column:
        """Return a parsed line's value at 0-based ``position``, or null if it is out of range."""
        return self.content(F.get("fields", position))

    def has_all_fields(self) -> Column:
        """Check whether a parsed line has exactly as many fields as the schema."""
        return F.size("fields") == len(self.schema)


def _has_line_files(spark: SparkSession, path: str) -> bool:
    return bool(find_first_data_file_name(spark, path)) and has_raw_lines(
        spark.read.parquet(path)
    )


def _strip_file_markers(lines: DataFrame) -> DataFrame:
    return lines.withColumn("raw_line", fields.strip_bom_and_cr(F.col("raw_line")))


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~fields.is_blank(F.col("raw_line")))


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_SCHEMA = _build_schema(
    cust_id=LongType(), item_id=LongType(), amount_spent=DoubleType()
)

ORDERS = Feed("orders", ORDER_SCHEMA, quoted=True)

# The same files split on every comma, with quotes treated as literal characters.
PLAIN_ORDERS = Feed("orders", ORDER_SCHEMA)

RATINGS = Feed(
    "ratings",
    _build_schema(
        user_id=LongType(),
        movie_id=LongType(),
        rating=IntegerType(),
        rated_at=LongType(),
    ),
    separator="\t",
)

MOVIES = Feed(
    "movies",
    _build_schema(
        movie_id=LongType(),
        title=StringType(),
        release_date=StringType(),
        video_date=StringType(),
        url=StringType(),
        **dict.fromkeys(GENRE_COLUMNS, IntegerType()),
    ),
    separator="|",
    encoding="ISO-8859-1",
)

PEOPLE = Feed(
    "people",
    _build_schema(
        user_id=LongType(),
        full_name=StringType(),
        age=IntegerType(),
        friends=IntegerType(),
    ),
    quoted=True,
    header=("userID", "name", "age", "friends"),
)

SALES = Feed(
    "sales",
    _build_schema(
        sale_no=LongType(),
        transaction_date=DoubleType(),
        house_age=DoubleType(),
        distance_to_mrt=DoubleType(),
        convenience_stores=IntegerType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        unit_price=DoubleType(),
    ),
    quoted=True,
    header=(
        "No",
        "TransactionDate",
        "HouseAge",
        "DistanceToMRT",
        "NumberConvenienceStores",
        "Latitude",
        "Longitude",
        "PriceOfUnitArea",
    ),
)

REQUESTS = Feed("requests", _build_schema(request_id=LongType(), user_id=LongType()))
