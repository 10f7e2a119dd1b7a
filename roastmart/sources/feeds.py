"""Reading the feeds: Parquet tables, raw CSV feeds bound by header name, schema discovery."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart import schemas
from roastmart.sources.ledger import exact_path, plain_name

RECEIPTS = "receipt_lines"
INVENTORY = "pastry_stock"
TARGETS = "outlet_goals"
LANDING = "landed_files"
# Columns that a file of a feed may have beyond those of the first file read before it is read anew.
SPARE_COLUMNS = 16
# First rows of files that are read at the same time.
FILES_AT_ONCE = 16
# Rows in which a column mostly shows a value if it has any.
FIRST_ROWS = 1000

#: The column name of each cell of a first row.
Layout = tuple[str | None, ...]


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``, optionally only some columns."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def header_names(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Column names in the order the CSV header lists them (a one-line read)."""
    probe = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return probe.columns


def bind_by_name(raw: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select feed columns by name ignoring case and cast each to its type, NULL when it does not cast.

    Text columns keep their exact value: the text ``NULL`` stays text and white space is kept.
    Integers accept an optional sign and digits only.  A column missing from the
    header reads as NULL.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    out = []
    for name, dtype in fields:
        source = by_lower.get(name.lower())
        if source is None:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        value = F.col(f"`{source}`")
        if isinstance(dtype, T.StringType):
            # A quoted empty field reads as empty text; the feed means no value.
            out.append(F.when(value != "", value).alias(name))
        elif isinstance(dtype, T.IntegerType):
            out.append(F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast(dtype)).alias(name))
        else:
            out.append(value.try_cast(dtype).alias(name))
    return raw.select(*out)


def csv_options(reader):
    """Options shared by every feed read: header row, quoted multi-line values, nothing trimmed."""
    return (
        reader.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def text_cells(spark: SparkSession, path: str | list[str], width: int, header: bool) -> DataFrame:
    """The first ``width`` cells of every row as text, ``_c0`` and on, and the row's ``__file``; ``header`` leaves out first rows."""
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])
    rows = csv_options(spark.read).option("header", header).schema(text_schema).csv(path)
    return rows.select("*", F.col("_metadata.file_path").alias("__file"))


def labels(width: int) -> Column:
    """The cells of a row as column names are compared."""
    return F.transform(F.array(*[f"_c{i}" for i in range(width)]), lambda c: F.lower(F.trim(c)))


def file_headers(spark: SparkSession, path: str | list[str], width: int) -> dict[Layout, list[str]]:
    """The files that share a first row, by that row.  Nothing is read behind it, and empty files are left out."""

    def first_row(file: str) -> Layout | None:
        row = text_cells(spark, file, width, header=False).select(labels(width)).head()
        return row and tuple(row[0])

    files = [exact_path(plain_name(f)) for f in sorted(text_cells(spark, path, width, header=False).inputFiles())]
    found = defaultdict(list)
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for file, layout in zip(files, pool.map(first_row, files), strict=True):
            if layout:
                found[layout].append(file)
    return found


def whole_headers(spark: SparkSession, path: str | list[str], least: int = 0) -> tuple[dict[Layout, list[str]], int]:
    """``file_headers`` with room for every column of every file, and that number of cells."""
    width = max(least, len(header_names(spark, path))) + SPARE_COLUMNS
    headers = file_headers(spark, path, width)
    # A header that fills the last cell may go on behind it.
    while any(layout[-1] is not None for layout in headers):
        width *= 2
        headers = file_headers(spark, path, width)
    return headers, width


def names_columns(layout: Layout, names: list[str]) -> bool:
    """Whether a first row is a header.  Values are hardly ever column names, so a few names tell one among any extra columns."""
    known = len(set(layout) & set(names))
    return known >= 3 or known * 2 > len([c for c in layout if c is not None])


def without_headers(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rows without repeats of the header, which joined exports have between them."""
    at = next(i for i, name in enumerate(layout) if name)
    # One cell rules out nearly every row.
    alike = F.lower(F.trim(f"_c{at}")) == layout[at]
    return rows.where(F.when(alike, labels(len(layout)) != F.array(*[F.lit(c) for c in layout])).otherwise(True))


def read_feed(spark: SparkSession, path: str | list[str], fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read a raw CSV feed with a fixed schema, binding each file's columns by its own header.

    Files of one folder may order, spell in capitals or leave out columns differently.  All
    values are read as text by position; a file's first row says which column each position
    is.  Columns that the schema does not know may stand anywhere.  A file whose first row
    names no columns of the schema is an error.  An empty field reads as NULL; the text ``NULL``
    is kept.
    """
    names = [name.lower() for name, _ in fields]
    headers, width = whole_headers(spark, path, len(names))
    without = sorted(f for layout, files in headers.items() if not names_columns(layout, names) for f in files)
    if without:
        raise ValueError(f"no header row with the feed's column names in {', '.join(without[:5])}")
    # Files mostly share a few layouts.  Each is read by itself, so every file is read once.
    parts = []
    for layout, files in headers.items():
        # Rows with fewer cells than asked for are slow to read.
        named = layout[: max(i for i, name in enumerate(layout) if name) + 1]
        own = without_headers(text_cells(spark, path if len(headers) == 1 else files, len(named), header=True), named)
        held = [F.col(f"_c{layout.index(n)}").alias(n) for n in names if n in layout]
        parts.append(bind_by_name(own.select(*held), fields))
    if not parts:
        return bind_by_name(text_cells(spark, path, width, header=True).select().limit(0), fields)
    return reduce(DataFrame.unionByName, parts)


def read_receipt_feed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The raw receipts feed with its 55 typed columns."""
    return read_feed(spark, path, schemas.RECEIPT_FIELDS)


def read_inventory_feed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_feed(spark, path, schemas.INVENTORY_FIELDS)


def read_target_feed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_feed(spark, path, schemas.TARGET_FIELDS)


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both."""
    numbers = [T.IntegerType(), T.LongType(), T.DoubleType()]
    if a == b:
        return a
    if a in numbers and b in numbers:
        return max(a, b, key=numbers.index)
    if {a, b} == {T.DateType(), T.TimestampType()}:
        return T.TimestampType()
    return T.StringType()


def without_values(rows: DataFrame, columns: list[str]) -> list[str]:
    """Those of some text columns that are empty in every row."""
    if not columns:
        return []
    held = rows.agg(*[F.count(F.nullif(F.col(f"`{c}`"), F.lit(""))).alias(str(i)) for i, c in enumerate(columns)]).first()
    return [c for c, n in zip(columns, held, strict=True) if not n]


def csv_columns(spark: SparkSession, path: str) -> list[T.StructField]:
    """Columns of all CSV files of a folder with types inferred from their values.

    Files that share a header are read together, and their columns are merged by name,
    whatever their order or capitals.  Columns that only some files have follow the others.
    A column without any value says nothing about its type; it is text if no file has one.
    """
    headers, _ = whole_headers(spark, path)
    found: dict[str, T.StructField] = {}
    for files in sorted(headers.values()):
        own = path if len(headers) == 1 else files
        df = csv_options(spark.read).option("inferSchema", True).csv(own)
        texts = [f.name for f in df.schema if f.dataType == T.StringType()]
        # Only columns inferred as text may be empty ones, and the first rows rule out most of these.
        empty = without_values(df, without_values(df.limit(FIRST_ROWS), texts))
        for field in df.schema:
            key, dtype = field.name.strip().lower(), T.NullType() if field.name in empty else field.dataType
            known = found.setdefault(key, T.StructField(field.name.strip(), dtype))
            if known.dataType == T.NullType():
                known.dataType = dtype
            elif dtype != T.NullType():
                known.dataType = wider_type(known.dataType, dtype)
    return [T.StructField(f.name, T.StringType() if f.dataType == T.NullType() else f.dataType) for f in found.values()]


def discover_schema(spark: SparkSession, path: str, fmt: str, dataset: str | None = None) -> DataFrame:
    """Infer a dataset's columns, types and partition keys, as a catalog crawler would.

    CSV types are inferred from the data, by column name over all files; Parquet schemas are merged over all files and
    partition folders (``key=value``) are discovered.  Returns one row per column:
    dataset, position, column, type, is_partition.
    """
    if fmt == "csv":
        fields, partitions = csv_columns(spark, path), set()
    elif fmt == "parquet":
        df = spark.read.option("mergeSchema", True).parquet(path)
        one = df.select("_metadata.file_path").first()
        partitions = set(df.columns) - set(spark.read.parquet(one[0]).columns) if one else set()
        fields = df.schema.fields
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    rows = [
        (dataset or path, i + 1, f.name, f.dataType.simpleString(), f.name in partitions)
        for i, f in enumerate(fields)
    ]
    return spark.createDataFrame(
        rows, "dataset string, position int, column string, type string, is_partition boolean"
    )
