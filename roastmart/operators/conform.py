"""Conforming the clean zone into a star schema of five dimensions and three facts.

A dimension is the distinct projection of the clean receipts onto its
attribute columns, keyed by an MD5 of its natural key.  Distinctness is over
all attribute columns, so a natural key whose attributes changed over time
keeps one row per version, all sharing one id; nothing picks a "current"
version.  Facts swap their natural keys for ids by left lookups against the
dimensions, so a key with k versions yields k identical fact rows.

Every builder here is a lazy DataFrame function.  Joins are plain equi-joins:
Catalyst prunes the dimension to its key and id, and adaptive execution
broadcasts a dimension only when its measured size is under the broadcast
threshold, falling back to a sort-merge join (with skew splitting) beyond it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart import schemas
from roastmart.functions.keys import content_key, day_text, surrogate_id


def strict_int(text: Column) -> Column:
    """Text of an optional sign and digits as an int; anything else, or an overflow, is NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def dimension(df: DataFrame, columns: Sequence[Column | str], key: str, id_name: str) -> DataFrame:
    """Distinct rows of ``columns`` (NULL equal to NULL) plus ``id_name`` = MD5 of ``key``.

    Distinct is a grouping with partial aggregation, so repeated lines and attribute
    repeats collapse before the shuffle; only one row per version crosses it.
    """
    return df.select(*columns).distinct().withColumn(id_name, surrogate_id(F.col(key)))


def dim_staff(clean_receipts: DataFrame) -> DataFrame:
    return dimension(clean_receipts, schemas.STAFF_COLUMNS, "staffno", "staff_id")


def dim_customer(clean_receipts: DataFrame) -> DataFrame:
    cols = [strict_int(F.col(c)).alias(c) if c == "birthyear" else c for c in schemas.CUSTOMER_COLUMNS]
    return dimension(clean_receipts, cols, "customerno", "customer_id")


def dim_product(clean_receipts: DataFrame) -> DataFrame:
    return dimension(clean_receipts, schemas.PRODUCT_COLUMNS, "productno", "product_id")


def dim_outlet(clean_receipts: DataFrame) -> DataFrame:
    cols = [F.col(c).alias("neighbourhood") if c == "neighorhood" else c for c in schemas.OUTLET_COLUMNS]
    return dimension(clean_receipts, cols, "salesoutletno", "salesoutlet_id")


def dim_date(clean_receipts: DataFrame) -> DataFrame:
    """Trading days with the calendar columns as the feed gives them (not recomputed)."""
    days = clean_receipts.select("date", *schemas.CALENDAR_COLUMNS).distinct()
    return days.withColumn("date_id", surrogate_id(day_text(F.col("date")))).withColumn(
        "month_id", surrogate_id(F.col("monthname"))
    )


def resolve_keys(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural keys for ids by left lookups, one per ``(dimension, fact key, dim key, id)``.

    A NULL or unknown key matches nothing and gives a NULL id once.  Every version
    of a key matches, so the row repeats once per version; the natural key columns
    are kept for the caller to drop.
    """
    out = df
    for dim, fact_key, dim_key, id_name in lookups:
        pairs = dim.select(F.col(dim_key).alias(f"__{id_name}_key"), id_name)
        out = out.join(pairs, out[fact_key] == pairs[f"__{id_name}_key"], "left").drop(f"__{id_name}_key")
    return out


@dataclass
class Dimensions:
    staff: DataFrame
    customer: DataFrame
    product: DataFrame
    outlet: DataFrame
    date: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [
            ("dim_staff", self.staff),
            ("dim_customer", self.customer),
            ("dim_product", self.product),
            ("dim_outlet", self.outlet),
            ("dim_date", self.date),
        ]


def build_dimensions(clean_receipts: DataFrame) -> Dimensions:
    return Dimensions(
        staff=dim_staff(clean_receipts),
        customer=dim_customer(clean_receipts),
        product=dim_product(clean_receipts),
        outlet=dim_outlet(clean_receipts),
        date=dim_date(clean_receipts),
    )


def unusual_keys(lines: DataFrame, line_key: str, dim: DataFrame, key: str) -> DataFrame:
    """Keys of ``lines`` that do not have exactly one version in the dimension: ``__key`` and ``__versions`` (0 if unknown).

    Most keys have one version and need no lookup, so this stays far smaller than the
    dimension, and adaptive execution can broadcast it instead of moving the lines.
    """
    own = lines.where(F.col(line_key).isNotNull()).select(F.col(line_key).alias("__key"), F.lit(0).alias("__version"))
    held = dim.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.lit(1).alias("__version"))
    counts = own.distinct().unionByName(held).groupBy("__key").agg(F.sum("__version").alias("__versions"))
    return counts.where(F.col("__versions") != 1)


# (dimension attribute, line column, dimension key column, id column) for the sales lookups.
SALES_LOOKUPS = [
    ("date", "date", "date", "date_id"),
    ("outlet", "salesoutletno", "salesoutletno", "salesoutlet_id"),
    ("staff", "staffno", "staffno", "staff_id"),
    ("customer", "customerno", "customerno", "customer_id"),
    ("product", "productno", "productno", "product_id"),
]

MULTIPLICITY = "multiplicity"
# Lines with at most so many repeats are repeated where they are.
FEW_REPEATS = 16


def weighed_lines(lines: DataFrame, clean_receipts: DataFrame, dims: Dimensions) -> DataFrame:
    """Receipt lines with the unusual version counts of their keys, ``__v_<dimension>``, and their ``multiplicity``."""
    weight = F.lit(1).cast("long")
    for name, line_col, dim_key, _ in SALES_LOOKUPS:
        unusual = unusual_keys(clean_receipts, line_col, getattr(dims, name), dim_key).withColumnRenamed("__versions", f"__v_{name}")
        lines = lines.join(unusual, lines[line_col] == unusual["__key"], "left").drop("__key")
        weight = weight * F.greatest(F.coalesce(F.col(f"__v_{name}"), F.lit(1)), F.lit(1)).cast("long")
    return lines.withColumn(MULTIPLICITY, weight)


def with_ids(weighed: DataFrame) -> DataFrame:
    """The lines of ``weighed_lines`` as rows of the sales fact, with their ``multiplicity``."""
    ids = {"transaction_id": surrogate_id(F.col("transactionno"))}
    for name, line_col, _, id_name in SALES_LOOKUPS:
        key_text = day_text(F.col(line_col)) if line_col == "date" else F.col(line_col)
        ids[id_name] = F.when(F.coalesce(F.col(f"__v_{name}"), F.lit(1)) > 0, surrogate_id(key_text))
    return weighed.withColumns(ids)


def compact_fact_sales(clean_receipts: DataFrame, dims: Dimensions) -> DataFrame:
    """The sales fact with one row per distinct line and a ``multiplicity`` column.

    A line whose keys have v_date, v_outlet, v_staff, v_customer and v_product
    attribute versions stands for that many identical fact rows (the product of the
    v's, each at least 1).  Reports aggregate with this weight, which gives exactly
    the totals of the expanded fact without materialising its repeats.
    """
    lines = clean_receipts.select(*schemas.LINE_COLUMNS).distinct()
    # Ids are long and do not compress, so they are made after the lookups.
    return with_ids(weighed_lines(lines, clean_receipts, dims)).select(*schemas.FACT_SALES_COLUMNS, MULTIPLICITY)


def expand_multiplicity(
    compact: DataFrame, columns: Sequence[str], rows_per_task: int = 2_000_000, finish: Callable[[DataFrame], DataFrame] = lambda dealt: dealt
) -> DataFrame:
    """One physical row per unit of ``multiplicity``; the repeats are identical.

    A few lines may stand for most of the rows.  They are cut into shares of at most
    ``rows_per_task / 20`` rows, and the shares dealt to as many tasks as their rows need.  Lines
    with ``FEW_REPEATS`` or less stay in their tasks, as moving them costs more than it evens out.
    ``finish`` makes the columns that are better made after that, once for each share.
    """
    share = max(1, rows_per_task // 20)
    repeats = F.col(MULTIPLICITY)
    heavy = compact.agg(F.sum(F.when(repeats > FEW_REPEATS, repeats))).first()[0] or 0
    if heavy > rows_per_task:
        shares = F.sequence(F.lit(0), F.ceil(repeats / share) - 1)
        dealt = compact.where(repeats > FEW_REPEATS).withColumn("__share", F.explode(shares)).repartition(heavy // rows_per_task)
        dealt = dealt.withColumn(MULTIPLICITY, F.least(F.lit(share), repeats - F.col("__share") * share)).drop("__share")
        compact = compact.where(repeats <= FEW_REPEATS).unionByName(dealt)
    return finish(compact).select(*columns, F.explode(F.array_repeat(F.lit(0), repeats.cast("int")))).select(*columns)


def fact_sales(clean_receipts: DataFrame, dims: Dimensions) -> DataFrame:
    """Distinct receipt lines with date, outlet, staff, customer and product swapped for ids.

    A line appears once per combination of matching dimension rows; the repeats are
    identical, so they are produced from the compact fact's multiplicity.
    """
    lines = clean_receipts.select(*schemas.LINE_COLUMNS).distinct()
    return expand_multiplicity(weighed_lines(lines, clean_receipts, dims), schemas.FACT_SALES_COLUMNS, finish=with_ids)


def _target_parts(targets: DataFrame) -> list[tuple[Column, T.DataType]]:
    return [(F.col(c), dtype) for c, dtype in schemas.TARGET_FIELDS]


def _split_month_label(targets: DataFrame) -> DataFrame:
    """``monthyear`` split at every single space: month name and year text (NULL if absent)."""
    pieces = F.split(F.col("monthyear"), " ")
    return targets.withColumn("__monthname", F.get(pieces, 0)).withColumn("year", F.get(pieces, 1))


def fact_sales_target(targets: DataFrame, dims: Dimensions, one_per_month: bool = False) -> DataFrame:
    """Monthly goals with outlet and month ids.

    By default a goal joins every trading day whose month name equals its own (any
    year), so it repeats once per such day; the row key then includes the matched
    day.  With ``one_per_month`` a goal matches its month once, by month name and year.
    """
    goals = _split_month_label(targets.select(*schemas.TARGET_COLUMNS).distinct())
    base_key = content_key(_target_parts(goals))
    if one_per_month:
        months = (
            dims.date.select(
                F.col("monthname").alias("__m_name"),
                F.col("year").cast("string").alias("__m_year"),
            )
            .where(F.col("__m_name").isNotNull() & F.col("__m_year").isNotNull())
            .distinct()
            .withColumn("month_id", surrogate_id(F.col("__m_name")))
        )
        matched = goals.join(
            months,
            (goals["__monthname"] == months["__m_name"]) & (goals["year"] == months["__m_year"]),
            "left",
        )
        keyed = matched.withColumn("salestargetno", base_key)
    else:
        days = dims.date.select(
            F.col("monthname").alias("__m_name"), F.col("date").alias("__m_day"), "month_id"
        )
        matched = goals.join(days, goals["__monthname"] == days["__m_name"], "left")
        keyed = matched.withColumn(
            "salestargetno", F.concat_ws("~", base_key, content_key([(F.col("__m_day"), T.DateType())]))
        )
    resolved = resolve_keys(keyed, [(dims.outlet, "salesoutletno", "salesoutletno", "salesoutlet_id")])
    return resolved.withColumn("sales_target_id", surrogate_id(F.col("salestargetno"))).select(
        *schemas.FACT_TARGET_COLUMNS
    )


def fact_inventory(inventory: DataFrame, dims: Dimensions) -> DataFrame:
    """Distinct stock rows with product, day and outlet swapped for ids; unknown keys kept with NULL ids."""
    rows = inventory.select(*schemas.INVENTORY_COLUMNS).distinct()
    key_parts = [
        (F.col("salesoutletno"), T.StringType()),
        (F.col("productno"), T.StringType()),
        (F.col("stoctquantity"), T.IntegerType()),
        (F.col("soldquantity"), T.IntegerType()),
        (F.col("waste"), T.IntegerType()),
        (F.col("wastepercentage"), T.StringType()),
        (F.col("transactiondate"), T.DateType()),
    ]
    keyed = rows.withColumn("inventoryno", content_key(key_parts))
    resolved = resolve_keys(
        keyed,
        [
            (dims.product, "productno", "productno", "product_id"),
            (dims.date, "transactiondate", "date", "date_id"),
            (dims.outlet, "salesoutletno", "salesoutletno", "salesoutlet_id"),
        ],
    )
    return resolved.withColumn("inventory_id", surrogate_id(F.col("inventoryno"))).select(
        *schemas.FACT_INVENTORY_COLUMNS
    )


def clean_receipts(raw_receipts: DataFrame) -> DataFrame:
    """Receipt lines as the clean zone stores them: ``transactiondate`` renamed ``date``."""
    return raw_receipts.select(*schemas.RECEIPT_COLUMNS).withColumnRenamed("transactiondate", "date")


def clean_inventory(raw_inventory: DataFrame) -> DataFrame:
    """Stock rows with ``date`` added as a copy of ``transactiondate`` (both kept)."""
    return raw_inventory.select(*schemas.INVENTORY_COLUMNS).withColumn("date", F.col("transactiondate"))


def clean_targets(raw_targets: DataFrame) -> DataFrame:
    """Monthly goals unchanged."""
    return raw_targets.select(*schemas.TARGET_COLUMNS)


@dataclass
class Star:
    """The conformed star: the sales fact and the five dimensions it references.

    ``fact`` has one row per fact row group and a ``multiplicity`` column: the compact
    fact from :func:`compact_fact_sales`, or a stored fact table with multiplicity 1.
    """

    fact: DataFrame
    dims: Dimensions

    @property
    def fact_sales(self) -> DataFrame:
        return expand_multiplicity(self.fact, schemas.FACT_SALES_COLUMNS)

    @property
    def staff(self) -> DataFrame:
        return self.dims.staff

    @property
    def customer(self) -> DataFrame:
        return self.dims.customer

    @property
    def product(self) -> DataFrame:
        return self.dims.product

    @property
    def outlet(self) -> DataFrame:
        return self.dims.outlet

    @property
    def date(self) -> DataFrame:
        return self.dims.date

    @classmethod
    def from_tables(cls, fact_sales_table: DataFrame, dims: Dimensions) -> "Star":
        """A star over a stored, already expanded sales fact."""
        return cls(fact=fact_sales_table.withColumn(MULTIPLICITY, F.lit(1).cast("long")), dims=dims)


def build_star(clean: DataFrame) -> Star:
    """Dimensions and the compact sales fact from clean receipts, as one lazy plan."""
    dims = build_dimensions(clean)
    return Star(fact=compact_fact_sales(clean, dims), dims=dims)


def star_from_receipts(receipt_lines: DataFrame) -> Star:
    return build_star(clean_receipts(receipt_lines))
