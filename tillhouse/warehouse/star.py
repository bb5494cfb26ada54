"""Star schema interface for reports, backed by stored tables or computed from the raw extract.

All reports share two definitions. *Net lines* are the fact rows that were not cancelled,
including returned lines. An *order* is one customer's lines on one date, because the POS terminals
reuse order IDs across customers and dates.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning import lookups
from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.cleaning.sales import CleanSales
from tillhouse.functions import dates
from tillhouse.operators.joins import choose_join_strategy
from tillhouse.rules import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, CleaningRules
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources import inputs
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.facts import has_required_ids, has_valid_date_and_flags
from tillhouse.warehouse.release import Release, is_warehouse

ORDER_KEY_COLUMNS = ("customer_id", "order_date")

ATTRIBUTES_BY_ENTITY = {
    "customer": CUSTOMER_ATTRIBUTES,
    "product": PRODUCT_ATTRIBUTES,
    "store": STORE_ATTRIBUTES,
}


def _combine_conditions(first: Column, second: Column | None) -> Column:
    return first if second is None else first & second


class Star(ABC):
    """Base class for reading selected fact columns and the dimension tables."""

    spark: SparkSession
    calendar: Calendar
    lines: Lines
    dim_date: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame

    @abstractmethod
    def facts(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Select ``transaction_id`` and the given columns from fact rows matching both filters.

        The date is exposed as ``order_date``. ``delivery_days`` can only be selected by name.
        See :meth:`Lines.select` for when to use ``among`` or ``where``.
        """

    def net_lines(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Like :meth:`facts`, but excluding cancelled rows."""
        return self.facts(
            *columns,
            among=among,
            where=_combine_conditions(F.col("is_net_revenue"), where),
        )

    def screened_net_lines(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Select net lines with access to validated columns that the fact table omits."""
        is_net = has_valid_date_and_flags(self.calendar) & F.col("is_net_revenue")
        return self.lines.select(
            *columns,
            among=_combine_conditions(has_required_ids(), among),
            where=_combine_conditions(is_net, where),
        )

    def combinations(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the distinct combinations of the given fact columns."""
        return self.facts(*columns, where=where).select(*columns).distinct()

    def with_attributes(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join customer, product and store attributes to fact rows by their IDs.

        The join keys can be heavily skewed toward one customer, product or store. Where possible,
        aggregate by ID first and use a plain join instead.
        """
        requested_attributes = {
            entity: columns
            for entity, names in ATTRIBUTES_BY_ENTITY.items()
            if (columns := [name for name in names if name in attributes])
        }

        def prepare_join(entity: str) -> Callable[[DataFrame], DataFrame]:
            lookup = self.lookup(entity, f"{entity}_id", *requested_attributes[entity])
            return partial(
                choose_join_strategy(lookup, self._id_source),
                lookup=lookup,
                on=[f"{entity}_id"],
            )

        for join in run_in_parallel(
            df.sparkSession,
            *[partial(prepare_join, entity) for entity in requested_attributes],
        ):
            df = join(df)
        return df

    def dimension(self, entity: str) -> DataFrame:
        """Return the ``customer``, ``product`` or ``store`` dimension, keyed by ``<entity>_id``."""
        return getattr(self, f"dim_{entity}")

    def dimension_keys(self, entity: str) -> DataFrame:
        return self.dimension(entity).select(f"{entity}_id")

    @property
    def named_products(self) -> DataFrame:
        """The product dimension. May omit products whose attributes are all null."""
        return self.dim_product

    @property
    def customer_identities(self) -> DataFrame:
        """The customer dimension. May omit the latest segment."""
        return self.dim_customer

    @abstractmethod
    def lookup(self, entity: str, *columns: str) -> DataFrame:
        """Return the given dimension columns as a lookup table that is cheap to read repeatedly."""

    @property
    @abstractmethod
    def _id_source(self) -> DataFrame:
        """A stored table whose join key distribution approximates that of the fact table."""


class StoredStar(Star):
    """Star schema read from a warehouse folder, so reports do not repeat any cleaning.

    Uses the latest validated snapshot, including batches published before it was opened.
    Raises :class:`NotReleasedError` on opening if there is no such snapshot.
    """

    def __init__(
        self,
        folder: TableFolder,
        rules: CleaningRules = DEFAULT_RULES,
        release: Release | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.release = release or Release.current(folder, rules=rules)
        self.calendar = self.release.calendar

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.release.read("fact_sales")

    @property
    def dated_facts(self) -> DataFrame:
        return self.fact_sales.withColumn("order_date", dates.key_to_date("date_key"))

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return self.release.read("rejected_lines")

    def facts(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        return self.dated_facts.filter(
            _combine_conditions(_combine_conditions(F.lit(True), among), where)
        ).select(KEY, *columns)

    def between(self, start_date: date, end_date: date) -> "StoredStar":
        """Return a copy with facts filtered to an inclusive date range, skipping other files."""
        filtered_star = StoredStar(self.folder, release=self.release)
        filtered_star.calendar = Calendar(
            max(start_date, self.calendar.first_day),
            min(end_date, self.calendar.last_day),
        )
        filtered_star.fact_sales = self.fact_sales.filter(
            F.col("year").between(start_date.year, end_date.year)
            & F.col("date_key").between(
                dates.date_to_key(start_date), dates.date_to_key(end_date)
            )
        )
        return filtered_star

    @cached_property
    def lines(self) -> Lines:
        return Lines(
            self.release.read("unique_lines"), self.release.rules, has_copies=False
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.release.read("dim_date")

    @cached_property
    def dim_store(self) -> DataFrame:
        return self.release.read("dim_store")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.release.read("dim_product")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.release.read("dim_customer")

    def lookup(self, entity: str, *columns: str) -> DataFrame:
        return self.dimension(entity).select(*columns)

    @property
    def _id_source(self) -> DataFrame:
        return self.fact_sales


class ExtractStar(Star):
    """Star schema computed on demand from the raw tables in a data folder, without being stored.

    Each report cleans only the columns and builds only the dimensions it needs. For one report
    this is much cheaper than a full build; for many, build once and use :class:`StoredStar`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        calendar: Calendar = DEFAULT_CALENDAR,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = calendar
        self.lines = Lines(inputs.read_extract(spark, data_dir), rules)
        self._sales = CleanSales(self.lines)

    def facts(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        return self._sales.select(*columns, **self._admitting(among, where))

    def combinations(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the distinct combinations of the given fact columns.

        Duplicate lines do not affect the result, so the line deduplication shuffle is skipped.
        """
        df = self.lines.select_with_copies(*columns, **self._admitting(None, where))
        return df.select(*columns).distinct()

    def dimension_keys(self, entity: str) -> DataFrame:
        return self.lines.raw.select(f"{entity}_id").dropna().distinct()

    @cached_property
    def named_products(self) -> DataFrame:
        return lookups.product_lookup(self.lines.raw)

    @cached_property
    def customer_identities(self) -> DataFrame:
        age_band = dimensions.age_band(F.col("customer_age"))
        return lookups.resolve_customers(self.lines).withColumn("age_band", age_band)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar)

    @cached_property
    def dim_store(self) -> DataFrame:
        store_regions = inputs.read_store_regions(self.spark, self.data_dir)
        return dimensions.dim_store_of_lines(self.lines, store_regions)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.lines.raw, self.named_products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer_of_lines(self.lines)

    def _admitting(
        self, among: Column | None, where: Column | None
    ) -> dict[str, Column]:
        return {
            "among": _combine_conditions(has_required_ids(), among),
            "where": _combine_conditions(
                has_valid_date_and_flags(self.calendar), where
            ),
        }

    def lookup(self, entity: str, *columns: str) -> DataFrame:
        dimension = (
            self.named_products if entity == "product" else self.dimension(entity)
        )
        return checkpoint(dimension.select(*columns))

    @property
    def _id_source(self) -> DataFrame:
        return self.lines.raw


def open_star(spark: SparkSession, path: str) -> Star:
    """Return a :class:`StoredStar` for a warehouse folder, otherwise an :class:`ExtractStar`."""
    folder = TableFolder(spark, path)
    return StoredStar(folder) if is_warehouse(folder) else ExtractStar(spark, path)
