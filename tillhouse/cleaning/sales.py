"""Cleaned sales: screened lines enriched from lookup tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.cleaning import lookups
from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.cleaning.screening import PASSTHROUGH_FIELDS
from tillhouse.operators.joins import Join, choose_join_strategy
from tillhouse.schemas import CUSTOMER_IDENTITY, PRODUCT_ATTRIBUTES
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources import inputs
from tillhouse.sources.folder import TableFolder


@dataclass(frozen=True)
class Lookup:
    """A lookup table, unique on the join ``key``, that adds cleaned columns to sales lines."""

    name: str
    key: str
    supplies: tuple[str, ...]
    build: Callable[["CleanSales"], DataFrame]


def _build_region_lookup(sales: "CleanSales") -> DataFrame:
    if sales.store_regions is None:
        raise ValueError(
            "The region of a line comes from the store regions; none were given."
        )
    return lookups.region_lookup(sales.store_regions)


def _build_product_lookup(sales: "CleanSales") -> DataFrame:
    return lookups.product_lookup(sales.lines.raw)


def _build_customer_lookup(sales: "CleanSales") -> DataFrame:
    return lookups.resolve_customers(sales.lines)


def _build_delivery_medians(sales: "CleanSales") -> DataFrame:
    return lookups.delivery_medians(lookups.delivery_histogram(sales.lines))


REGIONS = Lookup("region_lookup", "store_id", ("region",), _build_region_lookup)
PRODUCTS = Lookup(
    "product_lookup", "product_id", PRODUCT_ATTRIBUTES, _build_product_lookup
)
CUSTOMERS = Lookup(
    "customer_lookup", "customer_id", CUSTOMER_IDENTITY, _build_customer_lookup
)
DELIVERY_MEDIANS = Lookup(
    "delivery_medians", "shipping_method", ("median_days",), _build_delivery_medians
)

# Join the largest lookup first, so any shuffle it needs runs before other joins widen the rows.
LOOKUPS = (CUSTOMERS, PRODUCTS, REGIONS, DELIVERY_MEDIANS)


class CleanSales:
    """One typed, reconciled and flagged row per transaction, with columns computed on demand.

    Each lookup is built lazily, when one of its columns is first selected. It is written to
    ``folder`` if one is given, and checkpointed otherwise.
    """

    def __init__(
        self,
        lines: Lines,
        store_regions: DataFrame | None = None,
        folder: TableFolder | None = None,
    ):
        self.lines = lines
        self.store_regions = store_regions
        self._folder = folder
        self._built: dict[Lookup, DataFrame] = {}

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str) -> "CleanSales":
        """Create cleaned sales from the extract in ``data_dir`` using the default rules."""
        return cls(
            Lines.of_extract(spark, data_dir),
            inputs.read_store_regions(spark, data_dir),
        )

    def select(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None
    ) -> DataFrame:
        """Select ``transaction_id``, the given cleaned or screened columns, and their join keys.

        Lookup columns must be selected by name and cannot be used in ``among`` or ``where``.
        """
        names = [name for name in columns if isinstance(name, str)]
        needs_imputation = "delivery_days" in names
        if needs_imputation:
            names += ["reported_delivery_days", "median_days"]
        required = [lookup for lookup in LOOKUPS if set(lookup.supplies) & set(names)]
        exclude = {
            KEY,
            "delivery_days",
            *[name for lookup in required for name in lookup.supplies],
        }
        unique_names = dict.fromkeys(names + [lookup.key for lookup in required])

        df = self.lines.select(
            *[name for name in unique_names if name not in exclude],
            *[column for column in columns if isinstance(column, Column)],
            among=among,
            where=where,
        )
        joins = run_in_parallel(
            df.sparkSession, *[partial(self._join_for, lookup) for lookup in required]
        )
        for lookup, join in zip(required, joins):
            lookup_columns = [name for name in lookup.supplies if name in names]
            df = join(
                df,
                self.lookup(lookup).select(lookup.key, *lookup_columns),
                [lookup.key],
            )
        if needs_imputation:
            df = df.withColumn(
                "delivery_days", lookups.imputed_delivery_days(self.lines.rules)
            )
        return df

    def lookup(self, lookup: Lookup) -> DataFrame:
        if lookup not in self._built:
            table = lookup.build(self)
            self._built[lookup] = (
                self._folder.write(lookup.name, table)
                if self._folder
                else checkpoint(table)
            )
        return self._built[lookup]

    def _join_for(self, lookup: Lookup) -> Join:
        key_source = self.lines.raw if lookup.key in PASSTHROUGH_FIELDS else None
        return choose_join_strategy(self.lookup(lookup), key_source)
