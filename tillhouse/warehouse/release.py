"""Track which snapshot of a warehouse folder is published to readers.

A build withdraws the release before modifying any table, and publishes a new one as its last step,
after validating keys and totals. Incremental batches never modify the base tables: they write
their changes separately, under the batch number, and advance the release once validated.
If a job is interrupted or fails, readers get either a validated snapshot or an error.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.rules import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, CleaningRules
from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    FEED_SCHEMA,
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    STORED_FACT_SCHEMA,
    clean_schema,
)
from tillhouse.sources.folder import IncompleteTableError, TableFolder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.warehouse.facts import SOURCE_COLUMNS

# Schemas of the incrementally updated tables. The first column of each is its primary key.
TABLE_SCHEMAS = {
    "fact_sales": STORED_FACT_SCHEMA,
    "rejected_lines": clean_schema(*SOURCE_COLUMNS, "reasons"),
    "dim_customer": clean_schema("customer_id", *CUSTOMER_ATTRIBUTES),
    "dim_product": clean_schema("product_id", *PRODUCT_ATTRIBUTES),
    "dim_store": clean_schema("store_id", *STORE_ATTRIBUTES),
}
STAR_TABLES = (*TABLE_SCHEMAS, "dim_date")

_RELEASE_FILE = "release.json"


class NotReleasedError(IncompleteTableError):
    """Raised when the tables were never built, failed validation, or are being rebuilt."""


@dataclass(frozen=True)
class Release:
    """A snapshot of the ``tables`` of one ``build``, as of a given ``batch``."""

    folder: TableFolder
    build: str
    tables: tuple[str, ...]
    calendar: Calendar
    rules: CleaningRules = DEFAULT_RULES
    batch: int = 0

    @classmethod
    def candidate(
        cls,
        folder: TableFolder,
        tables: Sequence[str] = STAR_TABLES,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> "Release":
        """Create an unpublished release of the built tables, to validate before :meth:`issue`."""
        return cls(folder, uuid.uuid4().hex, tuple(tables), calendar)

    @classmethod
    def current(
        cls,
        folder: TableFolder,
        needed: Sequence[str] = STAR_TABLES,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> "Release":
        """Load the latest validated release. Raise if none exists or it lacks a required table."""
        manifest = folder.read_note(_RELEASE_FILE)
        if not manifest:
            raise NotReleasedError(
                f"There is no build in {folder.root} that passed its checks."
            )
        if missing := [name for name in needed if name not in manifest["tables"]]:
            raise NotReleasedError(
                f"The build in {folder.root} has no {', '.join(missing)}."
            )
        calendar = Calendar(*map(date.fromisoformat, manifest["days"]))
        base_release = cls(
            folder, manifest["build"], tuple(manifest["tables"]), calendar, rules
        )
        return replace(
            base_release, **next(base_release.updates.notes_descending("released"), {})
        )

    def following(self) -> "Release":
        """Return the release candidate for the next batch."""
        return replace(self, batch=self.batch + 1)

    def issue(self) -> None:
        """Publish this release to readers."""
        if self.batch:
            self.updates.write_note(
                f"released/{self.batch:010d}", {"batch": self.batch}
            )
        else:
            date_range = [day.isoformat() for day in astuple(self.calendar)]
            self.folder.write_note(
                _RELEASE_FILE,
                dict(build=self.build, tables=self.tables, days=date_range),
            )

    @property
    def updates(self) -> TableFolder:
        """The folder for incremental changes. Each build has its own."""
        return self.folder.subfolder(f"updates/{self.build}")

    @property
    def lines(self) -> KeyedTable:
        """The keyed table of raw source lines, populated by the first batch."""
        return self.keyed("lines", ["transaction_id"], FEED_SCHEMA)

    def keyed(self, name: str, keys: Sequence[str], schema: str) -> KeyedTable:
        """Return a keyed table in the updates folder, as of this batch."""
        return KeyedTable(self.updates, name, keys, schema, as_of=self.batch)

    def table(self, name: str) -> KeyedTable:
        """Return a table listed in ``TABLE_SCHEMAS``.

        For facts and rejects, the base table stays in place and changes are applied on top.
        """
        table = self.keyed(name, TABLE_SCHEMAS[name].split()[:1], TABLE_SCHEMAS[name])
        return (
            table
            if name.startswith("dim_")
            else replace(table, base=self.as_built(name))
        )

    def as_built(self, name: str) -> DataFrame:
        return self.folder.read(name, TABLE_SCHEMAS.get(name))

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table or ``unique_lines`` as of this release."""
        if self.batch and name == "unique_lines":
            return self.lines.read()
        return (
            self.table(name).read()
            if self.batch and name in TABLE_SCHEMAS
            else self.as_built(name)
        )


def withdraw_release(folder: TableFolder) -> None:
    """Invalidate the current release, so that reads fail until a new one is published."""
    folder.write_note(_RELEASE_FILE, {})


def is_released(folder: TableFolder) -> bool:
    return bool(folder.read_note(_RELEASE_FILE))


def is_warehouse(folder: TableFolder) -> bool:
    """Return whether a build was ever started in the folder."""
    return folder.has(_RELEASE_FILE)
