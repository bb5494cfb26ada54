"""Integrity and reconciliation checks for the star schema, as Parquet enforces no constraints."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import Lines
from tillhouse.functions.arithmetic import money, sum_or_zero
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rows import union_all
from tillhouse.session import checkpoint_all
from tillhouse.warehouse.facts import line_violation_conditions
from tillhouse.warehouse.star import ATTRIBUTES_BY_ENTITY, Star


class IntegrityError(RuntimeError):
    """The stored star schema violates a key constraint or does not reconcile with its source."""


def _find_orphan_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in ``df`` that are missing from the dimension."""
    return (
        df.select(key).dropna().distinct().join(dimension.select(key), key, "left_anti")
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1").select(key)


def audit_constraints(clean: DataFrame, star: Star) -> DataFrame:
    """Return the violation count and lowest violating transaction ID per fact table constraint.

    Invalid keys are identified among the distinct keys first, and only those are joined back.
    ``clean`` is read several times, so it should be stored or checkpointed.
    """
    invalid_keys = {
        f"orphan_{entity}": _find_orphan_keys(
            clean, star.dimension_keys(entity), f"{entity}_id"
        )
        for entity in ATTRIBUTES_BY_ENTITY
    }
    invalid_keys["duplicate_transaction_id"] = _find_duplicate_keys(
        clean, "transaction_id"
    )

    checks = line_violation_conditions(star.calendar)
    for name, keys in zip(invalid_keys, checkpoint_all(*invalid_keys.values())):
        clean = join_lookup(clean, keys.withColumn(name, F.lit(True)), keys.columns)
        checks[name] = F.col(name).isNotNull()
    checks["any_violation"] = F.greatest(*checks.values())

    failed = F.array_compact(
        F.array(*[F.when(check, name) for name, check in checks.items()])
    )
    violations = clean.filter(checks["any_violation"]).select(
        F.explode(failed).alias("check_name"), "transaction_id"
    )
    all_checks = clean.sparkSession.range(1).select(
        F.explode(F.lit(list(checks))).alias("check_name")
    )
    return (
        union_all([violations, all_checks])
        .groupBy("check_name")
        .agg(
            (F.count("*") - 1).alias("violations"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
    )


def orphan_dates(lines: Lines, dim_date: DataFrame) -> DataFrame:
    """Return a single-row count of lines whose parsed date is missing from the date dimension."""
    dates = F.broadcast(dim_date.select(F.col("full_date").alias("order_date")))
    orphans = (
        lines.select_with_copies("order_date")
        .dropna()
        .join(dates, "order_date", "left_anti")
    )
    return orphans.agg(F.count_distinct("transaction_id").alias("orphan_lines"))


def get_dimensions_by_key(star: Star) -> dict[str, DataFrame]:
    dimensions = {
        f"{entity}_id": star.dimension(entity) for entity in ATTRIBUTES_BY_ENTITY
    }
    return {**dimensions, "date_key": star.dim_date}


def find_key_violations(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count distinct invalid primary and foreign key values by key and violation type."""
    foreign_keys = fact.selectExpr(*[f"string({key}) AS {key}" for key in dimensions])
    key_dfs = [
        foreign_keys.unpivot([], list(dimensions), "key", "value").withColumn(
            "defines", F.lit(0)
        ),
        *[
            table.selectExpr(
                f"'{key}' AS key", f"string({key}) AS value", "1 AS defines"
            )
            for key, table in {**dimensions, "transaction_id": fact}.items()
        ],
    ]
    counts = (
        union_all(key_dfs)
        .groupBy("key", "value")
        .agg(F.sum("defines").alias("definitions"))
    )
    violation_type = (
        F.when(F.isnull("value"), "null")
        .when(F.col("definitions") == 0, "orphan")
        .when(F.col("definitions") > 1, "duplicate")
    )
    return (
        counts.withColumn("fault", violation_type)
        .filter("fault IS NOT NULL")
        .groupBy("key", "fault")
        .agg(F.count("*").alias("keys_at_fault"))
    )


def enforce_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise :class:`IntegrityError` if any primary or foreign key constraint is violated."""
    violations = find_key_violations(fact, dimensions).collect()
    if violations:
        details = sorted(
            f"{row.keys_at_fault} {row.fault} {row.key}" for row in violations
        )
        raise IntegrityError(f"The star schema breaks its keys: {', '.join(details)}.")


def _reconciliation_measures() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "net_revenue": F.sum(F.when(F.col("is_net_revenue"), F.col("sales_amount"))),
        "cancelled_rows": F.count_if("is_cancelled"),
        "status_return_mismatches": F.count_if("status_return_mismatch"),
        "orphan_dates": F.count_if(F.isnull("full_date")),
    }


def reconcile(
    clean: DataFrame,
    facts: DataFrame,
    rejects: DataFrame,
    dim_date: DataFrame,
    control_totals: Mapping[str, int | Decimal] | None = None,
) -> DataFrame:
    """Reconcile facts plus rejects against the cleaned lines for each measure.

    ``control_totals`` maps measure names to externally supplied totals. Each entry adds a
    ``control_<measure>`` check that uses that total as the expected value.
    """
    measures = _reconciliation_measures()
    controls = dict(control_totals or {})
    if unknown := controls.keys() - measures.keys():
        raise ValueError(
            f"No such measures: {sorted(unknown)}. Choose from {list(measures)}."
        )

    columns = (
        "order_date",
        "sales_amount",
        "is_net_revenue",
        "is_cancelled",
        "status_return_mismatch",
    )
    sides = {"expected": clean, "in_fact": facts, "in_rejects": rejects}
    combined = union_all(
        df.selectExpr(f"'{side}' AS side", *columns) for side, df in sides.items()
    )
    dates = F.broadcast(dim_date.select("full_date"))
    totals_by_side = (
        combined.join(dates, F.col("order_date") == F.col("full_date"), "left")
        .groupBy("side")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )

    def build_check(name: str, measure: str, expected: Column | None = None) -> Column:
        totals = {
            s: sum_or_zero(F.expr(f"if(side = '{s}', {measure}, 0)")) for s in sides
        }
        if expected is not None:
            totals["expected"] = money(expected)
        return F.struct(
            F.lit(name).alias("check_name"), *[totals[s].alias(s) for s in sides]
        )

    checks = [build_check(name, name) for name in measures]
    checks += [
        build_check(f"control_{name}", name, F.lit(val))
        for name, val in controls.items()
    ]
    return (
        totals_by_side.agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .selectExpr(
            "*",
            "expected = in_fact + in_rejects AND (check_name <> 'orphan_dates' OR in_fact = 0)"
            " AS passed",
        )
    )


def failed_checks(checks: DataFrame) -> list[str]:
    return sorted(
        row.check_name for row in checks.filter("passed IS NOT TRUE").collect()
    )


def require_checks_passed(checks: DataFrame) -> None:
    """Raise :class:`IntegrityError` listing the failed :func:`reconcile` checks, if any."""
    if failed := failed_checks(checks):
        raise IntegrityError(f"The star schema failed its checks: {', '.join(failed)}.")
