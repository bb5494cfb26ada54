"""Data profiling and consistency checks for the raw extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import Lines
from tillhouse.cleaning.screening import raw_name
from tillhouse.functions import parsing
from tillhouse.schemas import CUSTOMER_IDENTITY, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES

# Attributes that cleaning assumes have one value per ID.
ATTRIBUTES_BY_ID = {
    "store_id": STORE_ATTRIBUTES,
    "product_id": PRODUCT_ATTRIBUTES,
    "customer_id": CUSTOMER_IDENTITY,
}

# Format validators by data dictionary type. Unlisted types accept any value.
TYPE_TESTS = {
    "Integer": parsing.is_whole_number,
    "Decimal": parsing.is_number,
    "Date": lambda text: parsing.parse_date(text).isNotNull(),
    "Time": lambda text: parsing.parse_time(text).isNotNull(),
}


def _mode_with_count(value_col: str, count_col: str) -> Column:
    """Aggregate to a struct with the non-null mode and its count. Ties go to the smallest value."""
    return F.min(
        F.when(
            F.col(value_col).isNotNull(),
            F.struct(-F.col(count_col), value_col, count_col),
        )
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and exact distinct counts, max length and mode."""
    unpivoted = raw_df.unpivot([], raw_df.columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("n")
    )
    all_columns = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(raw_df.columns)).alias("column_name"), F.lit(0).alias("n")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    mode = _mode_with_count("value", "n")
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("total_rows"),
            count_rows_where(F.isnull("value")).alias("null_rows"),
            count_rows_where(F.trim("value") == "").alias("blank_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            mode["value"].alias("top_value"),
            F.zeroifnull(mode["n"]).alias("top_rows"),
        )
    )


def dictionary_conformance(raw_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Check that each field is in both the data dictionary and the extract and matches its type.

    Names are matched case-insensitively. The extract is scanned once, and each column is validated
    only against the types that the dictionary declares for it.
    """
    documented = dictionary.select(
        "column_name", "data_type", F.lower("column_name").alias("field")
    )
    documented = documented.withColumn(
        "test",
        F.when(F.col("data_type").isin(*TYPE_TESTS), F.col("data_type")).otherwise(
            "Any"
        ),
    )
    raw_columns = {name.lower(): name for name in raw_df.columns}
    declared = (
        documented.filter(F.col("field").isin(*raw_columns))
        .select("field", "test")
        .distinct()
    )
    tests = sorted(tuple(row) for row in declared.collect())
    tests += [
        (field, "Any") for field in sorted(raw_columns.keys() - dict(tests).keys())
    ]

    # Filter out valid values to keep the aggregation input small.
    violations = raw_df.select(
        F.posexplode(
            F.array(
                *[_invalid_value(raw_columns[field], test) for field, test in tests]
            )
        )
    ).filter("col IS NOT NULL")
    stats = violations.groupBy("pos").agg(
        F.count_if(F.isnull("col.value")).alias("null_rows"),
        F.count("col.value").alias("bad_rows"),
        F.min("col.value").alias("first_bad_value"),
    )
    tests_df = raw_df.sparkSession.range(1).select(
        F.posexplode(
            F.lit([[field, test, raw_columns[field]] for field, test in tests])
        )
    )
    tests_df = tests_df.selectExpr(
        "pos", "col[0] AS field", "col[1] AS test", "col[2] AS stored_name"
    )

    is_matched = F.col("stored_name").isNotNull() & F.col("column_name").isNotNull()
    status = F.when(is_matched, "matched").when(F.isnull("stored_name"), "missing")
    return documented.join(
        tests_df.join(stats, "pos", "left"), ["field", "test"], "full"
    ).select(
        F.coalesce("column_name", "stored_name").alias("column_name"),
        "data_type",
        status.otherwise("undocumented").alias("status"),
        F.when(is_matched, F.zeroifnull("null_rows")).alias("null_rows"),
        F.when(is_matched, F.zeroifnull("bad_rows")).alias("bad_rows"),
        "first_bad_value",
    )


def _invalid_value(column: str, test: str) -> Column:
    """Wrap the value in a struct if it is null or fails the type test; otherwise return null."""
    value = F.col(f"`{column}`").cast("string")
    is_invalid = (
        value.isNull() | ~TYPE_TESTS[test](value)
        if test in TYPE_TESTS
        else value.isNull()
    )
    return F.when(is_invalid, F.struct(value.alias("value")))


def attribute_conflicts(lines: Lines) -> DataFrame:
    """Return IDs with conflicting attribute values, ignoring case and surrounding spaces."""
    grouping_sets = [
        [key, *map(raw_name, names)] for key, names in ATTRIBUTES_BY_ID.items()
    ]
    columns = [name for grouping_set in grouping_sets for name in grouping_set]
    # Store, product and customer attributes repeat across most lines, so pre-aggregate them.
    attribute_counts = (
        lines.select(*columns).groupingSets(grouping_sets, *columns).count()
    )

    stack_args = [
        f"'{name}', {key}, {raw_name(name)}"
        for key, names in ATTRIBUTES_BY_ID.items()
        for name in names
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (attribute, entity_id, text)"
    variants = (
        attribute_counts.selectExpr("count", stack_expr)
        .filter("entity_id IS NOT NULL AND text IS NOT NULL")
        .groupBy("attribute", "entity_id", F.lower(F.trim("text")).alias("value"))
        .agg(F.sum("count").alias("n"))
    )
    entities = variants.groupBy("attribute", "entity_id").agg(
        F.count("*").alias("variants"),
        F.sum("n").alias("line_count"),
        _mode_with_count("value", "n")["value"].alias("top_value"),
        (F.sum("n") - F.max("n")).alias("dissenting_lines"),
    )
    return entities.filter("variants > 1")


def store_region_coverage(lines: Lines, store_regions: DataFrame) -> DataFrame:
    """Report whether each store is in the manual region lookup, and its raw region spellings.

    An ``unlisted`` store gets a null region during cleaning; its most frequent spelling suggests
    the entry to add. An ``idle`` store is in the lookup but has no lines.
    """
    spellings = (
        lines.select("store_id", "raw_region", among=F.col("store_id").isNotNull())
        .groupBy("store_id", "raw_region")
        .agg(F.count("*").alias("n"))
    )
    listed_region = F.col("listed_region")
    stores = spellings.join(
        store_regions.toDF("store_id", "listed_region"), "store_id", "full"
    )
    status = (
        F.when(listed_region.isNull(), "unlisted")
        .when(F.count("n") == 0, "idle")
        .otherwise("listed")
    )
    mismatch_count = F.when(F.col("raw_region") != listed_region, F.col("n")).otherwise(
        0
    )
    return stores.groupBy("store_id", "listed_region").agg(
        status.alias("status"),
        F.zeroifnull(F.sum("n")).alias("line_count"),
        _mode_with_count("raw_region", "n")["raw_region"].alias("usual_spelling"),
        F.count("raw_region").alias("spellings"),
        F.sum(mismatch_count).alias("respelt_lines"),
    )
