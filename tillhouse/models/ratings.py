"""Multiple regression of customer ratings on delivery time, discount and returns."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import variance
from tillhouse.rules import (
    VALID_DELIVERY_DAYS_RANGE,
    VALID_DISCOUNT_RANGE,
    RATING_SCALE,
)
from tillhouse.warehouse.star import Star

# Maps each coefficient name to its predictor column.
EFFECTS = {
    "per_delivery_day": "delivery_days",
    "per_discount_point": "discount_percentage",
    "if_returned": "is_returned",
}

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def rating_drivers(star: Star, min_lines: int = 30) -> DataFrame:
    """Fit an OLS regression of ratings per category. Estimates are null if the fit is not unique.

    A single aggregation computes each category's covariance matrix, from which the fit is solved.
    """
    lines = star.net_lines(
        "product_id",
        "customer_rating",
        *EFFECTS.values(),
        where=F.col("customer_rating").between(*RATING_SCALE)
        & F.col("discount_percentage").between(*VALID_DISCOUNT_RANGE),
    ).filter(F.col("delivery_days").between(*VALID_DELIVERY_DAYS_RANGE))

    variables = [
        F.col(name).cast("double") for name in (*EFFECTS.values(), "customer_rating")
    ]
    cells = list(product(range(len(variables)), repeat=2))
    rating_idx = len(EFFECTS)
    moments = (
        star.with_attributes(lines, "product_category")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("rated_lines"),
            *[F.avg(value).alias(f"mean{i}") for i, value in enumerate(variables)],
            *[
                variance(value).alias(f"variance{i}")
                for i, value in enumerate(variables)
            ],
            *[
                F.covar_pop(variables[min(i, j)], variables[max(i, j)]).alias(
                    f"c{i}{j}"
                )
                for i, j in cells
            ],
        )
        .filter(F.col("rated_lines") >= min_lines)
    )
    for pivot_idx in range(rating_idx):
        moments = _gauss_jordan_step(moments, pivot_idx, cells)

    mean_effect = " + ".join(f"c{i}{rating_idx} * mean{i}" for i in range(rating_idx))
    return moments.selectExpr(
        "product_category",
        "rated_lines",
        f"mean{rating_idx} - ({mean_effect}) AS intercept",
        *[f"c{i}{rating_idx} AS {name}" for i, name in enumerate(EFFECTS)],
        f"1 - try_divide(c{rating_idx}{rating_idx}, variance{rating_idx}) AS r_squared",
    )


def _gauss_jordan_step(
    moments: DataFrame, k: int, cells: list[tuple[int, int]]
) -> DataFrame:
    """Apply one Gauss-Jordan elimination step to the matrix in columns ``c<row><column>``.

    After one step per predictor, the last column holds the slopes and the residual variance.
    """
    pivot = f"if(c{k}{k} > {_COLLINEARITY_TOLERANCE} * variance{k}, c{k}{k}, NULL)"

    def reduce_cell(i: int, j: int) -> str:
        return (
            f"c{k}{j} / {pivot}" if i == k else f"c{i}{j} - c{i}{k} * c{k}{j} / {pivot}"
        )

    return moments.withColumns(
        {f"c{i}{j}": F.expr(reduce_cell(i, j)) for i, j in cells if j > k}
    )
