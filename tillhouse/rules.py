"""Central definitions of the business rules and thresholds that affect results."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Minimum discount percentage that counts as a deep markdown.
DEEP_MARKDOWN = 20

# Minimum profit margin for a promotion, as a fraction of revenue.
MARGIN_FLOOR = Decimal("0.16")

# Holiday promotions run in November and December; October is their baseline.
PEAK_MONTHS = (11, 12)
BASELINE_MONTH = 10

# Valid ranges for star ratings, delivery days and discount percentages.
RATING_SCALE = (1, 5)
VALID_DELIVERY_DAYS_RANGE = (0, 60)
VALID_DISCOUNT_RANGE = (0, 30)


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for sales lines.

    The sales amount may differ from quantity x price x (1 - discount) by ``amount_tolerance`` or
    by ``relative_tolerance`` of that product, whichever is larger. Profit may differ from sales
    amount minus cost by ``profit_tolerance``.
    """

    discount_tiers: tuple[int, ...] = (0, 5, 10, 15, 20, 25, 30)
    amount_tolerance: Decimal = Decimal("0.10")
    relative_tolerance: Decimal = Decimal("0.002")
    profit_tolerance: Decimal = Decimal("0.05")
    plausible_ages: tuple[int, int] = (18, 100)
    pickup_method: str = "Pickup"


@dataclass(frozen=True)
class Calendar:
    """Date range covered by the warehouse. Lines dated outside it are rejected."""

    first_day: date = date(2022, 1, 1)
    last_day: date = date(2025, 12, 31)

    @property
    def years(self) -> range:
        return range(self.first_day.year, self.last_day.year + 1)


DEFAULT_RULES = CleaningRules()
DEFAULT_CALENDAR = Calendar()
