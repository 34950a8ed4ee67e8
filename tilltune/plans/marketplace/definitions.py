"""Business definitions shared by all marketplace reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ACTIVITY_GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class Scope:
    """Report filter that selects orders purchased in `year` whose status is exactly `status`."""

    year: int = 2017
    status: str = "delivered"


@dataclass(frozen=True)
class Thresholds:
    """Minimum order counts for a seller to be active in a day, a week and a month."""

    daily: int = 1
    weekly: int = 5
    monthly: int = 25

    def __post_init__(self) -> None:
        if min(self.daily, self.weekly, self.monthly) < 1:
            raise ValueError(f"every threshold must be at least 1: {self}")

    def for_grain(self) -> Column:
        """Return the threshold for each row based on its `grain` column."""
        grain = col("grain")
        return (
            when(grain == "day", self.daily)
            .when(grain == "week", self.weekly)
            .otherwise(self.monthly)
        )
