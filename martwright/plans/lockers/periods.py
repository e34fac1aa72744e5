"""Reporting periods covered by the facility sheets."""

from datetime import date
from typing import NamedTuple


class Period(NamedTuple):
    """A reporting period of ``months`` months ending on ``end``."""

    name: str
    label: str
    end: date
    months: int

    @property
    def cell(self) -> str:
        """Name of the sheet column that holds this period's value."""
        return f"y{self.name}"


FULL_YEARS = tuple(
    Period(str(year), str(year), date(year, 12, 31), 12) for year in range(2021, 2026)
)
LATEST_PERIOD = Period("2026_h1", "2026 H1", date(2026, 6, 30), 6)
PERIODS = (*FULL_YEARS, LATEST_PERIOD)
