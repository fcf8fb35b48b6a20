"""Parameter handling shared by the table-level jobs."""

from __future__ import annotations

import datetime as dt

from touchline.functions.columns import as_date, yesterday


def report_date(as_of=None) -> dt.date:
    """The day a report is about: ``as_of``, or yesterday (UTC)."""
    return yesterday() if as_of is None else as_date(as_of)
