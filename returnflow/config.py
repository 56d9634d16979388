"""Defaults shared by the jobs."""

from __future__ import annotations

from datetime import date

# Reporting cut-off of the current cycle: returns dated after it are flagged
# as future-dated.  Jobs take ``as_of`` as a parameter; this is its default.
DEFAULT_AS_OF = date(2026, 1, 31)

# Share of validated rows that must be accepted for the quality checks to pass.
QUALITY_TARGET = 0.99
