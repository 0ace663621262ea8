"""Registry of saved model versions. Stored predictions reference their version, so versions are immutable."""

import json
import re
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from gridspark.operators.evaluation import VERSION_PATTERN
from gridspark.operators.features import CALENDAR_VALUES, FEATURES
from gridspark.sources.warehouse import Warehouse

# Each model is about 30 kB, and Spark reads a file in batches of up to 4,096 rows.
MODELS_PER_FILE = 1000


def version_date(version: str) -> date | None:
    """Parse a ``YYYY-MM-DD`` or ``YYYY-MM`` (first of the month) version as a date; return ``None`` if invalid."""
    if not re.fullmatch(VERSION_PATTERN, version):
        return None
    try:
        return date.fromisoformat(f"{version}-01"[:10])
    except ValueError:
        return None


def _calendar_categories() -> dict[str, list[int]]:
    return {name: list(values) for name, values in CALENDAR_VALUES.items()}
