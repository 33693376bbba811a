"""Country name to sales region.

Matching is exact: case and surrounding spaces count, so ``France `` and
``germany`` get no region, and neither do null and every country not listed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales region of each country name, as reported.
COUNTRY_REGIONS = {
    "United Kingdom": "Europe",
    "France": "Europe",
    "Germany": "Europe",
    "United States": "Americas",
    "Canada": "Americas",
    "Australia": "Oceania",
}


def map_lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Look ``c`` up in a literal map; unknown values and null give null."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), c)


def region_of(country: Column) -> Column:
    """Sales region of a country name column."""
    return map_lookup(country, COUNTRY_REGIONS)
