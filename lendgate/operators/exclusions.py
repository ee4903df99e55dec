"""Credit exclusion lists: write-offs, restructured loans (OTR) and DLS."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lendgate.functions.expressions import literal, yes_no
from lendgate.operators.customers import FeatureSource
from lendgate.operators.joins import union_by_name
from lendgate.sources.tables import Tables

# Maps each exclusion list to its source table, in order of precedence.
EXCLUSION_LISTS = {"writeoff": "writeoffs", "otr": "otr_list", "dls": "dls_list"}


def get_exclusion_entries(tables: Tables, *list_names: str) -> DataFrame:
    """Return ``urn``, ``list_name`` and ``listed_on`` for each entry in the given lists (default: all).

    Reversed write-offs are dropped. A reversal does not cancel the customer's other active entries.
    """
    entry_dfs = []
    for name in list_names or EXCLUSION_LISTS:
        list_df = tables[EXCLUSION_LISTS[name]]
        active_df = (
            list_df.filter("written_back_status = 0") if name == "writeoff" else list_df
        )
        entry_dfs.append(
            active_df.selectExpr("urn", f"{literal(name)} AS list_name", "listed_on")
        )
    return union_by_name(entry_dfs).filter("urn IS NOT NULL")


def filter_known_as_of(entries_df: DataFrame, as_of: date) -> DataFrame:
    """Return entries listed on or before ``as_of``, plus those with a null ``listed_on``."""
    return entries_df.filter(f"listed_on IS NULL OR listed_on <= {literal(as_of)}")


def build_exclusion_source(entries_df: DataFrame) -> FeatureSource:
    """Build a feature source with a ``Yes``/``No`` flag per list. Duplicate entries have no effect."""
    flags = {
        name: yes_no(f"bool_or(list_name = {literal(name)})")
        for name in EXCLUSION_LISTS
    }
    return FeatureSource(
        entries_df, measures=flags, defaults=dict.fromkeys(flags, "No")
    )
