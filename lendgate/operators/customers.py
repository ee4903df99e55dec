"""Compute customer features from multiple tables with a single aggregation and join.

Loan dumps, the loan history and the exclusion lists are all keyed by urn. Joining them one by one
would shuffle and sort the agents DataFrame for each join. Instead, each source declares its input
rows and aggregate expressions, and the union of all sources is aggregated once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lendgate.functions.expressions import aliased_columns
from lendgate.operators.joins import lookup, union_by_name


@dataclass(frozen=True)
class FeatureSource:
    """Input rows and aggregate expressions for one source of customer features.

    Attributes:
        rows: DataFrame with ``urn`` and additional columns whose names are unique across sources.
        measures: Aggregate expressions keyed by output column name. Their input columns are null
            on rows from other sources.
        defaults: Fill values for null measures, e.g. when an agent has no match in any source.
    """

    rows: DataFrame
    measures: Mapping[str, str]
    defaults: Mapping[str, int | str] = field(default_factory=dict)


def aggregate_by_customer(*sources: FeatureSource) -> DataFrame:
    """Return one row with all measures for each non-null urn that occurs in any source."""
    measures = {
        name: measure for source in sources for name, measure in source.measures.items()
    }
    combined_df = union_by_name(source.rows for source in sources).filter(
        "urn IS NOT NULL"
    )
    return combined_df.groupBy("urn").agg(*aliased_columns(**measures))


def with_facts(agents: DataFrame, *sources: FeatureSource) -> DataFrame:
    """Join all measures to agents on exact urn and fill nulls with defaults. Null urns never match."""
    joined_df = lookup(agents, aggregate_by_customer(*sources), "urn")
    defaults = {
        name: value for source in sources for name, value in source.defaults.items()
    }
    return joined_df.fillna(defaults) if defaults else joined_df
