"""Exclusion list jobs: the combined register, missed matches and linked-agent analysis."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.expressions import any_of, literal, aliased_columns, inline_rows
from lendgate.functions.keys import cleaned_key, is_identifier
from lendgate.operators.customers import aggregate_by_customer, with_facts
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    get_exclusion_entries,
    build_exclusion_source,
)
from lendgate.operators.graph import connected_components, find_nearest_sources
from lendgate.operators.joins import lookup
from lendgate.sources.folders import materialize, resolve_output_folder, scratch_folder
from lendgate.sources.tables import Data, Tables


def exclusion_register(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Combine the exclusion lists into one row per customer. Writes ``exclusion_register``."""
    tables = Tables.of(spark, data)
    exclusion_source = build_exclusion_source(get_exclusion_entries(tables))
    date_measures = {
        "first_listed_on": "min(listed_on)",
        "last_listed_on": "max(listed_on)",
    }
    listed_customers = aggregate_by_customer(
        replace(
            exclusion_source, measures={**exclusion_source.measures, **date_measures}
        )
    )
    agent_counts = (
        tables["agents"].groupBy("urn").agg(*aliased_columns(agents="count(*)"))
    )
    register = listed_customers.join(agent_counts, "urn", "left").fillna({"agents": 0})
    return (resolve_output_folder(spark, out_dir) / "exclusion_register").save(register)


def missed_exclusions(spark: SparkSession, data: Data) -> DataFrame:
    """Find agents missed by an exclusion list only because a URN was padded or saved as a number."""
    tables = Tables.of(spark, data)
    entries = get_exclusion_entries(tables)
    entry_counts = entries.groupBy(
        *aliased_columns(cleaned_urn=cleaned_key("urn"))
    ).agg(
        *aliased_columns(
            **{
                f"{name}_entries": f"count_if(list_name = '{name}')"
                for name in EXCLUSION_LISTS
            }
        )
    )
    agents = tables["agents"].select(
        "user_key", "urn", *aliased_columns(cleaned_urn=cleaned_key("urn"))
    )
    normalized_matches = with_facts(
        lookup(agents, entry_counts, "cleaned_urn", "inner"),
        build_exclusion_source(entries),
    )
    unpivot_expr = inline_rows(
        {
            "list_name": literal(name),
            "entries": f"{name}_entries",
            "caught": f"{name} = 'Yes'",
        }
        for name in EXCLUSION_LISTS
    )
    return (
        normalized_matches.selectExpr("user_key", "urn", "cleaned_urn", unpivot_expr)
        .filter("entries > 0 AND NOT caught")
        .select("user_key", "list_name", "urn", "cleaned_urn", "entries")
    )


def linked_agent_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group agents into connected components by shared mobile number or URN.

    Linked agents share credit records. ``group_key`` is the smallest user key in a group.
    """
    agents = Tables.of(spark, data)["agents"]
    with scratch_folder(spark) as scratch:
        edges = _shared_identifiers(agents).selectExpr(
            "user_key AS node", "first_holder AS neighbour"
        )
        components = connected_components((scratch / "edges").save(edges), scratch)
        members = materialize(
            agents.join(
                components.withColumnRenamed("node", "user_key"), "user_key", "left"
            ).select(
                "user_key",
                "branch_code",
                *aliased_columns(group_key="coalesce(component, user_key)"),
            )
        )
    group_stats = members.groupBy("group_key").agg(
        *aliased_columns(
            group_size="count(*)", group_branches="count(DISTINCT branch_code)"
        )
    )
    return lookup(members.drop("branch_code"), group_stats, "group_key")


def exclusion_link_distance(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the hop count from unlisted agents to their nearest agent on an exclusion list.

    Nodes are shared identifiers (mobile numbers or URNs), with an edge for each agent who has two.
    A widely shared identifier is then a single node, which avoids an edge for every pair of agents.
    """
    tables = Tables.of(spark, data)
    is_listed = any_of(f"{name} = 'Yes'" for name in EXCLUSION_LISTS)
    agent_identifiers = with_facts(
        _shared_identifiers(tables["agents"]),
        build_exclusion_source(get_exclusion_entries(tables)),
    )
    with scratch_folder(spark) as scratch:
        agent_identifiers = (scratch / "holders").save(
            agent_identifiers.select(
                "user_key", *aliased_columns(node="identifier", listed=is_listed)
            )
        )
        unlisted = agent_identifiers.filter("NOT listed")
        edges = unlisted.groupBy("user_key").agg(
            *aliased_columns(node="min(node)", neighbour="max(node)")
        )
        sources = (
            agent_identifiers.filter("listed")
            .groupBy("node")
            .agg(*aliased_columns(source="min(user_key)"))
        )
        distances = lookup(
            unlisted, find_nearest_sources(edges, sources, scratch), "node", "inner"
        )
        nearest = distances.groupBy("user_key").agg(
            *aliased_columns(best="min((distance, source))")
        )
        return materialize(
            nearest.select(
                "user_key",
                *aliased_columns(
                    hops="int(best.distance + 1)", nearest_listed="best.source"
                ),
            )
        )


def _shared_identifiers(agents: DataFrame) -> DataFrame:
    """Return one row per agent and shared ``identifier``, with its lowest user key as ``first_holder``."""
    identifier_exprs = ", ".join(
        f"if({is_identifier(column)}, concat('{column}:', {column}), NULL)"
        for column in ("user_mob", "urn")
    )
    agent_identifiers = agents.selectExpr(
        "user_key", "urn", f"explode(array({identifier_exprs})) AS identifier"
    )
    shared_identifiers = (
        agent_identifiers.groupBy("identifier")
        .agg(*aliased_columns(first_holder="min(user_key)", holders="count(*)"))
        .filter("holders > 1")
    )
    return lookup(agent_identifiers, shared_identifiers, "identifier", "inner")
