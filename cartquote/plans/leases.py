"""Time-limited, first-come-first-served leases, computed without processing requests sequentially.

A request for an available key starts a *lease*. Later requests from the owner renew it, and requests
from others have no effect. The next owner therefore depends on the key's entire history. However,
a lease's expiry depends only on its owner's requests, so each request can point to the one that
would succeed it if it were granted. Following these pointers from a key's first request yields
the granted leases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cartquote.functions.columns import with_columns, named_columns
from cartquote.plans.chains import find_reachable_nodes
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.scratch import materialize
from cartquote.plans.sweeps import with_running_aggregates
from cartquote.plans.temporal import as_of_join


def with_leases(
    requests: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    interval_cols: tuple[str, str],
    id_col: str,
) -> DataFrame:
    """Add the ``lease`` that each request starts, renews or is blocked by.

    ``requests`` must be materialized and contain no nulls. ``interval_cols`` holds the request time
    and a later expiry time, when the key is released unless the owner has renewed. Simultaneous
    requests are ordered by the unique ``id_col``. A lease has a ``start``, the ``label`` (ID) and
    ``owner`` of its first request, and an ``end``. Keys may be arbitrarily skewed.
    """
    if not requests.where(f"{interval_cols[1]} <= {interval_cols[0]}").isEmpty():
        raise ValueError(f"{interval_cols[1]} must be later than {interval_cols[0]}")
    candidates = materialize(
        _build_candidate_leases(requests, keys, owner_col, interval_cols, id_col)
    )
    starts = find_reachable_nodes(_link_successors(candidates, keys)).select("node.*")
    granted = materialize(candidates.join(starts, [*keys, "lease_start"]))
    return as_of_join(requests, granted, keys, interval_cols[0], "lease_start").drop(
        "lease_start"
    )


def _build_candidate_leases(
    requests: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    interval_cols: tuple[str, str],
    id_col: str,
) -> DataFrame:
    """Return the ``lease`` that would start at each request time if the key were available."""
    start, end = interval_cols
    expiry_expr = f"IF(next_start < {end}, NULL, {end})"
    with_renewals = with_running_aggregates(
        requests,
        [*keys, owner_col],
        [desc(start), desc(id_col)],
        {"next_start": ("min", start)},
        {"next_lapse": ("min", expiry_expr)},
    )
    lease_expr = f"""struct({start} AS start, {id_col} AS label, {owner_col} AS owner,
        coalesce({expiry_expr}, next_lapse) AS end)"""
    return with_renewals.groupBy(*keys, *named_columns(lease_start=start)).agg(
        *named_columns(lease=f"min({lease_expr})")
    )


def _link_successors(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each candidate lease to the first one starting at or after its end."""

    def node_expr(start: str) -> str:
        return f"IF({start} IS NULL, NULL, struct({', '.join(keys)}, {start} AS lease_start))"

    ends = candidates.selectExpr(*keys, "lease_start", "lease.end AS lease_end")
    starts = candidates.selectExpr(*keys, "lease_start AS next_start")
    with_successors = as_of_join(
        ends, starts, keys, "lease_end", "next_start", forward=True
    )
    return with_columns(
        with_successors.join(
            build_lookup_table(candidates, keys, first_start="min(lease_start)"),
            list(keys),
        ),
        node=node_expr("lease_start"),
        successor=node_expr("next_start"),
        is_start="lease_start = first_start",
    )
