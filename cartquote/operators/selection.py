"""Choose between the stacked discounts and the best exclusive offers.

This is not an exhaustive search: scopes are never combined, and the stack is never combined with
an exclusive path. Totals sort nulls first, so a path without amounts outranks real savings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns
from cartquote.plans.layouts import Layout

# Grouping keys within a cart. The stack is treated as a scope with one holder and path, so each
# key is a prefix of the next and they share one sort. Scopes are integers, which are cheaper to
# compare and copy than strings: -1 = stack, 0 = household, 1 = students, null = unscoped.
_HOLDER_KEY = ("scope", "holder_id")
_PATH_KEY = (*_HOLDER_KEY, "path_no")

# There are few exclusive scopes, so conditional aggregation totals them all in one pass.
_SCOPES = {"household": "scope = 0", "students": "scope = 1", "nobody": "scope IS NULL"}
_SCOPE_AGGREGATES = {
    "scope_total": "try_sum(IF(is_best_path AND {}, amount, NULL))",
    "scope_step": "min(IF(is_best_path AND {}, step_no, NULL))",
    "path_count": "count_if(is_best_path AND {} AND is_lead)",
}
_STACK_TOTAL = "min(IF(path_no = 0, path_total, NULL))"


def path_totals(ledger: DataFrame, layout: Layout) -> DataFrame:
    """Add ``path_total`` (null for a path without amounts), ``first_step`` and ``step_count``."""
    scoped = with_columns(
        ledger,
        scope="IF(path_no = 0, -1, INT(entity_type = 'Student'))",
        holder_id="IF(path_no = 0, 0, entity_id)",
    )
    return layout.with_totals(
        scoped,
        _PATH_KEY,
        path_total="try_sum(amount)",
        first_step="min(step_no)",
        step_count="count_if(is_lead)",
    )


def best_path_per_entity(paths: DataFrame, layout: Layout) -> DataFrame:
    """Add ``is_best_path``: each entity's lowest-total exclusive path, breaking ties by step."""
    sort_key = "struct(path_total, step_no)"
    ranked = layout.with_totals(paths, _HOLDER_KEY, best_path=f"min({sort_key})")
    return with_columns(
        ranked, is_best_path="path_no > 0 AND step_no = best_path.step_no"
    ).drop("best_path")


def best_exclusive_scope(paths: DataFrame, layout: Layout) -> DataFrame:
    """Add ``is_best_scope``: the entity type whose best paths sum to the lowest total.

    The earliest step breaks ties. Also adds the cart's ``exclusive_total`` (the best scope's
    total, or 0) and ``stack_total`` to every row.
    """
    agg_exprs = {
        f"{metric}_{scope}": template.format(condition)
        for metric, template in _SCOPE_AGGREGATES.items()
        for scope, condition in _SCOPES.items()
    }
    sort_keys = (
        f"""IF(scope_step_{scope} IS NULL, NULL,
            struct(scope_total_{scope} AS scope_total, scope_step_{scope} AS scope_step))"""
        for scope in _SCOPES
    )

    def scope_metric_expr(metric: str, stack_value: str = "NULL") -> str:
        cases = (
            f"WHEN {condition} THEN {metric}_{scope}"
            for scope, condition in _SCOPES.items()
        )
        return f"CASE {' '.join(cases)} ELSE {stack_value} END"

    ranked = with_columns(
        layout.with_totals(paths, [], **agg_exprs, stack_total=_STACK_TOTAL),
        scope_total=scope_metric_expr("scope_total"),
        scope_step=scope_metric_expr("scope_step"),
        path_count=scope_metric_expr("path_count", "0"),
        best_scope=f"least({', '.join(sort_keys)})",
    ).drop(*agg_exprs)
    return with_columns(
        ranked,
        is_best_scope="(scope_step = best_scope.scope_step) IS TRUE",
        exclusive_total="coalesce(best_scope.scope_total, 0)",
    ).drop("best_scope")


def choose_paths(scopes: DataFrame) -> DataFrame:
    """Add ``is_chosen``: the stack if it saves strictly more, else the best scope's best paths."""
    compared = with_columns(
        scopes, stack_wins="coalesce(stack_total, 0) < exclusive_total"
    )
    return with_columns(
        compared,
        is_chosen="IF(stack_wins, path_no = 0, is_best_path AND is_best_scope)",
    )
