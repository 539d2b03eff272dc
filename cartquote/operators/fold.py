"""SQL expression builders for the fold that applies a cart's discount steps in order.

The accumulator holds each processed link's outcome and remaining line balance, plus the sum of
all amounts on path 0. The index of the previous link on the same line and path is precomputed,
so a step scans only its own links. Spark copies the accumulator after every step, which is far
cheaper for primitive arrays than for an array of structs. Only applied steps are folded, and the
pricing rules cap their number, so the cost is linear in the number of links.

All intermediate values are bound inside one expression. As separate columns, they could be
inlined into the loops by predicate pushdown and recomputed for every link.
"""

from cartquote.functions.money import RATE_SCALE, rounded_fraction

_INITIAL_STATE = """struct(
    0L AS stacked,
    CAST(array() AS ARRAY<BOOLEAN>) AS is_applied,
    CAST(array() AS ARRAY<BIGINT>) AS amount,
    CAST(array() AS ARRAY<BIGINT>) AS copy_amount,
    CAST(array() AS ARRAY<BIGINT>) AS balance)"""

# ``taken`` holds the step's outcomes. A null amount leaves the total and balance unchanged.
_NEXT_STATE = """struct(
    IF(step[0].path_no != 0, state.stacked, aggregate(taken, state.stacked, (total, it) -> IF(
        it.amount IS NULL, total, try_add(total, try_multiply(it.amount, it.stands_for))
    ))) AS stacked,
    concat(state.is_applied, taken.is_applied) AS is_applied,
    concat(state.amount, taken.amount) AS amount,
    concat(state.copy_amount, taken.copy_amount) AS copy_amount,
    concat(state.balance,
        transform(taken, it -> try_add(it.balance, coalesce(it.amount, 0L)))) AS balance)"""


def link_outcomes_expr(sorted_links: str, cart_total: str) -> str:
    """Build the fold that yields per-link ``is_applied``, ``amount`` and ``copy_amount`` arrays."""
    apply_step = _let(
        start="size(state.balance)",
        step="slice(links, start + 1, stop - start)",
        tried=_tentative_links_expr(cart_total),
        taken=_applied_links_expr(),
        result=_NEXT_STATE,
    )
    return _let(
        links=sorted_links,
        earlier=_previous_positions_expr(),
        result=f"aggregate({_step_end_positions_expr()}, {_INITIAL_STATE}, (state, stop) -> {apply_step})",
    )


def requested_amount_expr(running_total: str, prefix: str = "") -> str:
    """Build SQL for a link's requested amount, including its share of a cart-level rate.

    ``prefix`` qualifies the link's field names.
    """
    divisor = f"{prefix}line_count * {RATE_SCALE}"
    cart_rate_amount = rounded_fraction(f"{prefix}total_rate", running_total, divisor)
    return f"IF({prefix}total_rate = 0, {prefix}ask, {prefix}ask + {cart_rate_amount})"


def applied_amount_exprs(
    requested: str, balance: str, prefix: str = ""
) -> dict[str, str]:
    """Build SQL for the per-copy ``copy_amount`` and total ``amount`` applied to a balance."""

    def clamp_to_balance(amount: str) -> str:
        # Floor the balance at zero; a null amount consumes all of it. Exact prices are exempt.
        return f"IF({prefix}is_exact, {amount}, greatest({amount}, try_subtract(0L, {balance})))"

    copy_amount = clamp_to_balance(requested)
    last_copy_amount = clamp_to_balance(f"{requested} + {prefix}adjustment")
    return {
        "copy_amount": copy_amount,
        "amount": f"""CASE
            WHEN {prefix}copies = 1 THEN {last_copy_amount}
            WHEN {prefix}best_line_only THEN least({copy_amount}, {last_copy_amount})
            ELSE try_add(try_multiply({copy_amount}, {prefix}copies - 1), {last_copy_amount}) END""",
    }


def _let(*, result: str, **bindings: str) -> str:
    """Wrap ``result`` in let bindings, each evaluated once and visible to later expressions.

    ``aggregate`` over an empty array passes its initial value straight to the finish function.
    ``transform`` could also bind a name, but it deep-copies its result.
    """
    for name, value in reversed(bindings.items()):
        result = (
            f"aggregate(array(), {value}, (same, nothing) -> same, {name} -> {result})"
        )
    return result


def _step_end_positions_expr() -> str:
    """Build SQL for each step's exclusive end index in ``links``."""
    return _let(
        numbers="links.step_no",
        result="""array_remove(
            transform(numbers, (number, at) -> IF(get(numbers, at + 1) = number, 0, at + 1)), 0)""",
    )


def _previous_positions_expr() -> str:
    """Build SQL for the index of each link's predecessor on the same line and path, or null."""
    return _let(
        by_line="""sort_array(transform(links,
            (link, at) -> struct(link.line_id, link.path_no, at)))""",
        result="""sort_array(transform(by_line, (this, n) -> struct(
            this.at,
            IF(n > 0 AND by_line[n - 1].line_id = this.line_id
                     AND by_line[n - 1].path_no = this.path_no,
               by_line[n - 1].at, NULL) AS before))).before""",
    )


def _tentative_links_expr(cart_total: str) -> str:
    """Build SQL for each link's tentative outcome, given the state at the start of the step."""
    running_total = f"try_add({cart_total}, IF(link.path_no = 0, state.stacked, 0))"
    amount_exprs = applied_amount_exprs("asked", "balance", "link.")
    outcome = _let(
        balance="IF(earlier[start + n] IS NULL, link.price, state.balance[earlier[start + n]])",
        asked=requested_amount_expr(running_total, "link."),
        result=f"""struct(
            {amount_exprs["amount"]} AS amount, link.line_id, true AS is_applied,
            {amount_exprs["copy_amount"]} AS copy_amount, balance, link.stands_for)""",
    )
    return f"transform(step, (link, n) -> {outcome})"


def _applied_links_expr() -> str:
    """Build SQL for the step's final outcomes.

    A once-per-day step applies only the link with the lowest amount, breaking ties by line ID.
    """
    best_only_expr = _let(
        best="array_min(tried)",
        result="""transform(tried, it -> IF(it.line_id != best.line_id, struct(
            BIGINT(NULL) AS amount, it.line_id, false AS is_applied,
            it.copy_amount, it.balance, it.stands_for), it))""",
    )
    return f"IF(size(step) > 1 AND step[0].best_line_only, {best_only_expr}, tried)"
