"""Builds the single Spark SQL query that forms the body of the table-valued pricing function.

A view created from a DataFrame is bound to its inputs at creation time. Only SQL text resolves the
caller's views again on every call. The steps of :class:`~cartquote.plans.pricing.CartBatch` are
therefore chained here as CTEs that reuse the operators' expressions. All rows of a cart are
processed in one task, as in the colocated layout.
"""

from __future__ import annotations

from collections.abc import Iterable

from cartquote.functions.text import normalize_text
from cartquote.operators import (
    allocation,
    carts,
    eligibility,
    ledger,
    paths,
    pruning,
    quote,
)
from cartquote.operators.eligibility import (
    CANDIDATE_KEY,
    DISCOUNT_KEY,
    ENTITY_KEY,
    OFFER_KEY,
)
from cartquote.operators.paths import STEP_KEY
from cartquote.sources.schemas import INPUT_SCHEMAS

# Maps each input table to the caller-defined view that must have its columns.
REQUEST_VIEWS = {
    "carts": "request_carts",
    "cart_lines": "request_lines",
    "cart_codes": "request_codes",
}


def build_pricing_query(
    database: str, num_partitions: int, is_catalog_small: bool
) -> str:
    """Build the SQL that prices the request views at ``run_time`` using the other ``database`` tables.

    The query returns the quote columns plus ``priced_at`` and ``is_overflow``.
    """
    repartition_hint = f"/*+ REPARTITION({num_partitions}, cart_id) */"
    broadcast_hint = "/*+ BROADCAST(listed) */" if is_catalog_small else ""
    ctes = (
        _requests() | _lookup_ctes(database) | _offers(repartition_hint, broadcast_hint)
    )
    ctes |= (
        _steps()
        | _build_ledger_ctes()
        | _build_selection_ctes()
        | _build_quote_ctes(repartition_hint, broadcast_hint)
    )
    definitions = ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM quotes"


def _select_list(columns: Iterable[str] = (), **expressions: str) -> str:
    return ", ".join(
        [*columns, *(f"{expr} AS {alias}" for alias, expr in expressions.items())]
    )


def _cart_window(*columns: str, order: Iterable[str] = ()) -> str:
    """Return an OVER clause partitioned by ``cart_id`` and the given columns."""
    order_clause = f" ORDER BY {_select_list(order)}" if order else ""
    return f"OVER (PARTITION BY {_select_list(['cart_id', *columns])}{order_clause})"


def _requests() -> dict[str, str]:
    def select_with_casts(table: str) -> str:
        casts = {
            field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in INPUT_SCHEMAS[table]
        }
        return f"SELECT {_select_list(**casts)} FROM {REQUEST_VIEWS[table]}"

    return {
        "asked": f"""
            SELECT cart_id, household_id, additional_deposit IS TRUE AS additional_deposit,
                pay_in_full IS TRUE AS pay_in_full, coalesce(as_of, run_time) AS as_of,
                CAST(coalesce(as_of, run_time) AS DATE) AS cart_day
            FROM ({select_with_casts("carts")})""",
        "booked": select_with_casts("cart_lines"),
        "entered": select_with_casts("cart_codes"),
    }


def _lookup_ctes(database: str) -> dict[str, str]:
    return {
        "goods": f"SELECT {_select_list(carts.PRODUCT_COLUMNS)} FROM {database}.products",
        "labels": f"""
            SELECT product_id, {quote.DEPOSIT_LABEL} AS product_desc, true AS is_deposit
            FROM {database}.products
            UNION ALL
            SELECT discount_id, coalesce(description, ''), false FROM {database}.discounts""",
        "rules": f"""
            SELECT * FROM (
                SELECT *, count(*) AS copies FROM {database}.discount_products GROUP BY ALL
            ) JOIN (
                SELECT {_select_list(eligibility.RULE_TERMS)}
                FROM {database}.discounts LEFT JOIN (
                    SELECT DISTINCT discount_id, true AS is_restricted
                    FROM {database}.discount_attributes
                ) USING (discount_id)
            ) USING (discount_id)""",
        "valid_codes": f"""
            SELECT cart_id AS code_cart_id, discount_id AS unlocks, code,
                entries * listings AS pair_count
            FROM (
                SELECT cart_id, {normalize_text("code")} AS plain_code, count(*) AS entries
                FROM entered GROUP BY ALL
            ) JOIN (
                SELECT discount_id, {normalize_text("code")} AS plain_code, min(code) AS code,
                    count(*) AS listings
                FROM {database}.discount_codes
                WHERE {eligibility.IS_USABLE_CODE} AND rtrim(code) != ''
                GROUP BY ALL
            ) USING (plain_code)""",
        "redeemed": f"""
            SELECT issued_date, discount_id, inline({pruning.HOLDERS})
            FROM {database}.invoice_items
            JOIN {database}.invoices USING (invoice_id)
            JOIN {database}.discounts ON discount_id = product_id
            WHERE once_per_day AND voided_id IS NULL""",
        "students": f"""
            SELECT key.student_id, collect_set(discount_id) AS unlocked,
                collect_set(redemption) AS redemptions
            FROM (
                SELECT struct(student_id) AS key, discount_id, NULL AS redemption
                FROM {database}.student_attributes
                JOIN {database}.discount_attributes USING (attribute_id)
                UNION ALL
                SELECT struct(holder_id AS student_id), NULL, struct(issued_date, discount_id)
                FROM redeemed WHERE holder_type = 'Student'
            )
            GROUP BY key""",
        "households": """
            SELECT key.holder_id AS household_id, key.issued_date AS cart_day,
                collect_set(struct(holder_type, discount_id)) AS household_redeemed
            FROM (SELECT *, struct(holder_id, issued_date) AS key FROM redeemed)
            WHERE holder_type != 'Student'
            GROUP BY key""",
    }


def _offers(repartition_hint: str, broadcast_hint: str) -> dict[str, str]:
    """Build the CTEs that match and count covered lines per unredeemed discount, entity and code."""
    return {
        "lines": f"""
            SELECT {broadcast_hint} * EXCEPT (is_known, redemptions), is_known IS NOT NULL AS is_known,
                filter(redemptions, it -> it.issued_date = cart_day).discount_id
                    AS student_redeemed,
                min(line_id) {_cart_window("student_id")} AS first_student_line
            FROM (SELECT {repartition_hint} * FROM booked LEFT JOIN students USING (student_id))
            JOIN (
                SELECT {repartition_hint} * FROM asked LEFT JOIN households USING (household_id, cart_day)
            ) USING (cart_id)
            LEFT JOIN goods listed USING (product_id)""",
        "totalled": f"""
            SELECT *, try_sum(price) {_cart_window()} AS cart_total,
                count(IF(line_id = first_student_line, student_id, NULL)) {_cart_window()} AS student_count
            FROM lines""",
        "matches": f"""
            SELECT {broadcast_hint} * EXCEPT (code, copies), {eligibility.ENTITY_ID} AS entity_id,
                coalesce(code, '') AS code, copies * coalesce(pair_count, 1) AS copies
            FROM totalled
            JOIN rules listed USING (product_id)
            LEFT JOIN valid_codes ON cart_id = code_cart_id AND needs_code
                AND array_contains(array(unlocks), discount_id)
            WHERE is_live AND {eligibility.IS_UNEXPIRED} AND {eligibility.MEETS_PAYMENT_TERMS}
                AND {eligibility.HAS_ATTRIBUTE} AND NOT {pruning.IS_REDEEMED}
                AND (NOT needs_code OR code IS NOT NULL)""",
        "offers": f"""
            SELECT * EXCEPT (copies), IF(entity_id IS NULL, 0, copies) AS copies,
                sum(copies) {_cart_window(*CANDIDATE_KEY)} AS line_count,
                line_id = min(line_id) {_cart_window(*CANDIDATE_KEY)} AS is_lead
            FROM (SELECT * FROM matches SORT BY cart_id, {_select_list(OFFER_KEY)})""",
    }


def _steps() -> dict[str, str]:
    """Build the CTEs that prune candidates, assign the remaining ones to paths and order them."""
    return {
        "capped": f"""
            SELECT * EXCEPT (copies), {pruning.CAPPED_COPIES} AS copies FROM (
                SELECT *, sum({pruning.SESSION_SLOTS}) {_cart_window(*ENTITY_KEY, order=["code", "line_id"])}
                    AS places_taken
                FROM offers WHERE {eligibility.REACHES_MINIMUM} OR needs_code
            )
            WHERE {eligibility.REACHES_MINIMUM}""",
        "rivals": f"""
            SELECT *, {_select_list(**paths.TERMS)} FROM (
                SELECT *, min({pruning.CONFLICT_SORT_KEY}) {_cart_window(*DISCOUNT_KEY)} AS first_standing,
                    max(kind <=> 'FixedPerSession') {_cart_window()}
                        AND max(kind <=> 'TotalPercent') {_cart_window()} AS kinds_conflict
                FROM capped
            )
            WHERE NOT kinds_conflict OR {pruning.CONFLICT_SORT_KEY} <=> first_standing""",
        "on_paths": f"""
            SELECT * EXCEPT (fixed_amount),
                {_select_list(fixed_amount=paths.SPLIT_AMOUNT, path_no=paths.PATH_NO)}
            FROM (SELECT *, sum(INT(is_lead)) {_cart_window(order=CANDIDATE_KEY)} AS candidate_no FROM rivals)
            LATERAL VIEW explode({paths.CLONE_FLAGS}) AS is_clone
            SORT BY cart_id, {_select_list(STEP_KEY)}, line_id""",
        "steps": f"""
            SELECT *, sum(INT(is_lead)) {_cart_window(order=STEP_KEY)} AS step_no,
                {allocation.FIXED_LINKS} {_cart_window()} > 1 AS is_prorated
            FROM on_paths""",
    }


def _build_ledger_ctes() -> dict[str, str]:
    """Build the CTEs that compute the discount amount per path, step and line."""
    return {
        "links": f"SELECT * EXCEPT (copies), {_select_list(**allocation.PRORATION_COLUMNS)} FROM steps",
        "shares": f"""
            SELECT *, {allocation.SHARE} AS share
            FROM (SELECT *, {allocation.PRORATION_BASE} {_cart_window(*STEP_KEY)} AS spread_base FROM links)""",
        "remainders": f"""
            SELECT *, {allocation.REMAINDER} AS remainder
            FROM (SELECT *, {allocation.PRORATED_TOTAL} {_cart_window(*STEP_KEY)} AS spread_total FROM shares)""",
        "asks": f"""
            SELECT *, {_select_list(**ledger.REQUESTED_AMOUNT_COLUMNS)}, 1L AS stands_for,
                IF(line_id = {allocation.REMAINDER_LINE_ID} {_cart_window(*STEP_KEY)}, remainder, 0) AS adjustment
            FROM remainders""",
        "collected": f"""
            SELECT cart_id, first(cart_total) AS cart_total, {_select_list(**ledger.LINK_LISTS)} FROM (
                SELECT *, {ledger.link_struct_expr(ledger.LABEL_COLUMNS)} AS link FROM (
                    SELECT *, {ledger.REQUESTED_AMOUNT_OVERFLOWS} AS is_overflow
                    FROM (SELECT *, {ledger.STANDALONE_REQUESTED_AMOUNT} AS ask_alone FROM asks)
                    WHERE copies > 0 OR is_lead
                )
            )
            GROUP BY cart_id""",
        "ledger": f"""
            SELECT * EXCEPT ({_select_list(ledger.OUTCOMES)}), {_select_list(**ledger.OUTCOMES)} FROM (
                SELECT cart_id, link.*, {_select_list(ledger.OUTCOMES)}
                FROM (
                    SELECT cart_id, {ledger.LINK_RESULTS}
                    FROM (SELECT *, {ledger.FOLD} FROM collected)
                )
            )""",
    }


def _build_selection_ctes() -> dict[str, str]:
    """Build the CTEs that add ``is_chosen`` to the ledger; see :mod:`cartquote.operators.selection`."""
    return {
        "path_totals": f"""
            SELECT *, try_sum(amount) {_cart_window("scope", "holder_id", "path_no")} AS path_total FROM (
                SELECT *, IF(path_no = 0, 'Stack', entity_type) AS scope,
                    IF(path_no = 0, 0, entity_id) AS holder_id
                FROM ledger
            )""",
        "best_paths": f"""
            SELECT *, path_no > 0 AND step_no = (
                min(struct(path_total, step_no)) {_cart_window("scope", "holder_id")}
            ).step_no AS is_best_path
            FROM path_totals""",
        "scopes": f"""
            SELECT *, try_sum(IF(is_best_path, amount, NULL)) {_cart_window("scope")} AS scope_total,
                min(IF(is_best_path, step_no, NULL)) {_cart_window("scope")} AS scope_step
            FROM best_paths""",
        "ranked": f"""
            SELECT * EXCEPT (is_overflow), {quote.AMOUNT_OVERFLOWS} AS is_overflow,
                IF(coalesce(stack_total, 0) < coalesce(best.scope_total, 0),
                    path_no = 0, is_best_path AND scope_step = best.scope_step) AS is_chosen
            FROM (
                SELECT *, min(IF(path_no = 0, path_total, NULL)) {_cart_window()} AS stack_total,
                    min(IF(is_best_path, struct(scope_total, scope_step), NULL)) {_cart_window()} AS best
                FROM scopes
            )""",
    }


def _build_quote_ctes(repartition_hint: str, broadcast_hint: str) -> dict[str, str]:
    """Build the CTEs that post each granted amount to its discount row and line, then add line deposits."""
    return {
        "postings": f"""
            SELECT * EXCEPT (is_chosen) FROM (
                SELECT cart_id, student_id, IF(is_chosen, amount, NULL) AS amount, is_overflow,
                    is_chosen, {quote.POSTINGS}
                FROM ranked WHERE is_applied AND (is_chosen OR is_overflow)
            )
            WHERE is_chosen OR is_line
            UNION ALL
            SELECT {repartition_hint} cart_id, student_id, NULL, NULL, true, line_id, product_id, '', NULL
            FROM booked""",
        "net_lines": f"""
            SELECT {broadcast_hint} *, try_add(price, coalesce(amount, 0)) AS net_price FROM (
                SELECT cart_id, student_id, is_line, line_id, product_id, code, account_id,
                    try_sum(amount) AS amount, any(is_overflow) IS TRUE AS is_overflow
                FROM (SELECT {repartition_hint} * FROM postings)
                GROUP BY ALL
            )
            JOIN asked USING (cart_id)
            LEFT JOIN goods listed USING (product_id)
            WHERE is_known OR NOT is_line""",
        "entries": f"""
            SELECT * EXCEPT (deposit_account_id), {_select_list(**quote.DEPOSITS)} FROM net_lines""",
        "quotes": f"""
            SELECT {broadcast_hint} cart_id, product_id, product_desc, waiver_code, amount, is_deposit,
                account_id, student_id, as_of AS priced_at, is_overflow
            FROM (SELECT {_select_list(quote.QUOTE_COLUMNS)}, as_of FROM entries)
            JOIN labels listed USING (product_id, is_deposit)""",
    }
