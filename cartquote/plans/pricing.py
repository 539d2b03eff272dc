"""Compose the pricing operators into a pipeline from input tables to granted discounts and quotes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cartquote.functions.columns import named_columns, union_all
from cartquote.operators import (
    allocation,
    carts,
    eligibility,
    ledger,
    paths,
    pruning,
    quote,
    selection,
)
from cartquote.plans.joins import is_broadcastable, make_key_filter
from cartquote.plans.layouts import ColocatedLayout, Layout, DistributedLayout
from cartquote.plans.lookups import Lookups
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Inputs

# Cart size is lines * (1 + entered codes), an upper bound on the cart's line-discount rows per
# matching rule. Carts above this threshold are priced with the distributed layout.
COLOCATED_CART_SIZE = "spark.cartquote.maxColocatedCartSize"
DEFAULT_COLOCATED_CART_SIZE = 20_000

# Passthrough columns for each stage: offers to pruned candidates, pruned candidates to ledger,
# and ledger to quote.
_LINK_COLUMNS = (
    *("product_id", "student_id", "product_account_id", "cart_total"),
    *("kind", "value", "entity_type", "discount_account_id", "once_per_day"),
)
_OFFER_COLUMNS = (
    *_LINK_COLUMNS,
    *("is_known", "price", "student_count", "discount_order", "is_stackable"),
)
_STEP_COLUMNS = (
    *_LINK_COLUMNS,
    *("discount_id", "entity_id", "code", "line_count"),
    *("percent_rate", "total_rate", "exact_price"),
)
_POSTING_COLUMNS = (
    "line_id",
    "product_id",
    "student_id",
    "discount_id",
    "code",
    "account_id",
)

# Columns needed only to post an amount to its line and to its discount row. Spark cannot prune
# them once they are packed into a struct.
_LINE_LABELS = ("product_id", "student_id", "is_overflow")
_ROW_LABELS = ("code", "product_account_id", "account_id")

_IS_POTENTIAL_CANDIDATE = f"{eligibility.REACHES_MINIMUM} OR needs_code"


class DiscountPipeline:
    """Lazily built stages that select the discounts to grant from each cart's offers.

    ``keep`` lists extra columns of ``offers`` or ``shares`` to retain in the ledger. If
    ``is_counted`` is false, offer lines are counted here, which avoids an intermediate struct
    unpack. ``omit`` lists label columns that the ledger does not need.
    """

    def __init__(
        self,
        offers: DataFrame,
        layout: Layout,
        keep: Sequence[str] = (),
        is_counted: bool = True,
        omit: Sequence[str] = (),
    ) -> None:
        self.offers = offers
        self.layout = layout
        self.keep = keep
        self.is_counted = is_counted
        self.omit = omit

    @classmethod
    def rerun(
        cls, offers: DataFrame, layout: Layout, keep: Sequence[str] = ()
    ) -> DiscountPipeline:
        """Create a pipeline for already partitioned offers that were modified or copied per scenario."""
        return cls(layout.prepare(offers, eligibility.OFFER_KEY), layout, keep)

    @cached_property
    def rivals(self) -> DataFrame:
        """The candidates remaining after pruning, with their discount terms."""
        operators = (
            [_pruned] if self.is_counted else [_filter_potential_candidates, _pruned]
        )
        return paths.derive_terms(self._carry(self.offers, _OFFER_COLUMNS, *operators))

    @cached_property
    def steps(self) -> DataFrame:
        """The pruned candidates, assigned to paths and sequenced, with the cart's proration check."""
        return self._carry(self.rivals, _STEP_COLUMNS, _sequence_steps)

    @cached_property
    def shares(self) -> DataFrame:
        """The steps with their fixed amounts allocated to lines."""
        return self._carry(
            self.rivals, _STEP_COLUMNS, _sequence_steps, _allocate_fixed_amounts
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The discount amounts for all paths."""
        return ledger.apply_discounts(self.shares, self.layout, self.keep, self.omit)

    @cached_property
    def ranked(self) -> DataFrame:
        """The ledger with totals and the result of each selection level."""
        return rank_paths(self.ledger, self.layout)

    @cached_property
    def ranked_exclusive(self) -> DataFrame:
        """The ranked rows of the exclusive paths, without the comparison against the stacked path.

        The stacked path affects only their step numbers and proration check, and is then dropped.
        """
        shares = self._carry(
            self.rivals,
            _STEP_COLUMNS,
            _sequence_steps,
            _filter_exclusive_steps,
            _allocate_fixed_amounts,
        )
        amounts = ledger.apply_discounts(shares, self.layout, self.keep, self.omit)
        return rank_paths(amounts, self.layout).drop(
            "stack_total", "stack_wins", "is_chosen"
        )

    @cached_property
    def granted(self) -> DataFrame:
        """The ledger rows that make up the quote."""
        return self.ranked.where("is_chosen AND is_applied")

    @cached_property
    def savings(self) -> DataFrame:
        """A cheaper version of :attr:`granted` without product, student, code and account columns."""
        return self.without(*_LINE_LABELS, *_ROW_LABELS).granted

    def without(self, *label_cols: str) -> DiscountPipeline:
        """Return a copy of this pipeline whose ledger omits ``label_cols``."""
        return DiscountPipeline(
            self.offers,
            self.layout,
            self.keep,
            self.is_counted,
            (*self.omit, *label_cols),
        )

    def _carry(
        self,
        df: DataFrame,
        columns: Sequence[str],
        *operators: Callable[[DataFrame, Layout], DataFrame],
    ) -> DataFrame:
        passthrough_cols = [name for name in columns if name not in self.omit]
        return self.layout.carry(df, passthrough_cols, *operators)


class CartBatch:
    """A batch of carts priced with the same layout."""

    def __init__(self, inputs: Inputs, lookups: Lookups, layout: Layout) -> None:
        self.inputs = inputs
        self.lookups = lookups
        self.layout = layout

    @cached_property
    def lines(self) -> DataFrame:
        """The cart lines enriched with cart, student and household data."""
        return self.lookups.enrich(
            self.inputs.cart_lines, get_normalized_carts(self.inputs)
        )

    def with_stored_lines(self) -> CartBatch:
        """Return a copy with ``lines`` materialized, for callers that also read them directly."""
        batch = CartBatch(self.inputs, self.lookups, self.layout)
        batch.lines = materialize(self.lines)
        return batch

    @cached_property
    def matches(self) -> DataFrame:
        """The matching lines for each unredeemed discount, entity and code.

        The catalog join that fans lines out into offers runs only after the shuffle by cart.
        """
        inputs, lines = self.inputs, self.lines
        if is_broadcastable(inputs.products):
            # Repartition first to avoid shuffling prices and accounts. Spark skips the later shuffle.
            lines = self.layout.gather(lines)
        lines = carts.with_cart_aggregates(
            carts.look_up_products(lines, inputs.products), self.layout
        )
        codes = eligibility.look_up_codes(inputs.cart_codes, self.lookups.codes)
        lines = eligibility.with_entered_codes(lines, codes, self.layout)
        matches = eligibility.match_products(lines, self.lookups.rules)
        matches = pruning.exclude_redeemed(eligibility.filter_attributes(matches))
        return eligibility.attach_codes(matches, codes, self.layout)

    @cached_property
    def offers(self) -> DataFrame:
        """The matches with line counts added."""
        return self.layout.carry(self.matches, _OFFER_COLUMNS, eligibility.count_lines)

    @cached_property
    def contending_offers(self) -> DataFrame:
        """The offers that can affect a quote. A code below its minimum still consumes sessions."""
        return self.offers.where(_IS_POTENTIAL_CANDIDATE)

    @cached_property
    def contest(self) -> DiscountPipeline:
        """The discount pipeline for this batch's offers."""
        return DiscountPipeline(self.matches, self.layout, is_counted=False)

    @cached_property
    def entries(self) -> DataFrame:
        """The discount rows, plus listed-product lines (``is_line``) with net price and deposit."""
        return self._posted(lines_only=False)

    @cached_property
    def net_lines(self) -> DataFrame:
        """The line entries, excluding discount rows."""
        return self._posted(lines_only=True)

    @cached_property
    def quotes(self) -> DataFrame:
        """The quote rows, with ``cart_day`` and ``is_overflow``."""
        inputs = self.inputs
        return quote.assemble_quote(
            self.entries, inputs.products, inputs.discounts, self.layout
        )

    def _posted(self, lines_only: bool) -> DataFrame:
        # Lookups and postings both need the lines partitioned by cart, so they share one shuffle.
        inputs = self.inputs.replace(
            cart_lines=self.layout.gather(self.inputs.cart_lines)
        )
        pipeline = CartBatch(inputs, self.lookups, self.layout).contest
        ranked = (pipeline.without(*_ROW_LABELS) if lines_only else pipeline).ranked
        postings = quote.post_amounts(
            get_normalized_carts(inputs),
            inputs.cart_lines,
            ranked,
            self.layout,
            lines_only,
        )
        return quote.with_deposits(quote.net_lines(postings, inputs.products))


class Pricing:
    """Prices all input carts, choosing a layout based on cart size.

    Callers that replicate each cart can pass the approximate number of ``scenarios`` to size tasks.
    """

    def __init__(
        self, inputs: Inputs, lookups: Lookups | None = None, scenarios: int = 1
    ) -> None:
        self.lookups = lookups or Lookups.of(inputs)
        splits = _split_by_cart_size(inputs, scenarios)
        self.batches = [
            CartBatch(batch_inputs, self.lookups, layout)
            for batch_inputs, layout in splits
        ]

    def each(self, stage: Callable[[CartBatch], DataFrame]) -> DataFrame:
        """Apply ``stage`` to every batch and union the results."""
        return union_all(stage(batch) for batch in self.batches)

    @cached_property
    def granted(self) -> DataFrame:
        """The granted ledger rows, with the cart's household, time and day."""
        return self.each(lambda batch: batch.contest.granted)

    @cached_property
    def savings(self) -> DataFrame:
        """The granted rows for totals by cart or discount; see :attr:`DiscountPipeline.savings`."""
        return self.each(lambda batch: batch.contest.savings)

    @cached_property
    def entries(self) -> DataFrame:
        """The discount rows and listed-product lines; see :attr:`CartBatch.entries`."""
        return self.each(lambda batch: batch.entries)

    @cached_property
    def lines(self) -> DataFrame:
        """Every line of a listed product, with its discount, net price and deposit."""
        return self.each(lambda batch: batch.net_lines)

    @cached_property
    def checked_quotes(self) -> DataFrame:
        """The quote rows, with ``cart_day`` and ``is_overflow``."""
        return self.each(lambda batch: batch.quotes)

    @cached_property
    def quotes(self) -> DataFrame:
        """The quote rows, contiguous per cart and ordered by amount descending within each cart."""
        return self.checked_quotes.drop("cart_day", "is_overflow")


def rank_paths(amounts: DataFrame, layout: Layout) -> DataFrame:
    """Compute a ledger's path totals and flag the best path per entity, scope and cart."""
    operators = (
        selection.path_totals,
        selection.best_path_per_entity,
        selection.best_exclusive_scope,
    )
    passthrough_cols = (
        _POSTING_COLUMNS if set(_POSTING_COLUMNS) <= set(amounts.columns) else ()
    )
    return selection.choose_paths(layout.carry(amounts, passthrough_cols, *operators))


def get_normalized_carts(inputs: Inputs) -> DataFrame:
    """Return the carts normalized as of ``inputs.run_time``."""
    return carts.normalize_carts(inputs.carts, inputs.run_time)


def filter_inputs_by_cart(inputs: Inputs, selected_carts: DataFrame) -> Inputs:
    """Filter the inputs to carts whose ``cart_id`` is in ``selected_carts``."""
    cart_ids = selected_carts.select("cart_id").distinct()
    return get_batch_inputs(
        inputs, materialize(inputs.carts.join(cart_ids, "cart_id", "left_semi"))
    )


def get_batch_inputs(inputs: Inputs, batch: DataFrame) -> Inputs:
    """Return the inputs for pricing a materialized ``batch`` of carts.

    The batch's IDs and date range are pushed down to the other tables so that scans can skip
    files. Its lines are materialized because pricing reads them three times and sizes tasks by them.
    """
    inputs = inputs.replace(carts=batch)
    date_range = (
        get_normalized_carts(inputs)
        .selectExpr("min(cart_day)", "max(cart_day)")
        .first()
    )
    filter_to_batch = make_key_filter(batch, "cart_id")
    return inputs.replace(
        cart_lines=materialize(filter_to_batch(inputs.cart_lines)),
        cart_codes=filter_to_batch(inputs.cart_codes),
        invoices=inputs.invoices.where(
            inputs.invoices.issued_date.between(*date_range)
        ),
    )


def _filter_potential_candidates(matches: DataFrame, layout: Layout) -> DataFrame:
    return eligibility.count_lines(matches, layout).where(_IS_POTENTIAL_CANDIDATE)


def _pruned(offers: DataFrame, layout: Layout) -> DataFrame:
    candidates = eligibility.filter_candidates(
        pruning.cap_session_lines(offers, layout)
    )
    return pruning.prune_kind_conflicts(candidates, layout)


def _sequence_steps(rivals: DataFrame, layout: Layout) -> DataFrame:
    linked = rivals.where("copies > 0 OR is_lead")
    with_paths = paths.assign_paths(paths.split_household_codes(linked), layout)
    steps = paths.sequence_steps(
        with_paths, layout, allocation.CART_TOTALS, **allocation.STEP_TOTALS
    )
    return allocation.proration_gate(steps, layout)


def _filter_exclusive_steps(steps: DataFrame, _: Layout) -> DataFrame:
    return steps.where("path_no > 0")


def _allocate_fixed_amounts(steps: DataFrame, layout: Layout) -> DataFrame:
    return allocation.allocate_remainder(
        allocation.prorate_fixed(steps, layout), layout
    )


def _split_by_cart_size(inputs: Inputs, scenarios: int) -> list[tuple[Inputs, Layout]]:
    max_cart_size = int(
        inputs.spark.conf.get(COLOCATED_CART_SIZE, str(DEFAULT_COLOCATED_CART_SIZE))
    )
    lines_and_codes = inputs.cart_lines.selectExpr("cart_id", "true AS is_line").union(
        inputs.cart_codes.selectExpr("cart_id", "false")
    )
    # Count at least one line, since a colocated cart's codes are collected even if it has none.
    size_expr = "greatest(count_if(is_line), 1) * (1D + count_if(NOT is_line))"
    cart_sizes = lines_and_codes.groupBy("cart_id").agg(
        *named_columns(
            lines="count_if(is_line)", is_oversized=f"{size_expr} > {max_cart_size}"
        )
    )
    line_counts = dict(cart_sizes.groupBy("is_oversized").sum("lines").collect())
    colocated = ColocatedLayout.sized_for(
        inputs.cart_lines, scenarios * line_counts.get(False, 0)
    )
    if True not in line_counts:
        return [(inputs, colocated)]
    oversized = materialize(cart_sizes.where("is_oversized").select("cart_id"))

    def filter_inputs(how: str) -> Inputs:
        return inputs.replace(
            carts=inputs.carts.join(oversized, "cart_id", how),
            cart_lines=inputs.cart_lines.join(oversized, "cart_id", how),
            cart_codes=inputs.cart_codes.join(oversized, "cart_id", how),
        )

    return [
        (filter_inputs("left_anti"), colocated),
        (filter_inputs("left_semi"), DistributedLayout()),
    ]
