"""Pricing lookup tables built from catalog, student and invoice data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, union_all
from cartquote.operators import eligibility, pruning
from cartquote.plans.joins import broadcast_if_small, build_lookup_table
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Inputs


@dataclass(frozen=True)
class Lookups:
    """Rules by product, usable codes, facts by student, and redemptions by household and day."""

    rules: DataFrame
    codes: DataFrame
    students: DataFrame
    households: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Lookups:
        """Build the lookups lazily. Collected sets are bounded by catalog size and date range."""
        redemptions = pruning.get_redemptions(
            inputs.invoices, inputs.invoice_items, inputs.discounts
        )
        student_facts = [
            eligibility.get_unlocked_discounts(
                inputs.student_attributes, inputs.discount_attributes
            ),
            redemptions.where("holder_type = 'Student'").selectExpr(
                "holder_id AS student_id",
                "struct(issued_date, discount_id) AS redemption",
            ),
        ]
        return cls(
            eligibility.build_product_rules(
                inputs.discounts, inputs.discount_products, inputs.discount_attributes
            ),
            eligibility.get_usable_codes(inputs.discount_codes),
            build_lookup_table(
                union_all(student_facts),
                ["student_id"],
                unlocked="collect_set(discount_id)",
                redemptions="collect_set(redemption)",
            ),
            build_lookup_table(
                redemptions.where("holder_type != 'Student'"),
                ["holder_id", "issued_date"],
                redeemed="collect_set(struct(holder_type, discount_id))",
            ).toDF("household_id", "cart_day", "household_redeemed"),
        )

    def stored(self) -> Lookups:
        """Materialize the lookups for reuse across many batches of carts."""
        large_tables = map(materialize, (self.codes, self.students, self.households))
        return Lookups(broadcast_if_small(materialize(self.rules)), *large_tables)

    def enrich(self, lines: DataFrame, carts: DataFrame) -> DataFrame:
        """Add normalized cart columns, ``unlocked``, ``student_redeemed`` and ``household_redeemed``.

        These joins involve large tables, so they run while there is still one row per line.
        The lines are shuffled once by cart and once by student.
        """
        enriched_carts = carts.join(
            self.households, ["household_id", "cart_day"], "left"
        )
        return with_columns(
            lines.join(enriched_carts, "cart_id").join(
                self.students, "student_id", "left"
            ),
            student_redeemed="filter(redemptions, it -> it.issued_date = cart_day).discount_id",
        ).drop("redemptions")
