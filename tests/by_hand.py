"""Pure-Python reference pricer for validating the Spark jobs, using exact fractions per cart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from types import SimpleNamespace as Row

from cartquote.sources.inputs import DEFAULT_RUN_TIME
from tests.tables import Tables


@dataclass
class Offer:
    """A discount for one entity and code. ``links`` holds each cart line once per match."""

    rule: Row
    entity: tuple[str | None, int | None]
    code: str
    links: list[Row]
    count: int = 0
    path: int = 0
    step: int = 0
    shares: tuple[tuple[Row, Fraction | None], ...] = ()

    @property
    def kind(self) -> str | None:
        return normalize_text(self.rule.kind)

    @property
    def value(self) -> Fraction | None:
        return (
            None
            if self.rule.discount_value is None
            else Fraction(self.rule.discount_value)
        )


@dataclass
class LedgerEntry:
    offer: Offer
    line: Row
    amount: Fraction | None


def normalize_text(text: str | None) -> str | None:
    return text and text.rstrip(" ").lower()


def round_to_cent(amount: Fraction) -> Fraction:
    return Fraction(int(amount * 100 + Fraction(1 if amount > 0 else -1, 2)), 100)


def to_decimal(amount: Fraction | None) -> Decimal:
    return Decimal(int((amount or 0) * 100)).scaleb(-2)


def total(amounts: Iterable[Fraction | None]) -> Fraction | None:
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def sum_savings(entries: Iterable[LedgerEntry]) -> Decimal:
    return to_decimal(total(entry.amount for entry in entries))


def nulls_first_key(value) -> tuple:
    return (value is not None, value or 0)


def get_pricing_time(cart: Row) -> datetime:
    return cart.as_of or DEFAULT_RUN_TIME


class ReferencePricer:
    """Prices one cart. ``is_redeemed`` excludes offers already redeemed by earlier carts."""

    def __init__(
        self,
        tables: Tables,
        cart: Row,
        is_redeemed: Callable[[Offer], bool] = lambda offer: False,
    ) -> None:
        self.tables = tables
        self.cart = cart
        self.products = {product.product_id: product for product in tables.products}
        self.lines = [
            line for line in tables.cart_lines if line.cart_id == cart.cart_id
        ]
        self.lines.sort(key=lambda line: line.line_id)
        offers = [offer for rule in tables.discounts for offer in self._offers(rule)]
        self.steps = self._in_order(
            self._pruned([o for o in offers if not is_redeemed(o)])
        )
        self._allocate()

    def price(self, line: Row) -> Fraction | None:
        product = self.products.get(line.product_id)
        return (
            None
            if product is None or product.price is None
            else Fraction(product.price)
        )

    def apply(self, steps: Iterable[Offer]) -> list[LedgerEntry]:
        """Apply the steps in order and return the resulting ledger entries."""
        entries: list[LedgerEntry] = []
        balances = {line.line_id: self.price(line) for line in self.lines}
        for offer in steps:
            running_total = total(balances.values())
            step_entries = []
            for line, share in offer.shares:
                amount = self._amount(
                    offer, line, share, balances[line.line_id], running_total
                )
                step_entries.append(LedgerEntry(offer, line, amount))
            keeps_all_lines = offer.kind in ("fixedpersession", "totalpercent", None)
            if offer.rule.once_per_day and not keeps_all_lines:
                step_entries = sorted(
                    step_entries, key=lambda entry: nulls_first_key(entry.amount)
                )[:1]
            for entry in step_entries:
                if entry.amount is not None:
                    balances[entry.line.line_id] += entry.amount
            entries += step_entries
        return entries

    def granted(self) -> list[LedgerEntry]:
        """Return the ledger entries of the discount paths with the largest savings."""
        stacked = self.apply(offer for offer in self.steps if offer.path == 0)
        paths_by_entity = defaultdict(list)
        for offer in self.steps:
            if offer.path:
                entries = self.apply([offer])
                savings_key = nulls_first_key(total(entry.amount for entry in entries))
                paths_by_entity[offer.entity].append((savings_key, offer.step, entries))
        scopes = []
        for scope in {entity_type for entity_type, _ in paths_by_entity}:
            best_paths = [
                min(paths)
                for entity, paths in paths_by_entity.items()
                if entity[0] == scope
            ]
            entries = [entry for _, _, path in best_paths for entry in path]
            savings_key = nulls_first_key(total(entry.amount for entry in entries))
            scopes.append(
                (savings_key, min(step for _, step, _ in best_paths), entries)
            )
        exclusive = min(scopes)[2] if scopes else []
        return stacked if sum_savings(stacked) < sum_savings(exclusive) else exclusive

    def quote(self) -> list[tuple]:
        """Return the cart's quote rows."""
        entries_by_group = defaultdict(list)
        entries_by_line = defaultdict(list)
        for entry in self.granted():
            rule, line = entry.offer.rule, entry.line
            account = rule.account_id or self.products[line.product_id].account_id
            label = (rule.discount_id, rule.description or "", entry.offer.code)
            entries_by_group[label, account, line.student_id].append(entry)
            entries_by_line[line.line_id].append(entry)
        rows = [
            (*label, sum_savings(entries), False, account, student_id or 0)
            for (label, account, student_id), entries in entries_by_group.items()
        ]
        for line in self.lines:
            if product := self.products.get(line.product_id):
                due = product.deposit or Decimal(0)
                if product.price is not None and product.deposit is not None:
                    balance = product.price + sum_savings(entries_by_line[line.line_id])
                    due = min(
                        due,
                        max(balance + (due if self.cart.additional_deposit else 0), 0),
                    )
                label = (product.product_id, f"{product.description or ''} Deposit", "")
                account = product.deposit_account_id or product.account_id
                rows.append((*label, due, True, account, line.student_id or 0))
        return [(self.cart.cart_id, *row) for row in rows]

    def _offers(self, rule: Row) -> list[Offer]:
        tables, cart = self.tables, self.cart
        is_active_discount = (
            rule.is_active and normalize_text(rule.product_type) == "discount"
        )
        if (
            not is_active_discount
            or (rule.min_count or 0) < 1
            or rule.needs_code is None
        ):
            return []
        if (rule.expires_at or datetime.max) < get_pricing_time(cart):
            return []
        if rule.needs_pay_in_full and not cart.pay_in_full:
            return []

        def filter_by_rule(rows: list[Row]) -> list[Row]:
            return [row for row in rows if row.discount_id == rule.discount_id]

        product_counts = Counter(
            row.product_id for row in filter_by_rule(tables.discount_products)
        )
        required_attrs = {
            row.attribute_id for row in filter_by_rule(tables.discount_attributes)
        }
        student_attrs = tables.student_attributes
        eligible_students = {
            attr.student_id
            for attr in student_attrs
            if attr.attribute_id in required_attrs - {None}
        }
        code_counts = (
            self._code_pairs(filter_by_rule(tables.discount_codes))
            if rule.needs_code
            else {"": 1}
        )
        offers: dict[tuple, Offer] = {}
        for line in self.lines:
            if line.product_id is None or (
                required_attrs and line.student_id not in eligible_students - {None}
            ):
                continue
            entity = {
                "percamper": ("Student", line.student_id),
                "perfamily": ("Household", cart.household_id),
            }.get(normalize_text(rule.discount_scope), (None, 0))
            for code, code_count in code_counts.items():
                offer = offers.setdefault((entity, code), Offer(rule, entity, code, []))
                offer.count += code_count * product_counts[line.product_id]
                if entity[1] is not None:
                    offer.links += [line] * (
                        code_count * product_counts[line.product_id]
                    )
        return list(offers.values())

    def _code_pairs(self, discount_codes: list[Row]) -> dict[str, int]:
        entered_codes = [
            normalize_text(c.code)
            for c in self.tables.cart_codes
            if c.cart_id == self.cart.cart_id
        ]
        matches_by_code = defaultdict(list)
        for row in discount_codes:
            if row.is_issued and row.is_applied is False and normalize_text(row.code):
                matches_by_code[normalize_text(row.code)] += [
                    row.code
                ] * entered_codes.count(normalize_text(row.code))
        return {
            min(matches): len(matches)
            for matches in matches_by_code.values()
            if matches
        }

    def _was_invoiced(self, offer: Offer) -> bool:
        entity_type, entity_id = offer.entity
        items = self.tables.invoice_items
        invoice_ids = {
            item.invoice_id
            for item in items
            if item.product_id == offer.rule.discount_id
        }
        for invoice in self.tables.invoices:
            is_today = invoice.issued_date == get_pricing_time(self.cart).date()
            if (
                invoice.invoice_id in invoice_ids
                and invoice.voided_id is None
                and is_today
            ):
                person = (normalize_text(invoice.person_type), invoice.person_id)
                if None not in person and person == (
                    normalize_text(entity_type),
                    entity_id,
                ):
                    return True
                is_customer = self.cart.household_id in {invoice.customer_id} - {None}
                if is_customer and entity_type != "Student":
                    return True
        return False

    def _pruned(self, offers: list[Offer]) -> list[Offer]:
        sessions_used = Counter()
        for offer in sorted(offers, key=lambda offer: offer.code):
            if offer.kind == "fixedpersession":
                usage_key = (offer.rule.discount_id, offer.entity)
                retained_links = []
                for line in offer.links:
                    product_exists = line.product_id in self.products
                    sessions_used[usage_key] += product_exists
                    if (
                        not product_exists
                        or sessions_used[usage_key] <= offer.rule.min_count
                    ):
                        retained_links.append(line)
                offer.links = retained_links
        offers = [offer for offer in offers if offer.count >= offer.rule.min_count]
        offers = [
            o for o in offers if not (o.rule.once_per_day and self._was_invoiced(o))
        ]
        conflicting_kinds = {"fixedpersession", "totalpercent"}
        if not conflicting_kinds <= {offer.kind for offer in offers}:
            return offers
        first_by_discount = {}
        for offer in sorted(
            offers, key=lambda o: (nulls_first_key(o.entity[1]), o.count, o.code)
        ):
            first_by_discount.setdefault(offer.rule.discount_id, offer)
        return [
            o
            for o in offers
            if o.kind not in conflicting_kinds
            or first_by_discount[o.rule.discount_id] is o
        ]

    def _in_order(self, offers: list[Offer]) -> list[Offer]:
        offers.sort(
            key=lambda o: (
                o.code != "",
                o.rule.discount_id,
                nulls_first_key(o.entity[1]),
                o.code,
            )
        )
        numbered = list(enumerate(offers, start=1))
        steps = [replace(o, path=0 if o.rule.is_stackable else n) for n, o in numbered]
        for number, offer in numbered:
            if offer.rule.is_stackable and offer.entity[0] == "Student":
                steps.append(replace(offer, path=number))
        steps.sort(key=lambda offer: nulls_first_key(offer.rule.discount_order))
        return [
            replace(offer, step=number) for number, offer in enumerate(steps, start=1)
        ]

    def _fixed_amount(self, offer: Offer) -> Fraction | None:
        if offer.kind not in ("fixed", "fixedpersession"):
            return Fraction(0)
        if offer.value is None:
            return None
        amount = round_to_cent(
            offer.value / (1 if offer.kind == "fixed" else offer.rule.min_count)
        )
        if offer.code and offer.entity[0] == "Household":
            n_students = len({line.student_id for line in self.lines} - {None})
            return round_to_cent(amount / n_students) if n_students else Fraction(0)
        return amount

    def _allocate(self) -> None:
        offers_without_account = [
            o for o in self.steps if o.rule.account_id is None and self._fixed_amount(o)
        ]
        is_prorated = sum(len(offer.links) for offer in offers_without_account) > 1
        for offer in self.steps[:999]:
            lines = [line for line in offer.links if line.product_id in self.products]
            amount = self._fixed_amount(offer)
            should_prorate = amount and is_prorated
            shares = (
                self._spread(amount, lines) if should_prorate else [amount] * len(lines)
            )
            offer.shares = tuple(zip(lines, shares))

    def _spread(self, amount: Fraction, lines: list[Row]) -> list[Fraction | None]:
        prices = [self.price(line) for line in lines]
        rate = amount / total(prices) if total(prices) else 0
        shares = [
            None if price is None else round_to_cent(rate * price) for price in prices
        ]
        remainder = amount - (total(shares) or 0)
        eligible_indices = [
            n for n, share in enumerate(shares) if abs(share or 0) > abs(remainder)
        ]
        if eligible_indices:
            shares[eligible_indices[-1]] += remainder
        return shares

    def _amount(
        self, offer: Offer, line: Row, share, balance, running_total
    ) -> Fraction | None:
        if balance is None:
            return None
        if offer.kind == "exact" and offer.value is not None:
            return round_to_cent(offer.value) - self.price(line)
        bases = {
            "percent": self.price(line),
            "totalpercent": running_total / offer.count,
        }
        uncapped = share
        if offer.kind in bases:
            uncapped = None if offer.value is None else offer.value * bases[offer.kind]
        return (
            round_to_cent(uncapped)
            if uncapped is not None and balance + uncapped > 0
            else -balance
        )


def compute_reference_quotes(tables: Tables) -> Counter:
    """Return the quote rows of all carts as a multiset."""
    return Counter(
        row for cart in tables.carts for row in ReferencePricer(tables, cart).quote()
    )
