"""Calculate discounts and deposits for household carts at scale with Spark."""

from cartquote.plans.pricing import Pricing
from cartquote.sources.inputs import InputError, Inputs
from cartquote.warehouse.tables import Warehouse

__all__ = ["InputError", "Inputs", "Pricing", "Warehouse"]
