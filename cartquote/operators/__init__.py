"""The pricing rules, as ``DataFrame -> DataFrame`` operators over whole tables of carts.

Glossary:

entity
    The party that qualifies for a discount: a student, the household, or no specific party (null
    type and id 0).
offer
    A combination of discount, entity and code on one covered line.
candidate
    A combination of discount, entity and code with enough covered lines. Automatic discounts
    have an empty code.
link
    A line that a candidate may discount.
path
    One way to price the cart. Path 0 stacks all stackable candidates; every other path holds one.
step
    A candidate on a path, numbered in the order of application.

From eligibility to selection, the operators pass along a single DataFrame with one row per
candidate (or step) and covered line. They add columns instead of using self-joins, which keeps the
query plan linear after a single shuffle. Two columns make that possible:

``copies``
    The number of identical links the row represents. Duplicate coverage rows and duplicate codes
    multiply links, and are counted instead of exploded. A row that no longer links has 0, which
    keeps its candidate in the DataFrame.
``is_lead``
    True on exactly one row of each candidate or step.

Each operator takes the output of the previous one. Those that work across a cart's rows also take a
layout from :mod:`cartquote.plans.layouts`, usually ``Colocated.sized_for(cart_lines)``. In
order, starting from ``cart_lines``, they add:

=========================  ================================================================
``Lookups.enrich``         the cart's columns, ``unlocked`` and the two ``*_redeemed`` sets
``look_up_products``       ``is_known``, ``price``, ``deposit`` and the accounts
``with_cart_aggregates``   ``cart_total``, ``student_count``
``with_entered_codes``     ``entered``, when colocated; optional
``match_products``         the rule's terms, ``copies``, ``entity_type``, ``entity_id``
``filter_attributes``      nothing; consumes ``unlocked``
``exclude_redeemed``       nothing; consumes the ``*_redeemed`` sets
``attach_codes``           ``code``; consumes ``entered``
``count_lines``            ``line_count``, ``is_lead``
``cap_session_lines``      nothing; reduces ``copies``
``filter_candidates``      nothing; drops rows, as does ``prune_kind_conflicts`` after it
``derive_terms``           ``fixed_amount``, ``percent_rate``, ``total_rate``, ``exact_price``
``split_household_codes``  nothing; divides ``fixed_amount``
``assign_paths``           ``candidate_no``, ``is_clone``, ``path_no``
``sequence_steps``         ``step_no``
``proration_gate``         ``is_prorated``
``prorate_fixed``          ``is_spread``, ``share``
``allocate_remainder``     ``adjustment``
``apply_discounts``        ``is_applied``, ``amount``, ``copy_amount``, ``account_id``
``path_totals``            ``path_total``
``best_path_per_entity``   ``is_best_path``
``best_exclusive_scope``   ``is_best_scope``, ``exclusive_total``, ``stack_total``
``choose_paths``           ``is_chosen``
=========================  ================================================================

Savings are negative. Amounts are integer cents until they are converted for output.
"""
