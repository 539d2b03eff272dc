"""Test whether a discount's uplift differs significantly from its break-even point."""

from __future__ import annotations

# Cornish-Fisher expansion of the 97.5% quantile of Student's t in inverse degrees of freedom.
# The last coefficient makes it exact for one degree of freedom.
_T_SERIES = (1.96, 2.3723, 2.8225, 2.5558, 1.5895, 1.4061)


def verdict(degrees_of_freedom: str) -> str:
    """Return SQL comparing the 95% confidence interval of ``uplift`` with ``break_even_uplift``."""
    inverse_dof = f"try_divide(1, {degrees_of_freedom})"
    t_critical = " + ".join(
        f"{coefficient} * pow({inverse_dof}, {n})"
        for n, coefficient in enumerate(_T_SERIES)
    )
    return f"""CASE
        WHEN cart_count = 0 THEN 'unused'
        WHEN uplift - ({t_critical}) * standard_error > break_even_uplift THEN 'pays'
        WHEN uplift + ({t_critical}) * standard_error < coalesce(break_even_uplift, 1) THEN 'costs'
        ELSE 'unclear' END"""
