"""Normalization of user-entered text for comparison."""


def normalize_text(text: str) -> str:
    """Lowercase text and strip trailing spaces, for comparing codes, kinds, scopes and types.

    Leading spaces, other whitespace and accents are significant.
    """
    return f"lower(rtrim({text}))"


def canonicalize(text: str, canonical_values: tuple[str, ...]) -> str:
    """Map ``text`` to its match in ``canonical_values`` after normalization, or null if none."""
    when_clauses = " ".join(
        f"WHEN '{value.lower()}' THEN '{value}'" for value in canonical_values
    )
    return f"CASE {normalize_text(text)} {when_clauses} END"
