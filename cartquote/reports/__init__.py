"""Reports on inputs and quotes for finance, support and those who design discounts.

Each report takes a session and a source, which is a folder of input tables or bound
:class:`~cartquote.sources.inputs.Inputs`.
"""
