"""Every stage of pricing as a table of its own, for tracing how a quote came about.

Each function takes a session and a source, which is a folder of input tables or bound
:class:`~cartquote.sources.inputs.Inputs`. It runs the same operators as a full pricing, up to its
stage, and reads only the tables that matter there.
"""
