"""Reconstruct conversation threads from quoted text, then strip the quotes.

Lines starting with ``>`` are quotes, with one nesting level per marker. Quotes are split into lines
and sentences, normalized to letters and digits, hashed, and joined to the earliest message in the
conversation that wrote them, so matching tolerates partial quotes, rewrapping and case changes. A
message's parent is the source of its shallowest quote, and that source's parent is the source of
the next level. Otherwise the parent defaults to the previous message.

Only DataFrame functions are used. Text is shuffled once; linking and ordering use message numbers
and hashes, and a long conversation is never collected into a single task. Duplicate rows are
dropped. Null text is treated as empty, and a null role stays null. Null ``conv_id`` values form one
conversation. Null turns sort first, and ties are broken by role and then by text hash. Empty input
produces empty output, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_union,
    btrim,
    col,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.llm.frames import number_rows, stored_lookup, text_hash, sanitize_text
from cartquote.plans.joins import attach, build_lookup_table
from cartquote.plans.ranges import with_previous
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.sources.files import write_table

MESSAGES_PER_PART = 64

# Ancestor paths for this many messages take a few megabytes at most. Does not affect results.
MAX_COLLECTED_MESSAGES = 1024

# Text that can look like a quote but is not: fenced code, comparisons and standalone REPL prompts.
_VERBATIM = r"^```(?s:.*?)^```|^[ \t]*+>++=.*+|(?:^[ \t]*+>>> .*+\n?+)++(?![ \t]*+>)"
_QUOTED_LINES = r"(?:^[ \t]*+>++(?!=).*+\n?+)++"
_ATTRIBUTION = (
    rf"^(?=.*+\n++(?!{_VERBATIM})[ \t]*+>)"
    r".*(?:wrote|writes|said|schrieb|a écrit|escribió).{0,80}:[ \t]*+\n++"
)
_SAME_LEVEL_LINES = r"^(>++).*+(?:\n\1(?!>).*+)*+"
_SENTENCE_END = r"[.!?:;]\s|\n[> \t]*+\n"


def thread_messages(
    messages: DataFrame, max_collected_messages: int = MAX_COLLECTED_MESSAGES
) -> DataFrame:
    """Arrange messages (``conv_id``, ``turn``, ``role``, ``text``) into reply threads.

    ``position`` is the zero-based index in a preorder traversal of the reply tree, oldest reply
    first. Quotes and their attribution lines are removed from ``text``; fenced code, lines like
    ``>= 5`` and ``>>>`` prompts outside a quote are preserved. ``reply_to_turn`` is null for a
    conversation's first message, ``is_linked`` is true if the parent was inferred from a quote, and
    ``quote_depth`` is the message's deepest quote level. Ordering is distributed across tasks for
    conversations longer than ``max_collected_messages``.
    """
    keyed_messages = messages.select(
        struct("conv_id", "turn", "role", text_hash()).alias("key"),
        replace(sanitize_text("text"), lit("\r\n"), lit("\n")).alias("text"),
    )
    path = scratch_path(messages.sparkSession, "places")
    with scratch_scope():
        positions = write_table(
            _places(
                materialize(_build_reply_tree(keyed_messages)), max_collected_messages
            ),
            path,
        )
    return (
        keyed_messages.select("key", _strip_quoted_text().alias("text"))
        .dropDuplicates(["key"])
        .join(positions, "key")
        .select(
            *("key.conv_id", "position", "key.turn", "key.role", "text"),
            *("reply_to_turn", "is_linked", "quote_depth"),
        )
    )


def build_transcripts(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format threaded messages as role-tagged ``text``, per ``conv_id`` and size-limited ``part``."""
    message_expr = r"concat('<|', coalesce(role, 'unknown'), '|>\n', text, '<|end|>')"
    return threaded.groupBy(
        "conv_id", *named_columns(part=f"position DIV {messages_per_part}")
    ).agg(
        *named_columns(
            n_messages="count(*)",
            n_linked="count_if(is_linked)",
            text=rf"""array_join(
                sort_array(collect_list(struct(position, {message_expr} AS message))).message, '\n')""",
        )
    )


def _has_quote_markers() -> Column:
    return col("text").contains(">") & col("text").rlike(r"(?md)^[ \t]*+>")


def _strip_quoted_text() -> Column:
    stripped = regexp_replace(
        "text", rf"(?md)({_VERBATIM})|{_QUOTED_LINES}\n*+|{_ATTRIBUTION}", "$1"
    )
    return btrim(when(_has_quote_markers(), stripped).otherwise(col("text")), lit("\n"))


def _extract_quotes() -> Column:
    """Extract blocks of consecutive quoted lines at the same level, keeping their ``>`` markers."""
    prose = regexp_replace("text", f"(?md){_VERBATIM}|({_QUOTED_LINES})", "$1")
    normalized = regexp_replace(prose, r"(?md)(?:^|\G)[ \t]*+>", ">")
    passages = regexp_extract_all(normalized, lit(f"(?md){_SAME_LEVEL_LINES}"), 0)
    return when(_has_quote_markers(), passages)


def _hash_segments(passage: Column) -> Column:
    """Return the ``hash`` and ``length`` of each distinct normalized line and sentence."""
    segments = transform(
        array_union(split(passage, "\n"), split(passage, _SENTENCE_END)),
        lambda segment: regexp_replace(upper(segment), r"[^\p{L}\p{N}]++", ""),
    )
    return transform(
        array_remove(array_distinct(segments), ""),
        lambda segment: struct(
            xxhash64(segment).alias("hash"), length(segment).alias("length")
        ),
    )


def _hash_quote(quote: Column) -> Column:
    level = length(regexp_extract(quote, "^>++", 0))
    return struct(level.alias("level"), _hash_segments(quote).alias("units"))


def _hash_messages(keyed_messages: DataFrame, message_index: DataFrame) -> DataFrame:
    """Hash each message's unquoted text (``written``) and ``quotes``, keyed by ``number``.

    Conversations without quotes need no hashes and are skipped.
    """
    conv_hash = xxhash64("key.conv_id").alias("conversation")
    convs_with_quotes = stored_lookup(
        message_index.where("has_marks").select(conv_hash).distinct()
    )
    return (
        keyed_messages.select("*", conv_hash)
        .join(convs_with_quotes, "conversation", "left_semi")
        .withColumns(
            {
                "own": _strip_quoted_text(),
                "quotes": transform(_extract_quotes(), _hash_quote),
            }
        )
        .select("key", "quotes", _hash_segments(col("own"))["hash"].alias("written"))
        .dropDuplicates(["key"])
        .join(message_index, "key")
        .select("first", "number", "written", "quotes")
    )


def _infer_parents_from_quotes(hashed_messages: DataFrame) -> DataFrame:
    """Return the parent inferred from quotes and the maximum quote ``depth`` per ``number``."""
    unquoted_hashes = hashed_messages.selectExpr(
        "first", "number", "explode(written) AS hash"
    )
    quote_sources = (
        hashed_messages.selectExpr("first", "number", "inline(quotes)")
        .selectExpr("first", "number", "level", "inline(units)")
        .join(
            build_lookup_table(
                unquoted_hashes, ["first", "hash"], source="min(number)"
            ),
            ["first", "hash"],
        )
        .where("source < number")
        .repartition("number")
        .groupBy("number", "level", "source")
        .agg(*named_columns(length="sum(length)"))
        .groupBy("number", "level")
        .agg(*named_columns(source="max(struct(length, source)).source"))
    )
    reply_expr = (
        "coalesce(lag(source) OVER (PARTITION BY number ORDER BY level), number)"
    )
    # A message's own quote takes precedence over evidence from nested quotes in later messages.
    candidates = quote_sources.select(
        *named_columns(reply=reply_expr, evidence="struct(number, level, source)")
    )
    depths = hashed_messages.select(
        *named_columns(reply="number", depth="array_max(quotes.level)")
    )
    return (
        union_all([candidates.where("evidence.source < reply"), depths.dropna()])
        .groupBy(*named_columns(number="reply"))
        .agg(*named_columns(quoted="min(evidence).source", depth="max(depth)"))
    )


def _build_reply_tree(keyed_messages: DataFrame) -> DataFrame:
    """Return each message's global ``number`` and those of its ``parent`` and root (``first``)."""
    distinct_keys = keyed_messages.select(
        "key", _has_quote_markers().alias("has_marks")
    ).distinct()
    numbered = with_columns(
        number_rows(distinct_keys, ["key"], "number"), conv_id="key.conv_id"
    )
    conversations = numbered.groupBy("conv_id").agg(
        *named_columns(first="min(number)", size="count(*)")
    )
    message_index = attach(numbered, stored_lookup(conversations), ["conv_id"])
    parent_links = _infer_parents_from_quotes(
        materialize(_hash_messages(keyed_messages, message_index))
    )
    return message_index.join(stored_lookup(parent_links), "number", "left").select(
        *("key", "number", "first", "size"),
        *named_columns(
            parent="coalesce(quoted, number - 1)",
            is_linked="quoted IS NOT NULL",
            quote_depth="coalesce(depth, 0)",
        ),
    )


def _places(tree: DataFrame, max_collected_messages: int) -> DataFrame:
    """Compute all output columns except text, by ``key``. Only branching threads need sorting."""
    positions = [tree.selectExpr("number", "0L AS position").limit(0)]
    is_short = col("size") <= max_collected_messages
    for size_filter, compute_positions in (
        (is_short, _positions_by_ancestry),
        (~is_short, _positions_by_euler_tour),
    ):
        if not (
            branches := tree.where(size_filter).where("parent != number - 1")
        ).isEmpty():
            branching_convs = build_lookup_table(
                branches, ["first"], branches="count(*)"
            )
            replies = (
                tree.where(size_filter)
                .where("number > first")
                .join(branching_convs, "first")
            )
            positions.append(
                compute_positions(replies.select("number", "first", "parent"))
            )
    return (
        tree.join(union_all(positions), "number", "left")
        .join(
            tree.selectExpr("number AS parent", "key.turn AS parent_turn"),
            "parent",
            "left",
        )
        .selectExpr(
            "key",
            "coalesce(position, number - first) AS position",
            "IF(number > first, parent_turn, NULL) AS reply_to_turn",
            "is_linked",
            "quote_depth",
        )
    )


def _positions_by_ancestry(replies: DataFrame) -> DataFrame:
    """Compute each message's ``position`` by sorting the root-to-message paths."""
    parents_expr = (
        "sort_array(collect_list(struct(number, INT(parent - first) AS parent))).parent"
    )
    paths_expr = """aggregate(parents, array(array(0)),
        (known, parent) -> array_append(known, array_append(known[parent], size(known))))"""
    return (
        replies.groupBy("first")
        .agg(*named_columns(parents=parents_expr))
        .selectExpr(
            "first", f"posexplode(sort_array({paths_expr})) AS (place, ancestry)"
        )
        .selectExpr(
            "first + element_at(ancestry, -1) AS number", "BIGINT(place) AS position"
        )
    )


def _positions_by_euler_tour(replies: DataFrame) -> DataFrame:
    """Compute each reply's ``position`` by pointer jumping, for conversations of any length.

    The Euler tour enters message n at node 2n and exits at node 2n + 1. Each node (``stop``) starts
    with a pointer to its predecessor and doubles its jump distance on every iteration until it
    reaches the root, counting the messages entered along the way. The number of iterations is
    logarithmic in the conversation length.
    """
    nodes = materialize(_build_euler_tour(materialize(replies)))
    reached_root = expr("earlier = 2 * first")
    resolved = []
    while not (pending := nodes.where(~reached_root)).isEmpty():
        resolved.append(nodes.where(reached_root))
        pointers = union_all([*resolved, pending]).selectExpr(
            "stop AS earlier", "earlier AS further", "entered AS more"
        )
        nodes = materialize(
            pending.join(pointers, "earlier").selectExpr(
                "first", "stop", "further AS earlier", "entered + more AS entered"
            )
        )
    entry_nodes = union_all([*resolved, nodes]).where("stop % 2 = 0")
    return entry_nodes.selectExpr("stop DIV 2 AS number", "entered AS position")


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list of predecessor pointers.

    A reply is entered from its previous sibling or its parent, and exited after its last child.
    """
    last_children = replies.groupBy(*named_columns(number="parent")).agg(
        *named_columns(youngest="max(number)")
    )
    nodes = (
        with_previous(replies, ["parent"], ["number"], "elder", "number")
        .join(last_children, "number", "left")
        .selectExpr(
            "first",
            """stack(2, 2 * number, coalesce(2 * elder + 1, 2 * parent),
                2 * number + 1, coalesce(2 * youngest + 1, 2 * number)) AS (stop, earlier)""",
        )
    )
    return with_columns(nodes, entered="1 - earlier % 2")
