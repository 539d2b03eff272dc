"""Detect benchmark items in documents, including copies with substituted numbers, names or units.

A text's *template* is its case-normalized tokens without punctuation, with a typed placeholder for
each run of numbers, units or names, so that "Bo" matches "Mary Ann" and "7" matches "twenty-five".
Sliding windows over document and item templates are joined on their hash. Matches that place an
item at the same offset in a document form an *alignment*, which is accepted if its placeholder
*slots* are substituted consistently: equal values stay equal and distinct names stay distinct.

Templates are also joined in two other forms: item templates without name placeholders, to catch
lowercased copies, and templates without any placeholders on either side. This *literal* form finds
copies regardless of case, as well as items that are mostly numbers, units and names. Windows shared
by many items, such as boilerplate instructions, are excluded from both the join and the counts.

Only DataFrame functions are used. Null and empty texts match nothing, and an item of fewer than
four words matches only a document with no other words. Long texts are not truncated. Duplicate
document rows each get a result. Items are deduplicated within each form, keeping the lowest id.
Ties for the best item are broken by fewest changes, then by lowest id. An empty document table
returns no rows, and an empty benchmark flags nothing. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from cartquote.functions.columns import with_columns, named_columns
from cartquote.llm.frames import document_key, stored_lookup, sanitize_text
from cartquote.plans.joins import broadcast_if_small, build_lookup_table
from cartquote.plans.scratch import materialize

WINDOW_WORDS = 8
MIN_WORDS = 13
MIN_COVERAGE = 0.8
MAX_CONFLICTS = 0.2

# A window is common if its item count exceeds this multiple of that of the item's rarest window.
COMMON_WINDOW_FACTOR = 8

# Windows with fewer fixed words would match almost any text, so they are only matched literally.
_MIN_FIXED_WORDS = 4

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[{_CJK_RANGES}]"
)
_SENTENCE_START_PATTERN = r"(?:^|[.!?:\n])[^\p{L}\p{N}]*+\p{L}*+"

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion: regular "s" plurals, then the rest.
_REGULAR_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram
    gram kilogram ounce pound ton tonne milliliter liter millilitre litre pint quart gallon second
    minute hour day week month year cent dollar euro rupee degree
""".split()
_UNITS = [
    *_REGULAR_UNITS,
    *(f"{unit}s" for unit in _REGULAR_UNITS),
    *"inch inches foot feet mm cm m km ft mg g kg oz lb lbs ml l sec min mph yen percent".split(),
]

# Maximum number of 64-bit rows in the window hash bitmap, regardless of benchmark size.
_BITMAP_SIZE = 1 << 21


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
    max_conflicts: float = MAX_CONFLICTS,
    common_factor: float = COMMON_WINDOW_FACTOR,
) -> DataFrame:
    """Return one row per document ``key`` and benchmark ``item_id`` found in that document.

    An item matches if consistent alignments cover at least ``min_words``, or the fraction
    ``min_coverage``, of its words outside common windows. These metrics are returned as
    ``matched_words`` and ``coverage``. ``changed_slots`` is 0 for a verbatim copy.

    An alignment is consistent if at most the fraction ``max_conflicts`` of its slots conflict, or
    if only one slot changed, as in a small edit. A word that the item capitalizes only at the start
    of a sentence is not treated as a name and cannot be substituted.
    """
    item_windows = materialize(
        _drop_common_windows(
            _build_item_windows(benchmark, window_words), common_factor
        )
    )
    window_sizes = (
        item_windows.where(f"size(parts) >= {_MIN_FIXED_WORDS}")
        .select(F.size("parts"))
        .distinct()
    )
    widths = {window_words, *(size for (size,) in window_sizes.collect())}
    missing_openers_sql = (
        "transform(parts, (part, step) -> array_except(part.openers, found[step]))"
    )
    alignments = (
        _prefilter_windows(docs, item_windows, widths)
        .join(broadcast_if_small(item_windows), "hash")
        .where(f"size(flatten({missing_openers_sql})) = 0")
        .selectExpr("*", "posexplode(parts) AS (step, part)")
        .where("NOT array_contains(common, part.position)")
        .groupBy("key", "item", "form", "own_words", expr("start - item_start"))
        .agg(
            *named_columns(
                parts="""collect_set(struct(part.position, part.is_name, part.expected,
                    IF(part.expected IS NULL, NULL, get(found, step)) AS actual))"""
            )
        )
    )
    match_stats = (
        _with_conflict_counts(alignments)
        .where(f"conflicts <= {max_conflicts} * size(slots) OR changed <= 1")
        .groupBy("key", "item")
        .agg(
            *named_columns(
                matched_words="size(array_distinct(flatten(collect_list(positions))))",
                changed_slots="min(struct(-size(positions), changed)).changed",
                own_words="max(own_words)",
            )
        )
    )
    return (
        with_columns(match_stats, coverage="least(matched_words / own_words, 1)")
        .where(f"matched_words >= {min_words} OR coverage >= {min_coverage}")
        .select("key", "item.item_id", "matched_words", "coverage", "changed_slots")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``is_contaminated``, ``n_items`` and highest-coverage match."""
    sort_keys = "-coverage, changed_slots, -matched_words, item_id"
    leak_summary = (
        find_leaks(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            *named_columns(
                n_items="count(*)",
                best=f"min(struct({sort_keys}, matched_words, coverage))",
            )
        )
    )
    return (
        docs.select(document_key().alias("key"))
        .join(stored_lookup(leak_summary), "key", "left")
        .selectExpr(
            "key.doc_id",
            "best IS NOT NULL AS is_contaminated",
            "coalesce(n_items, 0) AS n_items",
            *(
                f"best.{name}"
                for name in ("item_id", "matched_words", "coverage", "changed_slots")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    contaminated_keys = stored_lookup(
        find_leaks(docs, benchmark, **options).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", regexp_extract_all(sanitize_text("text"), lit(_WORD_PATTERN), 0)
    )


def _with_template(df: DataFrame, *forms: str) -> DataFrame:
    """Return one row per input row and ``form``, with the template columns for ``words`` added.

    ``capitals`` holds the uppercased words, ``kinds`` their token types and ``cuts`` the boundaries
    between parts. A part is either a fixed word, whose type is the word itself, or a run of words
    with the same placeholder. A name starts with an uppercase letter but is not all uppercase.
    """

    def to_sql_list(words: list[str]) -> str:
        return ", ".join(f"'{word.upper()}'" for word in words)

    kinds_sql = f"""zip_with(words, capitals, (word, capital) -> CASE
        WHEN word < 'A' OR capital IN ({to_sql_list(_NUMBER_WORDS)}) THEN '<number>'
        WHEN capital IN ({to_sql_list(_UNITS)}) THEN '<unit>'
        WHEN form = 'names' AND ascii(word) = ascii(capital) AND word != capital THEN '<name>'
        ELSE capital END)"""
    boundaries_sql = """filter(sequence(0, size(kinds)),
        cut -> NOT (get(kinds, cut) <=> get(kinds, cut - 1) AND get(kinds, cut) LIKE '<%'))"""
    uppercased_df = with_columns(df, capitals="transform(words, word -> upper(word))")
    forms_df = uppercased_df.withColumn("form", explode(lit(list(forms))))
    return with_columns(
        with_columns(forms_df, kinds=f"IF(form = 'literal', capitals, {kinds_sql})"),
        cuts=f"IF(form = 'literal', sequence(0, size(kinds)), {boundaries_sql})",
    )


def _explode_window_starts(templates: DataFrame, width: int) -> DataFrame:
    """Return one row per window ``start``. A template shorter than ``width`` yields one window."""
    last_start_sql = f"greatest(size(cuts) - 1 - {width}, 0)"
    return templates.selectExpr("*", f"explode(sequence(0, {last_start_sql})) AS start")


def _part_position_sql(step: int) -> str:
    """Build SQL for the index of the first word in a window part."""
    return f"get(cuts, start + {step})"


def _part_kind_sql(step: int) -> str:
    """Build SQL for the token type of a window part, or null past the end of the template."""
    return f"get(kinds, {_part_position_sql(step)})"


def _part_words_sql(step: int) -> str:
    """Build SQL for the words in a window part."""
    return f"slice(capitals, {_part_position_sql(step)} + 1, {_part_position_sql(step + 1)} - {_part_position_sql(step)})"


def _window_hash_sql(width: int) -> str:
    """Build SQL to hash the window at ``start``, ignoring parts past the end of the template."""
    return f"xxhash64(form = 'literal', {', '.join(map(_part_kind_sql, range(width)))})"


def _build_item_templates(benchmark: DataFrame) -> DataFrame:
    """Build item templates, deduplicated by template, ``openers`` and pattern of equal values."""
    text_without_openers = regexp_replace(
        sanitize_text("text"), _SENTENCE_START_PATTERN, " "
    )
    items = (
        _with_words(benchmark.select("item_id", "text"))
        .withColumn(
            "inner", regexp_extract_all(text_without_openers, lit(_WORD_PATTERN), 0)
        )
        .selectExpr(
            "struct(item_id, size(words) AS n_words, xxhash64(words) AS content) AS item",
            "words",
            "transform(array_except(words, inner), word -> upper(word)) AS openers",
        )
    )
    dedup_key_sql = """zip_with(kinds, capitals, (kind, word) -> CASE
        WHEN kind = '<name>' AND array_contains(openers, word) THEN word
        WHEN kind LIKE '<%' THEN kind || array_position(capitals, word)
        ELSE kind END)"""
    lowest_id_item_sql = (
        "min(struct(item.item_id IS NULL, item, openers, capitals, kinds, cuts))"
    )
    return (
        _with_template(items, "names", "no names", "literal")
        .groupBy("form", expr(dedup_key_sql))
        .agg(*named_columns(first=lowest_id_item_sql))
        .select("form", "first.*")
    )


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Build item windows whose ``parts`` hold the ``expected`` words for each placeholder."""
    part_structs_sql = ", ".join(
        f"""struct({_part_position_sql(step)} AS position, {_part_kind_sql(step)} = '<name>' AS is_name,
            IF({_part_kind_sql(step)} LIKE '<%', {_part_words_sql(step)}, NULL) AS expected,
            IF({_part_kind_sql(step)} = '<name>', array_intersect({_part_words_sql(step)}, openers), array())
                AS openers)"""
        for step in range(width)
    )
    fixed_word_count_sql = "size(filter(parts, part -> part.expected IS NULL))"
    windows = _explode_window_starts(
        _build_item_templates(benchmark).where("item.n_words > 0"), width
    ).select(
        "item",
        "form",
        *named_columns(
            item_start="start",
            hash=_window_hash_sql(width),
            parts=f"filter(array({part_structs_sql}), part -> part.position < item.n_words)",
            words=f"sequence({_part_position_sql(0)}, coalesce({_part_position_sql(width)}, item.n_words) - 1)",
        ),
    )
    return windows.where(
        f"form = 'literal' OR {fixed_word_count_sql} >= {min(_MIN_FIXED_WORDS, width)}"
    )


def _drop_common_windows(windows: DataFrame, common_factor: float) -> DataFrame:
    """Drop common windows, always retaining at least each item's rarest window.

    ``common`` lists the word positions that a window shares with common windows, and ``own_words``
    counts the item's remaining words. If none would remain, no words are marked as common.
    """
    windows = materialize(windows)
    item_keys = ["item", "form"]
    item_counts = build_lookup_table(
        windows, ["form", "hash"], holders="count(DISTINCT item)"
    )
    is_common_sql = (
        f"holders > {common_factor} * min(holders) OVER (PARTITION BY item, form)"
    )
    flagged_windows = with_columns(
        windows.join(item_counts, ["form", "hash"]), is_common=is_common_sql
    )
    word_stats = flagged_windows.groupBy(item_keys).agg(
        *named_columns(
            common="array_distinct(flatten(collect_list(IF(is_common, words, NULL))))",
            telling="size(array_distinct(flatten(collect_list(IF(is_common, NULL, words)))))",
        )
    )
    return with_columns(
        flagged_windows.where("NOT is_common").join(word_stats, item_keys),
        common="IF(size(common) < item.n_words, array_intersect(words, common), array())",
        own_words="coalesce(nullif(item.n_words - size(common), 0), telling)",
    ).select(*item_keys, "item_start", "hash", "parts", "common", "own_words")


def _prefilter_windows(
    docs: DataFrame, item_windows: DataFrame, widths: set[int]
) -> DataFrame:
    """Filter document windows with a bitmap of item hashes and return their words as ``found``.

    This discards nearly all windows in the task that reads the document, before any shuffle.
    """
    cell_sql = f"hash & {_BITMAP_SIZE - 1}"
    bitmask_sql = "shiftleft(1L, CAST(shiftrightunsigned(hash, 58) AS int))"
    bitmap = item_windows.groupBy(*named_columns(cell=cell_sql)).agg(
        *named_columns(bits=f"bit_or({bitmask_sql})")
    )
    tokenized_docs = _with_words(docs.select(document_key().alias("key"), "text"))
    window_words_sql = f"array({', '.join(map(_part_words_sql, range(max(widths))))})"
    return (
        _explode_window_starts(
            _with_template(tokenized_docs, "names", "literal"), min(widths)
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(_window_hash_sql, sorted(widths)))})) AS hash",
        )
        .join(
            broadcast(bitmap),
            expr(f"cell = {cell_sql} AND bits & {bitmask_sql} != 0"),
            "left_semi",
        )
        .selectExpr("key", "start", "hash", f"{window_words_sql} AS found")
    )


def _slots() -> str:
    """Build SQL for the slots of the placeholder ``part``, as pairs of expected and actual values.

    Runs of equal length are paired by position. Otherwise, shared words are paired and the
    remainder on each side forms a single value, with names compared by their last word. The
    remainder is ignored for a run that ends the item, since it may continue in the document.
    """

    def slot_sql(expected: str, actual: str) -> str:
        return f"struct(part.is_name AS is_name, {expected} AS expected, {actual} AS actual)"

    def remainder_sql(field: str, other_field: str) -> str:
        unmatched_sql = f"array_except(part.{field}, part.{other_field})"
        return f"IF(part.is_name, try_element_at({unmatched_sql}, -1), array_join({unmatched_sql}, ' '))"

    return f"""IF(size(part.expected) = size(part.actual),
        zip_with(part.expected, part.actual, (old, new) -> {slot_sql('old', 'new')}),
        concat(
            transform(array_intersect(part.expected, part.actual), word -> {slot_sql('word', 'word')}),
            filter(array({slot_sql(remainder_sql('expected', 'actual'), remainder_sql('actual', 'expected'))}),
                rest -> rest.expected != '' AND rest.actual != ''
                    AND part.position + size(part.expected) < item.n_words)))"""


def _with_conflict_counts(alignments: DataFrame) -> DataFrame:
    """Add each alignment's ``slots`` and its ``changed`` and ``conflicts`` counts.

    One conflict is counted for each additional value that an item value maps to, and for each
    additional item name that maps to the same document name. ``positions`` lists the item word
    positions covered, with each run capped at the length of the matching run in the document.
    """
    slots_df = with_columns(
        alignments,
        slots=f"""flatten(transform(filter(parts, part -> part.expected IS NOT NULL),
            part -> {_slots()}))""",
        positions="""flatten(transform(parts, part -> sequence(part.position, part.position
            + coalesce(least(array_size(part.expected), array_size(part.actual)) - 1, 0))))""",
    )
    name_slots_df = with_columns(slots_df, names="filter(slots, slot -> slot.is_name)")
    return with_columns(
        name_slots_df,
        changed="size(filter(slots, slot -> slot.expected != slot.actual))",
        conflicts="""size(array_distinct(slots)) - size(array_distinct(slots.expected))
            + size(array_distinct(names)) - size(array_distinct(names.actual))""",
    )
