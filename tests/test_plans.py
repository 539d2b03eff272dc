"""Tests for the query plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartquote import Inputs, Pricing
from cartquote.jobs.catalog_history import CatalogHistory
from cartquote.operators import allocation, eligibility, ledger, paths, pruning
from cartquote.plans import joins, ranges
from cartquote.plans.layouts import ColocatedLayout, DistributedLayout
from cartquote.plans.lookups import Lookups
from cartquote.plans.pricing import get_normalized_carts, filter_inputs_by_cart
from cartquote.plans.scratch import materialize
from cartquote.plans.spelling import edit_distance_join
from cartquote.queries import QUERIES
from tests.by_hand import compute_reference_quotes
from tests.comparison import to_row_counter, create_spread_layout_session
from tests.tables import Tables


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def large_tables_session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_pricing_runs_in_one_stage_without_udfs_after_cart_shuffle(
    large_tables_session, odd_folder
):
    plan = get_executed_plan(
        Pricing(Inputs.from_folder(large_tables_session, odd_folder)).granted
    )

    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    after_last_shuffle, last_shuffle = plan.split("Exchange ", 1)
    assert last_shuffle.startswith("hashpartitioning(cart_id")
    assert after_last_shuffle.count("Window ") == plan.count("Window ")
    assert plan.count("cart_lines.parquet") == 1 and "description" not in plan
    assert plan.partition("cart_lines.parquet")[0].count("Exchange ") == 3


def test_ledger_is_aggregated_without_shuffle(large_tables_session, odd_folder):
    plan = get_executed_plan(
        Pricing(Inputs.from_folder(large_tables_session, odd_folder)).quotes
    )
    assert "Exchange " not in plan.partition("Window ")[0]


def test_partition_count_scales_with_line_count(spark):
    small, large = (
        ColocatedLayout.sized_for(spark.range(n << 30)).partitions for n in (1, 100)
    )
    assert large == 100 * small > 100


def measure_lines_per_task(query: str, inputs: Inputs) -> float:
    """Return the lines priced per task when the query reads a million highly compressible lines."""
    lines_df = inputs.spark.range(1_000_000).selectExpr(
        "id DIV 100 AS cart_id",
        "INT(id % 100) AS line_id",
        "1L AS product_id",
        "1L AS student_id",
    )
    result_df = QUERIES[query](
        inputs.spark, inputs.replace(cart_lines=materialize(lines_df))
    )
    partition_counts = re.findall(
        r"\(cart_id#\d+L, (\d+)\), REPARTITION_BY_NUM", get_executed_plan(result_df)
    )
    return 1_000_000 / min(map(int, partition_counts))


@pytest.mark.parametrize(
    "query",
    [
        "pricing_anomalies",
    ],
)
def test_lines_per_task_is_bounded_regardless_of_compression(spark, odd_folder, query):
    assert (
        measure_lines_per_task(query, Inputs.from_folder(spark, odd_folder)) == 125_000
    )


def test_small_file_with_high_row_count_is_not_broadcast(spark, odd_folder):
    inputs = Inputs.from_folder(spark, odd_folder)
    pairs_df = spark.range(12_000_000).selectExpr("id DIV 4000", "id % 4000")
    large_coverage_df = materialize(pairs_df.toDF("discount_id", "product_id"))

    def has_broadcast_hint(coverage_df) -> bool:
        rules_df = eligibility.build_product_rules(
            inputs.discounts, coverage_df, inputs.discount_attributes
        )
        return "broadcast" in rules_df._jdf.queryExecution().analyzed().toString()

    assert 8 * joins.stored_bytes(large_coverage_df) < joins.BROADCAST_LIMIT_BYTES
    assert has_broadcast_hint(inputs.discount_products) and not has_broadcast_hint(
        large_coverage_df
    )


def test_edit_distance_join_does_not_broadcast_variants_of_small_input(spark):
    typed_df = materialize(spark.sql("SELECT 'cmap' AS typed"))
    listed_df = materialize(spark.sql("SELECT 'camp' AS listed"))
    matches_df = edit_distance_join(typed_df, listed_df, 2)

    assert matches_df.collect() == [("cmap", "camp", 2)]
    assert re.findall(r"(\w+Join) \[variant#", get_executed_plan(matches_df)) == [
        "SortMergeJoin"
    ]


def test_distributed_layout_joins_codes_on_cart_and_discount(large_tables_session):
    keys_df = large_tables_session.range(5000).selectExpr(
        "id % 2 AS cart_id", "id AS discount_id"
    )
    matches_df = keys_df.selectExpr("*", "true AS needs_code", "1 AS copies")
    codes_df = keys_df.selectExpr("*", "STRING(discount_id) AS code", "1 AS pair_count")

    joined_df = eligibility.attach_codes(matches_df, codes_df, DistributedLayout())
    assert re.search(
        r"Join \[cart_id#\d+L, discount_id#\d+L\]", get_executed_plan(joined_df)
    )
    assert joined_df.count() == 5000


def test_cart_batch_filters_are_pushed_down_to_scans(large_tables_session, odd_folder):
    inputs = Inputs.from_folder(large_tables_session, odd_folder)
    batch = filter_inputs_by_cart(inputs, inputs.carts.where("household_id = 3"))

    assert "In(cart_id" in get_executed_plan(batch.cart_codes)
    large_batch_filter = joins.make_key_filter(
        large_tables_session.range(2000).toDF("cart_id"), "cart_id"
    )
    assert "LessThanOrEqual(cart_id" in get_executed_plan(
        large_batch_filter(inputs.cart_lines)
    )
    assert "LessThanOrEqual(issued_date" in get_executed_plan(batch.invoices)


def test_catalog_over_broadcast_limit_is_shuffled(
    large_tables_session, odd_tables, odd_folder, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    quotes_df = Pricing(Inputs.from_folder(large_tables_session, odd_folder)).quotes

    assert to_row_counter(quotes_df) == compute_reference_quotes(odd_tables)
    assert "Broadcast" not in get_executed_plan(quotes_df)


def test_cart_with_many_lines_or_codes_uses_distributed_layout(spark, tmp_path):
    tables = Tables()
    small_cart = tables.cart([(1, 1)] * 5, ["a"])
    many_lines_cart = tables.cart([(1, 1)] * 11)
    many_codes_cart = tables.cart([(1, 1)], list("abcdefghij"))
    session = create_spread_layout_session(spark, above=10)

    batches = Pricing(Inputs.from_folder(session, tables.write(tmp_path))).batches
    carts_by_layout = {
        type(batch.layout): {line.cart_id for line in batch.inputs.cart_lines.collect()}
        for batch in batches
    }
    assert carts_by_layout == {
        ColocatedLayout: {small_cart},
        DistributedLayout: {many_lines_cart, many_codes_cart},
    }


def test_student_lookup_uses_skew_join_for_hot_key(large_tables_session, odd_folder):
    session = large_tables_session
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    lines_df = session.range(60_000, numPartitions=8).selectExpr(
        "1100 + id % 300 AS cart_id",
        "id AS line_id",
        "1000L AS product_id",
        "IF(id % 3 = 0, 1, id) AS student_id",
    )
    inputs = Inputs.from_folder(session, odd_folder)
    enriched_df = Lookups.of(inputs).enrich(lines_df, get_normalized_carts(inputs))
    result_df = enriched_df.selectExpr("max(hash(*))")

    result_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[student_id#\d+L\]", get_executed_plan(result_df)
    )


def test_running_total_and_lag_match_window_functions_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    df = session.range(500).selectExpr(
        "IF(id % 5 < 3, NULL, id % 17) AS team", "hash(id) AS turn"
    )
    over_clause = "OVER (PARTITION BY team ORDER BY turn)"

    totals_df = ranges.with_running_total(df, ["team"], ["turn"], "result", "turn")
    lagged_df = ranges.with_previous(df, ["team"], ["turn"], "result", "turn")
    assert to_row_counter(totals_df) == to_row_counter(
        df.selectExpr("*", f"sum(turn) {over_clause}")
    )
    assert to_row_counter(lagged_df) == to_row_counter(
        df.selectExpr("*", f"lag(turn) {over_clause}")
    )


@pytest.mark.parametrize("count", [0, 10, 3000])
def test_key_filter_includes_or_excludes_exactly_the_batch_keys(spark, count):
    boundary_keys = [-(2**63), 2**63 - 1]
    batch_keys = [*boundary_keys, *range(-4500, 4500, 3)][:count]
    all_keys = [None, *boundary_keys, *range(-5000, 5000), -4500]
    batch_df, source_df = (
        spark.createDataFrame([(key,) for key in keys], "id BIGINT")
        for keys in ([*batch_keys, *batch_keys[:3], None], all_keys)
    )
    matched, unmatched = (
        to_row_counter(joins.make_key_filter(batch_df, "id", exclude)(source_df))
        for exclude in (False, True)
    )

    assert set(matched) == {
        (key,) for key in batch_keys
    } and matched + unmatched == to_row_counter(source_df)


def test_codes_are_joined_before_lines_fan_out(large_tables_session, odd_folder):
    (batch,) = Pricing(Inputs.from_folder(large_tables_session, odd_folder)).batches
    assert (
        re.search(r"Join \[(\w+)#", get_executed_plan(batch.offers))[1] == "product_id"
    )


def test_empty_cart_with_many_codes_uses_distributed_layout(spark, tmp_path):
    tables = Tables()
    tables.cart([], list("abcdefghij"))
    inputs = Inputs.from_folder(
        create_spread_layout_session(spark, above=10), tables.write(tmp_path)
    )
    code_counts = {
        type(batch.layout): batch.inputs.cart_codes.count()
        for batch in Pricing(inputs).batches
    }
    assert code_counts == {ColocatedLayout: 0, DistributedLayout: 10}


def test_lines_over_session_cap_are_excluded_from_steps(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100)
    tables.discount("FixedPerSession", -10, [camp], min_count=2)
    tables.cart([(camp, 1)] * 50)
    (batch,) = Pricing(Inputs.from_folder(spark, tables.write(tmp_path))).batches
    assert to_row_counter(batch.contest.steps.select("line_id", "line_count")) == {
        (2, 50): 1,
        (4, 50): 1,
    }


def get_operator_input_columns(df, operator: str) -> list[list[str]]:
    """Return the input columns of each ``operator`` node in the plan, from the root down."""
    input_columns = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        children = [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == operator:
            input_columns.append(list(children[0].schema().fieldNames()))
        nodes += children
    return input_columns


def test_windows_do_not_copy_passthrough_columns_individually(spark, odd_folder):
    window_inputs = get_operator_input_columns(
        Pricing(Inputs.from_folder(spark, odd_folder)).entries, "Window"
    )
    passthrough_columns = {
        "value",
        "once_per_day",
        "percent_rate",
        "total_rate",
        "exact_price",
        "account_id",
    }
    assert window_inputs and not any(
        passthrough_columns.intersection(columns) for columns in window_inputs
    )


def test_discount_fold_runs_once_and_binds_variables_without_copying(spark, odd_folder):
    plan = get_executed_plan(QUERIES["apply_discounts"](spark, odd_folder))
    assert plan.count("slice(lambda links") == 1 and "transform(array(" not in plan


def test_kind_conflicts_are_detected_and_pruned_in_one_window(spark, odd_folder):
    (batch,) = Pricing(Inputs.from_folder(spark, odd_folder)).batches
    pruned_df = pruning.prune_kind_conflicts(batch.offers, batch.layout)
    assert (
        get_executed_plan(pruned_df).count("Window ")
        == get_executed_plan(batch.offers).count("Window ") + 1
    )


@pytest.mark.parametrize(
    "gap, join", [(3, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_large_key_set_is_broadcast_if_bitmap_fits_limit(
    large_tables_session, monkeypatch, gap, join
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    batch_df = large_tables_session.range(-1000 * gap, 2000 * gap, gap)
    filtered_df = joins.make_key_filter(batch_df, "id")(
        large_tables_session.range(-300_000, 300_000)
    )

    assert to_row_counter(filtered_df) == to_row_counter(
        batch_df
    ) and join in get_executed_plan(filtered_df)


def test_path_ranking_uses_numeric_scope_keys(spark, odd_folder):
    (batch,) = Pricing(Inputs.from_folder(spark, odd_folder)).batches
    scopes_df = batch.contest.ranked.selectExpr(
        "IF(path_no = 0, 'Stack', entity_type)", "scope"
    )
    assert set(to_row_counter(scopes_df)) == {
        ("Stack", -1),
        ("Household", 0),
        ("Student", 1),
        (None, None),
    }


def test_step_sequencing_gating_and_proration_share_one_window(spark, odd_folder):
    (batch,) = Pricing(Inputs.from_folder(spark, odd_folder)).batches
    candidates_df = batch.contest.rivals.where("copies > 0 OR is_lead")
    sequential_df = paths_df = paths.assign_paths(
        paths.split_household_codes(candidates_df), batch.layout
    )
    for operator in (
        paths.sequence_steps,
        allocation.proration_gate,
        allocation.prorate_fixed,
    ):
        sequential_df = operator(sequential_df, batch.layout)
    fused_df = allocation.prorate_fixed(batch.contest.steps, batch.layout)

    assert (
        get_executed_plan(fused_df).count("Window ")
        == get_executed_plan(paths_df).count("Window ") + 1
    )
    columns = "cart_id", "step_no", "line_id", "fixed_links", "spread_base", "share"
    assert to_row_counter(fused_df.select(*columns)) == to_row_counter(
        sequential_df.select(*columns)
    )


def test_offers_are_packed_once_for_counting_and_pruning(spark, odd_folder):
    (batch,) = Pricing(Inputs.from_folder(spark, odd_folder)).batches
    assert (
        len(set(re.findall(r"carried#\d+", get_executed_plan(batch.contest.rivals))))
        == 1
    )


def test_point_in_time_quotes_are_written_without_shuffle(
    large_tables_session, tmp_path, monkeypatch
):
    tables = Tables()
    camp = tables.product(100, deposit=20)
    tables.discount("Fixed", -5, [camp])
    tables.cart([(camp, 1)])
    folder = tables.write(tmp_path / "inputs")
    history = CatalogHistory(large_tables_session, str(tmp_path / "history"))
    history.load(folder)
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_executed_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    history.price(folder, f"{tmp_path}/priced")
    quotes_df = large_tables_session.read.parquet(path := f"{tmp_path}/priced/quotes")

    assert to_row_counter(quotes_df.select("priced_at", "catalog_version")) == {
        (tables.carts[0].as_of, 1): 2
    }
    assert not re.search(r"\bExchange ", plans[path])


def test_net_lines_are_aggregated_without_exploding_discounts(
    large_tables_session, odd_folder
):
    pricing = Pricing(Inputs.from_folder(large_tables_session, odd_folder))
    plan_after_selection = get_executed_plan(pricing.lines).partition("Window ")[0]
    line_entries_df = pricing.entries.where("is_line")

    assert (
        "Generate " not in plan_after_selection
        and "Exchange " not in plan_after_selection
    )
    assert to_row_counter(
        pricing.lines.select(line_entries_df.columns)
    ) == to_row_counter(line_entries_df)
