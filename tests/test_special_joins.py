"""Test as-of, overlap and edit-distance joins, reachability and leases against naive references."""

from __future__ import annotations

import operator
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from cartquote.plans import joins, spelling, sweeps
from cartquote.plans.chains import find_reachable_nodes
from cartquote.plans.leases import with_leases
from cartquote.plans.scratch import materialize
from cartquote.plans.spelling import edit_distance_join
from cartquote.plans.temporal import as_of_join, overlap_join, with_conflicts
from cartquote.reports.code_support import (
    concurrent_code_sittings,
    suggest_code_corrections,
)
from cartquote.reports.tracing import match_invoices_to_carts
from tests.comparison import Expected, assert_tables_equal, to_row_counter
from tests.tables import NOON, Tables

# Daylight saving time starts in New York on this morning, skipping an hour.
BASE_TIME = datetime(2025, 3, 9, 1)


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that treats keys with more than 30 rows as hot keys."""
    session = spark.newSession()
    session.conf.set(sweeps.ROWS_PER_TASK, 30)
    return session


def create_df(spark, column_names, rows):
    table = pa.table(list(map(list, zip(*rows))), column_names.split())
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def timestamp_at_minute(minutes):
    return BASE_TIME + timedelta(minutes=minutes)


@pytest.mark.parametrize(
    ("forward", "strict"), [(False, False), (False, True), (True, False)]
)
def test_as_of_join_matches_brute_force(splitting, forward, strict):
    rng = Random(1)
    keys = [None, 1, 1, 1, *range(8)]
    times = [None, *[9] * 9, *range(20)]
    left, right = (
        [
            (rng.choice(keys), rng.choice(times), row_id)
            for row_id in [*range(200), 0, 0]
        ]
        for _ in range(2)
    )
    precedes = operator.lt if strict else operator.le

    def find_match(key, time):
        candidates = [
            (right_time, row_id)
            for right_key, right_time, row_id in right
            if None not in (key, time, right_time) and key == right_key
            if (precedes(time, right_time) if forward else precedes(right_time, time))
        ]
        return (min if forward else max)(candidates, default=(None, None))

    input_dfs = create_df(splitting, "key time no", left + left[:3]), create_df(
        splitting, "key at id", right
    )
    joined_df = as_of_join(*input_dfs, ["key"], "time", "at", ["id"], forward, strict)
    assert to_row_counter(joined_df) == Counter(
        (*row, *find_match(*row[:2])) for row in left + left[:3]
    )


def test_hot_key_is_split_even_with_identical_timestamps(splitting, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(sweeps, "materialize", spy_materialize)
    input_df = splitting.range(900).selectExpr(
        "IF(id < 600, NULL, id) AS key", "0 AS time", "id"
    )
    result = sweeps.with_running_aggregates(
        input_df, ["key"], [col("time")], {"earlier": ("sum", "1")}
    ).collect()
    assert Counter(row.earlier for row in result) == Counter(
        [None] * 301 + [*range(1, 600)]
    )
    range_sizes = [
        row["count"]
        for row in materialized_dfs[1].groupBy("range_no").count().collect()
    ]
    assert sum(range_sizes) == 600 and max(range_sizes) <= 60


def test_as_of_join_rejects_ambiguous_columns(spark):
    df = spark.range(1).selectExpr("id", "id AS time")
    with pytest.raises(ValueError, match="time"):
        as_of_join(df, df, ["id"], "time", "time")


@pytest.mark.parametrize("bin_minutes", [7, 600])
def test_overlap_join_returns_each_pair_once_without_nested_loop(spark, bin_minutes):
    rng = Random(2)
    intervals = []
    for row_id in range(150):
        start = 5 * rng.randrange(60)
        length = rng.choice([-5, 0, 5, 30, 200])
        intervals.append(
            (
                rng.choice([None, 1, 2]),
                timestamp_at_minute(start),
                timestamp_at_minute(start + length),
                row_id,
            )
        )
    intervals += [(1, None, BASE_TIME, 150), intervals[0]]
    input_dfs = create_df(spark, "key a b no", intervals), create_df(
        spark, "key c d id", intervals
    )
    pairs_df = overlap_join(
        *input_dfs, ["key"], ("a", "b"), ("c", "d"), timedelta(minutes=bin_minutes)
    )
    assert to_row_counter(pairs_df.select("no", "id")) == Counter(
        (left_id, right_id)
        for left_key, a, b, left_id in intervals
        for right_key, c, d, right_id in intervals
        if left_key and left_key == right_key and a and c and max(a, c) <= min(b, d)
    )
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_LIMIT_BYTES])
def test_overlap_join_handles_extreme_interval_lengths(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng, left, right = Random(8), [], []
    for row_id in range(240):
        start = rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(9))
        length = rng.choice([15, 16, 255, 256, rng.randrange(10 ** rng.randrange(10))])
        interval = (
            rng.choice([None, 1, 2]),
            timestamp_at_minute(start),
            timestamp_at_minute(start + length),
            row_id,
        )
        rng.choice([left, right]).append(interval)
    left.append((1, datetime.min, datetime.max, 240))
    input_dfs = create_df(spark, "key a b no", left), create_df(
        spark, "key c d id", right
    )
    pairs_df = overlap_join(
        *input_dfs, ["key"], ("a", "b"), ("c", "d"), timedelta(minutes=1)
    )
    assert pairs_df.columns == ["key", "a", "b", "no", "c", "d", "id"]
    assert to_row_counter(pairs_df.select("no", "id")) == Counter(
        (left_id, right_id)
        for left_key, a, b, left_id in left
        for right_key, c, d, right_id in right
        if left_key and left_key == right_key and max(a, c) <= min(b, d)
    )


def test_conflict_counts_match_pairwise_comparison(splitting):
    rng = Random(3)
    intervals = []
    for row_id in rng.sample(range(1000), 300):
        key, owner = rng.choice([0] * 40 + [*range(30)]), rng.choice(
            [1, 1, 1, 2, 3, row_id]
        )
        start, length = 10 * rng.randrange(80), rng.choice([0, 10, 90])
        intervals.append(
            (
                key,
                owner,
                timestamp_at_minute(start),
                timestamp_at_minute(start + length),
                row_id,
            )
        )
    expected = Counter()
    for key, owner, start, end, row_id in intervals:
        candidates = (
            interval[2:]
            for interval in intervals
            if interval[0] == key and interval[1] != owner
        )
        conflicts = [
            (since, other_id)
            for since, until, other_id in candidates
            if since <= end and start <= until
        ]
        expected[row_id, len(conflicts), min(conflicts)[1] if conflicts else None] += 1
    intervals_df = create_df(splitting, "key who since until id", intervals)
    result_df = with_conflicts(
        intervals_df, ["key"], "who", ("since", "until"), "id", timedelta(hours=1)
    )
    assert (
        to_row_counter(result_df.select("id", "rival_count", "first_rival")) == expected
    )


def test_reachable_nodes_in_merging_chains_match_sequential_traversal(spark):
    rng = Random(5)
    start_nodes = {0, 7, 150, 299}
    expected = set()
    successors = {node: min(node + rng.randint(1, 20), 299) for node in range(299)}
    for node in start_nodes:
        while node is not None:
            expected.add((node,))
            node = successors.get(node)
    rows = [(node, successors.get(node), node in start_nodes) for node in range(300)]
    edges_df = create_df(spark, "node successor is_start", rows)
    assert to_row_counter(find_reachable_nodes(edges_df)) == Counter(expected)
    assert find_reachable_nodes(edges_df.where("NOT is_start")).collect() == []


def test_leases_match_sequential_request_processing(splitting):
    rng, requests = Random(6), []
    for request_id in rng.sample(range(1000), 300):
        key = rng.choice([0] * 20 + [*range(20)])
        owner = rng.choice([1, 2, request_id, request_id])
        start = rng.randrange(60)
        requests.append((start, request_id, owner, start + rng.choice([1, 3, 8]), key))
    active_leases, expected = {}, {}
    for start, request_id, owner, end, key in sorted(requests):
        if key not in active_leases or start >= active_leases[key][3]:
            active_leases[key] = [start, request_id, owner, end]
        elif owner == active_leases[key][2]:
            active_leases[key][3] = end
        expected[request_id] = active_leases[key]
    requests_df = create_df(splitting, "since id who until key", requests)
    result_df = with_leases(
        requests_df, ["key"], "who", ("since", "until"), "id"
    ).select("id", "lease.*")
    assert to_row_counter(result_df) == Counter(
        (request_id, *lease) for request_id, lease in expected.items()
    )
    with pytest.raises(ValueError, match="later"):
        with_leases(requests_df, ["key"], "who", ("since", "since"), "id")


def compute_edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            substitution_cost = prev_costs[i] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[i + 1] + 1, costs[-1] + 1))
    return costs[-1]


@pytest.mark.parametrize(("distance", "indexed"), [(0, 64), (2, 64), (2, 4), (3, 5)])
def test_edit_distance_join_matches_brute_force(spark, distance, indexed):
    rng = Random(4)
    typed_codes, listed_codes = (
        {"".join(rng.choices("aabé😀 ", k=rng.randrange(10))) for _ in range(200)}
        for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame(pd.DataFrame({column: [*values, None]}, dtype=object))
        for column, values in (("typed", typed_codes), ("listed", listed_codes))
    )
    all_pairs = (
        (left, right, compute_edit_distance(left, right))
        for left in typed_codes
        for right in listed_codes
    )
    expected = Counter(pair for pair in all_pairs if pair[2] <= distance)
    assert to_row_counter(edit_distance_join(*input_dfs, distance, indexed)) == expected


def test_edit_distance_join_prunes_candidates_with_shared_prefix_and_suffix(
    spark, monkeypatch
):
    # The URLs and their codes are synthetic.
    format_url = f"https://camps.example/{'summer/' * 9}redeem?code={{}}&from={'newsletter' * 4}".format
    rng = Random(9)
    find_candidates = spelling._by_rarest_window
    candidate_dfs = []
    codes = [rng.randbytes(6).hex() for _ in range(300)]
    typos = [rng.choice([code[1:], f"{code}?", f"x{code[1:-1]}x"]) for code in codes]

    def capture_candidates(*args):
        candidate_dfs.append(materialize(find_candidates(*args)))
        return candidate_dfs[-1]

    monkeypatch.setattr(spelling, "_by_rarest_window", capture_candidates)
    input_dfs = (
        create_df(spark, column, [(format_url(code),) for code in values])
        for column, values in (("variant", typos), ("place", codes))
    )
    assert to_row_counter(edit_distance_join(*input_dfs, 2)) == Counter(
        (format_url(typo), format_url(code), compute_edit_distance(typo, code))
        for typo, code in zip(typos, codes)
    )
    assert candidate_dfs[0].count() < 2 * len(codes)


def test_suggests_corrections_for_mistyped_codes(spark, tmp_path):
    tables = Tables()
    tables.discount(
        "Fixed", -5, [], codes=["CAMP-B", "camp-a ", "CAMP-A", "Été", "x" * 400]
    )
    tables.add(
        "discount_codes",
        discount_id=1,
        code="camp-used",
        is_issued=True,
        is_applied=True,
    )
    tables.add("discount_codes", code="stray", is_issued=True, is_applied=False)
    tables.cart(
        [], ["Camp-C", "camp-c ", "cmap-a", "ete", "camp-used", "stray", " ", "x" * 399]
    )
    assert sorted(
        suggest_code_corrections(spark, tables.write(tmp_path)).collect()
    ) == [
        ("camp-c", 2, "camp-a", 1, 2),
        ("cmap-a", 1, "camp-a", 2, 1),
        ("ete", 1, "été", 2, 1),
        ("stray", 1, None, None, 0),
        ("x" * 399, 1, "x" * 400, 1, 1),
    ]


def test_code_holds_sharing_only_an_endpoint_conflict(spark, tmp_path):
    tables = Tables()
    tables.discount("Fixed", -5, [], codes=["CAMP"])
    first_cart = tables.cart([], household_id=1)
    tables.cart(
        [], ["camp", "Camp "], household_id=1, as_of=NOON + timedelta(minutes=30)
    )
    boundary_cart = tables.cart(
        [], ["camp"], household_id=2, as_of=NOON + timedelta(hours=1)
    )
    tables.cart(
        [], ["camp"], household_id=3, as_of=NOON + timedelta(minutes=90, microseconds=1)
    )
    assert sorted(
        concurrent_code_sittings(spark, tables.write(tmp_path)).collect()
    ) == [
        ("camp", 1, NOON, 1, boundary_cart),
        ("camp", 2, NOON + timedelta(hours=1), 1, first_cart),
    ]


@pytest.mark.parametrize("query", [match_invoices_to_carts, concurrent_code_sittings])
def test_queries_match_duckdb_with_hot_key_splitting(spark, sample_folder, query):
    session = spark.newSession()
    session.conf.set(sweeps.ROWS_PER_TASK, 300)
    folder = sample_folder(0.01)
    assert_tables_equal(query(session, folder), Expected(folder)[query.__name__])
