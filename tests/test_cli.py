"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import datetime

from cartquote.cli import main
from cartquote.queries import QUERIES
from cartquote.streaming.sessions import ShoppingSessionStream
from tests.by_hand import compute_reference_quotes
from tests.comparison import to_row_counter
from tests.tables import Tables, write_rows


def test_price_writes_quotes(spark, odd_tables, odd_folder, tmp_path):
    output = str(tmp_path / "quotes")
    assert main(["price", odd_folder, output]) == 0
    expected_no_overflow = {
        (*row, False): n for row, n in compute_reference_quotes(odd_tables).items()
    }
    assert to_row_counter(spark.read.parquet(output)) == expected_no_overflow


def test_query_requires_only_tables_it_reads(spark, tmp_path, capsys):
    tables = Tables()
    tables.cart([], as_of=None)
    write_rows("carts", tables.carts, tmp_path / "carts.parquet")
    folders = [str(tmp_path), str(tmp_path / "out")]

    assert main(["query", "price_lines", *folders]) == 1
    assert "cart_lines is missing" in capsys.readouterr().err
    assert (
        main(["query", "normalize_carts", *folders, "--run-time", "2030-05-06T07:08"])
        == 0
    )
    assert spark.read.parquet(f"{folders[1]}/result").first().as_of == datetime(
        2030, 5, 6, 7, 8
    )


def test_stream_processes_all_input_with_one_file_per_batch(spark, tmp_path):
    tables = Tables()
    for i in range(2):
        tables.cart([])
        write_rows(
            "carts", tables.carts[-1:], tmp_path / "inbox" / "carts" / f"{i}.parquet"
        )
    folders = [str(tmp_path / name) for name in ("static", "inbox", "store")]

    assert main(["stream", "shopping-sessions", *folders, "--max-files", "1"]) == 0
    assert ShoppingSessionStream(spark, folders[2]).result().first().cart_count == 2


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
