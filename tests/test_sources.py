"""Tests for input loading, store commits and scratch table cleanup."""

from __future__ import annotations
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartquote import InputError, Inputs
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.sources import files
from cartquote.sources.schemas import INPUT_SCHEMAS
from tests.comparison import to_row_counter


def test_inputs_ignore_extra_columns_and_column_order(spark, tmp_path):
    codes = pa.table(
        {"code": ["a", "a"], "note": [1, 2], "cart_id": pa.array([5, 5], pa.int32())}
    )
    pq.write_table(codes, tmp_path / "cart_codes.parquet")

    from_files = Inputs.from_folder(spark, str(tmp_path), ["cart_codes"])
    from_frames = Inputs.from_frames(
        spark, {"cart_codes": spark.createDataFrame(codes)}
    )
    for inputs in (from_files, from_frames):
        assert inputs.cart_codes.schema == INPUT_SCHEMAS["cart_codes"]
        assert to_row_counter(inputs.cart_codes) == {(5, "a"): 2}
    with pytest.raises(InputError, match="cart_codes lacks column cart_id, code"):
        Inputs.from_frames(spark, {"cart_codes": spark.range(1)})


def ids(df):
    return sorted(row.id for row in df.collect())


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").mkdir()

    unscoped_df = materialize(session.range(3))
    with scratch_scope():
        scoped_file, *_ = materialize(session.range(3)).inputFiles()
        assert str(tmp_path) in scoped_file and files.exists(session, scoped_file)
    assert not files.exists(session, scoped_file)
    assert unscoped_df.count() == 3 and (tmp_path / "foreign").exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
