"""Recommend the products each household is likely to book next."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns
from cartquote.models import DEFAULT_CUTOFF
from cartquote.plans import ranges
from cartquote.plans.scratch import materialize
from cartquote.sources import files
from cartquote.sources.inputs import Source, read_inputs
from cartquote.sources.schemas import ID, RANK, schema_of

_SCHEMA = schema_of(household_id=ID, rank_no=RANK, product_id=ID)

_FACTORS = 16

# Scores are computed in tiles of one household block by one product slice, at most 32 MB each.
_HOUSEHOLDS_PER_BLOCK = 2_048
_PRODUCTS_PER_SLICE = 4_096

_BOOKINGS_PER_ALS_BLOCK = 2_000_000


def recommend_products(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF, top: int = 10
) -> DataFrame:
    """Return the ``top`` unbooked products for each household with a booking before ``cutoff``.

    Implicit-feedback ALS is trained on the booking history. Every product is scored for every
    household, so even one that has booked nearly everything gets all remaining products.
    """
    inputs = read_inputs(spark, source, "carts", "cart_lines", "products")
    carts = inputs.carts.where(
        f"household_id IS NOT NULL AND as_of < TIMESTAMP_NTZ '{cutoff}'"
    )
    products = _add_row_index(
        inputs.products.select("product_id"), "product_id", "item"
    )
    histories = _add_row_index(
        inputs.cart_lines.join(carts, "cart_id")
        .join(products, "product_id")
        .groupBy("household_id")
        .agg(*named_columns(booked="sort_array(collect_set(item))")),
        "household_id",
        "user",
    )
    num_households, num_bookings = histories.selectExpr(
        "count(*)", "sum(size(booked))"
    ).first()
    if not num_households:
        return files.create_empty_df(spark, _SCHEMA)

    num_als_blocks = max(
        spark.sparkContext.defaultParallelism, num_bookings // _BOOKINGS_PER_ALS_BLOCK
    )
    model = ALS(
        rank=_FACTORS,
        maxIter=5,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.3,
        numUserBlocks=num_als_blocks,
        numItemBlocks=num_als_blocks,
        seed=0,
    ).fit(histories.selectExpr("user", "explode(booked) AS item", "1F AS rating"))

    user_factors = histories.join(model.userFactors.toDF("user", "factors"), "user")
    item_factors = products.join(
        model.itemFactors.toDF("item", "factors"), "item", "left"
    ).selectExpr(
        "item",
        "product_id",
        f"coalesce(factors, array_repeat(0F, {_FACTORS})) AS factors",
    )
    grid_shape = -(-num_households // _HOUSEHOLDS_PER_BLOCK), -(
        -products.count() // _PRODUCTS_PER_SLICE
    )
    scored_products = _top_products_per_slice(
        user_factors, item_factors, *grid_shape, top
    )
    return scored_products.selectExpr(
        "household_id",
        "row_number() OVER (PARTITION BY household_id ORDER BY score DESC, product_id) AS rank_no",
        "product_id",
    ).where(f"rank_no <= {top}")


def _add_row_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a row index ordered by the unique ``key``, because ALS accepts only 32-bit ids."""
    indexed = ranges.with_running_total(
        with_columns(df, whole="0"), ["whole"], [key], name, "1"
    )
    return materialize(with_columns(indexed, **{name: f"INT({name})"}).drop("whole"))


def _top_products_per_slice(
    user_factors: DataFrame,
    item_factors: DataFrame,
    num_blocks: int,
    num_slices: int,
    top: int,
) -> DataFrame:
    """Return each household's ``top`` unbooked products per slice, with scores, in one pass."""

    def score_tile(households: pa.Table, products: pa.Table) -> pa.Table:
        households, products = (
            households.combine_chunks(),
            products.sort_by("item").combine_chunks(),
        )
        user_matrix, item_matrix = (
            table["factors"].chunk(0).flatten().to_numpy().reshape(-1, _FACTORS)
            for table in (households, products)
        )
        scores = user_matrix @ item_matrix.T
        items = products["item"].to_numpy()
        histories = households["booked"].chunk(0)
        rows = histories.value_parent_indices().to_numpy()
        booked_items = histories.flatten().to_numpy()
        in_slice = np.isin(booked_items, items)
        scores[rows[in_slice], np.searchsorted(items, booked_items[in_slice])] = -np.inf
        k = min(top, len(items))
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        recommendations = {
            "household_id": households["household_id"].to_numpy().repeat(k),
            "product_id": products["product_id"].to_numpy()[top_indices].ravel(),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
        return pa.table(recommendations).filter(np.isfinite(recommendations["score"]))

    def assign_tiles(
        df: DataFrame, index_col: str, partition_dim: str, replication_dim: str
    ) -> DataFrame:
        dim_sizes = {"block": num_blocks, "slice": num_slices}
        replication_expr = f"explode(sequence(0, {dim_sizes[replication_dim] - 1})) AS {replication_dim}"
        return df.selectExpr(
            "*",
            f"{index_col} % {dim_sizes[partition_dim]} AS {partition_dim}",
            replication_expr,
        )

    return (
        assign_tiles(user_factors, "user", "block", "slice")
        .groupBy("block", "slice")
        .cogroup(
            assign_tiles(item_factors, "item", "slice", "block").groupBy(
                "block", "slice"
            )
        )
        .applyInArrow(score_tile, "household_id BIGINT, product_id BIGINT, score FLOAT")
    )
