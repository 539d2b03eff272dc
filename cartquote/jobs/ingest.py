"""Ingest pricing requests from JSON files into the cart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import ArrayType, StructType

from cartquote.functions.columns import with_columns
from cartquote.plans.scratch import materialize
from cartquote.sources.schemas import ID, INPUT_SCHEMAS, TEXT, schema_of

REQUEST_SCHEMA = StructType(
    [
        *INPUT_SCHEMAS["carts"],
        *schema_of(
            lines=ArrayType(schema_of(line_id=ID, product_id=ID, student_id=ID)),
            codes=ArrayType(TEXT),
        ),
    ]
)


def ingest_requests(spark: SparkSession, requests_path: str, output: str) -> DataFrame:
    """Parse requests from JSON Lines files and write them as input tables.

    A request contains the cart columns plus ``lines`` and ``codes`` arrays. The arrays may be empty
    but are required, since pricing without them would silently produce an incorrect quote. Accepted
    requests are written to ``carts``, ``cart_lines`` and ``cart_codes`` under ``output``. Rejected
    requests are written to ``quarantine`` with their raw text and the rejection reason.

    Returns an audit DataFrame with one row per document.
    """
    parsed_df = materialize(parse_requests(spark.read.text(requests_path)))
    accepted_df = parsed_df.where("status = 'accepted'")
    tables = {
        "quarantine": parsed_df.where("status != 'accepted'").selectExpr(
            "status AS reason", "text"
        ),
        "cart_lines": accepted_df.selectExpr("cart_id", "inline(lines)"),
        "cart_codes": accepted_df.selectExpr("cart_id", "explode(codes) AS code"),
        "carts": accepted_df.select(INPUT_SCHEMAS["carts"].names),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output}/{name}.parquet")
    return parsed_df.selectExpr(
        "cart_id",
        "status",
        "household_id",
        "as_of",
        "CAST(array_size(lines) AS BIGINT) AS line_count",
        "CAST(array_size(codes) AS BIGINT) AS code_count",
        "aggregate(codes, 0L, (total, code) -> total + coalesce(length(code), 0)) AS code_chars",
    )


def parse_requests(raw_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` and add a ``status``; rejected rows keep their raw ``text``."""
    parse_schema = StructType([*REQUEST_SCHEMA, *schema_of(unparsed=TEXT)])
    parsed_df = raw_df.withColumn(
        "request",
        from_json("value", parse_schema, {"columnNameOfCorruptRecord": "unparsed"}),
    )
    validated_df = with_columns(
        parsed_df,
        status="""CASE
            WHEN request.unparsed IS NOT NULL OR request.cart_id IS NULL
                OR exists(request.lines, line -> line.line_id IS NULL) THEN 'unreadable'
            WHEN request.lines IS NULL THEN 'missing_lines'
            WHEN request.codes IS NULL THEN 'missing_codes'
            ELSE 'accepted' END""",
    )
    return validated_df.selectExpr(
        "status",
        "IF(status = 'accepted', NULL, value) AS text",
        "IF(status = 'unreadable', NULL, request) AS request",
    ).selectExpr("status", "text", "request.*")
