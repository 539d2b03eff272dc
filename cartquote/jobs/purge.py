"""Purge the personal data of inactive households."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.operators.pruning import PERSON_TYPE
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.sources import files
from cartquote.sources.inputs import Inputs, Source, read_inputs

_CART_KEYED_TABLES = (
    "carts",
    "cart_lines",
    "cart_codes",
    "invoice_carts",
    "discount_trials",
)
PURGED_TABLES = (*_CART_KEYED_TABLES, "student_attributes", "invoices")

DEFAULT_CUTOFF = date(2025, 1, 1)


def purge_lapsed_households(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the tables containing personal data, excluding inactive households.

    A household with carts is inactive if all its carts and invoices are dated before ``cutoff``;
    any null date keeps it active. Its carts are deleted, along with their lines, codes, invoice
    links and trials. Students who appear only in those carts are also inactive, and all their
    attributes are deleted. Invoices are retained for accounting, with inactive household and
    student IDs set to null. Pricing of the remaining carts is unaffected, and the purge is
    idempotent.

    The seven tables are written with all their columns as ``<table>.parquet`` in the new folder
    ``output`` (a scratch folder by default). The source is not modified. Returns ``rows_kept``
    (counted from the written files), ``rows_removed`` and ``rows_changed`` for each table.
    """
    inputs = read_inputs(spark, source, *PURGED_TABLES)
    output = output or scratch_path(spark, "purged")
    tables = inputs.tables
    if isinstance(source, str):
        tables = {
            name: spark.read.parquet(f"{source}/{name}.parquet") for name in tables
        }
    with scratch_scope():
        inactive_households_df = materialize(_find_inactive_households(inputs, cutoff))
        removed_carts_df = materialize(
            inputs.carts.join(inactive_households_df, "household_id").select("cart_id")
        )
        inactive_students_df = materialize(
            _find_inactive_students(inputs.cart_lines, removed_carts_df)
        )
        invoice_flags_df = materialize(
            _find_invoices_to_anonymize(
                inputs.invoices, inactive_households_df, inactive_students_df
            )
        )
        purged_tables = {
            name: tables[name].join(removed_carts_df, "cart_id", "left_anti")
            for name in _CART_KEYED_TABLES
        }
        attributes_df = tables["student_attributes"]
        purged_tables["student_attributes"] = attributes_df.join(
            inactive_students_df, "student_id", "left_anti"
        )
        purged_tables["invoices"] = with_columns(
            tables["invoices"].join(invoice_flags_df, "invoice_id", "left"),
            customer_id="IF(erases_customer, NULL, customer_id)",
            person_id="IF(erases_person, NULL, person_id)",
        )
        count_dfs = [_count_rows(invoice_flags_df, "invoices", "rows_changed")]
        for name, df in tables.items():
            retained_df = files.write_table(
                purged_tables[name].select(df.columns), f"{output}/{name}.parquet"
            )
            count_dfs += [
                _count_rows(df, name, "rows_read"),
                _count_rows(retained_df, name, "rows_kept"),
            ]
        metrics = named_columns(
            rows_kept="sum(rows_kept)",
            rows_removed="sum(rows_read) - sum(rows_kept)",
            rows_changed="coalesce(sum(rows_changed), 0)",
        )
        audit_df = union_all(count_dfs).groupBy("table_name").agg(*metrics)
        return files.write_table(audit_df, f"{output}/receipt")


def _find_inactive_households(inputs: Inputs, cutoff: date) -> DataFrame:
    cart_activity_df = inputs.carts.selectExpr(
        "household_id", "CAST(as_of AS DATE) AS day", "true AS is_cart"
    )
    invoice_activity_df = inputs.invoices.selectExpr(
        "customer_id", "issued_date", "false"
    )
    return (
        cart_activity_df.union(invoice_activity_df)
        .groupBy("household_id")
        .agg(
            *named_columns(
                has_lapsed=f"any(is_cart) AND every((day < DATE '{cutoff}') IS TRUE)"
            )
        )
        .where("has_lapsed AND household_id IS NOT NULL")
        .select("household_id")
    )


def _find_inactive_students(
    lines_df: DataFrame, removed_carts_df: DataFrame
) -> DataFrame:
    return (
        lines_df.where("student_id IS NOT NULL")
        .join(with_columns(removed_carts_df, is_removed="true"), "cart_id", "left")
        .groupBy("student_id")
        .agg(*named_columns(has_lapsed="every(is_removed IS TRUE)"))
        .where("has_lapsed")
        .select("student_id")
    )


def _find_invoices_to_anonymize(
    invoices_df: DataFrame, households_df: DataFrame, students_df: DataFrame
) -> DataFrame:
    """Find invoices referencing inactive households or students, and flag the IDs to null out."""
    customers_df = households_df.selectExpr(
        "household_id AS customer_id", "true AS erases_customer"
    )
    people_df = households_df.selectExpr(
        "household_id AS person_id", "'Household' AS person_type"
    ).union(students_df.selectExpr("student_id", "'Student'"))
    return (
        with_columns(invoices_df, person_type=PERSON_TYPE)
        .join(customers_df, "customer_id", "left")
        .join(
            with_columns(people_df, erases_person="true"),
            ["person_id", "person_type"],
            "left",
        )
        .where("erases_customer OR erases_person")
        .select("invoice_id", "erases_customer", "erases_person")
    )


def _count_rows(df: DataFrame, table_name: str, metric_name: str) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), count("*").alias(metric_name))
