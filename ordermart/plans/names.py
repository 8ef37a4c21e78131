"""Every name of both sources with the keys each pipeline step derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import concat_filled, concat_strict, light_key, match_key, staging_key
from ordermart.plans.conform import SOURCE_EXCEL, SOURCE_SQL


def company_match_keys(db_customers: DataFrame, wb_customers: DataFrame) -> DataFrame:
    """Each customer row's company name with its match, staging and light keys.

    Rows with equal ``load_seq`` are copies, so one row per (source, load_seq).
    """
    names = (
        db_customers.select(F.lit(SOURCE_SQL).alias("source"), "load_seq", F.col("companyname").alias("name"))
        .dropDuplicates(["load_seq"])
        .unionByName(
            wb_customers.select(F.lit(SOURCE_EXCEL).alias("source"), "load_seq", F.col("company").alias("name"))
            .dropDuplicates(["load_seq"])
        )
    )
    return names.select(
        "source", "load_seq", "name",
        match_key("name").alias("match_key"),
        staging_key("name").alias("staging_key"),
        light_key("name").alias("light_key"),
    )


def employee_match_keys(db_employees: DataFrame, wb_employees: DataFrame) -> DataFrame:
    """Each employee row's full names, strict and filled, with their keys."""
    people = (
        db_employees.select(F.lit(SOURCE_SQL).alias("source"), "load_seq",
                            F.col("firstname").alias("first"), F.col("lastname").alias("last"))
        .dropDuplicates(["load_seq"])
        .unionByName(
            wb_employees.select(F.lit(SOURCE_EXCEL).alias("source"), "load_seq",
                                F.col("first_name").alias("first"), F.col("last_name").alias("last"))
            .dropDuplicates(["load_seq"])
        )
    )
    strict = concat_strict("first", " ", "last")
    filled = concat_filled("first", "last")
    return people.select(
        "source", "load_seq",
        strict.alias("strict_name"),
        filled.alias("filled_name"),
        match_key(filled).alias("emp_norm"),
        staging_key(strict).alias("staging_norm"),
        light_key(strict).alias("light_norm"),
    )
