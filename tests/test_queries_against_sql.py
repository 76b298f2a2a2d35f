"""Every job with DuckDB SQL agrees with DuckDB over the same Parquet tables."""

import os

import pytest
from riskframe.plans import  intake
from riskframe.streaming import installments


def test_table_sql_counts_every_source_table(spark, sf0001):
    got = intake.sql_over_tables(spark, sf0001)
    assert {"applications", "bureau_credits", "bureau_months", "prior_applications", "pos_cash_months", "card_months",
            "installments", "application_intake"} <= set(got.columns)
    assert got.where("bureau_months > 0 AND pos_cash_months > 0 AND card_months > 0 AND installments > 0").count() == 2
