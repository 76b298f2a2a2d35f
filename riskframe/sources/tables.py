"""The loan tables: names, keys and how to load them from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "applications"
INTAKE = "application_intake"
OUTCOMES = "intake_outcomes"  # what became of the new applications

# The six history tables around the labelled applications, in the order reports list them.
HISTORY_TABLES = (
    "bureau_credits",
    "bureau_months",
    "prior_applications",
    "pos_cash_months",
    "card_months",
    "installments",
)

SOURCE_TABLES = (APPLICATIONS,) + HISTORY_TABLES + (INTAKE,)

ID_COLUMNS = ("app_id", "bureau_id", "prev_id")
LABEL = "target"
KEY = "app_id"

# String columns of applications that describe the applicant (categorical features).
APPLICATION_CATEGORIES = (
    "contract_type", "gender", "own_car", "own_realty", "income_type",
    "education", "family_status", "housing", "occupation", "organization",
)

# Columns of the raw intake feed, all read as text.
INTAKE_COLUMNS = (
    "intake_id", "received_at", "app_id", "contract_type", "gender", "own_car", "children",
    "income", "credit_amount", "annuity", "days_birth", "days_employed", "occupation",
    "ext_score_2", "ext_score_3", "employer_name", "notes",
)

# Day columns use this value for "not applicable".
DAYS_SENTINEL = 999999


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in names}


# Declared schemas of the source tables (DDL), used for streaming reads and reports.
TABLE_SCHEMAS = {
    "applications": (
        "app_id bigint, target int, contract_type string, gender string, own_car string, own_realty string, "
        "children int, income double, credit_amount double, annuity double, goods_price double, "
        "income_type string, education string, family_status string, housing string, days_birth int, "
        "days_employed int, own_car_age double, occupation string, region_rating int, organization string, "
        "ext_score_1 double, ext_score_2 double, ext_score_3 double, flag_mobile int, flag_email int, "
        "apartments_avg double, doc_count int, applied_at timestamp_ntz"),
    "bureau_credits": (
        "bureau_id bigint, app_id bigint, credit_active string, currency string, days_credit int, "
        "days_credit_end int, days_enddate_fact int, max_overdue double, prolong_count int, credit_sum double, "
        "credit_debt double, credit_limit double, overdue_sum double, credit_type string, days_update int, "
        "annuity double"),
    "bureau_months": "bureau_id bigint, months_balance int, status string",
    "prior_applications": (
        "prev_id bigint, app_id bigint, contract_type string, amt_annuity double, amt_application double, "
        "amt_credit double, amt_down_payment double, goods_price double, weekday string, hour int, "
        "contract_status string, days_decision int, payment_type string, reject_reason string, channel string, "
        "cnt_payment double, yield_group string, days_first_due double, days_termination double, insured int"),
    "pos_cash_months": (
        "prev_id bigint, app_id bigint, months_balance int, cnt_instalment double, cnt_instalment_future double, "
        "contract_status string, dpd int, dpd_def int"),
    "card_months": (
        "prev_id bigint, app_id bigint, months_balance int, balance double, credit_limit int, drawings_atm double, "
        "drawings_total double, min_instalment double, payment double, payment_total double, receivable double, "
        "drawings_count int, contract_status string, dpd int"),
    "installments": (
        "prev_id bigint, app_id bigint, instalment_version double, instalment_number int, days_due double, "
        "days_paid double, amt_due double, amt_paid double, paid_at timestamp_ntz, recorded_at timestamp_ntz"),
    "application_intake": ", ".join(f"{c} string" for c in INTAKE_COLUMNS),
}


def schema_columns(name: str) -> list[tuple[str, str]]:
    """``[(column, type)]`` of a source table, from its declared schema."""
    return [tuple(part.strip().split(" ", 1)) for part in TABLE_SCHEMAS[name].split(",")]
