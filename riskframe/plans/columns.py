"""Column groups of the applications table, in schema order."""

APPLICATION_INTEGERS = ("children", "days_birth", "days_employed", "region_rating", "flag_mobile",
                        "flag_email", "doc_count")
APPLICATION_DOUBLES = ("income", "credit_amount", "annuity", "goods_price", "own_car_age", "ext_score_1",
                       "ext_score_2", "ext_score_3", "apartments_avg")
APPLICATION_NUMERIC = ("children", "income", "credit_amount", "annuity", "goods_price", "days_birth",
                       "days_employed", "own_car_age", "region_rating", "ext_score_1", "ext_score_2",
                       "ext_score_3", "flag_mobile", "flag_email", "apartments_avg", "doc_count")
APPLICATION_STRINGS = ("contract_type", "gender", "own_car", "own_realty", "income_type", "education",
                       "family_status", "housing", "occupation", "organization")
# Strings first, then integers: the columns whose values are counted rather than binned.
APPLICATION_COUNTED = APPLICATION_STRINGS + APPLICATION_INTEGERS
# Columns whose outliers the cleaning removes, in the order it treats them.
OUTLIER_COLUMNS = ("income", "credit_amount", "annuity", "goods_price", "days_employed")
# The main amount columns, for a compact principal-component view.
AMOUNT_COLUMNS = ("income", "credit_amount", "annuity", "goods_price")


def missing_sql(col: str) -> str:
    """DuckDB test for a missing value (NaN counts for doubles)."""
    if col in APPLICATION_DOUBLES:
        return f"({col} IS NULL OR isnan({col}))"
    return f"{col} IS NULL"


def present_sql(col: str) -> str:
    if col in APPLICATION_DOUBLES:
        return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
    return col
