"""Schemas of the input tables."""

FEATURE_TYPES = {
    "credit_lines_outstanding": "int",
    "loan_amt_outstanding": "double",
    "total_debt_outstanding": "double",
    "income": "double",
    "years_employed": "int",
    "fico_score": "int",
}
FEATURES = tuple(FEATURE_TYPES)
LOAN_TYPES = {
    "customer_id": "bigint",
    "portfolio_id": "bigint",
    **FEATURE_TYPES,
    "is_default": "int",
}
_LOAN_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LOAN_TYPES.items()
)

# Timestamps use timestamp_ntz so that results do not depend on the session time zone.
SCHEMAS = {
    "price_quotes": (
        "quote_id bigint, series_id bigint, price_date date, price decimal(18,4), "
        "published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "price_lines": "series_id bigint, line_no int, raw_line string",
    "storage_contracts": (
        "contract_id bigint, series_id bigint, injection_fee decimal(18,2), "
        "withdrawal_fee decimal(18,2), transport_fee decimal(18,2), capacity bigint, "
        "injection_rate bigint, withdrawal_rate bigint, monthly_rent decimal(18,2), remarks string"
    ),
    "contract_legs": (
        "leg_id bigint, contract_id bigint, side string, leg_date date, booked_at timestamp_ntz"
    ),
    "loans": _LOAN_SCHEMA,
    "loan_updates": (
        f"update_id bigint, {_LOAN_SCHEMA}, is_closed boolean, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "loan_lines": "file_id bigint, line_no int, raw_line string",
    "pd_scores": (
        "score_id bigint, model_id bigint, customer_id bigint, pd double, scored_at timestamp_ntz"
    ),
    "portfolios": "portfolio_id bigint, portfolio_name string, product string, scale_id bigint",
    "rating_bands": "scale_id bigint, lo int, hi int, rating int",
}
