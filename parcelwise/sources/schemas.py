"""Explicit schemas for all input tables. None are inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_TYPE = COUNT = LongType()
SMALL_INT_TYPE = IntegerType()
MEASURE_TYPE = DoubleType()
TEXT_TYPE = StringType()
FLAG_TYPE = BooleanType()
TIMESTAMP_TYPE = TimestampType()

ID_COLUMNS = ("id", "id_accs", "id_props", "id_deals", "id_deals_1")

# Struct column that passes through columns outside the declared schema, when a job requests them.
UNDECLARED = "undeclared"

ACCOUNT_COUNTS = (
    "active_deals",
    "activity_count",
    "num_deals_as_client",
    "num_deals_as_investor",
    "number_of_related_deals",
    "number_of_won_deals_as_client",
    "number_of_properties",
    "number_of_related_properties",
)
ACCOUNT_FLAGS = (
    "is_buyer",
    "is_seller",
    "uses_debt",
    "co_invests",
    "is_domestic",
    "is_listed",
    "is_developer",
    "is_lender",
    "is_tax_exempt",
    "is_operator",
)
SERVICE_ROLES = ("consultant", "master_servicer", "loan_servicing")
PROPERTY_MEASURES = (
    "num_buildings",
    "num_floors",
    "occupancy_rate",
    "price_per_sq_ft",
    "sale_amount__c",
    "size_acres",
    "size_sf",
)

_ACCOUNT_COLUMNS = {
    "id_accs": ID_TYPE,
    "investor_type": TEXT_TYPE,
    **dict.fromkeys(ACCOUNT_COUNTS, COUNT),
    **dict.fromkeys(ACCOUNT_FLAGS + SERVICE_ROLES, FLAG_TYPE),
}
_CSV_RECORD_COLUMNS = {
    "record_no": COUNT,
    "file_name": TEXT_TYPE,
    "csv_text": TEXT_TYPE,
}
_COLUMNS = {
    "accounts": _ACCOUNT_COLUMNS,
    "properties": {
        "id_props": ID_TYPE,
        "market": TEXT_TYPE,
        "county": TEXT_TYPE,
        "city": TEXT_TYPE,
        "region__c": TEXT_TYPE,
        "building_status": TEXT_TYPE,
        "property_type_1": TEXT_TYPE,
        "class": TEXT_TYPE,
        "sale_status": TEXT_TYPE,
        "portfolio": FLAG_TYPE,
        **dict.fromkeys(PROPERTY_MEASURES, MEASURE_TYPE),
        "id_deals": ID_TYPE,
        "building_tax_expenses": MEASURE_TYPE,
        "num_parking_spaces": COUNT,
        "price_per_unit": MEASURE_TYPE,
        "size_units": COUNT,
        "sale_date__c": TEXT_TYPE,
        "year_built": SMALL_INT_TYPE,
    },
    "opportunities": {
        "id_deals": ID_TYPE,
        "closedate": TEXT_TYPE,
        "date_closed": TEXT_TYPE,
        "accounting_date": TEXT_TYPE,
        "fiscal": TEXT_TYPE,
        "fiscalyear": SMALL_INT_TYPE,
        "fiscalquarter": SMALL_INT_TYPE,
        "deal_type": TEXT_TYPE,
        "platform": TEXT_TYPE,
        "property_group": TEXT_TYPE,
        "property_type": TEXT_TYPE,
        "best_initial_bid": MEASURE_TYPE,
        "debt_yield": MEASURE_TYPE,
        "deal_update_flag": FLAG_TYPE,
        "id_deals_1": ID_TYPE,
    },
    "account_properties": {
        "id_accs": ID_TYPE,
        "id_props": ID_TYPE,
        "acquired_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
    },
    "deal_properties": {
        "id": ID_TYPE,
        "id_deals": ID_TYPE,
        "id_props": ID_TYPE,
        "linked_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
    },
    "targets": {"id_accs": ID_TYPE},
    "campaign_targets": {
        "id_accs": ID_TYPE,
        "campaign": TEXT_TYPE,
        "requested_at": TIMESTAMP_TYPE,
    },
    "account_changes": {
        "change_id": COUNT,
        "changed_at": TIMESTAMP_TYPE,
        "deleted": FLAG_TYPE,
        **_ACCOUNT_COLUMNS,
    },
    "opportunity_csv": _CSV_RECORD_COLUMNS,
    "property_csv": _CSV_RECORD_COLUMNS,
}
_COLUMNS["branch_opportunities"] = _COLUMNS["opportunities"]

SCHEMAS = {
    table: StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
    for table, columns in _COLUMNS.items()
}

# The six tables that a recommendation run reads.
JOB_INPUTS = (
    "accounts",
    "properties",
    "opportunities",
    "account_properties",
    "deal_properties",
    "targets",
)
