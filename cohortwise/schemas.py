"""Column names, table schemas and categorical values shared across the library."""

CUSTOMER_ID = "customer_id"

# Sentinel ID for customers not assigned to any cluster or segment.
NOISE = -1

# Valid transaction channels and product types.
CHANNELS = ("digital", "branch", "atm")
PRODUCTS = ("checking", "savings", "credit_card", "loan")

# Required transaction columns and their types.
TRANSACTION_TYPES = {
    "customer_id": "BIGINT",
    "transaction_date": "TIMESTAMP_NTZ",
    "amount": "DOUBLE",
    "channel": "STRING",
    "product_type": "STRING",
    "balance": "DOUBLE",
    "age": "BIGINT",
    "tenure_months": "BIGINT",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)

# The ten customer features and their types.
FEATURE_TYPES = {
    "recency": "BIGINT",
    "frequency": "BIGINT",
    "monetary": "DOUBLE",
    "avg_txn_amount": "DOUBLE",
    "std_txn_amount": "DOUBLE",
    "digital_ratio": "DOUBLE",
    "unique_products": "BIGINT",
    "avg_balance": "DOUBLE",
    "age": "BIGINT",
    "tenure_months": "BIGINT",
}
FEATURES = tuple(FEATURE_TYPES)
