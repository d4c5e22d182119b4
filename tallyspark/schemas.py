"""Table layouts, column limits and constants shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# Cells of a sales delivery, in the standard header order.
SALE_CELLS = [
    "store_token",
    "transaction_id",
    "receipt_token",
    "transaction_time",
    "amount",
    "user_role",
]

# Cells of a stores delivery, in the standard header order.
STORE_CELLS = ["store_group", "store_token", "store_name"]

# Cell texts that delivery files use to mean "no value" (the pandas default
# NA strings). Compared exactly: case-sensitive, no trimming.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Maximum text lengths of the warehouse columns (characters, trailing spaces ignored).
MAX_RECEIPT = 50
MAX_ROLE = 50
MAX_GROUP = 50
MAX_NAME = 255

# Amounts are stored as decimal(12,2): magnitude must stay below 10^10.
AMOUNT_TYPE = T.DecimalType(12, 2)
MONEY_SUM_TYPE = T.DecimalType(22, 2)

FACT_KEY = ["store_token", "transaction_id"]
FACT_FIRST = ["receipt_token", "user_role", "batch_date", "loaded_at"]
FACT_LAST = ["transaction_time", "amount"]
FACT_COLUMNS = [
    "store_token",
    "transaction_id",
    "receipt_token",
    "transaction_time",
    "amount",
    "user_role",
    "batch_date",
    "loaded_at",
]

DIM_KEY = ["store_token"]
DIM_FIRST = ["store_group"]
DIM_LAST = ["store_name", "updated_at"]
DIM_COLUMNS = ["store_token", "store_group", "store_name", "updated_at"]

LOG_KEY = ["file_name"]
LOG_COLUMNS = [
    "file_name",
    "batch_date",
    "file_type",
    "processed_at",
    "total_rows",
    "valid_rows",
    "invalid_rows",
]

# Arrival order of a row. Rows apply in (run_id, file_name, delivery_id, line_no)
# order; rows already in the warehouse before any delivery sort first.
SEQ_TYPE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)
HISTORY_RUN = -(2**63)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("store_token", T.StringType(), False),
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("receipt_token", T.StringType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("user_role", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DIM_SCHEMA = T.StructType(
    [
        T.StructField("store_token", T.StringType(), False),
        T.StructField("store_group", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("batch_date", T.DateType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("invalid_rows", T.LongType()),
    ]
)

# Stored rows of the three tables: their columns, then the arrival positions that merges compare.
_POSITIONS = [T.StructField("first_seq", SEQ_TYPE), T.StructField("last_seq", SEQ_TYPE)]
TABLE_SCHEMAS = {
    "fact_sales": T.StructType([*FACT_SCHEMA, *_POSITIONS]),
    "dim_stores": T.StructType([*DIM_SCHEMA, *_POSITIONS]),
    "sys_batch_log": T.StructType([*LOG_SCHEMA, *_POSITIONS]),
}
TABLE_KEYS = {"fact_sales": FACT_KEY, "dim_stores": DIM_KEY, "sys_batch_log": LOG_KEY}
