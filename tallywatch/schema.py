"""Declared schemas of the input tables and the column lists derived from them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_TRANSACTIONS_SCHEMA = build_schema(
    step=INTEGER,
    type=STRING,
    amount=MONEY,
    nameorig=STRING,
    oldbalanceorg=MONEY,
    newbalanceorig=MONEY,
    namedest=STRING,
    oldbalancedest=MONEY,
    newbalancedest=MONEY,
    isfraud=INTEGER,
    isflaggedfraud=INTEGER,
)

CLEAN_TRANSACTIONS_SCHEMA = build_schema(
    RAW_TRANSACTIONS_SCHEMA,
    balance_delta=DecimalType(19, 2),
    balance_change_ratio=DOUBLE,
    is_merchant=BOOLEAN,
    is_cashout=BOOLEAN,
    is_payment=BOOLEAN,
    is_transfer=BOOLEAN,
    is_cashin=BOOLEAN,
)

LINE_KEY_SCHEMA = build_schema(file_name=STRING, line_no=LONG)

TABLE_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS_SCHEMA,
    "transaction_lines": build_schema(LINE_KEY_SCHEMA, line_text=STRING),
    "transaction_feed": build_schema(
        build_schema(txn_id=LONG, occurred_at=TIMESTAMP, sent_at=TIMESTAMP),
        RAW_TRANSACTIONS_SCHEMA,
    ),
    "label_reviews": build_schema(
        review_id=LONG, txn_id=LONG, reviewed_at=TIMESTAMP, verdict=INTEGER, note=STRING
    ),
    "score_log": build_schema(
        txn_id=LONG,
        model_name=STRING,
        step=INTEGER,
        type=STRING,
        amount=MONEY,
        isfraud=INTEGER,
        score=DOUBLE,
    ),
    "drill_selections": build_schema(
        selection_id=LONG, picked_field=STRING, picked_value=STRING
    ),
    "control_rules": build_schema(
        rule_id=LONG, type=STRING, min_amount=MONEY, max_amount=MONEY
    ),
    "alarm_costs": build_schema(cost_id=LONG, type=STRING, cost=MONEY),
}

RAW_COLUMNS = tuple(RAW_TRANSACTIONS_SCHEMA.names)
CLEAN_COLUMNS = tuple(CLEAN_TRANSACTIONS_SCHEMA.names)
BALANCE_COLUMNS = (
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)

# Maximum length, in characters, of each string column in an input file.
MAX_STRING_LENGTHS = {"type": 20, "nameorig": 50, "namedest": 50}

# Maps each flag column to its transaction type. Not every type has a flag.
TYPE_FLAGS = {
    "is_cashout": "CASH_OUT",
    "is_payment": "PAYMENT",
    "is_transfer": "TRANSFER",
    "is_cashin": "CASH_IN",
}

# The twelve input features, in the order every model expects.
NUMERIC_FEATURES = ("amount", *BALANCE_COLUMNS, "balance_delta", "balance_change_ratio")
FEATURES = (*NUMERIC_FEATURES, *TYPE_FLAGS, "is_merchant")
