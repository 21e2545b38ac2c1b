"""Declared schemas of the source tables.

Reading with a declared schema keeps types stable across files and lets a
missing column surface as nulls instead of a silently inferred type.
"""

from pyspark.sql import types as T

EVENT_LOGS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("event_index", T.IntegerType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("decoded_log", T.StringType()),
    T.StructField("_inserted_timestamp", T.TimestampType()),
])

ETH = T.DecimalType(38, 18)

CHAIN_TRANSACTIONS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("eth_value", ETH),
    T.StructField("tx_fee", ETH),
    T.StructField("gas_used", T.LongType()),
    T.StructField("gas_price_gwei", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("_inserted_timestamp", T.TimestampType()),
])

ETH_TRANSFERS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("eth_from_address", T.StringType()),
    T.StructField("eth_to_address", T.StringType()),
    T.StructField("amount", ETH),
    T.StructField("_inserted_timestamp", T.TimestampType()),
])

TOKEN_PRICES = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("token_address", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_imputed", T.BooleanType()),
])

INDEX_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RESULT_PAGES = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("query_kind", T.StringType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("records", T.StringType()),
])

RESULT_QUERIES = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("roles", T.ArrayType(T.StringType())),
    T.StructField("sender", T.StringType()),
])

TABLE_SCHEMAS = {
    "event_logs": EVENT_LOGS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "eth_transfers": ETH_TRANSFERS,
    "token_prices": TOKEN_PRICES,
    "index_responses": INDEX_RESPONSES,
    "result_pages": RESULT_PAGES,
    "result_queries": RESULT_QUERIES,
}

# Output schemas of the three daily reports; used for typed empty results,
# snapshots and CSV round trips.
DAILY_GAS = T.StructType([
    T.StructField("tx_dt", T.DateType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("tot_txs_count", T.LongType()),
    T.StructField("tot_eth_fee", ETH),
    T.StructField("avg_gas_eth_gas_fee_paid_by_smart_contract", T.DoubleType()),
    T.StructField("running_avg_fee", T.DoubleType()),
])

DAILY_TICKETS = T.StructType([
    T.StructField("tx_dt", T.DateType()),
    T.StructField("daily_eth_volume_tickets_sold", ETH),
    T.StructField("daily_usd_volume_tickets_sold", T.DoubleType()),
])

DAILY_BUYERS = T.StructType([
    T.StructField("tx_dt", T.DateType()),
    T.StructField("num_active_users", T.LongType()),
    T.StructField("avg_num_active_users", T.DoubleType()),
])
