"""Column names and schemas of the three raw inputs.

``order_lines`` is the staged table of invoice lines that every analysis reads.
``export_rows`` holds the raw text lines of the monthly CSV exports and
``line_events`` the live feed of order lines from the web shop.
"""

from pyspark.sql import types as T

INVOICE_NO = "invoice_no"
STOCK_CODE = "stock_code"
DESCRIPTION = "description"
QUANTITY = "quantity"
INVOICE_DATE = "invoice_date"
UNIT_PRICE = "unit_price"
CUSTOMER_ID = "customer_id"
COUNTRY = "country"
TOTAL_AMOUNT = "total_amount"
INGESTED_AT = "ingested_at"

PRICE_TYPE = T.DecimalType(12, 2)
LINE_AMOUNT_TYPE = T.DecimalType(18, 2)
MONEY_TYPE = T.DecimalType(38, 2)

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField(INVOICE_NO, T.StringType()),
        T.StructField(STOCK_CODE, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(QUANTITY, T.IntegerType()),
        T.StructField(INVOICE_DATE, T.TimestampNTZType()),
        T.StructField(UNIT_PRICE, PRICE_TYPE),
        T.StructField(CUSTOMER_ID, T.LongType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(TOTAL_AMOUNT, LINE_AMOUNT_TYPE),
        T.StructField(INGESTED_AT, T.TimestampNTZType()),
    ]
)
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

EXPORT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField(INVOICE_NO, T.StringType()),
        T.StructField(STOCK_CODE, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(QUANTITY, T.StringType()),
        T.StructField(INVOICE_DATE, T.StringType()),
        T.StructField(UNIT_PRICE, T.StringType()),
        T.StructField(CUSTOMER_ID, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
    ]
)

LINE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField(INVOICE_NO, T.StringType()),
        T.StructField(STOCK_CODE, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(QUANTITY, T.IntegerType()),
        T.StructField(UNIT_PRICE, PRICE_TYPE),
        T.StructField(CUSTOMER_ID, T.LongType()),
        T.StructField(COUNTRY, T.StringType()),
    ]
)
