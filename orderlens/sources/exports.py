"""Parse the raw text lines of the monthly CSV exports into typed order lines.

Exports are written by hand-maintained tools: dates come in three forms,
prices may use a decimal comma, guests appear as an empty field or ``nan``,
and copies of the header line turn up inside files. Each line is parsed with
built-in column expressions only (regular expressions and ``try_`` casts), so
the parse is a narrow projection that Spark fuses with the scan. A line that
fails any rule gets a ``reject_reason`` instead of being dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount
from orderlens.functions.text import stripped
from orderlens.schema import (
    COUNTRY,
    CUSTOMER_ID,
    DESCRIPTION,
    INVOICE_DATE,
    INVOICE_NO,
    LINE_AMOUNT_TYPE,
    PRICE_TYPE,
    QUANTITY,
    STOCK_CODE,
    TOTAL_AMOUNT,
    UNIT_PRICE,
)

# Accepted date forms, as (pattern, order of year, month, day, hour, minute,
# second groups; 0 means the field is absent and taken as 0):
#   M/D/YYYY H:MM, YYYY-MM-DD HH:MM:SS and DD.MM.YYYY HH:MM.
DATE_FORMS = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d)$", (3, 1, 2, 4, 5, 0)),
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)$", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):([0-5]\d)$", (3, 2, 1, 4, 5, 0)),
)
WHOLE_NUMBER = r"^-?\d+(\.0)?$"
PRICE = r"^-?\d+([.,]\d{1,2})?$"
GUEST_MARKERS = ("", "nan")

EXPORT_KEY = ("source_file", "line_no")
PARSED_COLUMNS = (
    "source_file",
    "line_no",
    INVOICE_NO,
    STOCK_CODE,
    DESCRIPTION,
    QUANTITY,
    INVOICE_DATE,
    UNIT_PRICE,
    CUSTOMER_ID,
    COUNTRY,
    TOTAL_AMOUNT,
)


def _one_form(text: Column, pattern: str, groups: tuple[int, ...]) -> Column:
    def part(i: int) -> Column:
        if i == 0:
            return F.lit(0)
        return F.regexp_extract(text, pattern, i).cast("int")

    y, mo, d, h, mi, s = (part(i) for i in groups)
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(years=y, months=mo, days=d, hours=h, mins=mi, secs=s),
    )


def parse_invoice_date(text: Column) -> Column:
    """A real date and time in one of :data:`DATE_FORMS`, else NULL."""
    t = stripped(text)
    return F.coalesce(*[_one_form(t, p, g) for p, g in DATE_FORMS])


def parse_whole_number(text: Column, type_name: str) -> Column:
    """A whole number, optionally written with ``.0``; NULL when it is not one."""
    t = stripped(text)
    digits = F.regexp_replace(t, r"\.0$", "")
    return F.when(t.rlike(WHOLE_NUMBER), digits.try_cast(type_name))


def parse_price(text: Column) -> Column:
    """A number with at most two decimals, point or comma; NULL otherwise."""
    t = stripped(text)
    return F.when(t.rlike(PRICE), F.regexp_replace(t, ",", ".").try_cast(PRICE_TYPE))


def parse_export_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed order-line columns plus ``reject_reason`` (NULL for a good line).

    Text fields are copied exactly as written; the parsed fields are trimmed
    first. A line is rejected for the first rule it breaks. The further columns
    named in ``keep`` are passed through.
    """
    customer_text = F.lower(stripped(F.col(CUSTOMER_ID)))
    is_guest = F.col(CUSTOMER_ID).isNull() | customer_text.isin(*GUEST_MARKERS)
    parsed = rows.select(
        "source_file",
        "line_no",
        INVOICE_NO,
        STOCK_CODE,
        DESCRIPTION,
        parse_whole_number(F.col(QUANTITY), "int").alias(QUANTITY),
        parse_invoice_date(F.col(INVOICE_DATE)).alias(INVOICE_DATE),
        parse_price(F.col(UNIT_PRICE)).alias(UNIT_PRICE),
        F.when(~is_guest, parse_whole_number(F.col(CUSTOMER_ID), "bigint")).alias(CUSTOMER_ID),
        COUNTRY,
        is_guest.alias("_guest"),
        *keep,
    )
    reason = (
        F.when(F.col(INVOICE_DATE).isNull(), "invoice_date")
        .when(F.col(QUANTITY).isNull(), "quantity")
        .when(F.col(UNIT_PRICE).isNull(), "unit_price")
        .when(F.col(CUSTOMER_ID).isNull() & ~F.col("_guest"), "customer_id")
        .when(F.col(TOTAL_AMOUNT).isNull(), "total_amount")
    )
    with_amount = parsed.withColumn(TOTAL_AMOUNT, line_amount().try_cast(LINE_AMOUNT_TYPE))
    return with_amount.select(*PARSED_COLUMNS, reason.alias("reject_reason"), *keep)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Lines that pass every rule, with the typed order-line columns."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that fail a rule: their key and the reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        *EXPORT_KEY, "reject_reason"
    )


def export_validation_summary(rows: DataFrame) -> DataFrame:
    """Per export file: its lines, and how many were accepted and rejected."""
    parsed = parse_export_rows(rows)
    return (
        parsed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        )
        .withColumn("rejected", F.col("lines") - F.col("accepted"))
        .orderBy("source_file")
    )


def export_quarantine_reasons(rows: DataFrame) -> DataFrame:
    """Per export file and reject reason, how many lines the export load rejected.

    A line counts once, under the first rule it breaks (see
    :func:`parse_export_rows`); files without rejected lines have no row.
    """
    return (
        rejected_lines(parse_export_rows(rows))
        .groupBy("source_file", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
        .orderBy("source_file", "reject_reason")
    )


def _date_sql(col: str) -> str:
    parts = []
    for pattern, groups in DATE_FORMS:
        p = pattern.strip("^$")
        args = ", ".join(
            "0" if g == 0 else f"CAST(regexp_extract({col}, '{p}', {g}) AS BIGINT)" for g in groups
        )
        parts.append(f"CASE WHEN regexp_full_match({col}, '{p}') THEN TRY(make_timestamp({args})) END")
    return "coalesce(" + ", ".join(parts) + ")"


_PARSE_SQL = f"""
WITH r AS (
  SELECT *, trim(invoice_date) AS d_txt, trim(quantity) AS q_txt, trim(unit_price) AS p_txt,
         trim(customer_id) AS c_txt,
         customer_id IS NULL OR lower(trim(customer_id)) IN ('', 'nan') AS guest
  FROM export_rows),
p AS (
  SELECT source_file, line_no, invoice_no, stock_code, description,
         CASE WHEN regexp_full_match(q_txt, '{WHOLE_NUMBER.strip("^$")}')
              THEN TRY_CAST(regexp_replace(q_txt, '\\.0$', '') AS INTEGER) END AS quantity,
         CAST({_date_sql('d_txt')} AS TIMESTAMP) AS invoice_date,
         CASE WHEN regexp_full_match(p_txt, '{PRICE.strip("^$")}')
              THEN TRY_CAST(replace(p_txt, ',', '.') AS DECIMAL(12,2)) END AS unit_price,
         CASE WHEN NOT guest AND regexp_full_match(c_txt, '{WHOLE_NUMBER.strip("^$")}')
              THEN TRY_CAST(regexp_replace(c_txt, '\\.0$', '') AS BIGINT) END AS customer_id,
         country, guest
  FROM r),
t AS (
  SELECT *, TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2)) AS total_amount,
         quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
         AND (guest OR customer_id IS NOT NULL) AS ok
  FROM p)
"""

LOAD_ORDER_EXPORTS_SQL = (
    _PARSE_SQL
    + """SELECT source_file, line_no, invoice_no, stock_code, description, quantity, invoice_date,
       unit_price, customer_id, country, total_amount
FROM t WHERE ok AND total_amount IS NOT NULL
"""
)

EXPORT_VALIDATION_SUMMARY_SQL = (
    _PARSE_SQL
    + """SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ok AND total_amount IS NOT NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT (ok AND total_amount IS NOT NULL)) AS BIGINT) AS rejected
FROM t GROUP BY source_file ORDER BY source_file
"""
)

EXPORT_QUARANTINE_REASONS_SQL = (
    _PARSE_SQL
    + """SELECT source_file,
       CASE WHEN invoice_date IS NULL THEN 'invoice_date' WHEN quantity IS NULL THEN 'quantity'
            WHEN unit_price IS NULL THEN 'unit_price'
            WHEN customer_id IS NULL AND NOT guest THEN 'customer_id'
            ELSE 'total_amount' END AS reject_reason,
       CAST(count(*) AS BIGINT) AS rejected_lines
FROM t WHERE NOT (ok AND total_amount IS NOT NULL) GROUP BY 1, 2 ORDER BY 1, 2
"""
)
