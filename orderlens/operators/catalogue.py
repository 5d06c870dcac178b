"""The product list behind the order lines: agreed names, prices and selling periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import description_normal_form
from orderlens.schema import DESCRIPTION, INVOICE_DATE, QUANTITY, STOCK_CODE, UNIT_PRICE

# DuckDB keeps the sharp s when it upper-cases; full Unicode rules make it SS.
_NORMAL_FORM_SQL = (
    r"regexp_replace(regexp_replace(replace(upper(description), 'ẞ', 'SS'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"
)


def product_catalogue(lines: DataFrame) -> DataFrame:
    """Per stock code its usual name, first and last sale and latest price.

    ``name`` is the description on most of the product's lines, in upper case and with
    single spaces; ties go to the smaller in code-point order. Sales have a positive quantity
    and a date. ``latest_price`` is that of the latest sale with a price above 0, the highest
    of several at that time.

    Lines are counted per product and raw description before anything else: that merges the
    lines of a very popular product within each task, and leaves only distinct descriptions
    to be normalised.
    """
    is_sale = (F.col(QUANTITY) > 0) & F.col(INVOICE_DATE).isNotNull()
    priced = F.when(is_sale & (F.col(UNIT_PRICE) > 0), F.struct(INVOICE_DATE, UNIT_PRICE))
    spellings = lines.groupBy(STOCK_CODE, DESCRIPTION).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(is_sale, F.col(INVOICE_DATE))).alias("first_sold"),
        F.max(F.when(is_sale, F.col(INVOICE_DATE))).alias("last_sold"),
        F.max(priced).alias("latest"),
    )
    names = spellings.groupBy(STOCK_CODE, description_normal_form(DESCRIPTION).alias("name")).agg(
        F.sum("lines").alias("lines"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        F.max("latest").alias("latest"),
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), "name")))
    return (
        names.groupBy(STOCK_CODE)
        .agg(
            usual.alias("usual"),
            F.min("first_sold").alias("first_sold"),
            F.max("last_sold").alias("last_sold"),
            F.max("latest").alias("latest"),
        )
        .select(STOCK_CODE, "usual.name", "first_sold", "last_sold", F.col("latest.unit_price").alias("latest_price"))
    )


PRODUCT_CATALOGUE_SQL = f"""
WITH l AS (SELECT *, {_NORMAL_FORM_SQL} AS form, quantity > 0 AND invoice_date IS NOT NULL AS sale FROM order_lines),
n AS (SELECT stock_code, form, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, form) AS nth
      FROM l WHERE form IS NOT NULL GROUP BY stock_code, form),
p AS (SELECT stock_code, unit_price, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date DESC, unit_price DESC) AS nth
      FROM l WHERE sale AND unit_price > 0),
s AS (SELECT stock_code, min(invoice_date) FILTER (WHERE sale) AS first_sold, max(invoice_date) FILTER (WHERE sale) AS last_sold
      FROM l GROUP BY stock_code)
SELECT s.stock_code, n.form AS name, first_sold, last_sold, p.unit_price AS latest_price
FROM s LEFT JOIN n ON n.stock_code = s.stock_code AND n.nth = 1
       LEFT JOIN p ON p.stock_code = s.stock_code AND p.nth = 1
"""


def similar_descriptions(lines: DataFrame) -> DataFrame:
    """Pairs of product descriptions at most two typing errors apart.

    Descriptions are compared in upper case with single spaces. The distance counts inserted,
    deleted and replaced characters. ``lines_a`` and ``lines_b`` count the lines of each form,
    ``shared_codes`` the stock codes that occur with both: above 0 suggests a typing error.

    Two errors leave one of three parts of the shorter form as it is, moved by at most two
    places. So each form is keyed by its three parts, and longer or equally long ones by what
    stands at those places; only forms that share a key are compared.
    """
    spellings = lines.where(F.col(DESCRIPTION).isNotNull()).groupBy(STOCK_CODE, DESCRIPTION)
    coded = (
        spellings.agg(F.count(F.lit(1)).alias("lines"))
        .groupBy(STOCK_CODE, description_normal_form(DESCRIPTION).alias("form"))
        .agg(F.sum("lines").alias("lines"))
    )
    forms = coded.groupBy("form").agg(F.sum("lines").alias("lines"), F.collect_set(STOCK_CODE).alias("codes"))
    forms = forms.withColumn("size", F.length("form"))

    def part(size: str, nth: str, shift: str) -> str:
        """SQL for the key of part ``nth`` of a form of ``size`` characters, found ``shift`` places on."""
        start, end = f"floor({nth} * {size} / 3)", f"floor(({nth} + 1) * {size} / 3)"
        place = f"cast({start} + {shift} AS INT)"
        text = f"substring(form, {place} + 1, cast({end} - {start} AS INT))"
        fits = f"{place} >= 0 AND {place} + cast({end} - {start} AS INT) <= length(form)"
        return f"CASE WHEN {fits} THEN xxhash64({size}, {nth}, {text}) END"

    thirds = F.expr(f"transform(sequence(0, 2), nth -> {part('size', 'nth', '0')})")
    places = F.expr(
        "array_distinct(flatten(flatten(transform(sequence(greatest(size - 2, 0), size), short -> "
        "transform(sequence(0, 2), nth -> transform(sequence(-2, 2), shift -> "
        f"{part('short', 'nth', 'shift')}))))))"
    )
    shorter = forms.select(F.col("form").alias("a"), F.explode(thirds).alias("key"))
    longer = forms.select(F.col("form").alias("b"), F.explode(places).alias("key"))
    distance = F.levenshtein("a", "b", 2)
    near = (
        shorter.join(longer, "key")
        .where((F.col("a") != F.col("b")) & (distance >= 0))
        .select(F.least("a", "b").alias("form_a"), F.greatest("a", "b").alias("form_b"), distance.alias("distance"))
        .distinct()
    )
    held = forms.select("form", "lines", "codes")
    return (
        near.join(held.toDF("form_a", "lines_a", "codes_a"), "form_a")
        .join(held.toDF("form_b", "lines_b", "codes_b"), "form_b")
        .select(
            "form_a",
            "form_b",
            "distance",
            "lines_a",
            "lines_b",
            F.size(F.array_intersect("codes_a", "codes_b")).cast("bigint").alias("shared_codes"),
        )
    )
