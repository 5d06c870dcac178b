"""Tables that jobs write are replaced as a whole or by batch; odd text is read as it should be."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.functions.text import description_normal_form
from orderlens.sources.exports import parse_price, parse_whole_number
from orderlens.sources.tables import conform_order_lines, read_order_lines


def test_a_misspelt_column_is_an_error(spark, data_root):
    lines = read_order_lines(spark, f"{data_root}/sf0.001").withColumnRenamed("customer_id", "custmer_id")
    with pytest.raises(ValueError, match="missing columns: customer_id"):
        conform_order_lines(lines)


def test_all_white_space_counts_as_such(spark):
    row = spark.range(1).select(
        description_normal_form(F.lit("\u00a0Mug\t\u2003 red\n")).alias("name"),
        parse_whole_number(F.lit("6\t"), "int").alias("quantity"),
        parse_price(F.lit("\u00a02,50\r\n")).cast("string").alias("price"),
    )
    assert tuple(row.first()) == ("MUG RED", 6, "2.50")
