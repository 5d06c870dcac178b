"""Pieces of DuckDB SQL shared by the reference queries beside each operator.

The reference queries restate each analysis in plain SQL (joins, ``LAG``,
``NTILE``) so that tests can check the Spark plans against an independent
engine. Ratios are rounded with integer arithmetic, because dividing a decimal
by an integer in DuckDB goes through floating point.
"""


def round_div(num: str, den: str, scale: int = 2) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places."""
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * {10**scale} + abs({b})) "
        f"// (2 * abs({b}))) AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) "
        f"AS DECIMAL(38,{scale})) END"
    )


AMOUNT = "CAST(quantity AS DECIMAL(10,0)) * unit_price"
