"""Recency, frequency and monetary (RFM) scores, segments and the customer mart.

Scores are quintiles (``ntile(5)``) over all groups, where 5 is best: recency
is sorted descending, frequency and monetary ascending, NULL counts as the
lowest value, and ties are broken by the group key (NULL first). Quintiles are
computed from range-partitioned global positions (see ``ranking``), so no
single task has to hold every customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_gap
from orderlens.functions.money import rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.customers import customer_profile
from orderlens.operators.ranking import with_tiles
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import COUNTRY, CUSTOMER_ID
from orderlens.session import ensure_checkpoint_dir

# Segment names in rule order, for the segment report and for the mart; the
# first rule that holds wins:
#   r>=4, f>=4, m>=4; r>=4, f>=3; r>=4; r<=2, f>=4; r<=2, f<=2, m>=3; r<=1; else.
SEGMENT_LABELS = (
    "VIP / Champions",
    "Loyal Customers",
    "New Customers",
    "At-Risk",
    "Hibernating",
    "Lost",
    "Others",
)
MART_SEGMENT_LABELS = ("VIP / Champions", "Loyal", "New", "At-Risk", "Hibernating", "Lost", "Others")


def rfm_segment(r: Column, f: Column, m: Column, labels: Sequence[str] = SEGMENT_LABELS) -> Column:
    """The segment of a score triple: the first rule that holds."""
    vip, loyal, new, at_risk, hibernating, lost, others = labels
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), vip)
        .when((r >= 4) & (f >= 3), loyal)
        .when(r >= 4, new)
        .when((r <= 2) & (f >= 4), at_risk)
        .when((r <= 2) & (f <= 2) & (m >= 3), hibernating)
        .when(r <= 1, lost)
        .otherwise(others)
    )


def _segment_sql(labels: Sequence[str], r: str, f: str, m: str) -> str:
    vip, loyal, new, at_risk, hibernating, lost, others = labels
    return (
        f"CASE WHEN {r} >= 4 AND {f} >= 4 AND {m} >= 4 THEN '{vip}' "
        f"WHEN {r} >= 4 AND {f} >= 3 THEN '{loyal}' WHEN {r} >= 4 THEN '{new}' "
        f"WHEN {r} <= 2 AND {f} >= 4 THEN '{at_risk}' "
        f"WHEN {r} <= 2 AND {f} <= 2 AND {m} >= 3 THEN '{hibernating}' "
        f"WHEN {r} <= 1 THEN '{lost}' ELSE '{others}' END"
    )


def rfm_metrics(lines: DataFrame, keys: Sequence[str] = (CUSTOMER_ID,)) -> DataFrame:
    """Recency, frequency (orders) and monetary (revenue) per ``keys`` group."""
    return customer_profile(lines, keys).select(
        *keys,
        "first_date",
        "last_date",
        "recency",
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )


def score_orders(
    keys: Sequence[str], descending_fm: bool = False
) -> list[tuple[str, list[Column]]]:
    """The three total sort orders behind ``r_score``, ``f_score`` and ``m_score``."""
    tie = [F.col(k).asc_nulls_first() for k in keys]

    def fm(c: str) -> Column:
        return F.col(c).desc_nulls_last() if descending_fm else F.col(c).asc_nulls_first()

    return [
        ("r_score", [F.col("recency").desc_nulls_last(), *tie]),
        ("f_score", [fm("frequency"), *tie]),
        ("m_score", [fm("monetary"), *tie]),
    ]


def score_metrics(
    metrics: DataFrame,
    keys: Sequence[str] = (CUSTOMER_ID,),
    descending_fm: bool = False,
    method: str = "range",
) -> DataFrame:
    """Add the three quintile scores to a frame of RFM metrics."""
    return with_tiles(metrics, score_orders(keys, descending_fm), tiles=5, method=method)


def rfm_scores(lines: DataFrame, descending_fm: bool = False, method: str = "range") -> DataFrame:
    """Recency, frequency, monetary and their quintile scores per customer group.

    With ``descending_fm`` frequency and monetary are ranked descending too,
    so the heaviest buyers score 1 there.
    """
    scored = score_metrics(rfm_metrics(lines), descending_fm=descending_fm, method=method)
    return scored.select(
        CUSTOMER_ID,
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
    )


def rfm_scores_descending(lines: DataFrame, method: str = "range") -> DataFrame:
    """:func:`rfm_scores` with frequency and monetary ranked descending."""
    return rfm_scores(lines, descending_fm=True, method=method)


def _rfm_sql(fm_order: str) -> str:
    return f"""
WITH a AS (SELECT max(invoice_date) AS anchor FROM order_lines),
c AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(a.anchor) AS DATE)) AS INTEGER) AS recency,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS monetary
  FROM order_lines, a GROUP BY customer_id),
s AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id NULLS FIRST) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency {fm_order}, customer_id NULLS FIRST) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary {fm_order}, customer_id NULLS FIRST) AS INTEGER) AS m_score
  FROM c)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM s
"""


RFM_SCORES_SQL = _rfm_sql("ASC NULLS FIRST")
RFM_SCORES_DESCENDING_SQL = _rfm_sql("DESC NULLS LAST")


def rfm_segments(lines: DataFrame, method: str = "range") -> DataFrame:
    """Each customer group's quintile scores and one of seven segments."""
    scored = rfm_scores(lines, method=method)
    return scored.select(
        CUSTOMER_ID,
        F.col("r_score").alias("r"),
        F.col("f_score").alias("f"),
        F.col("m_score").alias("m"),
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )


RFM_SEGMENTS_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT customer_id, r_score AS r, f_score AS f, m_score AS m,
       {_segment_sql(SEGMENT_LABELS, 'r_score', 'f_score', 'm_score')} AS segment
FROM s
"""


MART_KEYS = (CUSTOMER_ID, COUNTRY)


def customer_mart(lines: DataFrame, method: str = "range") -> DataFrame:
    """Master table per customer and delivery country.

    A customer who bought in two countries has two rows, and quintiles are
    taken at that grain (ties by customer_id, then country). Carries first and
    last order time, RFM metrics and scores, segment, AOV (rounded to 2
    places, NULL for no orders) and lifespan in days.
    """
    return score_mart(rfm_metrics(lines, MART_KEYS), method=method)


def score_mart(metrics: DataFrame, method: str = "range") -> DataFrame:
    """The customer mart from per-(customer, country) RFM metrics.

    ``metrics`` holds ``customer_id, country, first_date, last_date, recency,
    frequency, monetary``; the incremental mart refresh scores its merged
    state with this same function.
    """
    scored = score_metrics(metrics, keys=MART_KEYS, method=method)
    return scored.select(
        CUSTOMER_ID,
        COUNTRY,
        F.col("first_date").alias("first_order_date"),
        F.col("last_date").alias("last_order_date"),
        "frequency",
        "monetary",
        "recency",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
        rfm_segment(
            F.col("r_score"), F.col("f_score"), F.col("m_score"), MART_SEGMENT_LABELS
        ).alias("segment"),
        rounded_ratio("monetary", "frequency", 2).alias("aov"),
        day_gap("first_date", "last_date").cast("int").alias("lifespan_days"),
    )


CUSTOMER_MART_SQL = f"""
WITH a AS (SELECT max(invoice_date) AS anchor FROM order_lines),
c AS (
  SELECT customer_id, country, min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS monetary,
         CAST(date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(a.anchor) AS DATE)) AS INTEGER) AS recency
  FROM order_lines, a GROUP BY customer_id, country),
s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS m_score
  FROM c)
SELECT customer_id, country, first_order_date, last_order_date, frequency, monetary, recency,
       r_score, f_score, m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
       {_segment_sql(MART_SEGMENT_LABELS, 'r_score', 'f_score', 'm_score')} AS segment,
       {round_div('monetary', 'frequency')} AS aov,
       CAST(date_diff('day', CAST(first_order_date AS DATE), CAST(last_order_date AS DATE)) AS INTEGER) AS lifespan_days
FROM s
"""


def best_cuts(counts: list[int], tiles: int = 5) -> list[int]:
    """After which of a row of groups to cut, so that ``tiles`` parts are as even as can be.

    Parts may not leave the range of three quarters to five quarters of an even share
    where groups allow it, nor a group be more than one tile from where any of its rows
    would fall in an exact split.
    """
    ends = [0]
    for n in counts:
        ends.append(ends[-1] + n)
    total, groups = ends[-1], len(counts)
    tile_of = lambda place: place * tiles // total + 1
    reach = [(tile_of(ends[i + 1] - 1) - 1, tile_of(ends[i]) + 1) for i in range(groups)]
    best: dict[int, tuple[tuple[int, float], list[int]]] = {0: ((0, 0.0), [])}
    for tile in range(1, tiles + 1):
        found: dict[int, tuple[tuple[int, float], list[int]]] = {}
        for start, ((misses, uneven), cuts) in best.items():
            far = 0
            for end in range(start, groups + 1):
                far += end > start and not reach[end - 1][0] <= tile <= reach[end - 1][1]
                share = (ends[end] - ends[start]) * tiles / total
                cost = (misses + tiles * far + (not 0.75 <= share <= 1.25), uneven + (share - 1) ** 2)
                if end not in found or cost < found[end][0]:
                    found[end] = (cost, [*cuts, end])
        best = found
    return best[groups][1][:-1]


def _score_cuts(metrics: DataFrame, orders: dict[str, Column], groups: int) -> dict[str, list[float | None]]:
    """For each score, the four values of its order above which the next score starts.

    None stands for a cut that every value passes.
    """
    points = [i / groups for i in range(1, groups + 1)]
    found = metrics.agg(*[F.percentile_approx(c, points, 50 * groups).alias(n) for n, c in orders.items()]).first()
    cuts = {}
    for name, order in orders.items():
        values = sorted(set(found[name] or []))
        group = F.size(F.filter(F.array(*map(F.lit, values)), lambda v: v < order))
        rows = metrics.groupBy(group.alias("group")).count().collect() if values else []
        held = {r["group"]: r["count"] for r in rows}
        # The last group also takes what an approximate maximum leaves above it.
        counts = [held.get(i, 0) for i in range(len(values))]
        if counts:
            counts[-1] += held.get(len(values), 0)
        after = best_cuts(counts) if counts else []
        cuts[name] = [values[i - 1] if i else None for i in after]
    return cuts


def approx_rfm_scores(lines: DataFrame, groups: int = 200) -> DataFrame:
    """RFM scores from four approximate cut points per measure.

    For very large customer counts: approximate percentiles deal the customers into at
    most ``groups`` groups per measure, which are counted exactly, and the cuts that make
    the five scores most even are chosen among their limits. A score is the number of
    cut points a value passes, so equal values always share one. Higher recency scores
    lower; higher frequency and monetary score higher; NULL counts as the lowest value.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    metrics = rfm_metrics(lines).checkpoint()
    lowest = F.lit(float("-inf"))
    orders = {
        "r_score": F.coalesce(-F.col("recency").cast("double"), F.lit(float("inf"))),
        "f_score": F.coalesce(F.col("frequency").cast("double"), lowest),
        "m_score": F.coalesce(F.col("monetary").cast("double"), lowest),
    }
    cuts = _score_cuts(metrics, orders, groups)
    scores = {
        name: sum((F.lit(1) if cut is None else (order > cut).cast("int") for cut in cuts[name]), F.lit(1)).cast("int")
        for name, order in orders.items()
    }
    return metrics.select(
        CUSTOMER_ID,
        "recency",
        "frequency",
        "monetary",
        *[score.alias(name) for name, score in scores.items()],
        sum(scores.values(), F.lit(0)).cast("int").alias("rfm_score"),
    )
