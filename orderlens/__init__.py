"""orderlens: customer purchase analytics on Apache Spark.

The library turns a table of shop order lines into insight about buyers:
headline revenue figures, repeat-purchase behaviour, product and country
rankings, recency-frequency-monetary (RFM) scores and segments, monthly cohort
retention, lifetime value, churn state, and a customer mart with dashboard
summary tables.

Every analysis is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, with exact decimal money and repeatable tie-breaking:

* ``orderlens.operators``  -- the analyses over order lines
* ``orderlens.sources``    -- readers and parsers for the raw inputs
* ``orderlens.functions``  -- column expressions shared by the analyses
* ``orderlens.plans``      -- batch jobs that stage, publish and refresh tables
* ``orderlens.streaming``  -- Structured Streaming jobs over the live line feed
* ``orderlens.models``     -- Spark ML models over customer rollups
"""

__version__ = "0.1.0"
