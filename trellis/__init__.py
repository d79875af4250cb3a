"""trellis: Spark-native data jobs for ICU cohort studies, item-based movie
recommendation, link analysis and text features.

Every operator is a plain function over DataFrames or Columns. Jobs that read
a folder of tables and write their outputs live in ``trellis.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
