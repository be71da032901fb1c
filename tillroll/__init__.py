"""tillroll: multi-location restaurant P&L reporting on Spark.

The library conforms point-of-sale (POS) and general-ledger (GL) extracts that
share no location key into one location-keyed model, checks that no row or
dollar is lost on the way, and computes sliceable measures (net sales, cost of
goods, labor, current-week sales, rolling four-week average, prime cost %).

Layout:

- ``tillroll.sources``: typed readers and writers for the raw extracts.
- ``tillroll.functions``: column expressions shared by the operators.
- ``tillroll.operators``: DataFrame -> DataFrame building blocks.
- ``tillroll.plans``: named jobs over a folder of extracts, one per report.
- ``tillroll.streaming``: Structured Streaming versions of the loads.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
