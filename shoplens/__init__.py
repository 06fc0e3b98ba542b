"""shoplens: retail sales and phone-listing analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions``  - column expressions (text cleanup, rounding, dates, number extraction, seeded draws)
* ``sources``    - fixed-schema readers for the raw tables, CSV scan/sink, the SQL warehouse
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, sales, RFM, cohorts, listings, generators)
* ``plans``      - whole jobs: cleaning pipeline, report tables, dashboard, analyst SQL, per-query jobs
* ``streaming``  - incremental order cleaning and running totals (Structured Streaming, daily merges)
"""

__version__ = "0.1.0"
