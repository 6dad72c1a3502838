"""crease: T20 cricket analytics on Apache Spark.

The package turns raw cricket data (ball-by-ball dumps, batting scorecards,
match lists, a live ball-event feed and the ZIP archives the dumps arrive in)
into clean silver tables and per-bowler, per-batsman and per-team gold
reports. Everything is expressed as lazy DataFrame / Spark SQL plans so that
Catalyst prunes columns, pushes filters into the Parquet scan and picks join
strategies at run time.

Layout:

* ``sources``    - reading and writing tables, CSV folders and ZIP archives
* ``functions``  - column-level helpers (rounding, name normalisation, filters,
                   metric aggregates shared by batch and live data)
* ``operators``  - DataFrame -> DataFrame building blocks: data-quality rules,
                   cleaning, change-feed upserts, bowling, batting and match
                   analyses
* ``streaming``  - Structured Streaming ingest and keyed upsert jobs
* ``plans``      - ready-made reports and refresh jobs over a folder of tables
"""

__version__ = "0.1.0"
