"""faregrid: a Spark-native lakehouse for taxi trip records.

Landing Parquet files become a typed Bronze layer with lineage, Bronze is
validated and zone-enriched into a partitioned Silver layer, and Silver feeds
the Gold marts and reports, the data-quality audits, the layout jobs and the
trip analytics.  Every step is an ordinary DataFrame transformation, so
Catalyst prunes, pushes down and plans the work; I/O stays at the edges.

Subpackages:

* ``sources``    - landing directories, zone lookup, stored tables
* ``functions``  - column expressions: exact measures, calendar parts, rules
* ``operators``  - DataFrame -> DataFrame building blocks of each layer
* ``plans``      - layer builds and refresh jobs that write and publish
* ``streaming``  - Structured Streaming ingestion and incremental marts
* ``jobs``       - one ready-to-run job per report, given a folder of tables
"""

__version__ = "0.1.0"
