"""tillwright: retail sales cleaning and reporting on Spark.

Three raw feeds (a till CSV drop, a sales message topic and the store table of the
operational database) are landed, validated, repaired with declarative rules and
joined into one sales model, on which the sales, time and geography reports run.

Sub-packages:

* ``functions``  - column expressions (validation, parsing, calendar, geography)
* ``operators``  - DataFrame -> DataFrame building blocks (statistics, cleaning, joins)
* ``sources``    - file, database and message readers and writers
* ``streaming``  - the Structured Streaming ingestion of the sales topic
* ``plans``      - the cleaning pipelines, reports and jobs built from the above
"""

__version__ = "0.1.0"
