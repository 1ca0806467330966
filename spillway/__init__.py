"""spillway: sewer-overflow impact analytics on Apache Spark.

From overflow-monitor status feeds, start/stop alert logs and drainage
rasters, spillway works out which river cells lie downstream of current or
recent spills, how many spills lie upstream of each cell, when each monitor
was discharging or offline, and publishes the results as tables and GeoJSON
documents in batch or with Structured Streaming.

Layout:

* ``sources``   - readers with declared schemas and cleaning rules.
* ``functions`` - column expressions (state normalisation, reprojection).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - jobs that read tables from a folder and publish results.
* ``streaming`` - Structured Streaming forms of the refresh jobs.
"""

from spillway.session import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
