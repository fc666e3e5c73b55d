"""tarmac: airline operations reporting on Spark.

Reports over a flight fact table and two dimension tables (carriers and
airports), built only from DataFrame expressions so that Catalyst can push
filters to the scan, prune columns and aggregate before it joins.

Subpackages:

* ``sources``   - reading tables by column name, CSV scans, the raw CSV
  landing of delivered flight files, catalog tables and stored outputs.
* ``functions`` - column builders: lateness rules, reason decoding, ratios,
  optional parameter filters.
* ``operators`` - reusable DataFrame operators: dimension lookups,
  conditional counts, category pivots, exact distinct counts, choice lists,
  newest-version merges and incremental count tables.
* ``plans``     - the reports, their filtered views, data audits and the two
  whole jobs (dashboard and warehouse).
* ``streaming`` - Structured Streaming versions of the landing and of the
  running report tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
