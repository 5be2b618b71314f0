"""tessera: catalog analytics and span-extraction jobs as Spark DataFrame operators.

Subpackages:

* ``functions`` -- column expressions (URL ids, Unicode stripping, labels, span JSON, ISO times).
* ``sources``   -- table readers, the paginated HTTP fetcher and table sinks.
* ``operators`` -- DataFrame-to-DataFrame operators (normalisation, checks, analytics,
  model lifecycle, span extraction, prediction history).
* ``plans``     -- whole jobs and named queries over a folder of Parquet tables.
* ``streaming`` -- Structured Streaming versions of the prediction loop and request rates.
"""

__version__ = "0.1.0"
