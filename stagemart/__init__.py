"""stagemart: Spark jobs that stage CRM and product-event data and publish a sales forecast mart.

Subpackages:

* ``sources``   -- reading input tables and the versioned table store that publishes results atomically.
* ``functions`` -- column expressions (text normalisation, payload extraction, forecast measures).
* ``operators`` -- DataFrame-to-DataFrame building blocks (watermarks, upserts, change detection,
  deduplication, data checks, tags and masks, sampling).
* ``plans``     -- the staging models, the forecast mart, reports and the build runs composed from them.
* ``streaming`` -- Structured Streaming versions of the staging and alerting jobs.
"""

__version__ = "0.1.0"
