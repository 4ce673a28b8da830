"""Bike-station availability and page-view analytics on Spark.

The library turns two operational feeds into answers:

* station readings, polled every five minutes and landed as one file per day:
  how often and when stations run out of bikes, run-out episodes, polling
  gaps, rankings, streaming rankings over arriving files;
* hourly page-view counts: most-viewed pages per project and language,
  peaks, totals, keyed text export and read-back, streaming top pages.

Every job is a DataFrame or Structured Streaming plan; nothing is collected
to the driver.  Modules:

``sources``    table readers, raw-line parsers, quarantine, text sinks
``functions``  zone-free column expressions (run-out test, slots, labels)
``operators``  reusable plans: run-out episodes, top-k, as-of lookups, sketches
``plans``      the batch jobs, one module per subject
``streaming``  micro-batch jobs over a landing folder
"""

__all__ = ["session"]
