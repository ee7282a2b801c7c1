"""pulseboard: product analytics for feed and messenger event logs on Spark.

The package is organised by role:

* ``sources``   - reading the event logs, the experiment table and export batches,
                  and the tables jobs write (slice store, outbox, progress markers).
* ``functions`` - column expressions shared by every operator (action cleaning,
                  safe ratios, hash buckets, seeded randomness, p-values).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: audience metrics,
                  daily activity slices, experiment statistics, metric series and
                  anomaly detectors, report tables.
* ``plans``     - runnable jobs: each reads the tables under a folder, applies the
                  operators with their default parameters, and writes what the job
                  must store.
* ``streaming`` - Structured Streaming versions of the series, KPI, slice, alert
                  and export-ingest jobs.

Operators never collect event rows to the driver and never read the wall clock:
times such as ``as_of`` or ``now`` are always parameters, and all randomness is
derived from a seed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
