"""bucketscope: storage usage, access and cost analytics for object stores, on Spark.

The library reads object-store inventory listings (CSV lines), their delivery manifests and
server access logs (text lines), and turns them into reports: stored bytes per folder
prefix, reads in trailing windows, what that storage and those reads would cost in each
storage class, and a family of operational reports around them.

Layout:

* ``sources``    -- parsers for the raw inventory CSV lines and access-log lines, manifests.
* ``functions``  -- reusable column expressions (prefixes, times, numbers) and the price list.
* ``operators``  -- DataFrame -> DataFrame building blocks; they trigger no Spark actions.
* ``plans``      -- jobs of the form ``job(spark, data_dir, ...) -> DataFrame`` that read the
  tables under ``data_dir`` and compose operators into finished reports.
* ``streaming``  -- Structured Streaming versions of the log consumers.
"""

from bucketscope.session import configure_session, scratch_dir

__all__ = ["configure_session", "scratch_dir"]
