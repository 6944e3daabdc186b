"""tallyspark: batch and streaming analytics on Spark for prose, weather records and page visits.

The library is a set of ``DataFrame -> DataFrame`` transforms (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs
(``plans``) and incremental versions of some jobs (``streaming``). Everything runs as
Spark SQL plans: no row is brought to the driver and no Python runs per row.
"""

__version__ = "0.1.0"
