"""End-to-end jobs over the raw tables.

Each job module has pure transforms (``DataFrame -> DataFrame``) and job functions
``job(spark, tables_dir, ...)`` that read the tables in ``tables_dir``, run the
transform, write the job's output where it has one, and return the result as
read back from what was written. Output goes to ``output`` when given, else to a
fresh folder under the session's ``spark.checkpoint.dir``.

Beside each module, ``<job>.sql`` files state the same results as plain SQL over
the raw tables (one view per table); the test suite runs them with DuckDB.
"""

from __future__ import annotations

from importlib import resources


def job_sql(area: str, job: str) -> str:
    """The SQL text that states what ``job`` of ``area`` returns.

    ``area`` is text, weather or visits (batch jobs) or streaming.
    """
    package = "tallyspark.streaming" if area == "streaming" else f"tallyspark.plans.{area}"
    return resources.files(package).joinpath(f"{job}.sql").read_text()
