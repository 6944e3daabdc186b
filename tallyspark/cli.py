"""Run one job from the command line.

    python -m tallyspark.cli yearly_mean /data/tables --output /data/out/yearly_mean
    PYTHONPATH=. spark-submit --master yarn tallyspark/cli.py word_count /data/tables --output /data/out/wc

The job's result is written where the job writes it (``--output``) and, with
``--show N``, its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.text import phrases
from tallyspark.plans.visits import jobs as visit_jobs
from tallyspark.plans.visits import journeys
from tallyspark.plans.weather import climate, reports
from tallyspark.plans.weather import jobs as weather_jobs
from tallyspark.session import build_session
from tallyspark.streaming import text as text_stream
from tallyspark.streaming import visits as visit_stream
from tallyspark.streaming import weather as weather_stream

MODULES = (text_jobs, phrases, visit_jobs, journeys, weather_jobs, climate, reports,
           text_stream, visit_stream, weather_stream)


def find_job(name: str):
    """The public job function ``name``: first parameters ``spark`` and its input folder."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "folder"]):
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tallyspark job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs, or text files for jobs over files")
    parser.add_argument("--output", help="where the job writes its output; a job without files of its own "
                                         "writes its result as Parquet")
    parser.add_argument("--mode", choices=("overwrite", "errorifexists"), help="write mode of text and Avro sinks")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(master=args.master, app_name=f"tallyspark-{args.job}")
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.output and "output" in params:
        kwargs["output"] = args.output
    if args.mode and "mode" in params:
        kwargs["mode"] = args.mode
    result = job(spark, args.tables_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    if "output" not in params:
        if args.output:
            result.write.mode(args.mode or "errorifexists").parquet(args.output)
        elif not args.show:
            result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
