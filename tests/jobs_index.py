"""Find a job function of ``(spark, root)`` by query name across the job modules."""

import importlib

MODULES = ("library", "feeds", "detections", "health", "messages", "telemetry", "delivery", "correlation",
           "sinks", "ingest", "investigation")


def job(name):
    for module in MODULES:
        mod = importlib.import_module(f"auditspark.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
