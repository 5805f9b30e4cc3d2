"""Run one job from the command line, as a scheduler would each day.

    python -m casewatch case_app_bayes_model --source s3://bucket/monitoring \\
        --bizdate 20261010 --base-date 20261007 --case-date 20261008 --out-root s3://bucket/casewatch

Every job keyword is an option (``--base-date`` for ``base_date``); list
parameters take comma-separated values (``--excluded 21000000``). Daily jobs
store their partitions themselves; ``--output`` additionally writes the
returned rows as Parquet to a folder that must not exist yet, and ``--show``
prints the first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

MODULES = ["casewatch.plans.attribution", "casewatch.plans.alerts", "casewatch.plans.traffic",
           "casewatch.plans.devices", "casewatch.plans.quality", "casewatch.plans.incremental",
           "casewatch.plans.cases", "casewatch.plans.case_report", "casewatch.plans.crawlers", "casewatch.plans.names", "casewatch.plans.overview",
           "casewatch.streaming.upkeep", "casewatch.streaming.early_alerts", "casewatch.streaming.open_cases"]


def jobs() -> dict[str, Callable]:
    """Every public job: a function of (spark, source_dir, ...) defined in the plan modules."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not fname.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    found[fname] = fn
    return found


def _convert(value: str, annotation: str):
    """An option's text as the type its parameter declares, such as ``list[str] | None``."""
    kind = annotation.split("[")[0].split("|")[0].strip()
    if kind in ("list", "tuple", "Sequence"):
        return [v for v in value.split(",") if v]
    if kind in ("dict", "Mapping"):
        pairs = [kv.split("=", 1) for kv in value.split(",") if kv]
        return {k: (int(v) if v.isdigit() else v) for k, v in pairs}
    if kind == "bool":
        return value.lower() in ("1", "true", "yes")
    return {"int": int, "float": float}.get(kind, str)(value)


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="casewatch", description="Run one casewatch job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--source", required=True, help="folder holding the source tables")
    parser.add_argument("--output", help="also write the returned rows as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many returned rows")
    known, rest = parser.parse_known_args(argv)
    fn = registry[known.job]
    sig = inspect.signature(fn)
    kwargs = {}
    it = iter(rest)
    for flag in it:
        if not flag.startswith("--"):
            parser.error(f"unexpected argument {flag!r}")
        key = flag[2:].replace("-", "_")
        if key not in sig.parameters or key in ("spark", "source_dir"):
            parser.error(f"{known.job} takes no option {flag}")
        kwargs[key] = _convert(next(it), sig.parameters[key].annotation)
    spark = SparkSession.builder.appName(f"casewatch-{known.job}").getOrCreate()
    df = fn(spark, known.source, **kwargs)
    if known.output:
        df.write.mode("errorifexists").parquet(known.output)
    if known.show:
        df.show(known.show, truncate=False)
    if not known.output and not known.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
