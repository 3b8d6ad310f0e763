"""Run any job from the command line (works under ``spark-submit`` as well).

    python -m ratewise recommend_named --tables /data/ratings --out /exports/named --preset default
    python -m ratewise publish_recommendations --tables /data/ratings --model /models/current \\
        --out /serving/recommendations
    python -m ratewise evaluate_at_size --tables /data/ratings --sizes 1000:small,1000000:large
    python -m ratewise user_activity --tables /data/ratings --out /reports/user_activity

Jobs that persist tables write them to --out; for the others --out receives the result as
Parquet. Without --out the job's rows are counted, which runs it end to end.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewise.plans import diagnostics, feed, modeling, preparation, recommendations

_MODULES = (preparation, recommendations, modeling, feed, diagnostics)

# Parameter names through which a job receives the output location.
_OUTPUT_PARAMS = ("out_dir", "table_dir")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: public functions of the plan modules whose first two parameters are the
    session and the input folder."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _sizes(text: str) -> list[tuple[int, str]]:
    out = []
    for part in text.split(","):
        n, preset = part.split(":")
        out.append((int(n), preset))
    return out


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="ratewise", description="Rating analytics and recommendation jobs")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder with one Parquet file or folder per table")
    parser.add_argument("--out", help="output folder or table")
    parser.add_argument("--model", help="folder that a training job wrote (publishing, retraining)")
    parser.add_argument("--preset", help="training preset: default, small or large")
    parser.add_argument("--sizes", type=_sizes, help="subset sizes with presets, e.g. 1000:small,1000000:large")
    args = parser.parse_args(argv)

    job = registry[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    writes_itself = False
    for name in _OUTPUT_PARAMS:
        if name in params and args.out:
            kwargs[name] = args.out
            writes_itself = True
    if "model_dir" in params:
        if args.model:
            kwargs["model_dir"] = args.model
        elif args.out and not writes_itself:  # a job that writes a model and no other table
            kwargs["model_dir"] = args.out
            writes_itself = True
    if args.preset and "preset" in params:
        kwargs["preset"] = args.preset
    if args.sizes and "configurations" in params:
        kwargs["configurations"] = args.sizes

    # Training jobs log their holdout error.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ratewise").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"ratewise-{args.job}").getOrCreate()
    result = job(spark, args.tables, **kwargs)
    if args.out and not writes_itself:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
