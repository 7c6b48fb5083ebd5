"""Command line: ``python -m starlit TABLES OUT [--format parquet|json]``.

Runs the whole rating job (``starlit.plans.hybrid``) over the tables in
TABLES and writes the predictions CSV and the metrics under OUT.
"""

from __future__ import annotations

import argparse

from starlit.operators.boosting import BoostParams
from starlit.plans.hybrid import HybridConfig, hybrid_predict
from starlit.session import build_session
from starlit.sources.readers import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starlit", description=__doc__)
    parser.add_argument("tables", help="folder holding one <name>.<format> entry per input table")
    parser.add_argument("out", help="output folder (predictions/, metrics/, _work/)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "text"])
    parser.add_argument("--master", default=None, help="Spark master; default: the cluster's")
    parser.add_argument("--alpha", type=float, default=HybridConfig().alpha)
    parser.add_argument("--trees", type=int, default=BoostParams().trees)
    parser.add_argument("--depth", type=int, default=BoostParams().depth)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    config = HybridConfig(alpha=args.alpha, model=BoostParams(trees=args.trees, depth=args.depth))
    result = hybrid_predict(Tables(spark, args.tables, args.format), args.out, config)
    print(f"predictions: {result.predictions_path}")
    if result.metrics is not None:
        for row in result.metrics.collect():
            print(row.asDict())
    else:
        print("no labelled rows: evaluation skipped")


if __name__ == "__main__":
    main()
