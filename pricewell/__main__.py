"""Run one of the main jobs from the command line.

    python -m pricewell reprice_recent_products /data/tables --show 20

On a cluster, submit a script that calls ``pricewell.__main__.main([...])`` with the
package shipped to the executors (for example ``spark-submit --py-files pricewell.zip``).

The job writes its outputs under ``--out-root`` (or the cluster's shared folder named
by ``spark.checkpoint.dir``) and prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import inspect

from pricewell.plans import audit, generate, history, outlook, reprice, train, tune
from pricewell.session import build_session

JOBS = {
    "reprice_recent_products": reprice.reprice_recent_products,
    "reprice_all_products": reprice.reprice_all_products,
    "reprice_vendor_products": reprice.reprice_vendor_products,
    "reprice_keyed_models": reprice.reprice_keyed_models,
    "reprice_with_cost_floor": reprice.reprice_with_cost_floor,
    "reprice_within_markdown_budget": reprice.reprice_within_markdown_budget,
    "reprice_incomplete_products": outlook.reprice_incomplete_products,
    "price_schedule": outlook.price_schedule,
    "explain_prices": outlook.explain_prices,
    "reprice_price_history": history.reprice_price_history,
    "reprice_legacy_averaged": reprice.reprice_legacy_averaged,
    "write_price_updates": reprice.write_price_updates,
    "export_price_json": reprice.export_price_json,
    "validate_order_snapshots": audit.validate_order_snapshots,
    "ingest_training_files": train.ingest_training_files,
    "train_price_model": train.train_price_model,
    "train_keyed_price_models": train.train_keyed_price_models,
    "tune_price_model": tune.tune_price_model,
    "retrain_and_reprice": train.retrain_and_reprice,
    "generate_transactions": generate.generate_transactions,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricewell", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out-root", help="folder for the job's written tables")
    parser.add_argument("--model-key", help="model to train or price with, for jobs that use one")
    parser.add_argument("--registry-root", help="shared model registry: training adds to it, repricing reads it")
    parser.add_argument("--products-root", help="start from the product snapshot that a repricing run wrote last here")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)
    options = {k: getattr(args, k) for k in ("out_root", "model_key", "registry_root", "products_root")}
    kwargs = {k: v for k, v in options.items() if v is not None}
    unknown = kwargs.keys() - inspect.signature(JOBS[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(f"pricewell-{args.job}")
    JOBS[args.job](spark, args.tables_dir, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
