"""Run one named query over a folder of tables.

    python -m tessera plans.catalog.weighted_top_k /data/tables            # print the rows
    python -m tessera plans.service.history_list /data/tables --out /data/history_list

The query is given as ``<module>.<function>`` under the ``tessera`` package; every query function
takes ``(spark, tables_dir)``.  With ``--out`` the result is written as Parquet instead.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module and function under tessera, e.g. plans.catalog.weighted_top_k")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"tessera.{module_name}"), function_name)
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = query(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
