"""Command line: run a query, the report chain or the shop join.

Examples::

    python -m pricepulse query price_stats /data/tables --out /data/out/price_stats
    python -m pricepulse reports /data/tables /data/reports --reuse
    python -m pricepulse text-reports /data/reports --prices /data/price --watchlist /data/watch.csv \\
        --cities /data/city.csv --city-bridge /data/bridge.tsv --users /data/users --products /data/product.csv
    python -m pricepulse shop-join /data/shop_price.csv /data/shop_product.csv /data/join --lenient

The master and resources come from the usual Spark settings (``spark-submit``
options, ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pricepulse import AS_OF_DAY, jobs
from pricepulse.plans import report_chain, shop
from pricepulse.session import build_session
from pricepulse.sources import Tables, read_lines


EPOCH = dt.date(1970, 1, 1).toordinal()


def query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricepulse", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    query = commands.add_parser("query", help="run one query over a table folder")
    query.add_argument("name", choices=query_names())
    query.add_argument("tables_dir")
    query.add_argument("--out", help="write the result as Parquet to this new folder (default: show it)")
    reports = commands.add_parser("reports", help="write the three chained reports")
    reports.add_argument("tables_dir")
    text_reports = commands.add_parser("text-reports", help="write the three chained reports from headerless text files")
    for name in report_chain.TEXT_SEPARATORS:
        text_reports.add_argument(f"--{name.replace('_', '-')}", required=True, help="a file, folder or glob")
    for chain in (reports, text_reports):
        chain.add_argument("out_dir")
        chain.add_argument("--reuse", action="store_true", help="keep finished reports of an earlier run")
        chain.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.fromordinal(EPOCH + AS_OF_DAY),
                           help="report date as YYYY-MM-DD, for ages (default: %(default)s)")
    join = commands.add_parser("shop-join", help="join a shop's price and product line files")
    join.add_argument("price_lines")
    join.add_argument("product_lines")
    join.add_argument("out_dir")
    join.add_argument("--lenient", action="store_true", help="set malformed lines aside instead of failing")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "query":
        result = getattr(jobs, args.name)(spark, args.tables_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
    elif args.command in ("reports", "text-reports"):
        if args.command == "reports":
            inputs = jobs.report_inputs(Tables(spark, args.tables_dir))
        else:
            inputs = report_chain.text_inputs(spark, vars(args))
        report_chain.run_reports(spark, inputs, args.out_dir, reuse=args.reuse,
                                 as_of_day=args.as_of.toordinal() - EPOCH).show(truncate=False)
    else:
        joined = shop.run_shop_join(spark, read_lines(spark, args.price_lines), read_lines(spark, args.product_lines),
                                    args.out_dir, strict=not args.lenient)
        print(f"joined rows: {joined.count()}")


if __name__ == "__main__":
    main()
