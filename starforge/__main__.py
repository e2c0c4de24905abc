"""Command line: ``python -m starforge <command> ...``.

Commands:
  refresh   build, validate and load the sales star into a JDBC or Parquet warehouse
  explore   write the exploration report of the raw tables
  check     write orphan keys, lookup-key repeats and star key/type violations
  audit     count rows and broken keys of a warehouse as it is stored; writes nothing
  restore   switch a Parquet warehouse back to an earlier version

Reports are written whole, one Parquet folder each; their row counts are printed.
"""

from __future__ import annotations

import argparse
import sys

from starforge.functions.timestamps import EXPORT_FORMAT
from starforge.session import build_session, fresh_subfolder
from starforge.sources.jdbc import JdbcWarehouse
from starforge.sources.versions import VersionedTables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starforge", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "explore", "check"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--raw", required=True, help="folder holding the raw tables")
        cmd.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        cmd.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
        cmd.add_argument("--table-file", action="append", default=[], metavar="TABLE=FILE",
                         help="file name of a raw table, repeatable")
        if name != "refresh":
            cmd.add_argument("--output", required=True, help="new folder for the reports")
        else:
            cmd.add_argument("--time-format", default=EXPORT_FORMAT, help="how the raw order times are written")
    sub.add_parser("audit").add_argument("--master", default=None)
    for name in ("refresh", "audit"):
        target = sub.choices[name].add_mutually_exclusive_group(required=True)
        target.add_argument("--jdbc-url", help="JDBC URL of the warehouse database")
        target.add_argument("--warehouse-folder", help="folder of a Parquet warehouse")
        sub.choices[name].add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                                       help="JDBC connection property, repeatable (user, password, driver, ...)")
    restore = sub.add_parser("restore")
    restore.add_argument("--master", default=None)
    restore.add_argument("--warehouse-folder", required=True)
    restore.add_argument("--version", type=int, required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"starforge-{args.command}", master=args.master)
    files = dict(kv.split("=", 1) for kv in getattr(args, "table_file", []))

    def report(name, rows):
        rows.write.parquet(f"{args.output}/{name}")
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")

    def database():
        return JdbcWarehouse(spark, args.jdbc_url, dict(kv.split("=", 1) for kv in args.jdbc_property))

    if args.command == "refresh":
        from starforge.plans import warehouse

        how = {"fmt": args.format, "files": files, "time_format": args.time_format}
        if args.jdbc_url:
            counts = warehouse.refresh_star(spark, args.raw, database(), **how)
        else:
            counts = warehouse.refresh_star_files(spark, args.raw, args.warehouse_folder, **how)
        counts.show(truncate=False)
    elif args.command == "audit":
        from starforge.plans import audit
        from starforge.plans.star import STAR_TABLES

        stored = audit.database_tables(database()) if args.jdbc_url else VersionedTables(spark, args.warehouse_folder).open(STAR_TABLES)
        found = audit.warehouse_audit(spark, stored)
        found.show(truncate=False)
        return int(not found.where("violations > 0").isEmpty())
    elif args.command == "restore":
        VersionedTables(spark, args.warehouse_folder).restore(args.version)
    elif args.command == "explore":
        from starforge.plans.profiling import raw_exploration

        report("exploration", raw_exploration(_raw_tables(spark, args, files)))
    elif args.command == "check":
        from starforge.plans import checks
        from starforge.plans.materialize import materialize_star
        from starforge.plans.star import read_star_inputs

        tables = _raw_tables(spark, args, files)
        report("orphans", checks.orphan_audit(tables))
        report("lookup_keys", checks.lookup_key_check(tables))
        star = materialize_star(spark, read_star_inputs(spark, args.raw, fmt=args.format, files=files), fresh_subfolder(spark, "checked-star"))
        report("primary_keys", checks.primary_key_check(star.tables))
        report("foreign_keys", checks.foreign_key_check(star.tables))
        report("domains", checks.domain_check(star))
    return 0


def _raw_tables(spark, args, files):
    from starforge.sources.csv import read_raw_csv_table
    from starforge.sources.raw import RAW_TABLES, read_table

    read = read_raw_csv_table if args.format == "csv" else read_table
    return {name: read(spark, args.raw, name, files=files) for name in RAW_TABLES}


if __name__ == "__main__":
    sys.exit(main())
