"""Command line: ``python -m grantline <command> ...``.

Commands:

* ``convert TSV FEEDS``             - convert headed TSV feeds into the Parquet feed folder.
* ``clean-downloads TSV OUT``       - convert headed TSV feeds and write the cleaned tables below OUT.
* ``clean FEEDS OUT [--abstracts]`` - write the cleaned tables below OUT.
* ``load CLEAN TABLES``            - publish cleaned tables stored as Parquet below TABLES.
* ``report TABLES OUT``            - write every report from tables that ``load`` stored.
* ``refresh FEEDS OUT``            - clean, load and write every report below OUT.
* ``deliver FEEDS STORE NAME``     - merge the feeds of one delivery into the tables kept in STORE.
* ``answer TABLES OUT``            - answer the seven questions from tables that ``load`` stored.
* ``query NAME FEEDS [--show N]``  - run one named query over a feed folder and print rows.
"""

from __future__ import annotations

import argparse
import sys

from grantline.plans import jobs
from grantline.plans import queries as named
from grantline.plans.deliveries import apply_delivery, read_delivery
from grantline.plans.questions import answer_questions
from grantline.session import job_session
from grantline.sources.feeds import convert_tsv_feeds
from grantline.streaming import jobs as streaming


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grantline", description=__doc__.splitlines()[0])
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    sub = parser.add_subparsers(dest="command", required=True)
    cv = sub.add_parser("convert")
    cv.add_argument("tsv")
    cv.add_argument("feeds")
    c = sub.add_parser("clean")
    c.add_argument("feeds")
    c.add_argument("out")
    c.add_argument("--abstracts", action="store_true")
    ld = sub.add_parser("load")
    ld.add_argument("clean")
    ld.add_argument("tables")
    rp = sub.add_parser("report")
    rp.add_argument("tables")
    rp.add_argument("out")
    r = sub.add_parser("refresh")
    r.add_argument("feeds")
    r.add_argument("out")
    cd = sub.add_parser("clean-downloads")
    cd.add_argument("tsv")
    cd.add_argument("out")
    an = sub.add_parser("answer")
    an.add_argument("tables")
    an.add_argument("out")
    dl = sub.add_parser("deliver")
    dl.add_argument("feeds")
    dl.add_argument("store")
    dl.add_argument("name")
    qu = sub.add_parser("query")
    qu.add_argument("name")
    qu.add_argument("feeds")
    qu.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = job_session(args.cores)
    if args.command == "convert":
        for name, path in convert_tsv_feeds(spark, args.tsv, args.feeds).items():
            print(name, path)
    elif args.command == "clean":
        jobs.clean_raw_feeds(spark, args.feeds, args.out, include_abstracts=args.abstracts).show()
    elif args.command == "load":
        jobs.load_clean_tables(spark, args.clean, args.tables).show()
    elif args.command == "report":
        jobs.open_loaded_tables(spark, args.tables)
        jobs.build_reports(spark, args.out).show(100, truncate=False)
    elif args.command == "refresh":
        jobs.full_refresh(spark, args.feeds, args.out).show()
    elif args.command == "clean-downloads":
        jobs.clean_downloads(spark, args.tsv, args.out).show()
    elif args.command == "answer":
        answer_questions(spark, args.tables, args.out).orderBy("question", "position").show(200, truncate=False)
    elif args.command == "deliver":
        new = apply_delivery(spark, args.store, args.name, read_delivery(spark, args.feeds))
        print("applied" if new else "was applied before")
    else:
        run = getattr(named, args.name, None) or getattr(streaming, args.name, None)
        if run is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        run(spark, args.feeds).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
