"""Run a built-in corpus job on a folder of tables and show or save its result."""

import argparse
from collections.abc import Sequence

from gaugehouse.llm import queries
from gaugehouse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.substring_dedup,
        queries.packing,
        queries.ngram_jaccard_join,
        queries.html_extraction,
        queries.secret_scan,
        queries.quality_rules,
        queries.url_filter,
        queries.decontamination,
        queries.personal_data,
        queries.license_scan,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gaugehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data", help="the folder that holds the <table>.parquet files"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write to this new Parquet folder"
        )
    args = parser.parse_args(argv)
    result = args.job(build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
