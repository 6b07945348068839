"""CLI for the corpus operators: ``python -m tapeline.llm REPORT --data FOLDER``."""

import argparse
from collections.abc import Sequence

from tapeline.llm import reports
from tapeline.session import build_session

_REPORTS = {
    "languages": reports.language_predictions,
    "licenses": reports.license_notices,
    "secrets": reports.secret_spans,
    "quality": reports.quality_verdicts,
    "boilerplate": reports.texts_without_boilerplate,
    "duplicates": reports.near_duplicate_groups,
    "contamination": reports.benchmark_contamination,
    "pieces": reports.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one operator to a whole corpus, and save or print its result."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    common.add_argument(
        "--output", help="a new folder for the result, instead of printing it"
    )
    parser = argparse.ArgumentParser(
        prog="tapeline.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", required=True)
    for name, report in _REPORTS.items():
        summary = report.__doc__.splitlines()[0]
        subparsers.add_parser(name, help=summary, description=summary, parents=[common])
    args = parser.parse_args(argv)

    result = _REPORTS[args.report](build_session(f"tapeline-{args.report}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
