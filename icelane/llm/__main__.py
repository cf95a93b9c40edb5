"""Command-line interface: `python -m icelane.llm <job> --input <folder> --output <folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from icelane.llm import queries
from icelane.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.formatted_chats,
        queries.token_file_digests,
        queries.packed_sequences,
        queries.language_model_scores,
        queries.embedding_neighbours,
        queries.deduplicated_lines,
        queries.source_mix,
        queries.quality_scores,
        queries.embedding_duplicates,
        queries.text_duplicates,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="icelane.llm",
        description="Apply one corpus operator to a folder of tables.",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("--input", required=True, help="a folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
