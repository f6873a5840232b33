"""Write the result of a ready-made corpus job to a new Parquet folder."""

import argparse

from pathcredit.llm import queries
from pathcredit.session import get_session

JOBS = (
    queries.benchmark_decontamination,
    queries.sequence_packing,
    queries.exact_duplicates,
    queries.jaccard_components,
    queries.page_main_text,
    queries.secret_spans,
    queries.license_labels,
    queries.repeated_passages,
    queries.warc_captures,
    queries.language_id,
)


def main() -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="pathcredit.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--inputs", required=True, metavar="FOLDER")
    parser.add_argument("--output", required=True, metavar="FOLDER")
    args = parser.parse_args()
    jobs[args.job](get_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
