"""Human-readable report output: console tables and CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.sources.folders import Folder

SHOWN_ROWS = 100


def show(title: str, report: DataFrame, num_rows: int = SHOWN_ROWS) -> None:
    """Print the first `num_rows` rows of a report without truncating values."""
    print(title)
    report.show(num_rows, truncate=False)


def export_csv(
    report: DataFrame, sort_columns: Sequence[str], output_dir: str, file_name: str
) -> None:
    """Write an aggregated report as one sorted CSV file with a header.

    The file atomically replaces any previous export. Other files in `output_dir` are left unchanged.
    """
    destination = Folder(report.sparkSession, output_dir)
    staging = destination.new_subfolder("_draft")
    try:
        report.repartition(1).sortWithinPartitions(*sort_columns).write.csv(
            staging.path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        [part_file] = staging.names()
        staging.move_file(part_file, destination, file_name)
    finally:
        staging.remove()
