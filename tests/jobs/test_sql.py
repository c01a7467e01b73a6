"""Compare job results with equivalent SQL queries run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from scoreflow.plans import audits, read_sql, scoring
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "job, statement",
    [
        (audits.lost_offset_ranges, "offset_gaps"),
        (scoring.score_comment_table, "comment_moods"),
        (scoring.score_event_thresholds, "event_classes"),
    ],
)
def test_job_matches_reference_sql(spark, data, job, statement):
    connection = duckdb.connect()
    for table_path in Path(data.folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    result_df = job(spark, data.folder)
    expected = connection.sql(read_sql(statement))
    assert result_df.columns == list(expected.columns)
    assert_rows(result_df, None, expected.fetchall())
