"""Test the command-line interface using synthetic rider and rental files."""

import pytest

from spokehouse.cli import main
from tests.support import assert_same_rows, land


def test_load_stream_and_query_as_login(spark, data, tmp_path, capsys):
    files = {
        "users/master/users.csv": "header\nU1,ana example,,,ana@example.org",
        "rentals/master/rentals.json": '{"rental_id": "R1", "user_id": "U1"}',
    }
    landing_dir = land(tmp_path / "landing", files)
    warehouse_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "answer")
    main(["files", landing_dir])
    assert "rentals/master/rentals.json" in capsys.readouterr().out

    main(["load", landing_dir, warehouse_dir, "--at", "2025-03-01"])
    main(["stream", warehouse_dir, "--drain"])
    statement = "SELECT rental_id, customer_name, email FROM rentals_full"
    main(
        [
            "sql",
            warehouse_dir,
            statement,
            "--view-as",
            "insight_korvo",
            str(data / "sf0.001"),
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir), [("R1", "Ana Example", "a****@example.org")]
    )


def test_named_queries(spark, data, capsys):
    main(["query", "raw_row_counts", str(data / "sf0.001")])
    assert "raw_stations" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", str(data / "sf0.001")])
