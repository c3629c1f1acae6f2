"""Test the command-line interface. All input lines, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest

from tests.helpers import crime
from tillbeat.catalog import QUERIES
from tillbeat.cli import COMMANDS, main

CRIME_LINE = "1,K,01/01/2021,BLOCK,01,THEFT,DETAILS,STREET"


@pytest.mark.parametrize("command", [*COMMANDS, "query recommend_products"])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), "--help"])
    assert exc_info.value.code == 0 and "-dir" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(QUERIES)


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_job_publishes_output_and_describe_reports_it(
    spark, capsys, text_folder, output_dir
):
    crimes_dir = text_folder([CRIME_LINE, "broken"])
    args = [
        "top-crime-types",
        "--crimes-dir",
        crimes_dir,
        "--output-dir",
        output_dir,
        "--location",
        "STREET",
        "--n",
        "1",
    ]
    assert main([*args, "--strict"]) == 1
    assert "missing_field: 'broken'" in capsys.readouterr().err
    assert main(args) == 0
    assert "THEFT" in capsys.readouterr().out
    assert main(["describe", "--output-dir", output_dir]) == 0
    metadata = json.loads(capsys.readouterr().out)
    assert (
        spark.read.parquet(*metadata["tables"]["quarantine"]).count()
        == metadata["commit"]
        == 1
    )
    assert metadata["quarantined"] == {"missing_field": 1}


def test_missing_input_dir_prints_single_line_error(
    spark, capsys, tmp_path, output_dir
):
    assert (
        main(
            [
                "monthly-crimes",
                "--crimes-dir",
                str(tmp_path / "nowhere"),
                "--output-dir",
                output_dir,
            ]
        )
        == 1
    )
    (message,) = capsys.readouterr().err.splitlines()
    assert "nowhere" in message


def test_sql_runs_on_text_files(spark, capsys, text_folder):
    statement = """SELECT upper(c.customer_fname) FROM customers c
                   LEFT OUTER JOIN orders o ON c.customer_id = o.order_customer_id WHERE o.order_id IS NULL"""
    customers_dir = text_folder([f"{n},name{n},b,c,d,e,f,g,h" for n in (1, 2)])
    orders_dir = text_folder(["1,2021-01-01,1,OPEN", "2,2021-01-01,2"])
    assert (
        main(
            [
                "sql-on-text",
                "--statement",
                statement,
                "--customers-dir",
                customers_dir,
                "--orders-dir",
                orders_dir,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "NAME2" in stdout and "NAME1" not in stdout


def test_sql_ignores_extra_trailing_fields_in_crime_lines(spark, capsys, text_folder):
    statement = "SELECT concat(primary_type, '=', count(*)) FROM crime_fields GROUP BY primary_type"
    crimes_dir = text_folder([CRIME_LINE, CRIME_LINE + ",more" * 20])
    assert (
        main(["sql-on-text", "--statement", statement, "--crimes-dir", crimes_dir]) == 0
    )
    assert "THEFT=2" in capsys.readouterr().out


def test_stream_processes_available_files_and_stops(
    spark, capsys, text_folder, output_dir
):
    inbox = text_folder([CRIME_LINE], [CRIME_LINE])
    assert (
        main(
            [
                "follow-monthly-crimes",
                "--crimes-inbox",
                inbox,
                "--output-dir",
                output_dir,
                "--max-files",
                "1",
            ]
        )
        == 0
    )
    main(["describe", "--output-dir", output_dir])
    assert json.loads(capsys.readouterr().out)["batch_id"] == 1


def test_query_and_sql_commands_read_tables_from_data_dir(
    spark, capsys, tables, output_dir
):
    data_dir = tables(crimes=[crime(1, kind="ARSON")])
    assert (
        main(
            [
                "query",
                "arrest_rate_totals",
                "--data-dir",
                data_dir,
                "--output-dir",
                output_dir,
            ]
        )
        == 0
    )
    assert "ARSON" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                "--statement",
                "SELECT lower(primary_type) FROM crimes",
                "--data-dir",
                data_dir,
            ]
        )
        == 0
    )
    assert "arson" in capsys.readouterr().out
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "weather", "--data-dir", data_dir])
    assert (
        exc_info.value.code != 0
        and "invalid choice: 'weather'" in capsys.readouterr().err
    )


def test_query_accepts_parameters_as_options(spark, capsys, tables):
    data_dir = tables(
        retail_customers=[(1, "Pat")], retail_orders=[(1, "2021-01-15", 1)]
    )
    args = [
        "query",
        "customers_inactive_in_period",
        "--data-dir",
        data_dir,
        "--last",
        "2021-01-31",
    ]
    for start_date, is_inactive in [("2021-01-15", False), ("2021-01-16", True)]:
        assert main([*args, "--first", start_date]) == 0
        assert ("Pat" in capsys.readouterr().out) == is_inactive
    assert main(["query", "top_customers_sql", "--data-dir", data_dir, "--n", "0"]) == 1
