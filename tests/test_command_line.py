"""End-to-end CLI tests. These check that arguments reach each job; job logic is tested in depth elsewhere."""

import shutil
from pathlib import Path

import pytest

from understudy.cli import main
from understudy.sources.tables import get_table_path


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr("understudy.cli.build_session", lambda: spark)

    def run_command(command):
        main(["--warehouse", warehouse.root, *command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def arrived(tables, tmp_path):
    def create_landing_dir(table_name):
        (tmp_path / table_name).mkdir()
        return Path(
            shutil.copy(get_table_path(tables, table_name), tmp_path / table_name)
        ).parent

    return create_landing_dir


def test_ingests_csv_and_generates_rows_from_saved_description(
    run, warehouse, tmp_path
):
    csv_path = tmp_path / "delivery.csv"
    domains_path = tmp_path / "domains.json"
    csv_path.write_text("event_year;gender;event_date\n2019;F;04.03.2019\n2020;M;\n")
    domains_path.write_text('{"gender": ["X"]}')
    assert "|event_date    |false   |1      |1 " in run(
        f"validate incidents {csv_path} --separator ;"
    )
    run(
        f"load incidents {csv_path} --separator ; --date-formats dd.MM.yyyy --notes first"
    )
    assert "synth/incidents_correlated_v1" in run(
        f"synthesise raw incidents correlated v1 --domains {domains_path}"
    )

    description_path = f"{warehouse.description('incidents_correlated_v1').current().folder}/description.json"
    output = run(f"show-description {description_path}")
    assert "[F, M, X]" in output and "data_id <- (root)" in output
    run(f"generate elsewhere {description_path} --rows 25")
    assert warehouse.export("csv/generated/elsewhere").read().count() == 25
    assert "first" in run("log") and "incidents_correlated_v1" in run("tables")


def test_text_commands_process_case_records(run, warehouse, tables, arrived):
    run(f"attach raw case_records {get_table_path(tables, 'case_records')}")
    run(
        f"anonymise raw case_records v1 --anonymisers name --name-pool {get_table_path(tables, 'name_pool')}"
    )
    run(
        "build-corpus input case_records_v1 tuned --fields firstname lastname description"
    )
    run(f"load-samples {get_table_path(tables, 'text_samples')} tuned written")
    n_records = warehouse.table("pregen", "written").read().count()
    run(f"watch-samples {arrived('text_samples')} tuned written")
    assert warehouse.table("pregen", "written").read().count() == n_records

    assert "aug_synth/case_records_v2" in run(
        "augment input case_records_v1 v2 --donors written --fields description"
    )
    assert "exports/" in run("export aug_synth case_records_v2 --leave-out donor_id")
    assert "records/case_records_description" in run(
        "export-records raw case_records description"
    )
    assert "INCIDENTS_NOTES" in run(
        f"report-entities {arrived('entity_documents')} --table incidents --field notes"
    )


def test_describes_and_compares_csv_files_without_a_model(run, warehouse, tmp_path):
    path = tmp_path / "visits.csv"
    path.write_text("ward,shift,day\n" + "a,x,04.03.2019\nb,y,NA\n" * 20)
    assert "2019-03-04 00:00:00" in run(
        f"describe-csv visits {path} --date-formats dd.MM.yyyy --layout tables"
    )
    run(
        f"generate more {warehouse.description('visits').current().folder}/description.json --rows 5"
    )
    assert "cramers_v" in run(
        f"compare visits {path} {path} --categories cramers_v --single-line"
    )
    assert run("stale") == ""


def test_error_prints_one_line_and_exits_nonzero(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("export raw absent")
    assert capsys.readouterr().err == "understudy: there is no 'absent' in 'raw'\n"
