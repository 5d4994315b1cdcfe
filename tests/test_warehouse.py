import json

import pytest

from tests.support import collect_sorted
from understudy import session
from understudy.plans.catalog import build_inventory
from understudy.sources.data_model import Config
from understudy.sources.files import HadoopFileSystem
from understudy.sources.warehouse import Warehouse


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    table.write(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_reads_latest_version(warehouse):
    report = warehouse.report("note")
    assert report.latest() is None
    for version in range(1, 12):
        report.write_document("note.txt", str(version))
        assert (report.current().number, report.read_document("note.txt")) == (
            version,
            str(version),
        )


def test_append_is_idempotent_and_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    for idempotency_key in ("first", "second", "first"):
        table.write(spark.range(2), idempotency_key, append=True)
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="other columns"):
        table.write(spark.range(2).toDF("other"), append=True)


def test_version_markers_stay_small_after_many_appends(warehouse):
    report = warehouse.report("note")
    report.write_document("note.txt", "replaced")
    for i in range(32):
        report.publish(lambda folder: None, str(i), append=i > 0)
        assert list(report.parts().values()) == list(map(str, range(i + 1)))
    markers = (
        f"{report.folder}/versions/{name}"
        for name in warehouse.files.names_in(f"{report.folder}/versions")
    )
    assert (
        sum(len(warehouse.files.read_json(marker)["parts"]) for marker in markers)
        < 4 * 32
    )


def test_cleanup_preserves_attached_files_and_previous_run_folders(
    spark, warehouse, monkeypatch, caplog
):
    table = warehouse.table("raw", "numbers")
    attached_table = warehouse.table("input", "numbers")
    attached_table.attach(table.write(spark.range(3)).folder)
    previous_folder = table.write(spark.range(4)).folder
    assert attached_table.read().count() == 3
    monkeypatch.setattr(HadoopFileSystem, "_own_folders", set())
    table.write(spark.range(5))
    assert (
        previous_folder in warehouse.stale_folders() and previous_folder in caplog.text
    )
    assert table.current().folder not in warehouse.stale_folders()


def test_inventory_lists_stored_tables(spark, warehouse, frame):
    warehouse.table("raw", "same").write(frame("ID int, a int, b int", (1, 2, 3)))
    warehouse.table("synth", "same").write(frame("id int, c int"))
    warehouse.table("synth", "pg_internal").write(spark.range(1))
    inventory = collect_sorted(build_inventory(Warehouse(spark, warehouse.root)))
    assert [row[:-1] for row in inventory] == [
        ("raw", "same", ["a", "b"], 2, 1),
        ("synth", "same", ["c"], 1, 0),
    ]
    assert inventory[0][-1] > 0


@pytest.mark.parametrize(
    ("stage", "name"),
    [("final", "table"), ("raw", "../table"), ("raw", "_table"), ("raw", "")],
)
def test_rejects_unknown_stages_and_unsafe_names(warehouse, stage, name):
    with pytest.raises(ValueError):
        warehouse.table(stage, name)


@pytest.fixture
def config(tmp_path):
    def make_config(**models):
        (tmp_path / "models").mkdir()
        for name, text in models.items():
            (tmp_path / "models" / f"{name}.json").write_text(text)
        return Config(tmp_path)

    return make_config


def test_model_lookup_uses_longest_table_name_prefix(config):
    model_config = config(sales="{}", sales2="{}")
    assert [
        model_config.model_of(table).name for table in ("sales2_v1", "sales_v2")
    ] == ["sales2", "sales"]
    with pytest.raises(ValueError, match="no data model"):
        model_config.model_of("stock")


@pytest.mark.parametrize(
    "text", [json.dumps({"size": ["float_cat", "pny_int_opt"]}), '{"size": [],,}']
)
def test_invalid_model_error_includes_file_name(config, text):
    with pytest.raises(ValueError, match="sales.json"):
        config(sales=text).model("sales")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    expected_dir = spark.conf.get(session.CHECKPOINT_SETTING, None) or "understudy-"
    assert expected_dir in session.make_scratch_path(spark, "test")
