"""End-to-end tests for batch jobs. All people, reports and corrupt values are fictional test data."""

import csv
import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_follows_distribution,
    assert_independent,
    list_part_files,
    collect_sorted,
    stopping_before,
    empirical_distribution,
)
from understudy.operators.anonymisation import ReplacementConfig
from understudy.operators.synthesis.description import Settings
from understudy.plans import (
    catalog,
    evaluation,
    ingestion,
    preparation,
    synthesis,
    text,
)
from understudy.plans.release import release_delivery
from understudy.plans.runs import Remarks
from understudy.queries import synthesis as synthesis_queries
from understudy.sources.csv_files import CsvFormat, write_csv
from understudy.sources.tables import read_table, get_table_path

WRITES_SCHEMA = """
    index_name string, doc_key string, doc_version int, entity_count array<struct<entity_type:string,mentions:int>>
"""


@pytest.fixture
def cases(spark, warehouse):
    df = spark.range(3_000).selectExpr(
        "id", "'Ann' AS firstname", "string(NULL) AS lastname", "id % 9 AS age"
    )
    warehouse.table("raw", "case_records").write(df)
    return df


def test_load_delivery_parses_validates_and_logs_idempotently(warehouse, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(
        'ID,Event_Year,Fatalities,event_date\n7, 2019 ,"$1,204",4 March 2019\n8,,1,\n9,2020,many,\n'
    )
    for _ in range(2):
        table = ingestion.load_delivery(
            warehouse, "incidents", str(path), remarks=Remarks("v3", "trial")
        )
    loaded_df = table.read().select("event_year", "fatalities", "event_date", "race")
    assert collect_sorted(loaded_df) == [
        ("2019", 1204, datetime(2019, 3, 4), ""),
        ("2020", None, None, ""),
    ]
    assert warehouse.quarantine("incidents").read().select(
        "id", "empty_fields"
    ).collect() == [("8", "event_year")]
    assert (
        warehouse.report("incidents/cells")
        .read()
        .where("n_unreadable > 0")
        .first()
        .field_name
        == "fatalities"
    )
    (entry,) = warehouse.log.read().collect()
    assert (entry.subtype, entry.n_rows, entry.n_columns) == ("original", 2, 13)
    assert (entry.version, entry.notes) == ("v3", "trial")
    assert entry.started_at <= entry.finished_at and entry.size_bytes > 0

    path.write_text("event_year\n2021\n")
    assert (
        ingestion.load_delivery(warehouse, "incidents", str(path)).read().count() == 1
    )
    path.write_text("event_year,weather\n")
    with pytest.raises(ValueError, match="no field 'weather'"):
        ingestion.load_delivery(warehouse, "incidents", str(path))


@pytest.mark.parametrize("multiline", [True, False])
def test_loads_csv_with_byte_order_mark_and_truncated_row(
    warehouse, tmp_path, multiline
):
    (tmp_path / "sheet.csv").write_bytes(
        '"event_year",fatalities\r\n2019,3\r\n2020\r\n'.encode("utf-8-sig")
    )
    table = ingestion.load_delivery(
        warehouse,
        "incidents",
        str(tmp_path / "sheet.csv"),
        CsvFormat(multiline=multiline),
    )
    assert collect_sorted(table.read().select("event_year", "fatalities")) == [
        ("2019", 3),
        ("2020", None),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_record_with_extra_field_is_quarantined_or_raises(
    spark, warehouse, tmp_path, multiline
):
    path = tmp_path / "surplus.csv"
    csv_format = CsvFormat(";", multiline=multiline)
    path.write_text(
        'event_year;notes;iso3\n2019;"a;b";XAA\n2020;a;b;XAB\n2021;"short; but sound"\n'
    )
    table = ingestion.load_delivery(warehouse, "incidents", str(path), csv_format)
    assert collect_sorted(table.read().select("event_year", "iso3")) == [
        ("2019", "XAA"),
        ("2021", ""),
    ]
    (rejected,) = warehouse.quarantine("incidents").read().collect()
    assert rejected.malformed_record.strip() == "2020;a;b;XAB"
    with pytest.raises(Exception, match="malformed record"):
        ingestion.read_untyped(spark, str(path), csv_format).select(
            "event_year"
        ).collect()


@pytest.mark.parametrize("line", ['2020,"open,XAB', '2020,b,"XAB'])
def test_unclosed_quote_does_not_silently_drop_rows(warehouse, tmp_path, line):
    path = tmp_path / "open.csv"
    path.write_text(
        f"event_year,notes,iso3\n2019,a,XAA\n{line}\n2021,c,XAC\n2022,d,XAD\n"
    )
    table = ingestion.load_delivery(warehouse, "incidents", str(path))
    assert collect_sorted(table.read().select("event_year")) == [("2019",)]
    assert (
        "2022,d,XAD"
        in warehouse.quarantine("incidents").read().first().malformed_record
    )
    path.write_text(f'{path.read_text()}2023,"quoted",XAE\n')
    with pytest.raises(Exception, match="MALFORMED_CSV_RECORD|Unescaped quote"):
        ingestion.load_delivery(warehouse, "incidents", str(path))


def test_single_file_is_cast_and_written_by_multiple_tasks(warehouse, tmp_path):
    (tmp_path / "one.csv").write_text(
        "event_year,notes\n" + f"2019,{'x' * 100}\n" * 20_000
    )
    table = ingestion.load_delivery(warehouse, "incidents", str(tmp_path / "one.csv"))
    assert len(list_part_files(table)) > 1 and table.read().count() == 20_000


def test_read_pair_infers_numeric_type_despite_null_markers(spark, tmp_path):
    (tmp_path / "real.csv").write_text(
        "amount,label,code\n1.5,a,7\nNA, NA,8\n2,N/A,NULL\n"
    )
    (tmp_path / "fake.tsv").write_text("amount\tlabel\tcode\n 3\t01\t7.0\n4\t2\tnan\n")
    comparison = evaluation.read_pair(
        spark,
        str(tmp_path / "real.csv"),
        str(tmp_path / "fake.tsv"),
        categorical=["code"],
    )
    assert comparison.numeric == ["amount"]
    assert Counter(comparison.rows.drop("id").collect()) == Counter(
        [
            ("real", 1.5, "a", "7"),
            ("real", None, " NA", "8"),
            ("real", 2.0, None, None),
            ("fake", None, "01", "7.0"),
            ("fake", 4.0, "2", None),
        ]
    )


def test_overwrite_leaves_no_stale_rows_in_output_directory(
    spark, warehouse, cases, frame
):
    config = ReplacementConfig(
        frame(
            "name_id int, name_kind string, name_text string",
            (1, "first", "Zed"),
            (2, "last", "Z"),
        )
    )
    for anonymisers in ([], ["name"]):
        table = preparation.anonymise_table(
            warehouse, "raw", "case_records", "v1", anonymisers, config, overwrite=True
        )
        export = catalog.export_csv(warehouse, "input", table.name, only="firstname")
    assert collect_sorted(
        spark.read.parquet(f"{table.folder}/data-*").select("firstname").distinct()
    ) == [("Zed",)]
    files = Path(urlparse(export.folder).path).rglob("part-*.csv")
    records = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert records == [{"firstname": "Zed"}] * 3_000


def test_fractional_seconds_round_trip_through_csv_export(warehouse, frame):
    timestamps = [
        (datetime(2019, 3, 4),),
        (datetime(2019, 3, 4, 0, 0, 0, 750_000),),
        (datetime(1, 1, 1, 0, 0, 0, 1),),
    ]
    warehouse.table("raw", "moments").write(frame("at timestamp_ntz", *timestamps))
    assert sorted(
        catalog.export_csv(warehouse, "raw", "moments").read().collect()
    ) == sorted(timestamps)


def test_format_size_is_human_readable(spark):
    expected = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        3 << 30: "3072 MB",
        100 << 40: "100 TB",
    }
    actual = (
        spark.range(1)
        .select(*(catalog.format_size(lit(size)) for size in expected))
        .first()
    )
    assert list(actual) == list(expected.values())


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_loads_csv_without_schema(spark, warehouse, tmp_path, encoding):
    (tmp_path / "towns.csv").write_text("town,spare\n Fjørnal,N/A\n?,\n", encoding)
    raw_df = ingestion.read_untyped(
        spark, str(tmp_path / "towns.csv"), extra_markers=["?"]
    )
    assert ingestion.store_untyped(warehouse, "towns", raw_df) == ["spare"]
    assert collect_sorted(warehouse.table("raw", "towns").read()) == [
        (0, "Fjørnal"),
        (1, None),
    ]


def test_anonymise_samples_first_and_last_names_uniformly(
    warehouse, cases, frame, at_any_size
):
    pool_df = frame(
        "name_id int, name_kind string, name_text string",
        *zip(range(8), ["first", "last"] * 4, "aAbBcCdD"),
    )
    result_df = preparation.anonymise_table(
        warehouse, "raw", "case_records", "v1", ["name"], ReplacementConfig(pool_df)
    ).read()
    assert (
        collect_sorted(result_df.select("id", "age"))
        == collect_sorted(cases.select("id", "age"))
        and result_df.columns == cases.columns
    )
    names = result_df.toPandas()
    assert_follows_distribution(
        names.firstname + names.lastname,
        empirical_distribution(a + b for a in "abcd" for b in "ABCD"),
    )
    assert warehouse.log.read().first().subtype == "anon_v1"


def test_anonymise_copies_by_default_and_requires_explicit_overwrite(warehouse, cases):
    assert collect_sorted(
        preparation.anonymise_table(warehouse, "raw", "case_records", "v1").read()
    ) == collect_sorted(cases)
    with pytest.raises(FileExistsError):
        preparation.anonymise_table(warehouse, "raw", "case_records", "v1")
    preparation.anonymise_table(warehouse, "raw", "case_records", "v1", overwrite=True)
    assert [entry.subtype for entry in warehouse.log.read().collect()] == [
        "input_v1"
    ] * 2
    warehouse.table("raw", "incidents").write(cases)
    with pytest.raises(ValueError, match="not allowed"):
        preparation.anonymise_table(warehouse, "raw", "incidents", "v1", ["name"])


def test_augment_copies_all_fields_from_one_uniformly_sampled_donor(
    warehouse, cases, frame, at_any_size
):
    donors = [(50, "x", "X"), (7, None, ""), (900, "x", "X"), (-1, "z", None)]
    warehouse.table("pregen", "donors").write(
        frame("id bigint, firstname string, lastname string", *donors)
    )
    table = preparation.augment_table(
        warehouse, "raw", "case_records", "donors", ["firstname", "lastname"], "v1"
    )
    rows = table.read().collect()
    assert (table.area, table.name, len(rows)) == (
        "aug_synth",
        "case_records_v1",
        3_000,
    )
    assert_follows_distribution(
        (row[1:4] for row in rows), empirical_distribution(donors)
    )
    assert_independent((row.age for row in rows), (row.donor_id for row in rows))


def test_augment_rejects_missing_columns_and_empty_donor_table(warehouse, cases):
    warehouse.table("pregen", "donors").write(cases.drop("age").limit(0))
    for field, message in (
        ("age", "donor table has no"),
        ("town", "to augment has no"),
        ("firstname", "no donors"),
    ):
        with pytest.raises(ValueError, match=message):
            preparation.augment_table(
                warehouse, "raw", "case_records", "donors", [field], "v1"
            )


def test_export_preserves_special_characters_for_standard_csv_reader(warehouse, frame):
    values = [None, "", "a\rb", "a\r\nb", " x ", "\\", '""', '\\"', "#", "﻿\x00", ","]
    notes_df = frame(
        "id int, note string, n int, secret int",
        *((1, value, 2, 3) for value in values),
    )
    warehouse.table("raw", "notes").write(notes_df)
    for options, header, other_values in (
        ({"leave_out": ["secret"]}, ["note", "n"], ["2"]),
        ({"only": "note"}, ["note"], []),
    ):
        export = catalog.export_csv(warehouse, "raw", "notes", **options)
        records = []
        for path in list_part_files(export):
            with path.open(newline="", encoding="utf-8") as csv_file:
                assert next(reader := csv.reader(csv_file)) == header
                records += reader
        assert sorted(records) == sorted(
            [value or "", *other_values] for value in values
        )


def test_statistics_are_appended_under_one_header(warehouse, tables):
    warehouse.table("raw", "incidents").attach(get_table_path(tables, "incidents"))
    for _ in range(2):
        stats_df = catalog.profile_table(warehouse, "raw", "incidents")
    document = catalog.statistics_report(warehouse, "raw", "incidents").read_document(
        catalog.STATISTICS_FILE
    )
    stored_rows = list(csv.DictReader(document.splitlines()))
    assert (
        len(stored_rows) == 22
        and stored_rows[0]["mean"] == f"{stats_df.first().mean:.2f}"
    )


def test_corpus_round_trips_and_loads_idempotently(warehouse, frame):
    df = frame(
        "id bigint, firstname string, lastname string",
        (1, " Zoë\r", None),
        (2, "Al", "Bo"),
    )
    warehouse.table("input", "case_records").write(df.coalesce(1))
    corpus_df = text.build_corpus(
        warehouse, "input", "case_records", ["lastname", "firstname"], "run"
    )
    (content,) = (
        path.read_bytes().decode()
        for path in list_part_files(text.corpus_export(warehouse, "run"))
    )
    assert content == "".join(row.transcript for row in corpus_df.collect())

    samples_df = frame(
        "sample_id bigint, run_name string, sample_text string",
        (5, "run", content),
        (5, "run", content),
    )
    for _ in range(2):
        table = text.load_samples(warehouse, samples_df, "run", "made")
    assert collect_sorted(table.read().drop("id")) == [
        (5, 0, "run", "", " Zoë\r"),
        (5, 1, "run", "Bo", "Al"),
    ]
    assert [
        entry.n_rows for entry in warehouse.log.read().orderBy("finished_at").collect()
    ] == [2, 2, 0]


def test_export_records_is_idempotent_and_rejects_id_column(warehouse, cases):
    exports = [
        text.export_records(warehouse, "raw", "case_records", "lastname")
        for _ in range(2)
    ]
    records = [
        json.loads(line)
        for path in list_part_files(exports[1])
        for line in path.read_text().splitlines()
    ]
    assert sorted(record["record_no"] for record in records) == list(range(3_000))
    with pytest.raises(ValueError, match="no data column 'id'"):
        text.export_records(warehouse, "raw", "case_records", "id")


def test_entity_report_overwrites_only_processed_indexes(warehouse, frame):
    def build_writes(**types_by_index):
        entities_by_index = {
            index: [{"entity_type": name, "mentions": 1} for name in names]
            for index, names in types_by_index.items()
        }
        return frame(
            WRITES_SCHEMA,
            *(
                (index, "key", 1, entities)
                for index, entities in entities_by_index.items()
            ),
        )

    def collect_entries(report):
        return collect_sorted(
            report.read().select("report_key", "entity_type", "percent")
        )

    text.report_entities(warehouse, build_writes(t_a="XY", t_b="X", t_c="X"))
    report = text.report_entities(warehouse, build_writes(t_a="Y", t_b="Z"), "t", "a")
    assert collect_entries(report) == [
        ("T_A", "Y", 100),
        ("T_B", "X", 100),
        ("T_C", "X", 100),
    ]
    assert collect_entries(
        text.report_entities(warehouse, build_writes(t_a="", t_b=""))
    ) == [("T_C", "X", 100)]


def test_interrupted_synthesis_resumes_without_resampling_noise(warehouse, tables):
    warehouse.table("input", "incidents_v2").attach(get_table_path(tables, "incidents"))
    with stopping_before("incidents_v2_independent_v1/histograms"):
        synthesis.synthesise_table(warehouse, "input", "incidents_v2", "all", "v1")
    synthetic_tables = synthesis.synthesise_table(
        warehouse, "input", "incidents_v2", "all", "v1"
    )

    source_df = warehouse.table("input", "incidents_v2").read()
    for table in synthetic_tables.values():
        assert (
            table.current().number
            == warehouse.description(table.name).current().number
            == 1
        )
        assert (
            table.read().dtypes == source_df.dtypes
            and table.read().where("notes IS NOT NULL").isEmpty()
        )
        assert collect_sorted(
            warehouse.export(f"csv/synth/{table.name}").read()
        ) == collect_sorted(table.read().drop("id"))
        histograms = warehouse.report(f"{table.name}/histograms").read().toPandas()
        assert (
            histograms.real_n.sum()
            == histograms.synthetic_n.sum()
            == 11 * source_df.count()
        )
        assert (
            warehouse.report(f"{table.name}/mutual_information").read().count() == 121
        )
    log_df = warehouse.log.read().select(
        "subtype", "n_rows", "epsilon", "degree", "epsilon_spent", "str_cat"
    )
    assert collect_sorted(log_df) == [
        ("synth_correlated", source_df.count(), 0.0, 1, None, 4),
        ("synth_independent", source_df.count(), None, None, 0.1, 4),
        ("synth_random", source_df.count(), None, None, None, 4),
    ]


def test_only_correlated_mode_preserves_strongest_dependence(spark, tables):
    scores = synthesis_queries.synthesise_and_score(spark, tables).toPandas()
    assert (len(scores), scores.is_edge.sum()) == (165, 30)
    top_pairs = scores[scores.real_nmi == scores.real_nmi.max()].set_index("mode")
    nmi_ratio = top_pairs.synthetic_nmi / top_pairs.real_nmi
    assert (
        top_pairs.is_edge.all()
        and nmi_ratio["correlated"] > 0.9
        and max(nmi_ratio["random"], nmi_ratio["independent"]) < 0.3
    )


def test_synthesises_private_table_from_csv_without_schema(
    spark, warehouse, tables, tmp_path
):
    write_csv(read_table(spark, tables, "census_extract"), str(tmp_path / "census"))
    file = synthesis.UntypedFile(str(tmp_path / "census"), keys={"ssn": True})
    synthetic_df = synthesis.synthesise_csv(warehouse, "census", file, n_rows=50).read()
    dtypes = dict(synthetic_df.dtypes)
    assert [dtypes[name] for name in ("age", "hourly_rate", "interview_date")] == [
        "bigint",
        "double",
        "timestamp_ntz",
    ]
    assert "spare" not in dtypes and synthetic_df.select("ssn").distinct().count() == 50
    assert synthetic_df.where("remark RLIKE '[^a-z]'").isEmpty()
    assert warehouse.log.read().first().epsilon_spent == 0.2


@pytest.mark.parametrize(("epsilon", "least", "most"), [(0, 0, 0), (0.1, 0.15, 0.4)])
def test_unseen_combination_rate_matches_noise_scale(
    warehouse, tmp_path, epsilon, least, most
):
    # Only 20 of the 200 contingency table cells are non-empty. Noise of scale 2 / (10,000 * 0.05) adds half that
    # scale to each empty cell on average, a total mass of 0.36 on top of the original 1, or 0.26 once normalised.
    lines = (
        f"{i % 10},Mar {i % 10 + 1} 2019,{'ab'[i // 10 % 2]}\n" for i in range(10_000)
    )
    (tmp_path / "pairs.csv").write_text("number,day,side\n" + "".join(lines))
    file = synthesis.UntypedFile(
        str(tmp_path / "pairs.csv"), date_formats=["MMM d yyyy"]
    )
    settings = Settings(epsilon, degree=2, seed=0)
    rows = (
        synthesis.synthesise_csv(warehouse, "pairs", file, settings=settings)
        .read()
        .collect()
    )
    assert (
        least
        <= sum(row.day != datetime(2019, 3, row.number + 1) for row in rows) / len(rows)
        <= most
    )
    histogram = (
        warehouse.report("pairs/histograms")
        .read()
        .where("column_name = 'number'")
        .collect()
    )
    assert {int(row.label): row.synthetic_n for row in histogram} == Counter(
        row.number for row in rows
    )
    assert {row.real_n for row in histogram} == {1_000}
    mutual_info = warehouse.report("pairs/mutual_information").read()
    mutual_info = mutual_info.where("column_a = 'number' AND column_b = 'day'").first()
    assert mutual_info.real_nmi == pytest.approx(1) and (
        mutual_info.synthetic_nmi > 0.99
    ) == (epsilon == 0)


def test_independent_mode_supports_csv_with_only_keys_and_free_text(
    warehouse, tmp_path
):
    (tmp_path / "notes.csv").write_text(
        "number,note\n" + "".join(f"{i},note {i % 30}\n" for i in range(60))
    )
    file = synthesis.UntypedFile(str(tmp_path / "notes.csv"))
    table = synthesis.synthesise_csv(warehouse, "notes", file, "independent")
    assert (
        table.read().count() == 60
        and warehouse.report("notes/mutual_information").read().isEmpty()
    )


def test_interrupted_release_resumes_after_last_completed_stage(
    spark, warehouse, tables, tmp_path
):
    write_csv(read_table(spark, tables, "incident_feed"), str(tmp_path / "feed"))
    warehouse.table("pregen", "donors").attach(get_table_path(tables, "donor_cases"))
    arguments = (
        warehouse,
        "incidents",
        str(tmp_path / "feed"),
        "donors",
        {"notes": "description"},
        "v1",
    )
    with stopping_before("incidents_v1"):
        release_delivery(*arguments, settings=Settings(epsilon=1))
    released_df = release_delivery(*arguments, settings=Settings(epsilon=1)).read()

    log = warehouse.log.read().orderBy("finished_at").collect()
    assert [entry.stage for entry in log] == ["raw", "synth", "aug_synth"] and len(
        {entry.n_rows for entry in log}
    ) == 1
    assert [entry.source_table for entry in log[1:]] == [
        entry.table_name for entry in log[:-1]
    ]
    descriptions = dict(
        read_table(spark, tables, "donor_cases").select("id", "description").collect()
    )
    assert all(
        row.notes == descriptions[row.donor_id] and row.source_name is None
        for row in released_df.collect()
    )
    for entry in log[::2]:
        assert (
            catalog.statistics_report(warehouse, entry.stage, entry.table_name)
            .current()
            .number
            == 1
        )
