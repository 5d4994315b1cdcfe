"""Tests for describing a table, saving the description and generating synthetic rows from it."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import (
    assert_follows_distribution,
    assert_same_rows,
    assert_independent,
    get_query_plan,
    collect_sorted,
    connect_duckdb,
    empirical_distribution,
)
from understudy.operators.synthesis.attributes import (
    Attribute,
    Domains,
    encode_bins,
    learn_domains,
)
from understudy.operators.synthesis.description import (
    Layout,
    Mode,
    Settings,
    describe,
    uniform_description,
)
from understudy.operators.synthesis.distributions import tally_table
from understudy.operators.synthesis.generation import generate
from understudy.plans.synthesis import generate_from_file, store_description
from understudy.queries import description, description_sql, profiling, synthesis
from understudy.queries.inputs import get_incident_specs
from understudy.schema import ColumnSpec, DataType
from understudy.sources.descriptions import save_description
from understudy.sources.tables import read_table

SPECS = [
    ColumnSpec("colour", DataType.STRING, is_categorical=True),
    ColumnSpec("size", DataType.INTEGER, is_categorical=True),
    ColumnSpec("price", DataType.FLOAT),
    ColumnSpec("sold", DataType.DATETIME),
    ColumnSpec("zero", DataType.INTEGER),
    ColumnSpec("blank", DataType.INTEGER),
    ColumnSpec("note", DataType.STRING),
]


@pytest.fixture
def sales(spark):
    return spark.range(6_000).selectExpr(
        "element_at(array('red', 'red', 'red', 'blue', 'green', ''), int(id % 6) + 1) AS colour",
        "id % 12 div 3 + id % 6 div 4 AS size",
        "double(id % 6 * 10 + id % 7) AS price",
        "timestamp_ntz '1969-12-31 23:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS sold",
        "0L AS zero",
        "bigint(NULL) AS blank",
        "repeat('secret', int(id % 4) + 1) AS note",
    )


def test_random_mode_is_uniform_over_each_domain(sales):
    synthetic_pdf = generate(
        describe(sales, SPECS, Mode.RANDOM), Mode.RANDOM
    ).toPandas()
    assert (
        len(synthetic_pdf) == 6_000
        and (synthetic_pdf.zero == 0).all()
        and synthetic_pdf.blank.isna().all()
    )
    assert_follows_distribution(
        synthetic_pdf.colour, empirical_distribution(["red", "blue", "green"])
    )
    assert_follows_distribution(
        synthetic_pdf.price // 8, empirical_distribution(range(7))
    )
    assert_follows_distribution(
        (synthetic_pdf.sold - datetime(1969, 12, 31, 23)) // timedelta(minutes=10),
        empirical_distribution(range(10)),
    )
    assert_independent(synthetic_pdf.colour, synthetic_pdf["size"])
    assert (
        synthetic_pdf.note.str.len().nunique() == 1
        and synthetic_pdf.note.str.fullmatch("[a-z]{6,24}").all()
    )


def test_independent_mode_preserves_only_marginals(sales, at_any_size):
    model = describe(sales, SPECS[:2], Mode.INDEPENDENT, Settings(epsilon=0))
    synthetic_pdf = generate(model, Mode.INDEPENDENT, 20_000).toPandas()
    assert_follows_distribution(
        synthetic_pdf.colour, {"red": 0.6, "blue": 0.2, "green": 0.2}
    )
    assert_follows_distribution(
        synthetic_pdf["size"],
        empirical_distribution(row.size for row in sales.collect()),
    )
    assert_independent(synthetic_pdf.colour, synthetic_pdf["size"])
    with_nulls_pdf = generate(model, Mode.INDEPENDENT, with_missing=True).toPandas()
    assert_follows_distribution(
        with_nulls_pdf.colour.isna(), {True: 1 / 6, False: 5 / 6}
    )


@pytest.mark.parametrize("degree", [1, 2])
def test_correlated_mode_preserves_parent_child_joint_distributions(
    sales, warehouse, degree
):
    model = describe(sales, SPECS, Mode.CORRELATED, Settings(degree=degree))
    stored_model = store_description(warehouse, "sales", lambda: model)
    synthetic_df = generate(stored_model, Mode.CORRELATED, 20_000)
    assert "Exchange" not in get_query_plan(synthetic_df)
    source_bins, synthetic_bins = (
        encode_bins(df, stored_model.domains).toPandas() for df in (sales, synthetic_df)
    )
    for child, parents in stored_model.network.families():
        family = [child, *parents]
        assert_follows_distribution(
            synthetic_bins[family].itertuples(index=False),
            empirical_distribution(source_bins[family].itertuples(index=False)),
        )


def test_oversized_description_preserves_distribution_in_table_layout(
    sales, warehouse, as_if_huge
):
    model = describe(sales, SPECS[:2], Mode.CORRELATED)
    with pytest.raises(ValueError, match="layout 'tables'"):
        save_description(model, warehouse.root, max_document_bytes=500)
    stored_model = store_description(
        warehouse, "sales", lambda: model, layout=Layout.TABLES
    )
    assert_same_rows(stored_model.conditionals.collect(), model.conditionals.collect())
    synthetic_rows = generate(stored_model, Mode.CORRELATED, 20_000).collect()
    assert sorted(row.id for row in synthetic_rows) == list(range(20_000))
    assert_follows_distribution(
        (row[1:] for row in synthetic_rows),
        empirical_distribution(
            (row.colour or None, row.size) for row in sales.collect()
        ),
    )


def test_high_cardinality_columns_use_sparse_counts(spark):
    pairs_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS a", "-a AS b")
    specs = [
        ColumnSpec(name, DataType.INTEGER, is_categorical=True)
        for name in pairs_df.columns
    ]
    synthetic_pdf = (
        generate(describe(pairs_df, specs, Mode.CORRELATED), Mode.CORRELATED)
        .toArrow()
        .to_pandas()
    )
    assert len(synthetic_pdf) == 90_000 and (synthetic_pdf.b == -synthetic_pdf.a).all()
    assert_follows_distribution(synthetic_pdf.a % 3, empirical_distribution(range(3)))


def test_output_depends_on_seed_but_not_partitioning(sales):
    def generate_rows(n_partitions, seed):
        model = describe(
            sales.repartition(n_partitions),
            SPECS[:3],
            Mode.CORRELATED,
            Settings(epsilon=1, seed=3),
        )
        return collect_sorted(generate(model, Mode.CORRELATED, 500, seed))

    assert (
        generate_rows(1, seed=0)
        == generate_rows(17, seed=0)
        != generate_rows(1, seed=1)
    )


def test_binning_large_integers_has_no_rounding_error(frame):
    low, high = -(2**63), 2**63 - 1
    edge = low + -(-(high - low) * 7 // 20)
    df = frame("x bigint", [low], [edge - 1], [edge], [high], [None])
    domains = learn_domains(df, [ColumnSpec("x", DataType.INTEGER)])
    assert [row.x for row in encode_bins(df, domains).collect()] == [0, 6, 7, 19, 20]


def test_describe_follows_binning_rule_regardless_of_privacy_budget(
    spark, tables, caplog
):
    expected_bins = dict(
        profiling.histogram_auto_bins(spark, tables)
        .select("column_name", "n_bins")
        .collect()
    )
    specs = [ColumnSpec(name, DataType.FLOAT) for name in expected_bins]
    transactions_df = read_table(spark, tables, "real_transactions")
    model = describe(
        transactions_df, specs, Mode.INDEPENDENT, Settings(epsilon=0.001, bins="fd")
    )
    assert {
        attribute.name: attribute.n_bins for attribute in model.domains
    } == expected_bins
    assert "noise outweighs" in caplog.text


def test_describe_uses_automatic_degree_regardless_of_sparsity(spark, tables):
    incidents_df = read_table(spark, tables, "incidents")
    model = describe(
        incidents_df, get_incident_specs(), Mode.CORRELATED, Settings(degree=None)
    )
    assert (
        model.network.degree
        == description.bayes_network_auto_degree(spark, tables).first().degree
        == 3
    )


def test_seeded_output_is_identical_across_size_thresholds_and_storage_layouts(
    spark, warehouse, request
):
    df = spark.range(60).selectExpr(
        *(f"pmod(hash(id, {n}), 7) AS c{n}" for n in range(5))
    )
    specs = [
        ColumnSpec(name, DataType.INTEGER, is_categorical=True) for name in df.columns
    ]

    def generate_rows(dense, layout):
        model = describe(df, specs, Mode.CORRELATED, Settings(degree=2, dense=dense))
        stored_model = store_description(
            warehouse, "codes", lambda: model, layout=layout
        )
        return collect_sorted(generate(stored_model, Mode.CORRELATED, 3_000))

    dense_rows = generate_rows(True, Layout.DOCUMENT)
    sparse_rows = generate_rows(False, Layout.DOCUMENT)
    request.getfixturevalue("as_if_huge")
    assert dense_rows == sparse_rows == generate_rows(False, Layout.TABLES)


def test_count_aggregation_does_not_coalesce_to_single_partition(sales):
    domains = learn_domains(sales, SPECS[:2])
    counts = tally_table(sales, domains, degree=1)
    for df in (
        counts.entropies(),
        counts.tables([domains.names]),
        counts.tables([domains.names], domains.sizes),
    ):
        assert "Coalesce 1\n" not in df._jdf.queryExecution().executedPlan().toString()


def test_bayesian_network_requires_two_usable_columns(sales):
    with pytest.raises(ValueError, match="two usable columns"):
        describe(sales, [SPECS[0], *SPECS[-2:]], Mode.CORRELATED)


def test_generates_keys_for_every_data_type(spark, tables):
    keys = synthesis.generate_keys(spark, tables).toPandas().sort_values("int_key")
    n, sql = len(keys), connect_duckdb(tables).sql
    count, low, high = sql(
        "SELECT count(*), min(trans_amount), max(trans_amount) FROM real_transactions"
    ).fetchall()[0]
    start, end = sql(
        "SELECT min(event_date), max(event_date) FROM incidents"
    ).fetchall()[0]
    assert keys.int_key.tolist() == list(range(count))
    assert keys.float_key.tolist() == pytest.approx(
        [low + i * (high - low) / n for i in range(n)]
    )
    assert keys.time_key.tolist() == [
        start + timedelta(0, i * (end - start).total_seconds() // n) for i in range(n)
    ]
    assert sorted(keys.ssn_key.str.replace("-", "").astype(int)) == [
        i * 999_999_999 // (n - 1) for i in range(n)
    ]
    assert keys.ssn_key.str.fullmatch(r"\d{3}-\d\d-\d{4}").all()
    assert (
        len(
            {
                len(re.fullmatch(f"([a-z]+){i}", text)[1])
                for i, text in enumerate(keys.text_key)
            }
        )
        == 1
    )


def test_rejects_row_count_exceeding_ssn_key_space(spark):
    key = Attribute(
        "ssn", DataType.SSN, is_key=True, minimum=None, maximum=None, missing_rate=0
    )
    with pytest.raises(ValueError, match="different identity numbers"):
        generate(uniform_description(spark, Domains({"ssn": key}, 10**9)), Mode.RANDOM)


def test_free_text_follows_source_length_distribution(spark, degenerate_tables):
    synthetic_pdf = synthesis.synthesise_free_text(spark, degenerate_tables).toPandas()
    assert (
        synthetic_pdf.address.isna().all()
        and synthetic_pdf.firstname.str.fullmatch("[a-z]{3}").all()
    )
    bins = (
        connect_duckdb(degenerate_tables)
        .sql(description_sql.TEXT_LENGTHS)
        .df()
        .query("column_name == 'lastname'")
    )
    expected_probs = Counter()
    for row in bins.itertuples():
        width = (row.max_length - row.min_length) / 20
        for step in range(100):
            expected_probs[int(row.left_edge + width * (step + 0.5) / 100)] += (
                row.probability / 100
            )
    assert_follows_distribution(synthetic_pdf.lastname.str.len(), expected_probs)


@pytest.fixture
def saved(tables):
    documents = connect_duckdb(tables).sql("FROM saved_descriptions").fetchall()
    return {name: json.loads(text) for name, text in documents}


@pytest.fixture
def generate_from(warehouse, tmp_path):
    def generate_from_document(document, n_rows):
        (tmp_path / "saved.json").write_text(json.dumps(document))
        return generate_from_file(
            warehouse, "made", str(tmp_path / "saved.json"), n_rows
        ).read()

    return generate_from_document


def test_external_description_uses_conditionals_with_marginal_fallback(
    saved, generate_from
):
    document = saved["clinic_visits"]
    ward, urgency = (
        document["attribute_description"][name] for name in ("ward", "urgency")
    )
    prob_tables = document["conditional_probabilities"]
    del prob_tables["urgency"]["[0]"]
    expected_probs = {}
    for index, (name, ward_prob) in enumerate(
        zip([*ward["distribution_bins"], None], prob_tables["ward"])
    ):
        conditionals = prob_tables["urgency"].get(
            f"[{index}]", urgency["distribution_probabilities"]
        )
        for level, conditional_prob in zip(
            [*urgency["distribution_bins"], None], conditionals
        ):
            expected_probs[name, level] = ward_prob * conditional_prob
    synthetic_rows = generate_from(document, 20_000).collect()
    assert sorted(row.visit_no for row in synthetic_rows) == list(range(20_000))
    assert_follows_distribution(
        ((row.ward, row.urgency) for row in synthetic_rows), expected_probs
    )


def test_description_without_network_generates_no_nulls_and_preserves_constants(
    saved, generate_from
):
    attributes = saved["meter_readings"]["attribute_description"]
    synthetic_pdf = generate_from(saved["meter_readings"], 20_000).toPandas()
    assert synthetic_pdf.notna().all(axis=None) and set(synthetic_pdf.rebate) == {
        attributes["rebate"]["min"]
    }
    edges = attributes["usage_kwh"]["distribution_bins"]
    probs = attributes["usage_kwh"]["distribution_probabilities"]
    assert_follows_distribution(
        (sum(edge <= usage for edge in edges) for usage in synthetic_pdf.usage_kwh),
        dict(enumerate(probs, 1)),
    )


def test_rejects_description_with_unknown_data_type(saved, generate_from):
    saved["meter_readings"]["attribute_description"]["phases"]["data_type"] = "Decimal"
    with pytest.raises(ValueError, match="unknown data type 'Decimal'"):
        generate_from(saved["meter_readings"], 1)
