"""Read and write dataset descriptions as JSON, so they can be shared instead of the source table.

By default, a description is a single document. The tables layout scales to any size: the document
holds only per-column metadata, and Spark writes the tables as JSON Lines to folders next to it.
"""

import json
import math
import posixpath
from collections import defaultdict
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    posexplode,
    struct,
)

from understudy.operators.codebooks import Codebook
from understudy.operators.synthesis.attributes import (
    Attribute,
    DeclaredDomains,
    Domains,
    bins_table,
)
from understudy.operators.synthesis.description import (
    UNPROTECTED,
    Description,
    Layout,
    UnlistedParentsPolicy,
)
from understudy.operators.synthesis.network import Edge, Network
from understudy.schema import DataType
from understudy.session import run_in_parallel, create_local_dataframe
from understudy.sources.files import HadoopFileSystem

FILE_NAME = "description.json"
BYTES_PER_PROBABILITY = 24

TABLE_SCHEMAS = {
    "bins": "column_name string, bin int, label string",
    "marginals": "column_name string, bin int, probability double",
    "conditionals": "child string, parent_bins array<int>, child_bin int, probability double",
}


def save_description(
    description: Description,
    folder: str,
    layout: Layout = Layout.DOCUMENT,
    max_document_bytes: int = 128 << 20,
) -> None:
    """Write a description to a new folder. Raise ValueError if the document would exceed ``max_document_bytes``."""
    spark = description.marginals.sparkSession
    domains = description.domains
    document = _build_base_document(description)
    if Layout(layout) is Layout.DOCUMENT:
        if not _fits_in_document(description, max_document_bytes):
            raise ValueError(
                f"the description is too large for one document; save it in the layout '{Layout.TABLES}'"
            )
        run_in_parallel(
            spark,
            *(
                partial(embed, document, description)
                for embed in (_embed_marginals, _embed_conditionals)
            ),
        )
    else:
        tables = {
            "bins": bins_table(spark, domains),
            "marginals": description.marginals,
            "conditionals": description.conditionals,
        }
        document["tables"] = [
            name for name, table in tables.items() if table is not None
        ]
        for name in document["tables"]:
            tables[name].write.json(f"{folder}/{name}")
    HadoopFileSystem(spark).write_json(f"{folder}/{FILE_NAME}", document)


def _fits_in_document(description: Description, max_bytes: int) -> bool:
    """Check whether the estimated document size is within ``max_bytes``.

    The conditional distributions are only counted if the domain sizes alone are inconclusive.
    """
    domains = description.domains
    families = description.network.families() if description.network else []
    sizes = {attribute.name: attribute.n_bins + 1 for attribute in domains}
    capacity = (max_bytes - domains.label_bytes) / BYTES_PER_PROBABILITY - sum(
        sizes.values()
    )
    if (
        sum(
            math.prod(sizes[name] for name in (child, *parents))
            for child, parents in families
        )
        <= capacity
    ):
        return True
    if capacity < 0:
        return False
    counts_df = (
        description.conditionals.select("child", "parent_bins")
        .distinct()
        .groupBy("child")
        .count()
    )
    return (
        sum(
            sizes[child] * n_distributions
            for child, n_distributions in counts_df.collect()
        )
        <= capacity
    )


def _build_base_document(description: Description) -> dict[str, Any]:
    domains = description.domains
    network_columns = domains.for_network().names
    document = {
        "meta": {
            "num_tuples": domains.n_rows,
            "num_attributes": len(domains.names),
            "num_attributes_in_BN": len(network_columns),
            "all_attributes": domains.names,
            "candidate_keys": [
                attribute.name for attribute in domains if attribute.is_key
            ],
            "non_categorical_string_attributes": [
                attribute.name for attribute in domains if attribute.is_free_text
            ],
            "attributes_in_BN": network_columns,
        },
        "privacy": {
            "epsilon_spent": description.epsilon_spent,
            "not_protected": UNPROTECTED,
        },
        "attribute_description": {
            attribute.name: {
                "name": attribute.name,
                "data_type": attribute.data_type,
                "is_categorical": attribute.is_categorical,
                "is_candidate_key": attribute.is_key,
                "min": attribute.minimum,
                "max": attribute.maximum,
                "missing_rate": attribute.missing_rate,
                "num_bins": attribute.n_bins,
                "distribution_bins": list(attribute.edges),
            }
            for attribute in domains
        },
    }
    if description.network:
        document["bayesian_network"] = [
            [edge.child, list(edge.parents)] for edge in description.network.edges
        ]
        document["unlisted_parent_bins"] = description.unlisted
    return document


def _embed_marginals(document: dict[str, Any], description: Description) -> None:
    entries = document["attribute_description"]
    for attribute in description.domains:
        entries[attribute.name]["distribution_probabilities"] = [0.0] * attribute.n_bins
        if attribute.is_categorical:
            labels = attribute.categories.all_labels()
            entries[attribute.name]["distribution_bins"] = [
                _parse_label(label, attribute.data_type) for label in labels
            ]
    for name, index, probability in description.marginals.collect():
        entries[name]["distribution_probabilities"][index] = probability


def _embed_conditionals(document: dict[str, Any], description: Description) -> None:
    if description.network is None:
        return
    distributions = defaultdict(dict)
    probability_map = map_from_entries(collect_list(struct("child_bin", "probability")))
    rows = (
        description.conditionals.groupBy("child", "parent_bins")
        .agg(probability_map)
        .collect()
    )
    for child, parent_bins, probability_by_bin in sorted(rows, key=lambda row: row[:2]):
        bins = range(description.domains[child].domain_size)
        distributions[child][json.dumps(parent_bins)] = [
            probability_by_bin.get(index, 0.0) for index in bins
        ]
    root = description.network.root
    document["conditional_probabilities"] = {
        **distributions,
        root: distributions[root].get("[]", []),
    }


def _parse_label(label: str | float, data_type: DataType) -> str | float:
    """Cast a category label to its column's type. Timestamps, including ISO strings, become epoch seconds."""
    if (
        data_type is DataType.DATETIME
        and isinstance(label, str)
        and not label.lstrip("-").isdigit()
    ):
        parsed = datetime.fromisoformat(label)
        label = parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp()
    return {DataType.STRING: str, DataType.FLOAT: float}.get(data_type, int)(label)


def load_description(spark: SparkSession, path: str) -> Description:
    """Load a description from the JSON document at ``path``. Raise ValueError for unknown data types."""
    document = HadoopFileSystem(spark).read_json(path)
    entries = document["attribute_description"]
    tables = {
        name: spark.read.json(f"{posixpath.dirname(path)}/{name}", TABLE_SCHEMAS[name])
        for name in document.get("tables", [])
    }
    tables = tables or _load_embedded_tables(spark, document)
    names = document["meta"]["all_attributes"]
    attributes = {
        name: _parse_attribute(spark, entries[name], tables.get("bins"))
        for name in names
    }
    edges = tuple(
        Edge(child, tuple(parents))
        for child, parents in document.get("bayesian_network", [])
    )
    return Description(
        Domains(attributes, document["meta"]["num_tuples"]),
        tables["marginals"],
        Network(edges) if edges else None,
        tables["conditionals"] if edges else None,
        document.get("privacy", {}).get("epsilon_spent"),
        UnlistedParentsPolicy(
            document.get("unlisted_parent_bins", UnlistedParentsPolicy.MARGINAL)
        ),
    )


def _load_embedded_tables(
    spark: SparkSession, document: dict[str, Any]
) -> dict[str, DataFrame]:
    marginals = [
        (name, index, float(probability))
        for name, entry in document["attribute_description"].items()
        for index, probability in enumerate(entry["distribution_probabilities"])
    ]
    conditionals = [
        (child, json.loads(parent_bins), list(map(float, probabilities)))
        for child, table in document.get("conditional_probabilities", {}).items()
        for parent_bins, probabilities in (
            table if isinstance(table, dict) else {"[]": table}
        ).items()
    ]
    nested_df = create_local_dataframe(
        spark, conditionals, "child string, parent_bins array<int>, list array<double>"
    )
    return {
        "marginals": create_local_dataframe(
            spark, marginals, TABLE_SCHEMAS["marginals"]
        ),
        "conditionals": nested_df.select(
            "child", "parent_bins", posexplode("list").alias("child_bin", "probability")
        ),
    }


def _parse_attribute(
    spark: SparkSession, entry: dict[str, Any], bins_df: DataFrame | None
) -> Attribute:
    name = entry["name"]
    if entry["data_type"] not in list(DataType):
        raise ValueError(
            f"attribute {name!r} has the unknown data type {entry['data_type']!r}"
        )
    data_type = DataType(entry["data_type"])
    if not entry["is_categorical"]:
        categories = None
    elif bins_df is None:
        categories = Codebook.of(
            spark,
            [
                str(_parse_label(label, data_type))
                for label in entry["distribution_bins"]
            ],
        )
    else:
        labels_df = bins_df.where(col("column_name") == name).select(
            col("bin").cast("bigint").alias("code"), "label"
        )
        categories = Codebook(entry["num_bins"], table=labels_df)
    return Attribute(
        name,
        data_type,
        entry["is_categorical"],
        entry["is_candidate_key"],
        minimum=entry["min"],
        maximum=entry["max"],
        missing_rate=entry["missing_rate"],
        categories=categories,
        edges=() if categories else tuple(entry["distribution_bins"]),
    )


def read_declared_domains(spark: SparkSession, path: str) -> DeclaredDomains:
    """Read a JSON object that maps each column to a list of categories or a range like ``{"min": 0, "max": 9}``."""
    domains = HadoopFileSystem(spark).read_json(path)
    return DeclaredDomains(
        categories={
            name: domain for name, domain in domains.items() if isinstance(domain, list)
        },
        ranges={
            name: (domain["min"], domain["max"])
            for name, domain in domains.items()
            if isinstance(domain, dict)
        },
    )
