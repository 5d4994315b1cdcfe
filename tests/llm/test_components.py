import random

from tests.llm.support import brute_force_components
from understudy.llm.components import find_component_roots
from understudy.llm.staging import materialise_result, staging
from understudy.sources.files import HadoopFileSystem


def test_finds_roots_of_path_and_star_graphs_across_partitions(
    spark, frame, tiny_shards
):
    nodes = random.Random(0).sample(range(260), 260)
    edges = [
        *zip(nodes[:70], nodes[1:71]),
        *((nodes[71], node) for node in nodes[71:200]),
    ]
    edges += zip(nodes[200::2], nodes[201::2])
    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    components = brute_force_components(260, lambda *pair: pair in undirected_edges)
    with staging(spark) as checkpoint:
        roots = find_component_roots(
            frame("a bigint, b bigint", *edges).repartition(8), checkpoint
        ).collect()
    assert sorted(roots) == [
        (node, min(component))
        for node, component in enumerate(components)
        if node != min(component)
    ]


def test_materialised_result_is_readable_after_staging_cleanup(spark):
    with staging(spark) as checkpoint:
        staged_df = checkpoint(spark.range(5))
        result_df = materialise_result(staged_df)
        staged_files = staged_df.inputFiles()
    assert result_df.count() == 5
    assert staged_files and not any(map(HadoopFileSystem(spark).exists, staged_files))
