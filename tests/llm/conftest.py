import pytest
from hypothesis import HealthCheck, settings

# Disable Hypothesis timing checks because Spark keeps the machine under load.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture
def tiny_shards(monkeypatch: pytest.MonkeyPatch, as_if_huge: None) -> None:
    """Lower all size limits so that small test datasets are partitioned as if they had billions of rows."""
    limits = {
        "batches": {"SLICE_BYTES": 500},
        "collision_search": {"SHARD_VECTORS": 150, "QUERIES_PER_STEP": 7},
        "components": {"LINKS_PER_TASK": 60},
        "jaccard": {"FAMILY_BYTES": 1_500, "LANE_ENTRIES": 5, "PAIRS_PER_STEP": 50},
        "lines": {"VARIANTS_PER_BATCH": 40},
        "mixing": {"BLOCK_DOCUMENTS": 8},
        "near_vectors": {"PACK_VECTORS": 6, "LANE_PACKS": 3, "DECODE_VECTORS": 20},
        "repeats": {"SHARD_BYTES": 1_500, "SEGMENT_WINDOWS": 50},
        "shingles": {"BLOCK_BYTES": 8_000},
    }
    for module, overrides in limits.items():
        for name, value in overrides.items():
            monkeypatch.setattr(f"understudy.llm.{module}.{name}", value)
