import math

import pytest
from pyspark.sql.functions import col

from understudy.functions import measures


@pytest.fixture
def pairs(frame):
    return lambda real, fake: frame(
        "real_value double, fake_value double", *zip(real, fake)
    )


@pytest.mark.parametrize(
    ("measure", "real", "fake", "expected"),
    [
        (measures.mean_relative_error, [1], [2], 1.0),
        (measures.mean_relative_error, [0, 1], [2, 1], None),
        (measures.mean_absolute_error, [1, 1], [2, 2], 1.0),
        (measures.euclidean_distance, [0, 0], [1, 1], math.sqrt(2)),
        (measures.root_mean_squared_error, [0, 0], [2, 2], 2.0),
        (measures.cosine_similarity, [1, 0], [3, 3], math.sqrt(0.5)),
    ],
)
def test_error_measures(pairs, measure, real, fake, expected):
    (actual,) = (
        pairs(real, fake).agg(measure(col("real_value"), col("fake_value"))).first()
    )
    assert actual == pytest.approx(expected)
