"""Each building block stated in SQL matches it on the small and the odd extract."""

import pytest

from scanmart.plans import primitives
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = sorted(
    name[4:] for name in dir(primitives)
    if name.startswith("run_") and hasattr(primitives, name[4:].upper() + "_SQL")
)


@pytest.mark.parametrize("key", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_building_block_matches_sql(spark, request, which, key):
    folder = request.getfixturevalue(which)
    df = getattr(primitives, f"run_{key}")(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, getattr(primitives, key.upper() + "_SQL")))


def test_every_building_block_runs(spark, sf001):
    for name in dir(primitives):
        if name.startswith("run_"):
            getattr(primitives, name)(spark, sf001).limit(1).collect()
