"""The filter of hashes keeps all of its own and few others."""

import numpy as np
import pytest

from depotflow.llm.filters import build_filter, passing


@pytest.mark.parametrize("n", [0, 1, 20_000])
def test_filter_keeps_its_own_and_few_others(spark, n):
    rng = np.random.default_rng(n)
    own, others = (rng.integers(-1 << 63, (1 << 63) - 1, size) for size in (n, 200_000))
    own[:1] = -1
    bloom = build_filter(spark.createDataFrame([(int(h),) for h in own], "key long"), n)
    assert len(passing(own.view(np.uint64), bloom)) == n
    assert len(passing(others.view(np.uint64), bloom)) < 200
