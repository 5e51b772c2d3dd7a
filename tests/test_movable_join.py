"""The detail-order join moved between numbers of state partitions."""

import pytest

from tests import brute_force as bf
from tests.test_streams import  _pairs
from tidemark.plans import retail, streams


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_moved_job_equals_the_batch_join(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    moved, batch = streams.join_rescale_job(spark, tables), retail.inner_join(spark, tables)
    assert moved.columns == batch.columns and moved.dtypes == batch.dtypes
    assert bf.multiset(map(tuple, moved.collect())) == bf.multiset(map(tuple, batch.collect()))
