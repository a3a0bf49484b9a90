"""Every job with a plain-SQL statement of its result must agree with it in DuckDB."""

from __future__ import annotations

import os

import pytest

from routenet import jobs
from routenet.plans import integrity as V
from routenet.plans.reference_sql import names, statement

from conftest import as_multiset, duck, normalize

#: Queries whose rows come in a defined order (top-k reports and frequency tables).
ORDERED = {"airport_type_profile"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, folder, name):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if name == "build_network" and V.violations(jobs.net_of(spark, feed_dir).tables()):
        # Tables that break a check are never published: the job must refuse.
        with pytest.raises(V.IntegrityError):
            jobs.build_network(spark, feed_dir)
        return
    df = getattr(jobs, name)(spark, feed_dir)
    got = df.collect()
    con = duck(feed_dir)
    rel = con.execute(statement(name))
    want = rel.fetchall()
    cols = [d[0] for d in rel.description]
    assert df.columns == cols
    if name in ORDERED:
        assert normalize(got) == normalize(want)
    else:
        assert len(got) == len(want)
        assert as_multiset(got) == as_multiset(want)
