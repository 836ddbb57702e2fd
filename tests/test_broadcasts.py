"""Tables that grow with data volume must not be broadcast, regardless of Spark's size estimate.

Broadcasting would collect them on the driver.
"""

import re

import pytest

from tallyhouse.catalog import JOBS
from tests.support.tables import make_order_line, make_payment


@pytest.mark.parametrize("job", ["orphan_amount_candidates", "orphan_assignment"])
def test_orphans_join_unpaid_orders_without_broadcast(spark, books, capsys, job):
    pairs_df = JOBS[job](
        spark,
        books(
            [make_order_line("A", "20"), make_order_line("B", "90")],
            [make_payment("?", "21")],
        ),
    )
    assert [(pair.settlement_row, pair.order_row) for pair in pairs_df.collect()] == [
        (1, 1)
    ]
    pairs_df.explain()
    assert set(re.findall(r"(\w+Join) .* Inner", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }
