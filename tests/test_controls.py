import pytest
from pyspark.sql import functions as F

from tallyhouse.audits.controls import check_control_totals
from tallyhouse.operators.matching import reconcile
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.sources.tables import read_ledger, read_lines
from tests.support.tables import make_order_line, make_payment

FAULT_INJECTORS = {
    "a lost matched row": lambda df: df.filter("order_id != 'A'"),
    "a lost orphan": lambda df: df.filter("order_id != 'C'"),
    "a wrong cent": lambda df: df.withColumn("difference", F.expr("difference + 0.01")),
}


@pytest.mark.parametrize("fault", FAULT_INJECTORS)
def test_unbalanced_control_totals_fail_job(spark, books, fault):
    data_dir = books(
        [make_order_line("A", "10"), make_order_line("B", "5")],
        [make_payment("A", "10"), make_payment("C", "0")],
    )
    orders_df = deduplicate_order_lines(
        read_lines(spark, data_dir), extras=[F.count("*").alias("line_count")]
    )
    ledger_df = read_ledger(spark, data_dir)
    with pytest.raises(Exception, match="control totals do not balance"):
        check_control_totals(
            orders_df,
            ledger_df,
            FAULT_INJECTORS[fault](reconcile(orders_df, ledger_df)),
        ).count()
