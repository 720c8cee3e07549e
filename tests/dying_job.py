"""A CLI test job whose source injects a failure into the first attempt of every task."""

from pyspark import TaskContext

from daytally import BY_DATE
from daytally.plans.daily import run_day
from daytally.plans.intake import load_validated

ROWS_PER_DATE = 60_000


def main(warehouse, _):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            yield batch

    date_expr = "element_at(array('2025-05-01', '2025-05-02', 'soon'), (id % 3 + 1)::int) AS date"
    df = warehouse.spark.range(3 * ROWS_PER_DATE, numPartitions=2)
    df = df.selectExpr("id", "'mug' AS name", "0.5::double AS value", date_expr)
    source_df = df.mapInArrow(fail_first_attempt, df.schema)
    warehouse.table("unshuffled", BY_DATE).append(source_df, rebalance=False)
    load_validated(warehouse, source_df, "validated")
    run_day(warehouse, source_df, "daily", "2025-05-01", retries=0)
