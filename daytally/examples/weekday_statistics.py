"""Example custom job that computes the count, sum and mean per weekday rather than per date.

python -m daytally job daytally.examples.weekday_statistics --table product_feed --output by_weekday
"""

import argparse

from pyspark.sql import functions as F

from daytally import Warehouse
from daytally.functions.dates import pad_date, filter_valid_dates
from daytally.functions.statistics import statistics_aggregates


def main(warehouse: Warehouse, arguments: list[str]) -> None:
    parser = argparse.ArgumentParser(
        description="Count, sum and mean per weekday, where 1 is Monday"
    )
    parser.add_argument("--table", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--since", type=pad_date, help="first date to include")
    options = parser.parse_args(arguments)

    df = filter_valid_dates(warehouse.read(options.table))
    if options.since:
        df = df.filter(F.col("date") >= options.since)
    weekday = (F.weekday(F.col("date").cast("date")) + 1).alias("weekday")
    warehouse.table(options.output).replace(
        df.groupBy(weekday).agg(*statistics_aggregates())
    )
