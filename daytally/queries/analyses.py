"""Reports, estimates and models built on the product feed."""

from pyspark.sql import DataFrame, SparkSession

from daytally.models.expected_values import predict_values
from daytally.models.trends import fit_product_trends, forecast_daily_totals
from daytally.queries.common import (
    DATED_FEED_SQL,
    STATISTICS_SQL,
    VALID_DATE_SQL,
    calendar_sql,
    new_warehouse,
)
from daytally.queries.corrections import LISTED_NAMES_SQL
from daytally.reports.estimates import (
    estimate_distinct_products,
    estimate_quantiles,
    find_frequent_products,
    sketch_daily_products,
)
from daytally.reports.products import rank_products, summarize_products
from daytally.reports.quality import check_volumes, measure_delays, profile_dates
from daytally.reports.requests import evaluate_analysis_requests, reconcile_loads
from daytally.reports.totals import (
    overall_statistics,
    roll_up_periods,
    compute_daily_trend,
)
from daytally.sources.inputs import read_input


def _read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "product_feed")


OVERALL_STATISTICS_SQL = f"""
    SELECT count(*) AS row_count, count(value) AS value_count, {STATISTICS_SQL} FROM product_feed"""


def overall_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, sum and mean over the whole feed."""
    return overall_statistics(_read_feed(spark, sf_dir))


STATISTICS_BY_PERIOD_SQL = f"""
    WITH dated AS {DATED_FEED_SQL}
    SELECT 'week' AS period, date_trunc('week', day)::DATE::VARCHAR AS period_start,
        count(DISTINCT day) AS day_count, {STATISTICS_SQL} FROM dated GROUP BY 2
    UNION ALL SELECT 'month', date_trunc('month', day)::DATE::VARCHAR,
        count(DISTINCT day), {STATISTICS_SQL} FROM dated GROUP BY 2
    UNION ALL SELECT 'all', 'all', count(DISTINCT day), {STATISTICS_SQL} FROM dated"""


def period_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the daily results by week, by month and overall."""
    return roll_up_periods(_read_feed(spark, sf_dir))


DAILY_TREND_SQL = f"""
    SELECT date, total_value,
        sum(total_value) OVER (ORDER BY day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_total,
        total_value / nullif(previous_total, 0) AS change_ratio,
        sum(total_value) OVER (ORDER BY day RANGE 6 PRECEDING) AS week_total,
        sum(total_value) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS month_to_date
    FROM (SELECT date, day, sum(value) AS total_value FROM {DATED_FEED_SQL} GROUP BY ALL)"""


def daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each date's total with its day-over-day ratio, rolling 7-day total and month-to-date total."""
    return compute_daily_trend(_read_feed(spark, sf_dir))


VOLUME_RATINGS_SQL = f"""
    SELECT date, row_count,
        CASE WHEN count(*) OVER earlier = 7 THEN median(row_count) OVER earlier END::BIGINT AS usual_rows,
        CASE WHEN row_count = 0 THEN 'empty' WHEN row_count * 2 < usual_rows THEN 'low'
            WHEN row_count > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
    FROM (
        SELECT date, count(received_at) AS row_count
        FROM {calendar_sql("2025-03-01", "2025-05-31")} LEFT JOIN product_feed USING (date) GROUP BY date)
    WINDOW earlier AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def daily_volume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check daily row counts from March to May, flagging days that are empty or unusually low or high."""
    return check_volumes(_read_feed(spark, sf_dir), "2025-03-01", "2025-05-31")


DATE_PROFILES_SQL = f"""
    SELECT date, {VALID_DATE_SQL} AS valid_date, count(*) AS row_count,
        count(*) - count(id) AS null_ids, count(*) - count(name) AS null_names, count(*) - count(value) AS null_values,
        count(DISTINCT id) AS distinct_ids, count(*) - count(DISTINCT (id, name, value)) AS repeated_rows,
        min(value) AS min_value, max(value) AS max_value
    FROM product_feed GROUP BY date"""


def daily_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, duplicates and value range per date string, including invalid dates that daily runs skip."""
    return profile_dates(_read_feed(spark, sf_dir))


ARRIVALS_BY_DELAY_SQL = f"""
    SELECT *, sum(row_count) OVER (ORDER BY delay_days) / sum(row_count) OVER () AS share_arrived
    FROM (
        SELECT (received_at::DATE - day)::INT AS delay_days, count(*) AS row_count, sum(value) AS total_value
        FROM {DATED_FEED_SQL} GROUP BY 1)"""


def arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays, to help size the lookback window for reloads."""
    return measure_delays(_read_feed(spark, sf_dir))


ANALYSIS_REQUEST_RESULTS_SQL = f"""
    WITH requests AS (
        SELECT request_id, date_arg,
            regexp_full_match(date_arg, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                AND date_arg >= '0001' AND try_cast(date_arg AS DATE) IS NOT NULL AS readable
        FROM run_requests WHERE job = 'analyze')
    SELECT request_id, date_arg,
        CASE WHEN date IS NOT NULL THEN 'ok' WHEN readable THEN 'no_data' ELSE 'bad_date' END AS status,
        record_count, total_value, avg_value
    FROM requests
    LEFT JOIN (SELECT date, {STATISTICS_SQL} FROM product_feed GROUP BY date) ON readable AND date = date_arg"""


def analyze_requested_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the whole backlog of analysis requests in a single job."""
    return evaluate_analysis_requests(
        read_input(spark, sf_dir, "run_requests"), _read_feed(spark, sf_dir)
    )


RECONCILED_DATES_SQL = f"""
    SELECT date, loaded_at, count(*) AS source_rows,
        count(*) FILTER (received_at <= loaded_at) AS loaded_rows, source_rows - loaded_rows AS missing_rows,
        sum(value) FILTER (loaded_at IS NULL OR received_at > loaded_at) AS missing_value,
        CASE WHEN loaded_at IS NULL THEN 'never_loaded' WHEN missing_rows > 0 THEN 'stale' ELSE 'complete' END AS status
    FROM {DATED_FEED_SQL}
    LEFT JOIN (
        SELECT date_arg AS date, max(requested_at) AS loaded_at FROM run_requests WHERE job = 'extract' GROUP BY 1
    ) USING (date)
    GROUP BY date, loaded_at"""


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the dates that need a reload because they were never extracted or rows arrived after the last extract."""
    return reconcile_loads(
        _read_feed(spark, sf_dir), read_input(spark, sf_dir, "run_requests")
    )


PRODUCT_SUMMARIES_SQL = f"""
    SELECT id, listed_name AS name, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT date) AS day_count, {STATISTICS_SQL}
    FROM {DATED_FEED_SQL} LEFT JOIN {LISTED_NAMES_SQL} USING (id) WHERE id IS NOT NULL GROUP BY id, listed_name"""


def product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one row per product with its name from the product list and its statistics across all dates."""
    warehouse = new_warehouse(spark, sf_dir)
    summaries_df = summarize_products(
        warehouse.read("product_feed"), warehouse.read("product_names")
    )
    warehouse.table("product_summaries").replace(summaries_df, rebalance=False)
    return warehouse.read("product_summaries")


TOP_PRODUCTS_SQL = f"""
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY round(sum(value), 6) DESC, id)::INT AS place,
        id, count(*) AS row_count, sum(value) AS total_value
    FROM {DATED_FEED_SQL} WHERE id IS NOT NULL AND value IS NOT NULL GROUP BY date, id QUALIFY place <= 10"""


def top_products_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by total value for each date."""
    return rank_products(_read_feed(spark, sf_dir))


def approx_distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sketch per date, then use the sketches to estimate distinct products per date, month and overall."""
    sketch_table = new_warehouse(spark, sf_dir).table("product_sketches")
    sketch_table.replace(
        sketch_daily_products(_read_feed(spark, sf_dir)), rebalance=False
    )
    return estimate_distinct_products(sketch_table.read())


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each date's median and upper percentiles, which are more robust to outliers than the mean."""
    return estimate_quantiles(_read_feed(spark, sf_dir))


def approx_frequent_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products that account for at least 1% of the rows, with estimated counts."""
    return find_frequent_products(_read_feed(spark, sf_dir))


TOTAL_FORECAST_SQL = f"""
    WITH totals AS (
        SELECT isodow(day) AS weekday, day - DATE '2025-06-01' AS x, sum(value) AS total
        FROM {DATED_FEED_SQL} WHERE date < '2025-06-01' GROUP BY day HAVING total > 0 AND isfinite(total)),
    weekdays AS (
        SELECT weekday, count(*) AS days, avg(x) AS mean_x, avg(ln(total)) AS mean_y FROM totals GROUP BY weekday),
    fit AS (
        SELECT coalesce(sum((x - mean_x) * (ln(total) - mean_y)) / nullif(sum((x - mean_x) ** 2), 0), 0) AS slope
        FROM totals JOIN weekdays USING (weekday))
    SELECT date, coalesce(days, 0) AS training_days,
        exp(mean_y + (SELECT slope FROM fit) * (day - DATE '2025-06-01' - mean_x)) AS forecast_total
    FROM {calendar_sql("2025-06-01", "2025-06-14")} LEFT JOIN weekdays ON weekday = isodow(day)"""


def daily_total_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily totals for the first two weeks of June from the trend and day-of-week seasonality."""
    return forecast_daily_totals(_read_feed(spark, sf_dir), "2025-06-01")


PRODUCT_TRENDS_SQL = f"""
    SELECT id, row_count, day_count,
        CASE WHEN day_count = 1 THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_per_day,
        CASE WHEN day_count = 1 THEN mean ELSE intercept END AS forecast_value
    FROM (
        SELECT id, count(*) AS row_count, count(DISTINCT day) AS day_count, avg(value) AS mean,
            regr_slope(value, day - DATE '2025-06-01') AS slope,
            regr_intercept(value, day - DATE '2025-06-01') AS intercept
        FROM {DATED_FEED_SQL} WHERE id IS NOT NULL AND isfinite(value) AND date < '2025-06-01' GROUP BY id)"""


def product_value_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear trend to each product's values and extrapolate it to June 1."""
    return fit_product_trends(_read_feed(spark, sf_dir), "2025-06-01")


def expected_value_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the value for each product and date from May onwards, using a model trained on earlier dates."""
    return predict_values(_read_feed(spark, sf_dir), "2025-05-01")
