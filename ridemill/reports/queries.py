"""Named queries that run each report against the input tables.

Monthly reports read the year's twelve deliveries; the others read every row of `trips`.
"""

from pyspark.sql import DataFrame, SparkSession

from ridemill.functions.providers import PROVIDERS
from ridemill.functions.storage import row_position_hash
from ridemill.operators.cleaning import add_pickup_month
from ridemill.operators.sampling import stratified_sample
from ridemill.reports import (
    bases,
    demand,
    estimates,
    fares,
    geography,
    market,
    money,
    quality,
    service,
    vehicles,
)
from ridemill.schema import FARE, ROUTE, TIMESTAMPS
from ridemill.scratch import new_scratch_folder, new_scratch_table
from ridemill.sinks.warehouse import write_table
from ridemill.sources.tables import YEAR, read_deliveries, read_table, read_trips


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the year's delivered trips as the control total for downstream stages."""
    return market.trip_count(read_deliveries(spark, data_dir))


def trips_by_service_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per provider and pickup month."""
    return market.trips_by_service_month(
        add_pickup_month(read_deliveries(spark, data_dir))
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers with their share of the year's trips."""
    return market.market_share(read_deliveries(spark, data_dir))


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the distribution of the year's trips by delivery month."""
    return market.monthly_distribution(read_deliveries(spark, data_dir))


def monthly_provider_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show Uber's and Lyft's monthly market share."""
    return market.monthly_provider_drilldown(
        read_deliveries(spark, data_dir), ["Uber", "Lyft"]
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize trip counts and fares for every combination of the dashboard's filters."""
    table, path = new_scratch_table(spark, "dashboard_cube")
    cube = market.dashboard_cube(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    write_table(cube, table, path)
    return spark.table(table)


def market_share_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market share by trips, distance, time, fares and pay."""
    return market.market_share_by_measure(read_deliveries(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each provider's month-over-month growth and year-to-date share."""
    return market.month_over_month_growth(read_deliveries(spark, data_dir))


def year_over_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the new year's deliveries with the same months a year earlier."""
    next_year_trips = read_deliveries(spark, data_dir, "later_trips", YEAR + 1)
    return market.year_over_year_share(
        read_deliveries(spark, data_dir), next_year_trips, YEAR
    )


def rolling_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily trip count and trailing seven-day share."""
    return demand.rolling_daily_share(read_trips(spark, data_dir), YEAR)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each provider's demand by weekday and hour."""
    return demand.weekday_hour_demand(read_trips(spark, data_dir), YEAR)


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each zone's daily pickups relative to the previous four weeks."""
    return demand.zone_demand_spikes(read_trips(spark, data_dir), YEAR)


def zone_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leading provider and market concentration in each zone."""
    return geography.zone_market_leaders(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's ten busiest routes in every month."""
    return geography.top_routes(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough-level origin-destination matrix."""
    return geography.borough_flows(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider shares and fees for trips to and from each airport."""
    return geography.airport_traffic(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def route_rush_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much slower each route is in weekday rush hours."""
    return geography.route_rush_hour_slowdown(read_trips(spark, data_dir))


def monthly_revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rider payments and take rate per provider and month."""
    return money.monthly_revenue_statement(read_deliveries(spark, data_dir))


def driver_pay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay per mile and per hour by provider and time of day."""
    return money.driver_pay_rates(read_trips(spark, data_dir))


def tipping_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often and how much riders tip in each distance band."""
    return money.tipping_by_distance(read_trips(spark, data_dir))


def rival_fare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Lyft fare with the most recent Uber fare on the same route."""
    return fares.rival_fare_gap(
        read_trips(spark, data_dir), licence="HV0005", rival_licence="HV0003"
    )


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers relative to each route's median."""
    return fares.fare_outliers_by_route(read_trips(spark, data_dir))


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's fare distribution with the previous month's."""
    return fares.fare_distribution_drift(read_deliveries(spark, data_dir))


def shared_and_accessible_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts and fulfilment rates for shared and wheelchair-accessible rides."""
    return service.shared_and_accessible_rides(read_deliveries(spark, data_dir))


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact wait time percentiles per provider, borough and wheelchair request."""
    return service.wait_time_percentiles(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per provider and day."""
    return vehicles.peak_concurrent_trips(read_trips(spark, data_dir))


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each trip's duration to the clock hours it overlaps."""
    return vehicles.occupied_time_by_hour(read_trips(spark, data_dir))


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak excess of pickups over drop-offs per zone and day."""
    return vehicles.zone_vehicle_balance(read_trips(spark, data_dir))


def attribute_trips_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trip's provider against the one its base was registered to."""
    return bases.attribute_trips_by_base(
        read_trips(spark, data_dir), read_table(spark, data_dir, "bases")
    )


def base_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a registered base reported no trips."""
    return bases.base_reporting_gaps(
        read_trips(spark, data_dir), read_table(spark, data_dir, "bases"), YEAR
    )


def map_licence_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which unknown or badly formatted licence codes are classified as Others."""
    return quality.map_licence_codes(read_table(spark, data_dir, "trips"), PROVIDERS)


def audit_null_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many missing values cleaning fills per file, and the effect on column means."""
    return quality.audit_null_fills(read_table(spark, data_dir, "trips"))


def delivery_vs_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between pickup month and delivery month."""
    return quality.delivery_vs_pickup_month(read_deliveries(spark, data_dir), YEAR)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw trip column."""
    return quality.profile_columns(
        read_table(spark, data_dir, "trips").drop("source_file")
    )


def approx_distinct_trips_and_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per month and year from small stored summaries."""
    path = new_scratch_folder(spark, "month_summaries")
    estimates.store_month_summaries(read_deliveries(spark, data_dir), path)
    return estimates.distinct_estimates(spark, path)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per provider and month."""
    return estimates.approx_fare_quantiles(read_deliveries(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all trips."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir))


def sampled_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market share from a 10% sample, with a margin of error."""
    return estimates.sampled_market_share(read_deliveries(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% stratified sample that covers every file and provider."""
    strata = ["source_file", "service_name"]
    sample = stratified_sample(
        read_trips(spark, data_dir), strata, one_in=100, lot=row_position_hash()
    )
    return sample.selectExpr(
        *strata,
        "stratum_rows AS stratum_trips",
        *TIMESTAMPS,
        *ROUTE,
        "trip_miles",
        FARE
    )
