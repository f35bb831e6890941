"""Trip-level models for duration, tip probability and driver pay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import has_plausible_length, is_finite, is_positive
from ridemill.functions.times import picked_up_in
from ridemill.models.cell_regression import Features, fit_on_cells
from ridemill.operators.zones import add_zone_columns
from ridemill.schema import FARE, ROUTE

# Fallback when there is no training data: 15 miles per hour.
_DEFAULT_SECONDS_PER_MILE = 240

# Effects on duration and pay are multiplicative, so both are modelled on a log scale, which also dampens outliers.
_DURATION_FEATURES = Features(
    categories={
        "hour_no": "hour(pickup_datetime)",
        "weekend": "weekday(pickup_datetime) >= 5",
        "start_area": "pickup_area",
        "end_area": "dropoff_area",
    },
    numbers={
        "log_miles": "log1p(trip_miles)",
        "log_miles_squared": "pow(log1p(trip_miles), 2)",
    },
    bins=("floor(3 * log1p(trip_miles))",),
)

_TIPPING_FEATURES = Features(
    categories={
        "provider": "service_name",
        "start_area": "pickup_area",
        "end_area": "dropoff_area",
        "shared": "shared_request_flag <=> 'Y'",
        "quarter_of_day": "hour(pickup_datetime) div 6",
    },
    numbers={"log_fare": f"log1p(least({FARE}, 150))"},
    bins=("floor(2 * log_fare)",),
)

_PAY_FEATURES = Features(
    categories={"provider": "service_name", "month_no": "month(pickup_datetime)"},
    numbers={
        "log_miles": "log1p(trip_miles)",
        "log_minutes": "log1p(trip_time / 60)",
        "log_miles_squared": "pow(log1p(trip_miles), 2)",
        "log_minutes_squared": "pow(log1p(trip_time / 60), 2)",
        "log_product": "log1p(trip_miles) * log1p(trip_time / 60)",
    },
    bins=("floor(6 * log_miles)", "floor(6 * log_minutes)"),
)


def _add_area_columns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pickup_area` and `dropoff_area` (borough and service zone), null for zones missing from the lookup."""
    area_expr = "concat_ws('/', 'area', borough, service_zone)"
    enriched_df = add_zone_columns(trips, zones, "pulocationid", pickup_area=area_expr)
    return add_zone_columns(enriched_df, zones, "dolocationid", dropoff_area=area_expr)


def predict_trip_time(
    trips: DataFrame, zones: DataFrame, year: int, first_scored_month: int = 11
) -> DataFrame:
    """Train on the months before `first_scored_month` and return `predicted_seconds` for the rest of the year."""
    valid_df = _add_area_columns(
        trips.filter(picked_up_in(year) & has_plausible_length()), zones
    )
    is_scored = F.month("pickup_datetime") >= first_scored_month
    model = fit_on_cells(
        valid_df.filter(~is_scored), _DURATION_FEATURES, F.log("trip_time")
    )
    return model.predict(valid_df.filter(is_scored), "log_seconds").selectExpr(
        "pickup_datetime",
        *ROUTE,
        "trip_miles",
        "trip_time",
        f"coalesce(exp(log_seconds), trip_miles * {_DEFAULT_SECONDS_PER_MILE}) AS predicted_seconds",
    )


def predict_tipping(
    trips: DataFrame, zones: DataFrame, year: int, first_scored_month: int = 11
) -> DataFrame:
    """Train on the months before `first_scored_month` and return `tip_probability` for the rest of the year."""
    valid_df = trips.filter(
        picked_up_in(year)
        & is_positive(FARE)
        & is_finite("tips")
        & (F.col("tips") >= 0)
    )
    labelled_df = _add_area_columns(valid_df, zones).withColumn(
        "tipped", F.col("tips") > 0
    )
    is_scored = F.month("pickup_datetime") >= first_scored_month
    model = fit_on_cells(
        labelled_df.filter(~is_scored),
        _TIPPING_FEATURES,
        F.col("tipped").cast("int"),
        "binomial",
    )
    return model.predict(labelled_df.filter(is_scored), "chance").selectExpr(
        "pickup_datetime",
        *ROUTE,
        FARE,
        "tipped",
        "coalesce(chance, 0.5D) AS tip_probability",
    )


def impute_driver_pay(trips: DataFrame, holdout_interval: int = 5) -> DataFrame:
    """Estimate every trip's pay from its distance and duration, and impute missing pay with the estimate.

    Days of the month divisible by `holdout_interval` are held out for evaluation. Zero pay and
    clawbacks are also excluded from training, as they do not reflect pay rates.
    """
    valid_df = trips.filter(
        F.col("pickup_datetime").isNotNull() & has_plausible_length()
    ).withColumns(
        {
            "reported_pay": F.when(is_finite("driver_pay"), F.col("driver_pay")),
            "held_out": F.dayofmonth("pickup_datetime") % holdout_interval == 0,
        }
    )
    model = fit_on_cells(
        valid_df.filter("NOT held_out AND reported_pay > 0"),
        _PAY_FEATURES,
        F.log("reported_pay"),
    )
    return (
        model.predict(valid_df, "log_pay")
        .withColumn("estimated_pay", F.zeroifnull(F.exp("log_pay")))
        .withColumn("filled_pay", F.coalesce("reported_pay", "estimated_pay"))
        .select(
            "pickup_datetime",
            "trip_miles",
            "trip_time",
            "reported_pay",
            "held_out",
            "estimated_pay",
            "filled_pay",
        )
    )
