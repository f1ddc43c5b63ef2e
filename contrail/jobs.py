"""Named jobs, each a function of (spark, raw_dir) returning a DataFrame.

``raw_dir`` is the folder holding the raw Parquet tables. Jobs that share
intermediate tables (cleaned legs, the station map, the analysis table) get
them from one :class:`~contrail.pipeline.FlightWarehouse` per folder and Spark
application, so running many jobs builds each table once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.pipeline import FlightWarehouse
from contrail.plans import analysis as A
from contrail.plans import forecast
from contrail.plans import modeling as M
from contrail.plans import cleaning as C
from contrail.plans import profiling as P
from contrail.plans import quality as Q
from contrail.plans import propagation
from contrail.plans import registry as R
from contrail.plans import stations as S
from contrail.plans import surroundings
from contrail.operators.joins import missing_references
from contrail.plans import incremental as I
from contrail.session import kept_work_dir, new_work_dir
from contrail.sources.raw import stream_path
from contrail.streaming.board import read_board, run_board_stream
from contrail.streaming.departures import DepartureMatcher
from contrail.streaming.weather import cleaned_reports, run_weather_stream


def _wh(spark: SparkSession, raw_dir: str) -> FlightWarehouse:
    return FlightWarehouse.for_folder(spark, raw_dir)


# ---------------------------------------------------------------- cleaning

def clean_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed weather observations (unparseable report times are quarantined)."""
    return _wh(spark, raw_dir).clean_weather().select(*C.WEATHER_COLUMNS)


def clean_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dated, zone-aware, sequenced legs without swapped aircraft."""
    return _wh(spark, raw_dir).clean_flights()


def aircraft_leg_sequence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each aircraft's legs in flown order with UTC times, turnaround, swap flag and previous delay."""
    return C.leg_sequence_report(_wh(spark, raw_dir).leg_sequence())


def route_turnaround_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per origin and hour: how scheduled turnaround times are distributed, and how many invite a swap."""
    return propagation.turnaround_profile(aircraft_leg_sequence(spark, raw_dir))


def delay_propagation_chain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of consecutive delayed legs per aircraft, to see how far one late departure carries."""
    return propagation.delay_chains(aircraft_leg_sequence(spark, raw_dir))


def swap_rate_by_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per carrier: legs, legs flown by a swapped aircraft, and their share."""
    return C.swap_rate_by_carrier(_wh(spark, raw_dir).leg_sequence())


def carrier_daily_punctuality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per carrier and date: legs, delayed and swapped-aircraft legs, and their shares."""
    return C.carrier_daily_punctuality(_wh(spark, raw_dir).leg_sequence())


def station_report_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per station and date: reports and the longest stretch without one."""
    return Q.station_report_gaps(_wh(spark, raw_dir).clean_weather())


def registry_lookup_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct registrations flown, with the registry lookup key and page address."""
    return _wh(spark, raw_dir).lookup_list()


def weather_value_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw wind, gust and visibility texts the weather cleaning replaces, with row counts."""
    return Q.weather_value_rejects(_wh(spark, raw_dir).raw.weather_reports)


def tail_prefix_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Registrations seen both with and without the leading 'N', which splits a sequence."""
    return Q.tail_prefix_conflicts(_wh(spark, raw_dir).raw.flight_legs)


def duplicate_flight_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw flight keys delivered more than once: exact repeats or corrections, and which columns differ."""
    return Q.duplicate_flight_report(_wh(spark, raw_dir).raw.flight_legs)


# ---------------------------------------------------------------- stations, aircraft

def match_airport_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active airports with their nearest weather station, name test and review verdicts."""
    return _wh(spark, raw_dir).station_map()


def station_review_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Airports whose nearest station fails the name test and that nobody has reviewed."""
    wh = _wh(spark, raw_dir)
    return S.review_queue(wh.matched_airports(), wh.raw.station_reviews, wh.clean_flights())


def extract_registrations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model, engine, build years and cancellation date from the latest good registry page."""
    return _wh(spark, raw_dir).registrations()


def build_aircraft_ages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aircraft age in whole years at the as-of date from validated registry values."""
    return _wh(spark, raw_dir).aircraft_ages()


def page_failure_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Registry lookups that never gave a usable page, with attempts and the last failure."""
    wh = _wh(spark, raw_dir)
    return wh.page_failures()


def registration_value_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Registry year and date texts that fail validation, for review of the source."""
    return R.value_rejects(_wh(spark, raw_dir).registrations())


# ---------------------------------------------------------------- joins

def flight_star_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned legs with aircraft age and verified departure and arrival stations (stored)."""
    return _wh(spark, raw_dir).star()


def foreign_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Leg origin, destination and aircraft values missing from the station map or ages."""
    wh = _wh(spark, raw_dir)
    flights, smap, ages = wh.clean_flights(), wh.station_map(), wh.aircraft_ages()
    return (missing_references(flights, "origin", smap, "iata_code", "origin_fk")
            .unionByName(missing_references(flights, "dest", smap, "iata_code", "dest_fk"))
            .unionByName(missing_references(flights, "tail_num", ages, "tail_num", "tail_num_fk")))


def build_analysis_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each verified flight with its nearest same-date departure weather report (stored by date)."""
    return _wh(spark, raw_dir).analysis()


def same_day_weather_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every flight paired with every same-date report of its departure station, with the gap."""
    wh = _wh(spark, raw_dir)
    return A.same_day_pairs(wh.star(), wh.clean_weather())


def nearest_weather_join_ties(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each verified flight with every same-date report tied for the smallest gap."""
    wh = _wh(spark, raw_dir)
    return A.nearest_weather_ties(wh.star(), wh.clean_weather(), wh.analysis())


def rank_weather_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each flight's same-day departure-station reports numbered by closeness in time."""
    wh = _wh(spark, raw_dir)
    return A.rank_candidates(wh.star(), wh.clean_weather())


def min_weather_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The smallest gap in minutes from each flight to a same-day departure-station report."""
    wh = _wh(spark, raw_dir)
    return A.min_weather_gap(wh.analysis())


def analysis_row_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows surviving each stage from raw legs to modelling rows."""
    wh = _wh(spark, raw_dir)
    legs = wh.raw.flight_legs
    complete = C.complete_legs(legs)
    ages = wh.aircraft_ages().select("tail_num")
    stages = [
        ("raw_legs", legs),
        ("complete_legs", complete),
        ("zoned_legs", wh.leg_sequence()),
        ("unswapped_legs", wh.clean_flights()),
        ("with_aircraft", wh.clean_flights().join(ages, "tail_num", "inner")),
        ("verified_stations", wh.star()),
        ("matched_report", wh.analysis()),
        ("fresh_report", wh.model_rows()),
    ]
    out = None
    for i, (name, df) in enumerate(stages, start=1):
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- profiles

def _analysis(spark, raw_dir):
    return _wh(spark, raw_dir).analysis()


def delay_share_by_thunderstorm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of delayed departures with and without a thunderstorm at the nearest report."""
    return P.delay_share(_analysis(spark, raw_dir), "dep_thunderstorm")


def delay_share_by_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of on-time and delayed departures per carrier, most delayed first."""
    return P.delay_share_by_carrier(_analysis(spark, raw_dir))


def delay_share_by_gust(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of on-time and delayed departures for the forty lowest gust values."""
    return P.delay_share_lowest(_analysis(spark, raw_dir), "dep_wind_gust_speed", 40)


def delay_share_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of on-time and delayed departures per scheduled departure hour."""
    return P.delay_share(_analysis(spark, raw_dir), "crs_dep_hour")


def delay_share_by_previous_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of delayed departures by whether the aircraft's previous leg was late."""
    return P.delay_share(_analysis(spark, raw_dir), "prev_fl_del")


def delay_crosstab_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """On-time and delayed departures per directed route, with the total."""
    return P.route_crosstab(_analysis(spark, raw_dir))


def top_routes_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty busiest routes ranked by delayed share."""
    return P.top_routes_delay(_analysis(spark, raw_dir), 20)


def top_origins_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty busiest origin airports ranked by delayed share."""
    return P.top_k_delay(_analysis(spark, raw_dir), "origin", 20)


def mean_weather_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean gap in minutes between departure and the nearest report."""
    return P.mean_gap(_analysis(spark, raw_dir))


def weather_gap_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights per gap in minutes to the nearest report."""
    return P.value_counts(_analysis(spark, raw_dir), "dep_w_diff")


def aircraft_age_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights per aircraft age."""
    return P.value_counts(_analysis(spark, raw_dir), "aircraft_age")


def aircraft_age_delay_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delayed share per aircraft age."""
    return P.age_delay_share(_analysis(spark, raw_dir))


def report_freshness_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per departure station: flights, those with a report within 30 minutes, and the mean gap."""
    return P.freshness_by_station(_analysis(spark, raw_dir), A.FRESH_MINUTES)


def box_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outliers of wind speed, hour and age per label."""
    return P.box_statistics(_analysis(spark, raw_dir))


def approx_box_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sketch-based quartiles with exact whiskers and outliers, for very large inputs."""
    return P.approx_box_statistics(_analysis(spark, raw_dir))


def approx_gap_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile gaps per departure station."""
    return P.approx_gap_percentiles(_analysis(spark, raw_dir))


def approx_distinct_aircraft(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier and day."""
    return P.approx_distinct_aircraft(_wh(spark, raw_dir).clean_flights())


def target_correlations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numeric columns of the modelling rows ranked by correlation with the label."""
    return P.target_correlations(_wh(spark, raw_dir).model_rows())


def correlation_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairwise correlations of the label and the four model features."""
    return P.correlation_matrix(_wh(spark, raw_dir).model_rows())


def class_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of on-time and delayed flights among the modelling rows."""
    return P.class_balance(_wh(spark, raw_dir).model_rows())


# ---------------------------------------------------------------- models

def model_input_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The label and four features of the modelling rows (report within 30 minutes)."""
    return M.model_input(_wh(spark, raw_dir).model_table())


def train_test_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Modelling rows with a reproducible 70/30 train or test split."""
    return _wh(spark, raw_dir).model_table().select(*M.FLIGHT_KEY, M.LABEL, *M.FEATURES, "split")


def stratified_folds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Modelling rows with one of ten folds balanced by label."""
    return _wh(spark, raw_dir).model_table().select(*M.FLIGHT_KEY, M.LABEL, "fold")


def class_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Modelling rows with their training weight by class."""
    w0, w1 = M.FINAL_FOREST_WEIGHTS
    t = _wh(spark, raw_dir).model_table()
    return t.select(*M.FLIGHT_KEY, M.LABEL, M.class_weight(F.col(M.LABEL), w0, w1).alias("weight"))


def baseline_confusion_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labels against the rule 'delayed when the previous leg was delayed'."""
    return M.confusion_counts(_wh(spark, raw_dir).model_table(), prediction="prev_fl_del")


def baseline_classification_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the previous-delay rule."""
    return M.classification_report(_wh(spark, raw_dir).model_table(), prediction="prev_fl_del")


def logistic_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """L2-penalized logistic regression fitted on train rows, scored on test rows."""
    wh = _wh(spark, raw_dir)
    model = M.fit_logistic(M.grouped(wh.train_rows()))
    return M.prediction_output(M.score(model, wh.test_rows()))


def decision_tree(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fully grown Gini tree fitted on train rows, scored on test rows."""
    wh = _wh(spark, raw_dir)
    train = wh.train_rows()
    model = M.fit_tree(M.grouped(train))
    return M.prediction_output(M.score_tree(model, train, wh.test_rows()))


def random_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Random forest of 100 trees fitted on train rows, scored on test rows."""
    wh = _wh(spark, raw_dir)
    nodes = M.fit_forest(wh.train_rows(), M.DEFAULT_TREES, M.DEFAULT_SEED)
    return M.prediction_output(M.score_forest(nodes, wh.test_rows()))


def default_model_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the three default models on the test rows."""
    wh = _wh(spark, raw_dir)

    def build() -> DataFrame:
        reports = [M.classification_report(job(spark, raw_dir)).select(F.lit(job.__name__).alias("model"), "*")
                   for job in (logistic_regression, decision_tree, random_forest)]
        return reports[0].union(reports[1]).union(reports[2])
    return wh.stored("default_model_reports", build)


def cross_validated_f1(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean class-1 F1 over ten folds for the three models."""
    rows = M.cross_validated_f1(_wh(spark, raw_dir).model_table(), M.DEFAULT_FOLDS, M.DEFAULT_TREES)
    return spark.createDataFrame(rows, "model string, folds int, f1 double")


def _grid(spark, raw_dir, kind, grid, k):
    wh = _wh(spark, raw_dir)
    train = wh.train_rows().drop("fold")
    # The search keeps counts per fold, never the rows themselves.
    rows = M.grid_search(M.assign_folds(train, k, M.DEFAULT_SEED), kind, grid, k)
    best = next(r[0] for r in rows if r[4] == 1)
    path = wh.path(f"best_{kind}_model")
    if kind == "logistic":
        weight = M.class_weight(F.col(M.LABEL), 1.0 - best, best)
        M.fit_logistic(M.grouped(train, weight)).write().overwrite().save(path)
    else:
        M.fit_forest(train, M.DEFAULT_TREES, M.DEFAULT_SEED, (1.0 - best, best)).write.mode("overwrite").parquet(path)
    return spark.createDataFrame(rows, "w1 double, w0 double, folds int, f1 double, best int")


def grid_search_logistic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class weights of the logistic model chosen by ten-fold F1 (best model stored)."""
    return _grid(spark, raw_dir, "logistic", M.LOGISTIC_GRID, 10)


def grid_search_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class weights of the forest chosen by five-fold F1 (best model stored)."""
    return _grid(spark, raw_dir, "forest", M.FOREST_GRID, 5)


def _weighted_predictions(spark, raw_dir, kind):
    wh = _wh(spark, raw_dir)

    def build() -> DataFrame:
        if kind == "forest":
            nodes = M.fit_forest(wh.train_rows(), M.FINAL_FOREST_TREES, M.DEFAULT_SEED, M.FINAL_FOREST_WEIGHTS)
            return M.prediction_output(M.score_forest(nodes, wh.test_rows()))
        weight = M.class_weight(F.col(M.LABEL), *M.FINAL_LOGISTIC_WEIGHTS)
        return M.prediction_output(M.score(M.fit_logistic(M.grouped(wh.train_rows(), weight)), wh.test_rows()))
    scored = wh.stored(f"weighted_{kind}_predictions", build)
    wh.stored(f"weighted_{kind}_report", lambda: M.classification_report(scored))
    return scored


def weighted_logistic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Final class-weighted logistic model's test predictions (report stored)."""
    return _weighted_predictions(spark, raw_dir, "logistic")


def weighted_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Final class-weighted 50-tree forest's test predictions (report stored)."""
    return _weighted_predictions(spark, raw_dir, "forest")


def predict_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole modelling job from the raw tables: scored test flights (stored
    with a classification report)."""
    return _weighted_predictions(spark, raw_dir, "forest")


def build_forecast_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model features as known three hours before each departure (stored)."""
    wh = _wh(spark, raw_dir)
    return wh.stored("forecast_table", lambda: forecast.forecast_table(
        wh.star(), wh.leg_sequence(), wh.raw.airport_zones, wh.clean_weather()))


def forecast_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delays of the later period forecast from the earlier one (stored with a classification report)."""
    wh = _wh(spark, raw_dir)
    scored = wh.stored("delay_forecasts", lambda: forecast.forecast_delays(build_forecast_table(spark, raw_dir)))
    wh.stored("delay_forecasts_report", lambda: M.classification_report(scored))
    return scored


def backtest_retraining(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Past weeks forecast with weekly retraining and without, to compare both (forecasts stored)."""
    wh = _wh(spark, raw_dir)
    forecasts, trained = forecast.backtest(build_forecast_table(spark, raw_dir))
    return forecast.backtest_report(wh.stored("backtest_forecasts", lambda: forecasts), trained)


# ---------------------------------------------------------------- around a departure

def build_airport_load_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Traffic scheduled around each departure at its airport (stored)."""
    wh = _wh(spark, raw_dir)
    return wh.stored("airport_load", lambda: surroundings.airport_load(wh.raw.flight_legs))


def build_late_connection_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per departure, the carrier's inbound flights that feed it and those too late for it (stored)."""
    wh = _wh(spark, raw_dir)
    return wh.stored("late_connections", lambda: surroundings.late_connections(wh.leg_sequence()))


def build_arrival_weather_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each analysed flight with the arrival-station report nearest its scheduled arrival (stored)."""
    wh = _wh(spark, raw_dir)
    return wh.stored("arrival_weather", lambda: surroundings.arrival_weather(wh.analysis(), wh.clean_weather()))


def storm_delay_aftermath(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of delayed departures by hours since the last thunderstorm report at the airport."""
    wh = _wh(spark, raw_dir)
    return surroundings.storm_aftermath(wh.analysis(), wh.clean_weather())


# ---------------------------------------------------------------- streams, increments

def _stream_dir(spark: SparkSession, raw_dir: str, name: str) -> str:
    """Where a stream keeps its progress and tables: with a fixed work folder, a later
    run goes on from there."""
    source = hashlib.sha256(raw_dir.encode()).hexdigest()[:16]
    return kept_work_dir(spark, f"{name}-{source}") or new_work_dir(spark, name)


def weather_stream_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weather reports cleaned by a stream over the raw report files."""
    work = _stream_dir(spark, raw_dir, "weather_stream")
    run_weather_stream(spark, stream_path(spark, raw_dir, "weather_reports"), f"{work}/clean",
                       f"{work}/quarantine", f"{work}/checkpoint")
    return cleaned_reports(spark, f"{work}/clean")


def live_origin_delay_board(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per origin and date: flights, delayed and cancelled, kept by a stream over raw legs."""
    work = _stream_dir(spark, raw_dir, "delay_board")
    run_board_stream(spark, stream_path(spark, raw_dir, "flight_legs"), f"{work}/state", f"{work}/board",
                     f"{work}/checkpoint")
    return read_board(spark, f"{work}/board")


def departure_weather_stream_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights matched to their nearest departure report while legs and reports stream in."""
    wh = _wh(spark, raw_dir)
    work = _stream_dir(spark, raw_dir, "departure_stream")
    matcher = DepartureMatcher(spark, work, wh.raw.airport_zones, wh.all_airport_station_map(),
                               wh.aircraft_ages())
    matcher.run(stream_path(spark, raw_dir, "flight_legs"), stream_path(spark, raw_dir, "weather_reports"))
    return matcher.result()


def incremental_flight_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Legs of the period from the cut date, cleaned by continuing the stored earlier run."""
    wh = _wh(spark, raw_dir)
    work = new_work_dir(spark, "incremental")
    table, state = f"{work}/clean_flights", f"{work}/aircraft_state"
    legs, zones = wh.raw.flight_legs, wh.raw.airport_zones
    cut = I.DEFAULT_CUT
    I.run_first_period(legs, zones, table, state, cut)
    I.run_period(legs, zones, table, state, cut)
    out = spark.read.parquet(table).filter(F.col("crs_dep_date") >= F.lit(cut))
    return out.select(*C.CLEAN_FLIGHT_COLUMNS)
