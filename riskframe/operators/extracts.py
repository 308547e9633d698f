"""Dated customer extracts: current rows, histories, segment migration and alerts, loan vintages, spend forecasts.

Extracts arrive repeated, corrected and late.  Every operator therefore decides by Extract_Date and
then Extract_ID, never by the order of arrival; should two rows agree in both, the greater row counts, so
the result is still the same however the rows lie.  Rows without Extract_Date describe no known day
and are left out.  A customer has at most one row per day after ``one_per_day``, which combines rows
before they are shuffled, so the windows over a customer's days stay small even if one
customer holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.features import HIGH_RISK, LOW_RISK, MEDIUM_RISK, SEGMENTS, debt_to_income, risk_segment
from riskframe.functions.numeric import half_up_ratio
from riskframe.operators.order_stats import join_null_safe

KEY, DAY, ARRIVAL = "Customer_ID", "Extract_Date", "Extract_ID"
TRACKED = ["Branch", "Card_Type", "Loan_Status", "Customer_Churn"]


def dated(extracts: DataFrame) -> DataFrame:
    return extracts.filter(F.col(DAY).isNotNull())


def _greatest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key the row that comes last by ``order`` and then by all its other columns."""
    others = [c for c in rows.columns if c not in {*keys, *order}]
    ranked = F.struct(*[c for c in order if c not in keys], *others)
    return rows.groupBy(*keys).agg(F.max(ranked).alias("_row")).select(*keys, "_row.*").select(*rows.columns)


def current_rows(extracts: DataFrame) -> DataFrame:
    """Each customer's row with the latest Extract_Date and then the highest Extract_ID, unchanged."""
    return _greatest(dated(extracts), [KEY], [DAY, ARRIVAL])


def one_per_day(extracts: DataFrame) -> DataFrame:
    """The row with the highest Extract_ID for each customer and day."""
    return _greatest(dated(extracts), [KEY, DAY], [ARRIVAL])


def tracked_states(extracts: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """What ``validity_periods`` needs of the extracts: the tracked values of each customer and day."""
    return one_per_day(extracts.select(KEY, DAY, ARRIVAL, *tracked))


def validity_periods(states: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Periods in which a customer's tracked values stay the same, from one row per customer and day.

    Valid_To is the start of the customer's next period (exclusive), null for the last one.  Nulls count
    as equal, and a value that returns after a change starts a new period.
    """
    by_day = Window.partitionBy(KEY).orderBy(DAY)
    now = F.struct(*tracked)
    starts = states.withColumn("_before", F.lag(now).over(by_day)).withColumn("_first", F.row_number().over(by_day) == 1)
    starts = starts.filter(F.col("_first") | ~F.col("_before").eqNullSafe(now))
    return starts.select(
        KEY, F.col(DAY).alias("Valid_From"), F.lead(DAY).over(by_day).alias("Valid_To"), *tracked)


def refreshed_periods(periods: DataFrame, states: DataFrame, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Periods and states after a further delivery of extracts, rebuilding only the customers in it.

    Gives what a build from all rows gives: a late row may split, move or join earlier periods.
    """
    new = tracked_states(delivery)
    touched = new.select(KEY).distinct()
    states = one_per_day(states.unionByName(new))
    rebuilt = validity_periods(states.join(touched, KEY, "left_semi"))
    return periods.join(touched, KEY, "left_anti").unionByName(rebuilt), states


def _month(day: str) -> F.Column:
    return F.trunc(day, "month")


def _months_between(later: F.Column, earlier: F.Column) -> F.Column:
    """Calendar months from one date's month to another's."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def months(extracts: DataFrame, days: str = DAY) -> DataFrame:
    """Every calendar month (first day, and number from 0) between the table's earliest and latest date."""
    span = extracts.agg(F.min(days).alias("low"), F.max(days).alias("high")).first()
    count = (span["high"].year - span["low"].year) * 12 + span["high"].month - span["low"].month + 1 if span["low"] else 0
    start = F.lit(span["low"].replace(day=1) if span["low"] else None).cast("date")
    return extracts.sparkSession.range(count).select(F.add_months(start, F.col("id").cast("int")).alias("Month"), F.col("id").cast("int").alias("Number"))


def month_end_rows(extracts: DataFrame, columns: Sequence[F.Column]) -> DataFrame:
    """(Customer_ID, Month, columns) of the last row in each month that has one for the customer."""
    rows = dated(extracts).select(KEY, _month(DAY).alias("Month"), F.struct(DAY, ARRIVAL, *columns).alias("_row"))
    return rows.groupBy(KEY, "Month").agg(F.max("_row").alias("_row")).select(KEY, "Month", "_row.*").drop(DAY, ARRIVAL)


def risk_migration(extracts: DataFrame) -> DataFrame:
    """Customers by risk segment at the previous month's end and at this month's end.

    A customer missing from a month's extract keeps the earlier segment.  Such months get no rows: a stay
    adds one where it begins and takes one away where it ends, and running sums over the months, per
    segment, fill in the rest.
    """
    segment = risk_segment(dti=debt_to_income()).alias("To_Segment")
    known = month_end_rows(extracts, [segment])
    by_month = Window.partitionBy(KEY).orderBy("Month")
    known = known.withColumn("From_Segment", F.lag("To_Segment").over(by_month)).withColumn("_next", F.lead("Month").over(by_month))
    moves = known.filter(F.col("From_Segment").isNotNull()).groupBy("Month", "From_Segment", "To_Segment").agg(F.count("*").alias("Customers"))
    stays = known.select(
        F.col("To_Segment").alias("_segment"),
        F.explode(F.array(F.struct(F.add_months("Month", 1).alias("Month"), F.lit(1).alias("_change")),
                          F.struct(F.col("_next").alias("Month"), F.lit(-1).alias("_change")))).alias("_end"))
    changes = stays.select("_segment", "_end.*").groupBy("Month", "_segment").agg(F.sum("_change").alias("_change"))
    calendar = months(dated(extracts)).filter("Number > 0").select("Month")
    grid = calendar.withColumn("_segment", F.explode(F.array(*map(F.lit, SEGMENTS))))
    running = Window.partitionBy("_segment").orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stayed = grid.join(changes, ["Month", "_segment"], "left").select(
        "Month", F.col("_segment").alias("From_Segment"), F.col("_segment").alias("To_Segment"),
        F.coalesce(F.sum("_change").over(running), F.lit(0)).alias("Customers"))
    counts = moves.unionByName(stayed).groupBy("Month", "From_Segment", "To_Segment").agg(F.sum("Customers").alias("Customers")).filter("Customers > 0")
    before = F.sum("Customers").over(Window.partitionBy("Month", "From_Segment"))
    return counts.withColumn("Share_Pct", half_up_ratio(F.col("Customers") * 100, before, 2))


def loan_vintages(extracts: DataFrame) -> DataFrame:
    """Borrowers by the month in which they first had a loan, and how many had defaulted by each later month."""
    rows = one_per_day(extracts.select(KEY, DAY, ARRIVAL, "Has_Loan", "Default_Risk")).filter("Has_Loan = 1")
    borrowers = rows.groupBy(KEY).agg(F.min(DAY).alias("_first"), F.min(F.when(F.col("Default_Risk") == 1, F.col(DAY))).alias("_default"))
    counts = borrowers.groupBy(_month("_first").alias("Vintage"), _months_between(F.col("_default"), F.col("_first")).alias("Months_Since")).agg(F.count("*").alias("_n"))
    sizes = counts.groupBy("Vintage").agg(F.sum("_n").alias("Borrowers"))
    calendar = months(dated(extracts))
    latest = calendar.agg(F.max("Month")).scalar()
    grid = sizes.select("Vintage", "Borrowers", F.explode(F.sequence(F.lit(0), _months_between(latest, F.col("Vintage")))).alias("Months_Since"))
    upto = Window.partitionBy("Vintage").orderBy("Months_Since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    defaulted = F.coalesce(F.sum("_n").over(upto), F.lit(0))
    return grid.join(counts, ["Vintage", "Months_Since"], "left").select("Vintage", "Months_Since", "Borrowers", defaulted.alias("Defaulted")).withColumn(
        "Default_Rate_Pct", half_up_ratio(F.col("Defaulted") * 100, F.col("Borrowers"), 2))


def risk_states(extracts: DataFrame) -> DataFrame:
    """The risk segment of each customer and day, with the Extract_ID that it comes from."""
    return one_per_day(extracts.select(KEY, DAY, ARRIVAL, risk_segment(dti=debt_to_income()).alias("Risk_Segment")))


def risk_alerts(states: DataFrame) -> DataFrame:
    """The days on which a customer's segment is worse than on the day known before; unknown segments are passed over."""
    worse = F.array(*map(F.lit, [LOW_RISK, MEDIUM_RISK, HIGH_RISK]))
    known = states.withColumn("_rank", F.array_position(worse, F.col("Risk_Segment"))).filter("_rank > 0")
    before = F.lag("_rank").over(Window.partitionBy(KEY).orderBy(DAY))
    return known.withColumn("_before", before).filter("_rank > _before").select(
        KEY, DAY, ARRIVAL, worse[F.col("_before").cast("int") - 1].alias("From_Segment"), F.col("Risk_Segment").alias("To_Segment"))


def branch_spend(extracts: DataFrame) -> DataFrame:
    """Monthly spend of each branch's customers at every month's end: Branch, Month, Months_Ago (from the latest), Spend.

    A customer missing from a month's extract counts with the last row before it, and not at all once
    churned.  Such months get no rows: spend is added where a stay begins and taken away where it ends.
    """
    rows = month_end_rows(extracts, ["Branch", "Customer_Churn", "Avg_Monthly_Spend"])
    until = F.lead("Month").over(Window.partitionBy(KEY).orderBy("Month"))
    stays = rows.withColumn("_until", until).filter("Customer_Churn = 0")
    spend = F.coalesce(F.col("Avg_Monthly_Spend").cast("decimal(20,2)"), F.lit(0))
    changes = stays.select("Branch", F.explode(F.array(
        F.struct(F.col("Month"), spend.alias("_change")), F.struct(F.col("_until").alias("Month"), (-spend).alias("_change")))).alias("_end"))
    changes = changes.select("Branch", "_end.*").filter("Month is not null").groupBy("Branch", "Month").agg(F.sum("_change").alias("_change"))
    calendar = months(dated(extracts))
    first, latest = calendar.agg(F.min("Month")).scalar(), calendar.agg(F.max("Month")).scalar()
    grid = changes.select("Branch").distinct().select("Branch", F.explode(F.sequence(first, latest, F.expr("interval 1 month"))).alias("Month"))
    running = F.sum("_change").over(Window.partitionBy("Branch").orderBy("Month"))
    return join_null_safe(grid, changes, ["Branch", "Month"], "left").select(
        "Branch", "Month", _months_between(latest, F.col("Month")).alias("Months_Ago"), F.coalesce(running, F.lit(0)).cast("double").alias("Spend"))


def spend_forecast(extracts: DataFrame, ahead: int = 3) -> DataFrame:
    """Spend of each branch in the months to come, by the method that would have predicted its past months best.

    Last repeats the last month, Average the mean of the last three, Trend follows the least-squares line
    through all months, but not below zero.  Error is the mean absolute error over all months but the first,
    each predicted from those before it.  Equal errors go to the method named first.
    """
    time, spend = -F.col("Months_Ago"), F.col("Spend")
    by_month = Window.partitionBy("Branch").orderBy("Month")
    earlier, recent = by_month.rowsBetween(Window.unboundedPreceding, -1), by_month.rowsBetween(-3, -1)

    def trend(intercept: Column, slope: Column, at: Column, single: Column) -> Column:
        return F.greatest(F.coalesce(intercept + slope * at, single), F.lit(0.0))

    line = trend(F.regr_intercept(spend, time).over(earlier), F.regr_slope(spend, time).over(earlier), time, F.lag("Spend").over(by_month))
    guesses = {"Last": F.lag("Spend").over(by_month), "Average": F.avg("Spend").over(recent),
               "Trend": F.when(F.lag("Spend").over(by_month).isNotNull(), line)}
    tried = branch_spend(extracts).withColumns({f"_{m}": F.abs(g - spend) for m, g in guesses.items()})
    found = tried.groupBy("Branch").agg(
        *[F.avg(f"_{m}").alias(f"_{m}") for m in guesses],
        F.max("Month").alias("_latest"), F.max_by("Spend", "Month").alias("_spend_now"), F.avg(F.when(F.col("Months_Ago") < 3, spend)).alias("_mean"),
        F.regr_intercept(spend, time).alias("_intercept"), F.regr_slope(spend, time).alias("_slope"))
    bound = F.least(*[F.col(f"_{m}") for m in guesses]) * (1 + 1e-9)
    method = F.coalesce(*[F.when(F.col(f"_{m}") <= bound, F.lit(m)) for m in guesses], F.lit("Last"))
    found = found.withColumn("Method", method).withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    line = trend(F.col("_intercept"), F.col("_slope"), F.col("_step"), F.col("_spend_now"))
    return found.select(
        "Branch", F.add_months("_latest", F.col("_step")).alias("Month"), "Method",
        F.coalesce(*[F.when(F.col("Method") == m, F.col(f"_{m}")) for m in guesses]).alias("Error"),
        F.when(F.col("Method") == "Last", F.col("_spend_now")).when(F.col("Method") == "Average", F.col("_mean")).otherwise(line).alias("Forecast"))
