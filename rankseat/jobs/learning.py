"""Jobs that train and apply models on preference lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.jobs.inputs import InputTables
from rankseat.keys import COURSE_KEY, GROUP_KEY
from rankseat.models import appeal, demand_forecast, third_choice
from rankseat.models.terms import split_at_latest_term
from rankseat.operators.occupancy import group_sizes, seed_placements
from rankseat.sources.store import Store


def fit_group_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's appeal from the full rankings, to decide which to offer or drop."""
    inputs = InputTables(spark, data_dir)
    return appeal.fit_group_appeal(inputs.persons, inputs.course_groups)


def forecast_group_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the latest term's first-choice demand from earlier terms, alongside the actuals.

    Writes ``demand_model``.
    """
    inputs = InputTables(spark, data_dir)
    training, latest = split_at_latest_term(
        inputs.persons, inputs.course_groups, inputs.courses
    )
    trained_model = demand_forecast.train_demand_model(*training)
    model = Store(spark, output_dir).write("demand_model", trained_model)
    applicants = latest.persons.groupBy(*COURSE_KEY).agg(
        F.count("*").alias("applicants")
    )
    forecast = demand_forecast.forecast_demand(model, latest.groups, applicants)
    return group_sizes(seed_placements(latest.persons), forecast).select(
        *GROUP_KEY, F.col("members").alias("actual"), "baseline", "predicted"
    )


def suggest_third_choice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a third choice to the latest term's applicants using a model of earlier terms.

    Writes ``suggestion_model``.
    """
    inputs = InputTables(spark, data_dir)
    training, latest = split_at_latest_term(
        inputs.persons, inputs.course_groups, inputs.courses
    )
    trained_model = third_choice.train_suggestion_model(*training)
    model = Store(spark, output_dir).write("suggestion_model", trained_model)
    return third_choice.suggest_third_choice(model, *latest)
