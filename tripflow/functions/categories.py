"""The two groupings of trips that reports use."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tripflow.functions import ColumnOrName, as_column

# Category labels as dashboards expect them (Indonesian), and where each category ends.
MORNING, DAYTIME, NIGHT = "Pagi", "Siang", "Malam"
MORNING_HOURS, DAYTIME_HOURS = (5, 11), (12, 17)
SHORT, MEDIUM, FAR = "Pendek", "Sedang", "Jauh"
SHORT_BELOW_MILES, MEDIUM_BELOW_MILES = 3.0, 10.0


def time_category(hour: ColumnOrName) -> Column:
    """Morning, daytime or night for an hour of day."""
    hour = as_column(hour)
    return (
        when(hour.between(*MORNING_HOURS), MORNING)
        .when(hour.between(*DAYTIME_HOURS), DAYTIME)
        .otherwise(NIGHT)
    )


def trip_category(miles: ColumnOrName) -> Column:
    """Short, medium or far for a distance. NaN is above every number, so it is far."""
    miles = as_column(miles)
    return (
        when(miles < SHORT_BELOW_MILES, SHORT)
        .when(miles < MEDIUM_BELOW_MILES, MEDIUM)
        .otherwise(FAR)
    )
