"""Border office: arrivals as a star, code labels, city statistics and temperatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_mean
from starloom.operators.loads import replace_table
from starloom.session import run_concurrently, work_dir
from starloom.sources.tables import read_tables

#: Sections of the description file that name codes.
LABELLED = ("country", "port", "state")
HOME_COUNTRY = "United States"


def day_to_date(day: Column) -> Column:
    """The date of a count of days since 1960-01-01."""
    return F.date_add(F.lit("1960-01-01").cast("date"), day)


def code_labels(lines: DataFrame) -> DataFrame:
    """(lookup, code, label) from lines like ``code = 'label'``; the last line of a code wins."""
    def bare(part: Column) -> Column:
        return F.btrim(F.btrim(part, F.lit(" \t")), F.lit("'"))

    entries = lines.filter(F.col("section").isin(*LABELLED) & F.contains("line", F.lit("="))).select(
        F.col("section").alias("lookup"),
        bare(F.substring_index("line", "=", 1)).alias("code"),
        bare(F.substr("line", F.locate("=", F.col("line")) + 1)).alias("label"),
        "line_id")
    return entries.groupBy("lookup", "code").agg(F.max_by("label", "line_id").alias("label"))


def travellers(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Each traveller once, as declared on the latest arrival, with country names."""
    told = F.struct("birth_year", "gender", "citizen_code", "residence_code")
    latest = (arrivals.groupBy("traveller_id").agg(F.max_by(told, F.struct("arrival_day", "arrival_id")).alias("told"))
              .select("traveller_id", "told.*"))
    countries = labels.filter("lookup = 'country'")
    for role in ("citizen", "residence"):
        named = countries.select(F.col("code").alias(f"{role}_text"), F.col("label").alias(f"{role}_country"))
        latest = latest.join(named, F.col(f"{role}_code").cast("string") == F.col(f"{role}_text"), "left")
    return latest.select("traveller_id", "birth_year", "gender", "citizen_code", "citizen_country",
                         "residence_code", "residence_country")


def airlines(arrivals: DataFrame) -> DataFrame:
    """Each airline once, with its first and last day and how many flight numbers it used."""
    return arrivals.filter("airline IS NOT NULL").groupBy("airline").agg(
        day_to_date(F.min("arrival_day")).alias("first_seen"),
        day_to_date(F.max("arrival_day")).alias("last_seen"),
        F.count_distinct("flight_number").alias("flight_numbers"))


def arrival_facts(arrivals: DataFrame) -> DataFrame:
    """Each arrival once, with real dates and the keys of traveller and airline.

    A departure before the arrival is an error of the record, so the stay is
    then unknown.
    """
    stay = F.col("departure_day") - F.col("arrival_day")
    return arrivals.dropDuplicates(["arrival_id"]).select(
        "arrival_id", "traveller_id", "airline", "flight_number", "port_code", "travel_mode", "visa_class",
        day_to_date(F.col("arrival_day")).alias("arrived_on"),
        day_to_date(F.col("departure_day")).alias("departed_on"),
        F.when(stay >= 0, stay).alias("nights"),
        F.coalesce("state_code", F.lit("unknown")).alias("state_code"))


def home_temperatures(readings: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """The distinct readings of one country, with year and month."""
    return readings.filter(F.col("country") == country).distinct().withColumns(
        {"year": F.year("reading_date"), "month": F.month("reading_date")})


def city_lines(lines: DataFrame) -> DataFrame:
    """City statistics with typed columns, one row per line; headers go, empty or odd numbers are null."""
    parts = F.split("line", ";")

    def part(i: int, kind: str = "string") -> Column:
        text = F.nullif(F.trim(F.get(parts, F.lit(i))), F.lit(""))
        return text if kind == "string" else text.try_cast(kind)

    return lines.filter("section = 'city'").select(
        "line_id", F.upper(part(0)).alias("city"), F.upper(part(1)).alias("state"), part(9).alias("state_code"),
        part(5, "bigint").alias("population"), part(3, "bigint").alias("men"), part(4, "bigint").alias("women"),
        part(2, "decimal(4,1)").alias("median_age"), part(6, "bigint").alias("veterans"),
        part(7, "bigint").alias("foreign_born"), part(8, "decimal(5,2)").alias("household_size"),
        part(10).alias("age_group"), part(11, "bigint").alias("age_group_count"),
    ).filter("city IS NOT NULL AND city != 'CITY'")


def cities(lines: DataFrame) -> DataFrame:
    """Each city and state code once, as its last line says; letter case doesn't matter."""
    figures = F.struct("state", "population", "men", "women", "median_age", "veterans", "foreign_born", "household_size")
    return (city_lines(lines).groupBy("city", F.upper("state_code").alias("state_code"))
            .agg(F.max_by(figures, "line_id").alias("last")).select("city", "state_code", "last.*"))


def city_age_groups(lines: DataFrame) -> DataFrame:
    """People by age group of each city, as the last line for that group says."""
    return (city_lines(lines).filter("age_group IS NOT NULL")
            .groupBy("city", F.upper("state_code").alias("state_code"), "age_group")
            .agg(F.max_by("age_group_count", "line_id").alias("people")))


def port_months(arrivals: DataFrame, lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Arrivals by port and month, with the port city's population and usual temperature in that month."""
    counts = (arrivals.groupBy("port_code", F.trunc(day_to_date(F.col("arrival_day")), "month").alias("month"))
              .agg(F.count_distinct("arrival_id").alias("arrivals")))
    ports = code_labels(lines).filter("lookup = 'port'").select(F.col("code").alias("port"), "label")
    comma = F.contains("label", F.lit(","))
    place = ports.withColumns({
        "port_city": F.when(comma, F.upper(F.regexp_replace("label", r"^\s+|\s*,[^,]*$", ""))),
        "port_state": F.when(comma, F.upper(F.regexp_replace(F.substring_index("label", ",", -1), r"^\s+|\s+$", "")))})
    people = cities(lines).select(F.col("city").alias("port_city"), F.col("state_code").alias("port_state"), "population")
    usual = (home_temperatures(readings).groupBy(F.upper("city").alias("port_city"), F.col("month").alias("of_year"))
             .agg(exact_mean("avg_temperature", 3, "decimal(9,3)").alias("avg_temperature")))
    return (counts.join(place, F.col("port_code") == F.col("port"), "left")
            .join(people, ["port_city", "port_state"], "left")
            .withColumn("of_year", F.month("month")).join(usual, ["port_city", "of_year"], "left")
            .select("port_code", "month", "arrivals", "label", "population", "avg_temperature"))


# ---------------------------------------------------------------- jobs

def label_lookup_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one lookup table each for countries, ports and states; return all entries."""
    (lines,) = read_tables(spark, root, "file_line")
    labels, out = code_labels(lines), work_dir(spark, "labels")
    run_concurrently(*[lambda s=s: replace_table(labels.filter(F.col("lookup") == s), f"{out}/{s}") for s in LABELLED])
    return spark.read.schema(labels.schema).parquet(*[f"{out}/{s}" for s in LABELLED])


def immigration_star_job(spark: SparkSession, root: str) -> DataFrame:
    """Write travellers, airlines and arrivals (one folder per state); return the arrivals."""
    arrivals, lines = read_tables(spark, root, "arrival", "file_line")
    out = work_dir(spark, "immigration")
    run_concurrently(
        lambda: replace_table(travellers(arrivals, code_labels(lines)), f"{out}/travellers"),
        lambda: replace_table(airlines(arrivals), f"{out}/airlines"),
        lambda: replace_table(arrival_facts(arrivals), f"{out}/arrivals", ["state_code"]))
    return spark.read.parquet(f"{out}/arrivals")


def immigration_travellers_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """The traveller dimension of the arrivals star."""
    arrivals, lines = read_tables(spark, root, "arrival", "file_line")
    return travellers(arrivals, code_labels(lines))


def temperature_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct national temperature readings."""
    (readings,) = read_tables(spark, root, "temperature")
    return home_temperatures(readings)


def demography_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables of cities and of their age groups; return the cities."""
    (lines,) = read_tables(spark, root, "file_line")
    out = work_dir(spark, "demography")
    run_concurrently(lambda: replace_table(cities(lines), f"{out}/cities"),
                     lambda: replace_table(city_age_groups(lines), f"{out}/age_groups"))
    return spark.read.parquet(f"{out}/cities")


def arrivals_city_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per port with facts about the port's city."""
    return port_months(*read_tables(spark, root, "arrival", "file_line", "temperature"))
