"""Arrivals star, code labels and city profile on rows worked out by hand."""

from datetime import date
from decimal import Decimal

from starloom.plans import arrivals

ARRIVAL = """arrival_id long, traveller_id long, arrival_day int, departure_day int, port_code string, state_code string,
    travel_mode int, visa_class int, airline string, flight_number string, citizen_code int, residence_code int,
    birth_year int, gender string"""
# invented records: day 20454 is 2016-01-01
ROWS = [
    (1, 7, 20454, 20460, "NYC", "NY", 1, 2, "AA", "1", 5, 6, 1980, "F"),
    (1, 7, 20454, 20460, "NYC", "NY", 1, 2, "AA", "1", 5, 6, 1980, "F"),
    (2, 7, 20455, 20450, "NYC", None, 1, 2, "AA", "2", 5, None, 1980, None),
    (3, 8, 20490, None, "XXX", "NY", 3, 2, None, None, 9, 6, None, "M"),
]
LINES = [
    (1, "country", "5 =  'OLDLAND'"), (2, "country", "5 = 'NEWLAND '"), (3, "country", "/* codes */"), (4, "country", "6\t=\t'B=C'"),
    (5, "port", "'NYC' = 'New York, NY   '"), (6, "port", "'XXX'='NOWHERE'"),
    (7, "city", "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;"
                "Average Household Size;State Code;Age Group;Count"),
    (8, "city", "New York;New York;36.1;4;5;9;1;2;2.5;NY;adults;7"), (9, "city", "NEW YORK;New York;36.1;4;5;10;1;;2.5;NY;minors;3"),
]
READINGS = [(date(1900, 1, 1), "1.000", "New York", "United States"), (date(1900, 1, 1), "1.000", "New York", "United States"),
            (date(1901, 1, 1), "2.001", "New York", "United States"), (date(1901, 1, 1), "9.000", "New York", "Elsewhere")]


def frames(spark):
    readings = spark.createDataFrame([(d, Decimal(t), None, c, n) for d, t, c, n in READINGS],
                                     "reading_date date, avg_temperature decimal(6,3), uncertainty decimal(6,3), city string, country string")
    return (spark.createDataFrame(ROWS, ARRIVAL), spark.createDataFrame(LINES, "line_id long, section string, line string"), readings)


def test_labels_and_travellers(spark):
    rows, lines, _ = frames(spark)
    labels = arrivals.code_labels(lines)
    assert {tuple(r) for r in labels.collect()} == {
        ("country", "5", "NEWLAND "), ("country", "6", "B=C"), ("port", "NYC", "New York, NY   "), ("port", "XXX", "NOWHERE")}
    assert {tuple(r) for r in arrivals.travellers(rows, labels).collect()} == {
        (7, 1980, None, 5, "NEWLAND ", None, None), (8, None, "M", 9, None, 6, "B=C")}


def test_facts_and_airlines(spark):
    rows, _, _ = frames(spark)
    facts = {r.arrival_id: (r.arrived_on, r.nights, r.state_code) for r in arrivals.arrival_facts(rows).collect()}
    assert facts == {1: (date(2016, 1, 1), 6, "NY"), 2: (date(2016, 1, 2), None, "unknown"), 3: (date(2016, 2, 6), None, "NY")}
    assert [tuple(r) for r in arrivals.airlines(rows).collect()] == [("AA", date(2016, 1, 1), date(2016, 1, 2), 2)]


def test_port_months(spark):
    got = {tuple(r) for r in arrivals.port_months(*frames(spark)).collect()}
    assert got == {("NYC", date(2016, 1, 1), 2, "New York, NY   ", 10, Decimal("1.501")),
                   ("XXX", date(2016, 2, 1), 1, "NOWHERE", None, None)}
