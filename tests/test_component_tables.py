import pytest

from ferrule.sources import component_tables
from ferrule.storage import read_latest


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE parts")
    yield "parts"
    spark.sql("DROP DATABASE parts CASCADE")


def test_a_new_table_becomes_searchable_and_changes_no_other(spark, database):
    add = lambda name, rows: spark.sql(f"CREATE VIEW {database}.{name} AS SELECT * FROM VALUES {rows}")
    listed = lambda: [tuple(r) for r in component_tables.unite(spark, database).orderBy("position").collect()]
    assert listed() == []
    add("pump_specs", """(1, 'u', '{"size": "2"}'), (2, 'u', 'broken'), (3, 'u', NULL) AS t(id, source_url, tech_specs)""")
    add("valve_specs", """(1, 'u', '{"size": "2"}') AS t(id, source_url, tech_specs)""")
    add("pump_notes", """(1, 'u', '{"size": "2"}') AS t(id, source_url, tech_specs)""")
    spark.range(1).createOrReplaceTempView("session_specs")
    assert listed() == [("pump_specs", 1, 3, 1)]
    add("filter_specs", """(1, '{"size": "3"}', 'Filter', 0) AS t(id, tech_specs, component_type, extra)""")
    add("empty_specs", "(1) AS t(id)")
    assert listed() == [("empty_specs", 1, 1, 0), ("filter_specs", 2, 1, 1), ("pump_specs", 3, 3, 1)]
    united = read_latest(spark, "components").select("source_table", "id", "size", "component_type").collect()
    assert {tuple(r) for r in united} == {("pump_specs", 1, "2", None), ("filter_specs", 1, "3", "Filter")}
