"""Table management: idempotent create and drop, constraints, appends, layout."""

import pytest

from starmart.plans import warehouse
from starmart.schemas import ALL_TABLES, SONGPLAYS, USERS


def test_create_is_idempotent_and_drop_tolerates_missing(spark):
    db = warehouse.new_database(spark, "test_tables")
    assert len(warehouse.create_tables(spark, db, ALL_TABLES)) == 7
    warehouse.create_tables(spark, db, ALL_TABLES)
    names = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{db}`").collect()}
    assert names == {t.name for t in ALL_TABLES}
    schema = spark.table(warehouse.qualified(db, "songplays")).schema
    assert [f.name for f in schema] == SONGPLAYS.columns
    warehouse.drop_tables(spark, db, ALL_TABLES)
    warehouse.drop_tables(spark, db, ALL_TABLES)
    assert spark.sql(f"SHOW TABLES IN `{db}`").count() == 0


def test_write_enforces_declared_constraints(spark):
    db = warehouse.new_database(spark, "test_constraints")
    # made-up user rows: a two-letter gender and a missing id break the schema
    good = spark.createDataFrame([(1, "A", "B", "F", "free")], USERS.schema)
    warehouse.write_table(good, db, USERS)
    for row, message in [((2, "A", "B", "FM", "free"), "users.gender longer than 1"),
                         ((None, "A", "B", "F", "free"), "users.user_id must not be NULL")]:
        bad = spark.createDataFrame([row], USERS.schema)
        with pytest.raises(Exception, match=message):
            warehouse.write_table(bad, db, USERS)
    # a failed replacement leaves the previous table as it was
    assert [tuple(r) for r in spark.table(warehouse.qualified(db, "users")).collect()] == [
        (1, "A", "B", "F", "free")]


def test_append_adds_rows(spark):
    db = warehouse.new_database(spark, "test_append")
    rows = spark.createDataFrame([(1, "A", "B", "F", "free")], USERS.schema)
    warehouse.write_table(rows, db, USERS)
    warehouse.write_table(rows, db, USERS, mode="append")
    assert spark.table(warehouse.qualified(db, "users")).count() == 2
