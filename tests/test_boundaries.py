"""Values at the edges: long fields, large ids, empty tables, failing databases. All rows are made up."""

import pytest

from orderlake.functions.columns import strip_space
from orderlake.plans.quality import key_profile, link_profile
from orderlake.sinks.targets import JdbcTarget
from orderlake.sources.files import conform
from orderlake.streaming.ingest import read_lines
from pyspark.sql.types import StructType


def test_whole_numbers_load_exactly(spark):
    raw = spark.createDataFrame([("9007199254740993", "3.7"), ("99999999999999999999", "3000000000"), ("x", "-2.9")], "a string, b string")
    rows = conform(raw, StructType.fromDDL("a long, b int")).collect()
    assert [tuple(r) for r in rows] == [(9007199254740993, 3), (None, None), (None, -2)]


def test_empty_tables_count_zero(spark):
    empty = spark.createDataFrame([], "id long, ref long")
    assert key_profile(empty, "id", "t.id").first()[1:] == (0, 0, 0, 0, 0)
    assert link_profile(empty, "ref", empty, "id", "t").first()[1:] == (0, 0, 0, 0)


def test_file_names_are_decoded(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text("id\n1\n")
    assert {r["file_name"] for r in read_lines(spark, [str(tmp_path)]).collect()} == {"a b+c.csv"}


def test_no_break_spaces_are_white_space(spark):
    assert spark.createDataFrame([("\u00a0 Shipped\u00a0",)], "s string").select(strip_space("s")).first()[0] == "Shipped"


class DatabaseError(Exception):
    """Stands for an error raised by a database driver."""

    def __init__(self, state):
        super().__init__(state)
        self.java_exception = self
        self.getSQLState = lambda: state
        self.getCause = lambda: None


@pytest.mark.parametrize("state, absent", [("42704", True), ("42S02", True), ("42501", False), ("08001", False)])
def test_only_an_unknown_table_counts_as_absent(spark, monkeypatch, state, absent):
    def fail(*_):
        raise DatabaseError(state)

    monkeypatch.setattr(JdbcTarget, "read", fail)
    target = JdbcTarget("jdbc:made-up")
    if absent:
        assert not target.exists(spark, "T")
    else:
        with pytest.raises(DatabaseError):
            target.exists(spark, "T")
