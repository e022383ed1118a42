"""Publishing in one step: a write that fails halfway leaves the table as it was."""

import pytest
from pyspark.sql import functions as F
from orderlake.sinks.targets import FolderTarget, JdbcTarget


def failing(spark):
    """Rows of which some are written before one stops the job."""
    return spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))


def test_a_failed_write_leaves_the_old_rows_readable(spark, tmp_path):
    target = FolderTarget(str(tmp_path))
    assert not target.exists(spark, "T")
    with pytest.raises(Exception, match="made to fail"):
        target.write(failing(spark), "T")
    assert not target.exists(spark, "T")
    target.write(spark.range(3), "T")
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception, match="made to fail"):
            target.write(failing(spark), "T", mode)
        assert target.read(spark, "T").count() == 3
    target.write(spark.range(5), "T")
    target.write(target.read(spark, "T").where("id > 0"), "T")  # a table may be made from itself
    target.write(spark.range(1), "T", "append")
    assert sorted(r["id"] for r in target.read(spark, "T").collect()) == [0, 1, 2, 3, 4]


class Recorded(JdbcTarget):
    """A database target whose database is made up: it keeps rows in a dictionary."""

    def __init__(self, repeats=0):
        super().__init__("jdbc:made-up", "SHOP")
        self.stored, self.ran, self.repeats = {}, [], repeats

    def save(self, df, table, mode, max_lengths):
        self.stored[table] = df.collect() + df.limit(self.repeats).collect() * table.endswith("_NEW")

    def read(self, spark, table):
        return spark.range(len(self.stored[table]))

    def exists(self, spark, table):
        return table in self.stored

    def execute(self, spark, statements):
        self.ran.append(statements)


def test_database_rows_go_aside_and_move_in_one_transaction(spark):
    target = Recorded()
    target.write(spark.range(4), "T")
    assert target.stored["T"] == [] and len(target.stored["T_NEW"]) == 4
    target.write(spark.range(2), "T", "append")
    insert, drop = 'INSERT INTO SHOP.T ("id") SELECT "id" FROM SHOP.T_NEW', "DROP TABLE SHOP.T_NEW"
    assert target.ran == [["DELETE FROM SHOP.T", insert, drop], [insert, drop]]


def test_rows_of_repeated_tasks_are_never_published(spark):
    target = Recorded(repeats=1)
    with pytest.raises(RuntimeError, match="T is unchanged"):
        target.write(spark.range(4), "T", "append")
    assert not target.ran
