"""What looking for similar documents leaves on disk."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from bursar.llm.similar import similar_groups
from bursar.operators.lineage import passing_table, stage_table
from bursar.session import checkpoint_root


def test_signatures_and_texts_are_removed_after_use(spark):
    """They take more space than the documents themselves."""
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.concat(F.lit("w"), F.col("id") % 40 * 1000 + i)), " ")
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(words, F.lit(" end "), F.col("id")).alias("text"))
    stages = Path(checkpoint_root(spark).removeprefix("file:"), "bursar-stages")
    before = set(stages.glob("*"))
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()}
    assert found == {i: i % 40 for i in range(60)}
    left = [spark.read.parquet(str(path)).dtypes for path in set(stages.glob("*")) - before]
    assert left and not [x for columns in left for x in columns if x[0] == "text" or x[1].startswith("array")]


def test_a_passing_table_can_be_read_until_its_block_ends(spark):
    with passing_table(spark.range(5)) as table:
        folder = Path(table.inputFiles()[0].removeprefix("file:")).parent
        assert table.count() == 5
        kept = stage_table(table, table.where("id > 2"))
    assert not folder.exists() and sorted(r["id"] for r in kept.collect()) == [0, 1, 2, 3, 3, 4, 4]
