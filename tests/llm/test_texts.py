"""Tables are written in batches whose bytes are bounded, however long the texts are, and go when they are no longer read."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from steelyard.llm import repeats, texts


def test_a_python_task_gets_few_long_texts_at_a_time(spark):
    def sizes(batches):
        for b in batches:
            yield b.iloc[:1].assign(id=b["text"].str.len().sum())[["id"]]
    long_texts = spark.range(0, 3000, 1, 1).withColumn("text", F.repeat(F.lit("word "), 2000))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    got = [r["id"] for r in texts.written(long_texts.mapInPandas(sizes, "id long"), "sizes").collect()]
    assert sum(got) == 3000 * 10_000
    assert max(got) <= texts.BATCH_BYTES + 10_000
    assert spark.conf.get(key) == before


@pytest.fixture
def tables_on_disk(monkeypatch, tmp_path):
    """Gives the names of the written tables that are still there, sorted."""
    numbers = count()
    monkeypatch.setattr(texts, "run_folder", lambda spark, name: f"{tmp_path}/{name}/{next(numbers)}")
    return lambda: sorted(f.parent.name for f in tmp_path.glob("*/*"))


def test_a_step_removes_the_tables_it_wrote_but_not_its_result_or_those_of_others(spark, tables_on_disk):
    @texts.written_as("inner")
    def inner(numbers):
        return texts.written(numbers.filter("id > 1"), "passing")

    @texts.written_as("outer")
    def outer(numbers):
        return inner(numbers).join(inner(numbers), "id")
    numbers = texts.written(spark.range(5), "numbers")
    assert sorted(r["id"] for r in outer(numbers).collect()) == [2, 3, 4]
    assert tables_on_disk() == ["numbers", "outer"]
    assert numbers.count() == 5


def test_only_the_found_places_stay_on_disk_when_repeats_are_cut(spark, tables_on_disk):
    docs = spark.createDataFrame([(1, "a passage that two documents share, one"), (2, "a passage that two documents share, two")], "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept_bytes"]).decode() for r in repeats.without_repeats(docs, 20).collect()}
    assert got == {1: "one", 2: "two"}
    assert tables_on_disk() == ["repeated_places", "repeats"]
