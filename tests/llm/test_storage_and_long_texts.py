"""Files left behind, archives read together, and texts that encoders refuse.  All texts are made up for the tests."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stellate.llm import storage, tokenizer, warc
from stellate.llm.blocks import text_blocks


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


@pytest.mark.parametrize("keep", [storage.checkpointed, storage.fetched])
def test_no_shuffle_files_stay(spark, keep):
    counted = spark.range(200_000).groupBy((F.col("id") % 5000).alias("k")).agg(F.count("*").alias("n"))
    before = shuffle_files(spark)
    kept = keep(counted)
    assert (kept.num_rows if keep is storage.fetched else len(kept.collect())) == 5000
    assert not [f for f in shuffle_files(spark) - before if f.endswith(".data")]


def test_archives_that_end_with_a_line_end(spark, tmp_path):
    """One task reads several files, each of which ends with a payload that ends with CRLF."""
    payloads = {i: f"page {i}\r\n" * (i % 3 + 1) + "\r\n" * (i % 2) for i in range(40)}
    records = spark.createDataFrame(list(payloads.items()), "record_id long, payload string").repartition(12) \
        .select("record_id", F.lit("u").alias("url"), F.col("payload").cast("binary").alias("payload"))
    warc.write_archives(warc.mark_revisits(records).repartition(12), str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).coalesce(1).collect()
    assert {int(r["record_id"]): r["data"].decode() for r in found} == payloads and all(r["intact"] for r in found)


def test_a_million_blanks_are_encoded():
    encoder = tokenizer.load_encoder(tokenizer.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    ids = encoder.encode("a" + " " * 1_100_000 + "b")
    assert encoder.widths[ids].sum() == 1_100_002


def test_texts_are_read_a_million_characters_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": ["a" * 600_000, "b" * 600_000, None, "c" * 600_000]})
    assert [(ids, [len(t) for t in texts]) for ids, texts in text_blocks(iter([batch]))] == [([1, 2], [600_000] * 2), ([3, 4], [0, 600_000])]
