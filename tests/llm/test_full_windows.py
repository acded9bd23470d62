"""Full windows of long documents. All texts are made up for the tests."""

from hubscope.llm.packing import pack_documents
from hubscope.llm.tokenize import default_tokenizer


def test_full_windows_are_numbered_outside_the_groups(spark):
    frame = spark.createDataFrame([(i, "one two three " * 50 * i) for i in range(6)], "doc_id long, text string").repartition(3)
    rows = pack_documents(frame, default_tokenizer(), window=16).collect()
    full = [r.sequence_id for r in rows if r.length == 16]
    assert len(full) == len(set(full)) > 100 and min(full) >= 1 << 32
    assert all(r.sequence_id < 1 << 32 for r in rows if r.length < 16)
    assert sum(r.length for r in rows) == sum(150 * i + 1 for i in range(6))
