"""Dictionary keyword scanning over a text column.

Spark has no built-in that reports every occurrence of many literal keywords with
overlapping offsets, so this is the one place a Python stage runs: ``mapInArrow`` hands
Arrow batches to an Aho-Corasick automaton (``pyahocorasick``) built once per Python
worker from the rule list. The rules travel inside the task closure, so their size is
bounded by the rule table, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_AUTOMATA: dict[tuple, object] = {}


def _automaton(rules: tuple[tuple[str, str], ...]):
    auto = _AUTOMATA.get(rules)
    if auto is None:
        import ahocorasick

        by_keyword: dict[str, list[str]] = {}
        for group, keyword in rules:
            if keyword:
                by_keyword.setdefault(keyword, [])
                if group not in by_keyword[keyword]:
                    by_keyword[keyword].append(group)
        auto = ahocorasick.Automaton()
        for keyword, groups in by_keyword.items():
            auto.add_word(keyword, (keyword, tuple(groups)))
        if by_keyword:
            auto.make_automaton()
        _AUTOMATA[rules] = auto
    return auto


def keyword_occurrences(docs: DataFrame, key_cols: Sequence[str], text_col: str,
                        rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (document, keyword occurrence, group): ``key_cols``, group, keyword,
    start and end (0-based code points, end exclusive). Matching is literal and exact
    case; overlapping occurrences all count; a keyword in two groups yields two rows."""
    rules = tuple((str(g), str(k)) for g, k in rules)
    key_fields = [f for f in docs.schema.fields if f.name in key_cols]
    out_schema = StructType(key_fields + [
        StructField("group", StringType()), StructField("keyword", StringType()),
        StructField("start", IntegerType()), StructField("end", IntegerType())])
    arrow_schema = pa.schema([
        *[(f.name, pa.int64() if f.dataType.typeName() == "long" else
           pa.int32() if f.dataType.typeName() == "integer" else pa.string()) for f in key_fields],
        ("group", pa.string()), ("keyword", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    names = [f.name for f in key_fields]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auto = _automaton(rules)
        has_words = len(auto) > 0
        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in names}
            texts = batch.column(text_col).to_pylist()
            out = {n: [] for n in names}
            out.update(group=[], keyword=[], start=[], end=[])
            if has_words:
                for i, text in enumerate(texts):
                    if not text:
                        continue
                    for last, (keyword, groups) in auto.iter(text):
                        start = last - len(keyword) + 1
                        for group in groups:
                            for n in names:
                                out[n].append(cols[n][i])
                            out["group"].append(group)
                            out["keyword"].append(keyword)
                            out["start"].append(start)
                            out["end"].append(last + 1)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return docs.select(*key_cols, text_col).mapInArrow(scan, out_schema)
