"""The keys by which similar documents meet are shuffled in several tables, none of which holds most of them."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tillwright.llm import similar_documents as module


def test_every_tile_is_in_one_of_several_tables(spark, monkeypatch):
    class Seen(Exception):
        pass

    def seen(members, *_):
        raise Seen(members)

    monkeypatch.setattr(module, "link_groups", seen)
    # Made-up texts: each shares most words with the others.
    texts = [(k, " ".join(f"word{i}" for i in range(k, k + 300))) for k in range(4)]
    with pytest.raises(Seen) as found:
        module.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    tables = found.value.args[0]
    keys = [{r["key"] for r in table.collect()} for table in tables]
    everything = reduce(DataFrame.unionByName, tables).select("key").distinct().count()
    assert sum(map(len, keys)) == everything > 100
    assert max(map(len, keys)) < everything / 2
