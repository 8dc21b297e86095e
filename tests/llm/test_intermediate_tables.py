"""Large intermediate tables go as soon as nothing reads them."""

from pathlib import Path

import numpy as np
import pytest
from tillwright.llm.repeated_paragraphs import bitmaps, drop_repeated_paragraphs
from tillwright.llm.repeated_passages import cut_repeated_passages
from tillwright.session import workspace_dir


def _tables(spark):
    return {p.name for p in Path(workspace_dir(spark).removeprefix("file:"), "tillwright").glob("*")}


@pytest.mark.parametrize("operator, left", [
    (drop_repeated_paragraphs, {"repeated_paragraphs", "distinct_texts", "repeated_runs"}),
    (cut_repeated_passages, {"first_copies", "repeated_spans"}),
])
def test_only_what_the_result_reads_stays(spark, operator, left):
    # Made-up texts: each repeats the line of another.
    texts = [(k, " ".join(f"word{k // 2}x{i}" for i in range(30))) for k in range(6)]
    before = _tables(spark)
    found = operator(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.n_removed > 0 for r in found.orderBy("doc_id").collect()] == [False, True] * 3
    assert {name.rsplit("-", 1)[0] for name in _tables(spark) - before} <= left


def test_bitmaps_never_part_similar_paragraphs():
    random = np.random.default_rng(1)
    for size in (5, 40, 400):
        one = random.integers(0, 1 << 63, size, dtype=np.uint64)
        other = np.concatenate([one[size // 10 :], random.integers(0, 1 << 63, size // 10, dtype=np.uint64)])
        x, y = bitmaps(np.concatenate([one, other]), np.array([0, size]))
        differences = 2 * (size // 10)
        assert sum(int(b).bit_count() for b in x ^ y) <= differences
