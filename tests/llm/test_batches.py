from __future__ import annotations

import pyarrow as pa

from labmeter.llm import characters
from labmeter.llm.batches import (
    as_byte_array,
    limit_batch_bytes,
    iter_sorted_groups,
    iter_text_slices,
)
from tests.builders import configured

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_unless_explicitly_configured(spark):
    def get_max_batch_rows() -> int:
        limit_batch_bytes(spark)
        texts = spark.range(200, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 100000) AS text"
        )
        sizes = texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n long",
        )
        return max(sizes.collect()).n

    assert get_max_batch_rows() < 50
    with configured(spark, {BATCH_BYTES: "64m"}):
        assert get_max_batch_rows() == 200


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["ab", None, "", "long " * 9, "c"])
    assert [texts[rows].to_pylist() for rows in iter_text_slices(texts, 4)] == [
        ["ab", None],
        ["", "long " * 9],
        ["c"],
    ]
    assert as_byte_array(texts[3:]).tobytes() == b"long " * 9 + b"c"


def test_groups_can_span_batches():
    batch = pa.record_batch({"key": [1, 1, 2, 2, 2, 5]})
    groups = iter_sorted_groups([batch[:3], batch[3:3], batch[3:]], "key")
    assert [(key, [len(part) for part in parts]) for key, parts in groups] == [
        (1, [2]),
        (2, [1, 2]),
        (5, [1]),
    ]


def test_preserves_history_across_character_windows(monkeypatch):
    monkeypatch.setattr(characters, "_WINDOW_CHARS", 3)
    windows = characters.iter_character_windows(["ab", "c😀ef", "g"], history=1)
    actual = [
        ("".join(map(chr, codes)), rows.tolist(), counts.tolist())
        for codes, rows, counts in windows
    ]
    assert actual == [(" abc", [0, 1], [2, 1]), ("c😀ef", [1], [3]), ("fg", [2], [1])]
