"""Tests for passing rows between Spark and NumPy code."""

import pyarrow as pa

from panelkit.operators import tasks


def test_to_record_batch_preserves_lists_of_structs():
    lists = pa.array(
        [[{"a": 1, "b": None}, {"a": 2, "b": 0.5}], [], [{"a": 3, "b": 1.5}], None]
    )
    schema = pa.schema({"items": lists.type})
    for indices in ([2, 0, 0, 1, 2], [0, 3], []):
        batch = tasks.to_record_batch(
            [{"items": lists[index]} for index in indices], schema
        )
        assert batch["items"].to_pylist() == [lists[index].as_py() for index in indices]


def test_map_rows_respects_rows_per_call_and_allows_multiple_output_batches(spark):
    def replicate(rows):
        return (
            {"id": row["id"], "together": len(rows)} for row in rows for _ in range(36)
        )

    results = tasks.map_rows(
        spark.range(300, numPartitions=1),
        replicate,
        "id bigint, together int",
        rows_per_call=200,
    )
    assert dict(results.groupBy("together").count().collect()) == {
        200: 200 * 36,
        100: 100 * 36,
    }
