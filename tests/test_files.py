import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchlake import jobs, schemas
from pitchlake.operators.union import concat_batches
from pitchlake.sources.lake import Lake


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_concat_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2.0)], "name string, extra double")
    empty = spark.createDataFrame([], "")
    out = concat_batches([a, empty, b])
    assert out.columns == ["id", "name", "extra"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "x", None), (None, "y", 2.0)], key=repr)
    assert concat_batches([empty]) is None


def test_week_files_with_null_types(spark):
    # Made-up weeks: in the second nothing has been played, in the third a goal has no name.
    folder, lake = scratch(), Lake(spark, scratch())
    event = lambda name: pa.list_(pa.struct([("minute", pa.string()), ("name", name)]))
    texts, nothing = pa.list_(pa.string()), pa.list_(pa.null())
    weeks = {
        1: {"id": (["1", "2"], pa.string()), "motm": ([" x ", None], pa.string()), "subs": ([["b", "a"], None], texts),
            "goals": ([[{"minute": "1'", "name": "z"}], []], event(pa.string()))},
        2: {"id": (["3", "4"], pa.string()), "motm": ([None, None], pa.null()), "subs": ([[], None], nothing), "goals": ([[], None], nothing)},
        10: {"id": (["5", "6"], pa.string()), "motm": ([None, None], pa.null()), "subs": ([None, None], pa.null()),
             "goals": ([[{"minute": "1'", "name": None}, None], None], event(pa.null()))},
    }
    for number, columns in weeks.items():
        others = {f: ([None, None], pa.null()) for f in schemas.MATCH_RECORDS.fieldNames() if f not in {*columns, "week", "scraped_at"}}
        pq.write_table(pa.table({n: pa.array(*v) for n, v in {**columns, **others}.items()}), f"{folder}/week_{number}.parquet")
    for _ in range(2):  # a second import doubles nothing
        found = jobs.import_week_files(spark, folder, lake)
        assert found.columns == [c for c in schemas.MATCH_RECORDS.fieldNames() if c != "scraped_at"]
        rows = [(r.id, r.week, r.motm, r.subs, None if r.goals is None else [g and tuple(g) for g in r.goals]) for r in found.sort("id").collect()]
        assert rows == [("1", 1, " x ", ["b", "a"], [("1'", "z")]), ("2", 1, None, None, []), ("3", 2, None, [], []), ("4", 2, None, None, None),
                        ("5", 10, None, None, [("1'", None), None]), ("6", 10, None, None, None)]
