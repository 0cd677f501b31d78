"""Tests for reading folders of raw files with arbitrary names and sizes. The malformed files are synthetic."""

import io
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from tabscore.plans.maps import jobs
from tabscore.sources import json_records, map_folders
from tabscore.sources.feature_lines import read_feature_lines
from tabscore.sources.json_records import iter_lines_in_range, iter_json_records
from tabscore.sources.map_files import describe_features
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table
from tests.comparison import assert_rows, delivered
from tests.query_plans import get_query_plan
from tests.test_maps import RING, collection, feature, record

FEATURES = [
    feature(f'é "{index}"\n]}},', "Point", [index / 7, -index], state="")
    for index in range(400)
]
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=5,
)


@pytest.fixture
def raw_folder(tmp_path):
    def write_files(files: dict[str, str | bytes], subfolder: str = "map_files") -> str:
        for name, content in files.items():
            path = tmp_path / "in put" / subfolder / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "in put")

    return write_files


def test_files_are_read_regardless_of_name(spark, raw_folder):
    names = [
        "_b.json",
        ".c",
        "d._COPYING_",
        "_SUCCESS",
        "a=1 [x]*?%20#.gz",
        "12:30.json",
        "é",
    ]
    files = {f"airports/{name}": collection(feature(name)) for name in names}
    data_dir = raw_folder(
        files | {"_old/.copy/regions/e.json": collection(feature("e"))}
    )
    assert_rows(
        jobs.scan_map_features(spark, data_dir).select("name"), zip([*names, "e"])
    )


def test_file_contents_are_read_only_when_needed(spark, raw_folder):
    files = {
        f"room {index % 9}/{index}.csv": b"\xff" + b"x" * 20_000 for index in range(300)
    }
    uploads_df = read_table(spark, raw_folder(files, "uploads"), "uploads")
    assert "Python" not in get_query_plan(uploads_df.select("file_name", "uploaded_at"))
    partition_counts = (
        uploads_df.filter(col("body") == "�" + "x" * 20_000)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts) == 300
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("_all.json", collection(*FEATURES, indent=1)),
        (
            "_all.geojsonl",
            "\r\n\n".join(json.dumps(item, ensure_ascii=False) for item in FEATURES),
        ),
        ("all.GeoJSONs", "".join(f"\x1e{json.dumps(item)}\n" for item in FEATURES)),
    ],
    ids=["collection", "lines", "sequence"],
)
def test_large_file_is_split_across_partitions_without_changing_rows(
    spark, raw_folder, monkeypatch, name, text
):
    monkeypatch.setattr(map_folders, "SPLIT_BYTES", 2000)
    result_df = jobs.scan_map_features(
        spark, raw_folder({f"airports/{name}": text})
    ).drop("file_id")
    expected = [
        (
            feature_no,
            item["properties"]["name"],
            "",
            "Point",
            1,
            *item["geometry"]["coordinates"],
        )
        for feature_no, item in enumerate(FEATURES, 1)
    ]
    assert_rows(result_df, expected, tolerance=0)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 100
    )


def test_malformed_json_rejects_whole_collection_but_only_one_jsonl_line(
    spark, raw_folder, monkeypatch, output_dir
):
    monkeypatch.setattr(map_folders, "SPLIT_BYTES", 2000)
    files = {
        "cut.json": collection(*FEATURES)[:-1],
        "more.json": collection(*FEATURES) + "{}",
        "none.jsonl": "",
    }
    files["lines.jsonl"] = "\n".join(
        [json.dumps(feature("a")), '{"properties": {', json.dumps(feature("c"))]
    )
    result_df = jobs.scan_map_features(
        spark, raw_folder(files, "map_files/regions"), output_dir
    )
    assert_rows(result_df.select("feature_no", "name"), [(1, "a"), (3, "c")])
    assert len(delivered(output_dir, "unreadable_files")) == 3


def test_reads_indicator_records_from_large_json_and_ndjson(
    spark, raw_folder, monkeypatch
):
    monkeypatch.setattr(map_folders, "SPLIT_BYTES", 1000)
    records = [record(str(record_no)) for record_no in range(1, 21)]
    files = {
        "a.json": json.dumps(records),
        "b.ndjson": "\n".join(map(json.dumps, records)),
    }
    result_df = jobs.indicator_yearly_series(
        spark, raw_folder(files, "map_files/indicators")
    )
    assert_rows(
        result_df.groupBy("record_no", "name").count(),
        [(record_no, str(record_no), 418) for record_no in range(1, 21)],
    )


def test_conversion_is_lossless_and_rerun_replaces_export(
    spark, raw_folder, output_dir
):
    features = [
        feature(
            ' é "É"\r\n 😀',
            "Point",
            [0.1 + 0.2, -1e-300, 7],
            state="",
            more={"list": [10**30, None]},
        ),
        feature(None, "MultiPolygon", [[], [RING[:1], RING[1:3]]])
        | {"id": "x", "bbox": [0, 1, 2, 3]},
        feature("road", "LineString", RING[:2]),
        feature("hollow", "Polygon", [[]]),
        {"properties": None, "geometry": None},
    ]
    data_dir = raw_folder(
        {
            "_a": collection(*features, indent=1),
            "notes.txt": "[1",
            "odd": '{"features": [1]}',
        },
        "",
    )
    jobs.convert_map_features(spark, data_dir, output_dir)
    expected = [
        (
            1,
            1,
            1,
            1,
            features[0]["properties"]["name"],
            "",
            "Point",
            0.1 + 0.2,
            -1e-300,
        ),
        *[
            (2, 2, *position, None, None, "MultiPolygon", *coords)
            for position, coords in zip([(1, 1), (2, 1), (2, 2)], RING)
        ],
        *[
            (3, 1, 1, position, "road", None, "LineString", *coords)
            for position, coords in enumerate(RING[:2], 1)
        ],
        (4, 0, 0, 0, "hollow", None, "Polygon", None, None),
        (5, 0, 0, 0, *[None] * 5),
    ]
    assert_rows(
        jobs.convert_map_features(spark, data_dir, output_dir).drop("file_id"),
        expected,
        tolerance=0,
    )
    assert len(delivered(output_dir, "unreadable_files")) == 2
    export_dir = Path(Outputs(spark, output_dir).current("feature_lines"))
    exported = [
        json.loads(line)
        for file in export_dir.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    added_fields = [
        {"type": "Feature", "file_id": exported[0]["file_id"], "feature_no": feature_no}
        for feature_no in range(1, 6)
    ]
    assert exported == [
        original | fields for original, fields in zip(features, added_fields)
    ]


def test_exported_file_is_splittable_and_matches_source_collection(
    spark, data_folder, output_dir
):
    data_dir = data_folder(map_files=[(1, "airports", collection(*FEATURES))])
    reader_session = spark.newSession()
    jobs.convert_map_features(spark, data_dir, output_dir)
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    lines_df = read_feature_lines(
        reader_session, Outputs(spark, output_dir).current("feature_lines")
    )
    assert (
        lines_df.select(input_file_name()).distinct().count() == 1
        and lines_df.rdd.getNumPartitions() > 10
    )
    assert_rows(
        describe_features(lines_df),
        jobs.scan_map_features(spark, data_dir).collect(),
        tolerance=0,
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(JSON_VALUES, max_size=5),
    JSON_VALUES,
    st.integers(1, 40),
    st.integers(0, 500),
    st.sampled_from([None, 2]),
)
def test_records_are_parsed_across_chunk_boundaries(
    records, other_value, chunk_size, truncate_at, indent
):
    text = json.dumps(
        {
            "before": other_value,
            "features": records,
            "after": {"features": [other_value]},
        },
        indent=indent,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(json_records, "_CHARS_AT_ONCE", chunk_size)
        assert (
            list(map(json.loads, iter_json_records(io.StringIO(text), "features")))
            == records
        )
        with pytest.raises(ValueError):
            list(
                iter_json_records(
                    io.StringIO(text[: truncate_at % len(text)]), "features"
                )
            )


@pytest.mark.parametrize(
    "text",
    ["[1,]", "[1 2]", "[NaN]", "[01]", "['a']", "[1]x", '{"a": 1}', '["\n"]', ""],
)
def test_streaming_parser_enforces_strict_json(text):
    with pytest.raises(ValueError):
        list(iter_json_records(io.StringIO(text), None))


@given(st.text("ab\n", max_size=40), st.integers(1, 9))
def test_every_line_belongs_to_exactly_one_split(text, split_size):
    file = io.BytesIO(text.encode())
    lines = [
        line
        for start in range(0, len(text) + 1, split_size)
        for line in iter_lines_in_range(file, start, split_size)
    ]
    assert lines == text.encode().split()
