"""Tests for document collections and the world map reader. Malformed documents are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from epimart.datasets import DATASETS
from epimart.deployment import Deployment
from epimart.queries import ingest
from epimart.runtime import create_small_df
from epimart.sources import documents
from epimart.sources.compression import RECORDS_PER_FILE
from epimart.sources.documents import DocumentStore
from epimart.sources.world_map import describe_geometries, read_features
from tests.builders import make_reports, values
from tests.comparison import assert_same_rows

COLUMNS = "name string, n bigint, a double"
SCHEMA = StructType().add("name", "string").add("n", "long").add("a", "double")
ROWS = [
    (None, None, None),
    ("", 2**63 - 1, float("nan")),
    (' "é"\n', -1, 0.1),
    (' "é"\n', -1, 0.1),
]
STORED_ROWS = [
    (None, None, None),
    ("", 2**63 - 1, None),
    (' "é"\n', -1, 0.1),
    (' "é"\n', -1, 0.1),
]


def make_dump_df(spark, *bodies):
    return create_small_df(
        spark, [("c", body) for body in bodies], "dataset string, body string"
    )


def test_replace_is_idempotent_and_writes_explicit_nulls(spark, tmp_path):
    store = DocumentStore.in_folder(spark, str(tmp_path))
    for _ in range(2):
        assert store.replace("c", create_small_df(spark, ROWS, COLUMNS)) == (4, 3)
    text = "".join(
        path.read_text(encoding="utf-8") for path in tmp_path.glob("c/*.json")
    )
    assert_same_rows(
        [json.loads(line).values() for line in text.splitlines()], STORED_ROWS
    )
    assert_same_rows(store.read("c", SCHEMA).collect(), STORED_ROWS)


def test_deployed_store_compresses_output_and_limits_records_per_file(spark, tmp_path):
    store = Deployment(spark, {"documents": {"folder": str(tmp_path)}}).document_store()
    n_rows = RECORDS_PER_FILE + 1
    df = spark.range(0, n_rows, numPartitions=1).selectExpr(
        "id % 3 AS n", "double(null) AS a"
    )
    assert store.replace("cases", df) == (n_rows, 2)
    file_sizes = [path.stat().st_size for path in tmp_path.glob("cases/part-*")]
    assert len(file_sizes) == 2
    assert sum(file_sizes) < n_rows
    lines_df = spark.read.text(str(tmp_path / "cases")).distinct()
    assert sorted(values(lines_df)) == [f'{{"n":{n},"a":null}}' for n in range(3)]
    assert store.read("cases", df.schema).count() == n_rows


def test_sink_documents_compresses_reports(spark, tmp_path, monkeypatch):
    countries = ["", ' "é"\n', "x" * 300_000, *[None] * 200]
    vaccinations = [{"country": country} for country in countries]
    empty_records = [{}] * 200
    reports = make_reports(
        spark, vaccinations=vaccinations, cases=empty_records, indicators=empty_records
    )
    for name, df in reports.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(
        ingest, "scratch_folder", lambda _, label: str(tmp_path / label)
    )
    stored_df = ingest.sink_documents(spark, str(tmp_path))
    assert_same_rows(stored_df.collect(), reports["vaccinations"].collect())
    for collection_dir in (
        tmp_path / "documents" / dataset.name for dataset in DATASETS
    ):
        n_chars = sum(map(len, values(spark.read.text(str(collection_dir)))))
        assert (
            sum(path.stat().st_size for path in collection_dir.glob("part-*"))
            < n_chars / 5
        )


def test_read_with_inferred_schema_drops_id_column(spark, tmp_path):
    (tmp_path / "c").write_text('{"_id": "1", "name": "Peru"}\n')
    assert DocumentStore.in_folder(spark, str(tmp_path)).read("c").columns == ["name"]


def test_store_supports_other_data_sources(spark, tmp_path):
    store = DocumentStore(spark, "orc", lambda name: {"path": str(tmp_path / name)})
    store.replace("c", create_small_df(spark, ROWS, COLUMNS))
    assert_same_rows(store.read("c", SCHEMA).collect(), STORED_ROWS)


def test_encode_decode_round_trip(spark):
    encoded_df = documents.encode_documents(create_small_df(spark, ROWS, COLUMNS))
    assert_same_rows(
        documents.decode_documents(encoded_df, SCHEMA).collect(), STORED_ROWS
    )


def test_integer_fields_are_decoded_without_precision_loss(spark):
    expected = {
        "9007199254740993": 2**53 + 1,
        "2.4999999999999999999": 2,
        "-2.5": -3,
        "9223372036854775808": None,
        "1e999": None,
        "1e-999999999": 0,
        '"7"': None,
    }
    dump_df = make_dump_df(spark, *(f'{{"n": {number}}}' for number in expected))
    assert values(documents.decode_documents(dump_df, SCHEMA).select("n")) == list(
        expected.values()
    )


def test_read_collection_accepts_only_single_json_objects(spark):
    dump_df = make_dump_df(
        spark,
        '{"n": 1}}',
        '{"n": 1}{"n": 1}',
        '{"n": 1}, {}',
        '{"n": 1}]',
        ' {"n": 2} ',
    )
    assert values(documents.read_collection(dump_df, "c", SCHEMA).select("n")) == [2]


def test_field_profile_counts_sum_to_document_count(spark):
    dump_df = make_dump_df(
        spark, '{"n": 1, "n": 2}', '{"n": "1", "N": null}', "{}", '{"n": [1]}', "[]"
    )
    expected = [("c", "n", 0, 1, 1, 1, 1), ("c", "N", 1, 0, 0, 0, 3)]
    assert_same_rows(documents.profile_document_fields(dump_df).collect(), expected)


def test_read_features_parses_nested_multiline_json(spark, tmp_path):
    ring = [[0, 0], [1, 0], [0, 1.5], [0, 0]]
    multipolygon = {"type": "MultiPolygon", "coordinates": [[ring], [ring]]}
    features_by_file = {
        "a.json": [
            {
                "id": "A",
                "properties": {"name": "Ä", "other": 1},
                "geometry": multipolygon,
            },
            None,
        ],
        "b.json": [{"geometry": {"coordinates": [ring], "type": "Polygon"}}],
    }
    for name, features in features_by_file.items():
        (tmp_path / name).write_text(
            json.dumps({"title": name, "shapes": features}, indent=2)
        )
    geometries_df = describe_geometries(
        read_features(spark, str(tmp_path), array_name="shapes")
    )
    assert_same_rows(
        geometries_df.drop("geometry").collect(),
        [
            ("A", "Ä", "MultiPolygon", 2),
            (None, None, None, None),
            (None, None, "Polygon", 1),
        ],
    )
    assert json.loads(geometries_df.where("id = 'A'").first().geometry) == multipolygon


def test_body_with_injected_closing_bracket_is_rejected(spark):
    dump_df = make_dump_df(
        spark,
        '{"country_name":"i"},{}] junk',
        '{"n":1},{"marker":""}]',
        '{"marker":[]}',
    )
    assert documents.read_collection(dump_df, "c", SCHEMA).count() == 1
    assert values(documents.profile_document_fields(dump_df).select("field_name")) == [
        "marker"
    ]


def test_field_profile_includes_all_fields_despite_edge_case_values(spark):
    bodies = (
        '{"country_name":"h","x":{"a":1,"a":2},"y":1}',
        r'{"x" : "\":{", "y": -1e999}',
    )
    assert_same_rows(
        documents.profile_document_fields(make_dump_df(spark, *bodies))
        .drop("dataset")
        .collect(),
        [("country_name", 0, 0, 1, 0, 1), ("x", 0, 0, 1, 1, 0), ("y", 0, 2, 0, 0, 0)],
    )


def test_read_features_fails_on_missing_feature_array(spark, tmp_path):
    (tmp_path / "map.json").write_text('{"features": []}')
    assert read_features(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="map.json has no array 'shapes'"):
        read_features(spark, str(tmp_path), array_name="shapes").collect()
