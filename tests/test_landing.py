"""Tests for copying source files into the landing area."""

import csv
import json

import pytest

from epimart.deployment import Deployment
from epimart.sources.landing import LandingArea, ManifestEntry, Status

RECORDS = [
    ["NA", " é ", "017.0"],
    ["", "", ""],
    ['a "b", c', "back\\", "two\nlines"],
    ["#", " ", ""],
]
DOCUMENT = {"features": [{"id": "NA", "size": 1.5}, None, {"id": "NA"}]}


@pytest.fixture
def manifest(tmp_path):
    with open(tmp_path / "reports.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["Code", "Full Name", "n"], *RECORDS, *RECORDS])
    (tmp_path / "notes.jsonl").write_text('{"a": 1.50}\n{}\n{}\n')
    (tmp_path / "map.json").write_text(json.dumps(DOCUMENT, indent=2))
    return [
        ManifestEntry(
            dataset, str(tmp_path / f"{dataset}.{fmt}"), fmt, multiline=fmt == "csv"
        )
        for dataset, fmt in [("reports", "csv"), ("notes", "jsonl"), ("map", "json")]
    ]


@pytest.fixture
def area(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"))


def test_landing_is_idempotent_and_preserves_records(area, manifest, tmp_path):
    for _ in range(2):
        report = area.land(manifest)
    assert report.succeeded
    assert report.n_rows == {"reports": 8, "notes": 3, "map": 3}
    assert [area.read(entry).count() for entry in manifest] == [8, 3, 3]
    part_files = (
        tmp_path.glob(f"landing/{entry.dataset}/part-*") for entry in manifest
    )
    (reports_file,), (notes_file,), (map_file,) = part_files
    with open(reports_file, encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["Code", "Full Name", "n"],
            *RECORDS,
            *RECORDS,
        ]
    assert notes_file.read_text() == '{"a": 1.50}\n{}\n{}\n'
    assert json.loads(map_file.read_text()) == DOCUMENT


def test_landing_stops_at_missing_file_and_succeeds_once_it_arrives(
    area, manifest, tmp_path
):
    late_entry = ManifestEntry("late", str(tmp_path / "late.jsonl"), "jsonl")
    entries = [manifest[0], late_entry, manifest[1]]
    report = area.land(entries)
    assert not report.succeeded
    assert list(report.status.values()) == [
        Status.LANDED,
        Status.MISSING,
        Status.NOT_TRIED,
    ]
    expected = [("reports", 1, 8), ("late", 2, None), ("notes", 3, None)]
    assert area.inventory(entries).orderBy("entry_no").collect() == expected

    (tmp_path / "late.jsonl").write_text("{}\n")
    assert area.land(entries).succeeded
    assert [area.read(entry).count() for entry in entries] == [8, 1, 3]


def test_malformed_source_does_not_overwrite_landed_data(area, manifest, tmp_path):
    area.land(manifest)
    # The second record is deliberately one field short.
    (tmp_path / "reports.csv").write_text("a,b,c\n1,2,3\n1,2\n")
    with pytest.raises(Exception, match="MALFORMED"):
        area.land(manifest)
    assert area.read(manifest[0]).count() == 8


@pytest.mark.parametrize("dataset", ["", ".", "..", "../elsewhere", "a/b", "*"])
def test_manifest_entry_rejects_path_unsafe_dataset_names(dataset):
    with pytest.raises(ValueError, match="plain dataset name"):
        ManifestEntry(dataset, "source", "csv")


def test_landing_rejects_source_inside_target_directory(area, manifest):
    area.land(manifest)
    for path in (area.path("reports"), f"file://{area.folder}/notes/../reports/part-*"):
        with pytest.raises(ValueError, match="overwrite"):
            area.land([ManifestEntry("reports", path, "csv")])
    assert area.read(manifest[0]).count() == 8


@pytest.mark.parametrize(("field", "multiline"), [("x\r\ny", True), ('5" x', False)])
def test_landing_preserves_irregular_headers_and_line_breaks(
    area, tmp_path, field, multiline
):
    records = [["a", "A", "", "a"], ["1", field, "", "2"]]
    with open(tmp_path / "odd.csv", "w", newline="") as file:
        csv.writer(file).writerows(records)
    report = area.land(
        [ManifestEntry("odd", str(tmp_path / "odd.csv"), "csv", multiline)]
    )
    assert report.n_rows == {"odd": 1}
    (part_file,) = tmp_path.glob("landing/odd/part-*")
    with open(part_file, newline="") as file:
        assert list(csv.reader(file)) == records


def test_deployment_compresses_landed_files_and_preserves_records(
    spark, area, manifest, tmp_path
):
    (tmp_path / "daily.csv").write_text("name,n\n" + '"Peru, Lima",NA\n' * 20_000)
    entries = [*manifest]
    for dataset, multiline in [("by_record", False), ("by_file", True)]:
        entries.append(
            ManifestEntry(dataset, str(tmp_path / "daily.csv"), "csv", multiline)
        )
    compressed_area = Deployment(
        spark, {"landing": {"folder": str(tmp_path / "packed")}}
    ).landing_area()
    assert compressed_area.land(entries) == area.land(entries)
    for entry in entries:
        assert compressed_area.read(entry).collect() == area.read(entry).collect()
        (part_file,) = tmp_path.glob(f"packed/{entry.dataset}/part-*")
        assert part_file.suffix == ".lz4"
        assert part_file.stat().st_size < 20_000
