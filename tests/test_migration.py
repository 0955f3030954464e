"""Both text archives moved into typed tables: counts against a plain recount, and reruns (records made up for the tests)."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

from snaplog.plans.migration import archive_migration, migrate_archives
from snaplog.schemas import CHANGE_COLUMNS, STAGE_COLUMNS
from snaplog.session import job_dir
from snaplog.sources.catalog import run_database
from snaplog.sources.tables import read_table
from snaplog.sources.text_tables import changes_of_files, stage_rows_of_files

from .compare import assert_same


def _reads(text: str | None, pattern: str, fmt: str) -> bool:
    if not re.fullmatch(pattern, text or ""):
        return False
    try:
        return bool(datetime.strptime(text, fmt))
    except ValueError:
        return False


def recount(files) -> list[tuple]:
    """The report worked out record by record."""
    found = {p: [p, "changes" if p.startswith("updates/active_calls/") else "stage", 0, 0, 0, 0]
             for p in (r["path"] for r in files.collect()) if p.startswith(("updates/active_calls/", "stage/"))}
    for rows in (changes_of_files(files, keep=("path",)), stage_rows_of_files(files, keep=("path",))):
        seen = set()
        for path, *record in sorted(map(tuple, rows.collect()), key=lambda r: r[0].encode()):
            report, record = found[path], tuple(record)
            report[2] += 1
            if report[1] == "changes":
                usable = record[0] and _reads(record[1], r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")
            else:
                usable = (record[0] or "").strip(" ") and (record[6] or "").strip(" ") and _reads(record[12], r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M")
            report[5 if not usable else 4 if record in seen else 3] += 1
            if usable:
                seen.add(record)
    return [tuple(r) for r in found.values()]


def change(call: str, when: str = "2024-11-01 10:00:00", location: str = "Elm St") -> str:
    values = {"call_id": call, "update_date": when, "location": location, "expires_on": "1730222044.0", "priority": "2"}
    return "|".join(values.get(c, "") for c in CHANGE_COLUMNS) + "\n"


def staged(incident: str, unit: str = "U1", when: str = "2024-11-01 10:00", status: str = "") -> str:
    values = {"incident_number": incident, "unit_number": unit, "status": status, "download_date": when}
    return "|".join(values.get(c, "") for c in STAGE_COLUMNS) + "\n"


def test_each_record_is_loaded_once_or_set_aside(spark):
    heads = "|".join(CHANGE_COLUMNS) + "\n", "|".join(STAGE_COLUMNS) + "\n"
    files = spark.createDataFrame([
        ("updates/active_calls/b", heads[0] + change("c1") * 2 + change("") + change("c2", "yesterday") + change("c3", "2024-02-30 10:00:00")),
        ("updates/active_calls/a", heads[0] + change("c1") + change("c1", location='"Elm | St\n2"') + change("C1")),
        ("updates/active_calls/empty", heads[0]),
        ("stage/1", heads[1] + staged("i1") + staged("i1 ") + staged("  ") + staged("i2", "") + staged("i3", when="2024-11-02") + "i4|broken off"),
        ("stage/2", heads[1] + staged("i1") + staged("i1", when="2024-11-03 10:00")),
        ("notes/readme", "not|a|record\n"),
    ], "path string, content string")
    folder = job_dir(spark, "migration")
    database = run_database(spark, folder)
    for _ in range(2):
        assert_same(migrate_archives(files, folder, database), recount(files))
        changes, stage = spark.table(f"{database}.call_changes"), spark.table(f"{database}.stage_rows")
        assert_same(changes.select("path", "call_id", "location"), [
            ("updates/active_calls/a", "c1", "Elm St"), ("updates/active_calls/a", "c1", "Elm | St\n2"), ("updates/active_calls/a", "C1", "Elm St")])
        assert {(str(r["day"]), r["expires_on"], r["priority"]) for r in changes.collect()} == {("2024-11-01", 1730222044, 2)}
        assert Counter((r["path"], str(r["day"])) for r in stage.collect()) == {("stage/1", "2024-11-01"): 2, ("stage/2", "2024-11-03"): 1}
        reasons = spark.read.parquet(f"{folder}/changes/quarantine", f"{folder}/stage/quarantine").groupBy("reason").count()
        assert_same(reasons, [("no_call_id", 1), ("bad_update_date", 2), ("no_call_key", 3), ("bad_download_date", 1)])


def test_no_files(spark):
    folder = job_dir(spark, "migration")
    assert migrate_archives(spark.createDataFrame([], "path string, content string"), folder, run_database(spark, folder)).count() == 0


def test_stored_archives(spark, medium_root, odd_root):
    for root in (medium_root, odd_root):
        report = archive_migration(spark, root)
        assert report.columns == ["path", "kind", "records", "loaded", "repeated", "rejected"]
        assert_same(report, recount(read_table(spark, root, "archive_files")))
