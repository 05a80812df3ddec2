import pytest

from tests.oracle import assert_same_rows, duck_rows
from wattline.plans import capacity

CASES = [
    (capacity.audit_tags, capacity.TAG_AUDIT_SQL),
    (capacity.audit_issue_lists, capacity.ISSUE_LISTS_SQL),
    (capacity.tag_gaps, capacity.TAG_GAPS_SQL),
    (capacity.offer_summary, capacity.OFFER_SUMMARY_SQL),
    (capacity.portfolio_totals, capacity.PORTFOLIO_TOTALS_SQL),
    (capacity.problem_meters, capacity.PROBLEM_METERS_SQL),
    (capacity.align_meters, capacity.ALIGN_METERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_tag_report_is_exported_and_matches_sql(spark, medium, tmp_path):
    out = tmp_path / "report"
    rep = capacity.capacity_tag_report(spark, medium, out_dir=str(out))
    assert_same_rows(rep, duck_rows(medium, capacity.TAG_REPORT_SQL))
    back = spark.read.option("header", True).csv(str(out))
    assert back.count() == rep.count()
    assert {p.name.split("=")[0] for p in out.iterdir() if p.is_dir()} == {"contract_id"}


def test_tag_report_skip_mode_keeps_written_revisions(spark, medium, tmp_path):
    out = str(tmp_path / "report")
    first = capacity.capacity_tag_report(spark, medium, out_dir=out).count()
    capacity.capacity_tag_report(spark, medium, mode="skip", out_dir=out)
    assert spark.read.option("header", True).csv(out).count() == first


def test_uploads_of_different_meters_all_stay(spark, tmp_path):
    out, rows = str(tmp_path / "upload"), lambda *r: spark.createDataFrame(r, "meter_key string, tag double")
    capacity.append_tags(rows(("a", 1.0)), 2024, out)
    capacity.append_tags(rows(("b", 2.0), ("a", 1.0)), 2024, out)
    capacity.append_tags(rows(("a", 3.0)), 2025, out)
    back = spark.read.parquet(out).select("meter_key", "tag", "tag_year").collect()
    assert sorted(map(tuple, back)) == [("a", 1.0, 2024), ("a", 3.0, 2025), ("b", 2.0, 2024)]


def test_report_stores_its_audit(spark, medium, tmp_path):
    out = str(tmp_path / "report")
    capacity.capacity_tag_report(spark, medium, out_dir=out)
    stored, audit = spark.read.parquet(out + "_audit"), capacity.audit_tags(spark, medium)
    assert stored.count() == audit.count() > 0 and stored.columns == audit.columns


def test_tag_upload_rerun_adds_nothing(spark, medium, tmp_path):
    out = str(tmp_path / "upload")
    first = capacity.stage_tag_upload(spark, medium, out_dir=out).count()
    capacity.stage_tag_upload(spark, medium, out_dir=out)
    capacity.stage_tag_upload(spark, medium, year=2023, out_dir=out)
    back = spark.read.parquet(out)
    assert back.filter("tag_year = 2024").count() == first
    assert back.select("tag_year").distinct().count() == 2
